from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, lit

from review_ledger.maintenance import publishing
from review_ledger.reports.documents import (
    MAIL_STYLES,
    ReportOptions,
    summarize_published_reports,
    render_report_documents,
)
from review_ledger.sources.documents import (
    list_published_dates,
    read_reports,
    write_reports,
)
from review_ledger.sources.tables import InvalidTableError
from tests.small_week import AS_OF, REVIEWS
from tests.support import make_df, make_review, collect_sorted_rows, settings

EARLIER_REPORT_DATE = date(2024, 3, 27)


def list_published_files(path):
    return {file.parent.name: file.name for file in Path(path).glob("as_of=*/part-*")}


def test_published_file_matches_rendered_document(spark, reviews, path):
    reviewers = make_df(spark, "reviewers", [(1, "ゾ\U0001f600\r\nx\n", True)])
    publishing.publish_reports(reviews, reviewers, AS_OF, path)
    (file,) = Path(path, "as_of=2024-04-03").glob("part-*")
    document = render_report_documents(reviews, reviewers, AS_OF).first().html
    assert file.read_bytes() == document.encode("utf-8")
    assert collect_sorted_rows(read_reports(spark, path)) == [(AS_OF, document)]


@pytest.mark.parametrize("split_bytes", ["128m", "97"])
def test_summary_row_counts_are_independent_of_split_size(
    spark, reviews, reviewers, path, split_bytes
):
    multiline_reviewers = reviewers.withColumn("name", lit("</tr>\n<h2>x</h2>\n"))
    options = ReportOptions(inline_styles=MAIL_STYLES | {"tr": "color: gray;"})
    empty_report_date = date(2020, 1, 8)
    publishing.publish_reports(
        reviews, multiline_reviewers, [empty_report_date, AS_OF], path, options
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert collect_sorted_rows(summarize_published_reports(spark, path)) == [
            (empty_report_date, "2020-01-01 &ndash; 2020-01-08", 0, 0, 0, 0),
            (AS_OF, "2024-03-27 &ndash; 2024-04-03", 2, 2, 4, 4),
        ]


def test_rerun_overwrites_only_matching_date_partitions(spark, path):
    schema = "as_of date, html string"
    write_reports(
        make_df(spark, schema, [(EARLIER_REPORT_DATE, "kept\n"), (AS_OF, "old\n")]),
        path,
    )
    write_reports(make_df(spark, schema, [(AS_OF, "new\n")]), path)
    assert collect_sorted_rows(read_reports(spark, path)) == [
        (EARLIER_REPORT_DATE, "kept\n"),
        (AS_OF, "new\n"),
    ]


def test_report_fragments_are_written_in_order(spark, path):
    numbers = spark.range(200).repartition(7)
    fragments = numbers.select(
        lit(AS_OF).alias("as_of"),
        col("id").alias("position"),
        format_string("%d\n", "id").alias("html"),
    )
    write_reports(fragments, path)
    assert collect_sorted_rows(read_reports(spark, path)) == [
        (AS_OF, "".join(f"{n}\n" for n in range(200)))
    ]


def test_backfill_publishes_only_missing_dates(spark, reviews, reviewers, path):
    publishing.publish_reports(reviews, reviewers, EARLIER_REPORT_DATE, path)
    before = list_published_files(path)
    dates = [EARLIER_REPORT_DATE, AS_OF]
    assert publishing.publish_reports(
        reviews, reviewers, dates, path, only_missing=True
    ) == [AS_OF]
    assert (
        publishing.publish_reports(reviews, reviewers, dates, path, only_missing=True)
        == []
    )
    assert before.items() < list_published_files(path).items()
    assert list_published_dates(spark, path) == dates


def test_empty_partition_directory_is_not_listed_as_published(spark, path):
    Path(path, "as_of=2024-04-03").mkdir(parents=True)
    assert list_published_dates(spark, path) == []
    assert collect_sorted_rows(read_reports(spark, path)) == []


def test_section_failure_leaves_published_reports_unchanged(
    spark, reviews, reviewers, path
):
    publishing.publish_reports(reviews, reviewers, EARLIER_REPORT_DATE, path)
    before = list_published_files(path)
    # Only the quarterly table includes these rows, and summing their points overflows.
    overflow_rows = [make_review(1, "2024-05-01", points=2**63 - 1) for _ in range(2)]
    with pytest.raises(Exception, match="overflow"):
        publishing.publish_reports(
            make_df(spark, "reviews", overflow_rows),
            reviewers,
            [EARLIER_REPORT_DATE, AS_OF],
            path,
        )
    assert list_published_files(path) == before


def test_rejects_duplicate_reviewer_id(reviews, reviewers, path):
    with pytest.raises(InvalidTableError, match="reviewer_id 3 comes 2 times"):
        with_duplicate = reviewers.union(reviewers.filter("reviewer_id = 3"))
        publishing.publish_reports(reviews, with_duplicate, AS_OF, path)
    assert not Path(path).exists()


def test_schema_error_lists_invalid_columns(reviews, reviewers, path):
    invalid_reviews = reviews.drop("points").withColumn(
        "risk", col("risk").cast("double")
    )
    with pytest.raises(
        InvalidTableError, match="risk .* is double; points .* is missing"
    ):
        publishing.publish_reports(invalid_reviews, reviewers, AS_OF, path)


def test_only_stale_reports_are_regenerated(spark, reviewers, path):
    late_review = make_review(2, "2024-04-02", recorded_at="2024-04-05")
    reviews = make_df(spark, "reviews", [*REVIEWS, late_review])
    rerun_date = date(2024, 4, 4)
    runs = [
        (1, EARLIER_REPORT_DATE, "2024-03-27 06:00"),
        (2, AS_OF, "2024-04-03 06:00"),
        (3, rerun_date, "2024-04-04 06:00"),
        (4, rerun_date, "2024-04-05 00:00"),
    ]
    result = publishing.refresh_stale_reports(
        reviews, reviewers, make_df(spark, "report_runs", runs), path
    )
    assert collect_sorted_rows(result, "as_of", "remade") == [
        (EARLIER_REPORT_DATE, False),
        (AS_OF, True),
        (rerun_date, False),
    ]
    expected = render_report_documents(
        reviews, reviewers, AS_OF, ReportOptions(to_date=True)
    )
    assert collect_sorted_rows(read_reports(spark, path)) == collect_sorted_rows(
        expected
    )


def test_statements_are_overwritten_per_quarter(spark, reviews, reviewers, path):
    publishing.publish_statements(reviews, reviewers, EARLIER_REPORT_DATE, path)
    publishing.publish_statements(reviews, reviewers, AS_OF, path)
    publishing.publish_statements(
        reviews, reviewers.filter("reviewer_id = 2"), AS_OF, path
    )
    assert (
        publishing.read_stored_statements(spark, path, EARLIER_REPORT_DATE).count() == 5
    )
    assert publishing.fetch_statement(spark, path, AS_OF, 1) is None
    assert publishing.fetch_statement(spark, path, AS_OF, 2) == (
        "<h3>Bo &lt;b&gt;&amp; (2024-04-01 &ndash; 2024-06-30)</h3><table>\n"
        "<tr><th>Day</th><th>Points</th><th>Add-ons Reviewed</th></tr>\n"
        "<tr><td>2024-04-01</td><td>10</td><td>1</td></tr>\n"
        "<tr><td>2024-04-02</td><td>10</td><td>1</td></tr>\n"
        "</table>\n"
    )


def test_statement_files_are_range_partitioned_and_sorted_by_reviewer(
    spark, reviews, path
):
    reviewers = make_df(spark, "reviewers", [(n * 37 % 100,) for n in range(100)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        publishing.publish_statements(reviews, reviewers, AS_OF, path)
    files = sorted(Path(path).glob("statements/*/*/part-*"))
    stored_ids = [
        n for file in files for n in pq.read_table(file)["reviewer_id"].to_pylist()
    ]
    assert len(files) > 1
    assert stored_ids == list(range(100))

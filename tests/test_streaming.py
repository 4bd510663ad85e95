"""Test streaming jobs with shuffled edge-case data and injected commit failures."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partialmethod
from itertools import count

import pyarrow.parquet as pq
import pytest

from review_ledger.plans.shared_sql import (
    COUNTED_REVIEWS_CTE,
    MERGED_REVIEWS_CTE,
    POINTS_AGGREGATE,
)
from review_ledger.reports import weekly
from review_ledger.sources.store import TableStore
from review_ledger.sources.tables import InputTables
from review_ledger.streaming import archive, contributions, milestones, risk
from review_ledger.streaming.feeds import FileFeed
from tests.awkward_tables import generate_edge_case_tables
from tests.event_log import observed
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_change,
    generate_reviews,
    make_review,
    collect_sorted_rows,
    run_duckdb_sql,
    stop_at_commit,
)

_file_numbers = count()


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileFeed(spark, str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def tables(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


def write_feed_file(feed, table_name, rows):
    pq.write_table(
        make_arrow_table(table_name, rows),
        f"{feed.folder}/{next(_file_numbers)}.parquet",
    )


def run_feed_with_failures(feed, table_name, start_query):
    """Stream a shuffled edge-case table, restarting after two injected failures.

    The first occurs before a micro-batch is committed to the store. The second
    occurs after the commit, but before Spark records it in the checkpoint.
    """
    rows = generate_edge_case_tables()[table_name]
    random.Random(3).shuffle(rows)
    write_feed_file(feed, table_name, rows[0::3])
    start_query().awaitTermination()
    write_feed_file(feed, table_name, rows[1::3])
    for after_commit in (False, True):
        with stop_at_commit(after=after_commit):
            start_query().awaitTermination()
    write_feed_file(feed, table_name, [])
    write_feed_file(feed, table_name, rows[2::3])
    start_query().awaitTermination()


def test_weekly_contributions_match_batch_report_for_all_dates(
    spark, tables, feed, path
):
    reviews = tables["reviews"]
    reviewers = tables["reviewers"]
    run_feed_with_failures(
        feed,
        "reviews",
        lambda: contributions.follow_weekly_contributions(feed, reviewers, path),
    )
    timestamps = [ts for (ts,) in collect_sorted_rows(reviews, "reviewed_at") if ts]
    as_of_dates = {
        ts.date() + timedelta(days=offset) for ts in timestamps for offset in range(9)
    }
    expected_df = weekly.weekly_contributions(reviews, reviewers, as_of_dates).drop(
        "name"
    )
    assert collect_sorted_rows(
        contributions.weekly_contributions(spark, path)
    ) == collect_sorted_rows(expected_df)


def test_weekly_window_includes_reviews_across_month_boundary(
    spark, reviewers, feed, path
):
    for day in ("2024-02-01", "2024-01-31", "2024-03-01", "2023-12-31"):
        write_feed_file(feed, "reviews", [make_review(1, day)])
    query = contributions.follow_weekly_contributions(
        feed, reviewers, path, min_reviews=2
    )
    query.awaitTermination()
    weekly_df = contributions.weekly_contributions(spark, path)
    assert collect_sorted_rows(weekly_df, "as_of") == [
        (date(2024, 2, day),) for day in range(2, 8)
    ]


def test_risk_profile_quarantines_late_reviews_exactly_once(
    spark, tables, feed, path, awkward_dir
):
    reviewers = tables["reviewers"]
    run_feed_with_failures(
        feed, "reviews", lambda: risk.follow_risk_profile(feed, reviewers, path)
    )
    is_late = "recorded_at > reviewed_at + INTERVAL 72 HOUR"
    profile_sql = f"""
        WITH {COUNTED_REVIEWS_CTE}
        SELECT review_date, band_no, risk_category, count(*) FILTER (NOT {is_late}) AS all_reviewers,
            count(*) FILTER (NOT {is_late} AND NOT is_staff) AS volunteers,
            count(*) FILTER ({is_late}) AS late_reviews
        FROM counted WHERE reviewed_at IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(risk.risk_profile(spark, path), profile_sql, awkward_dir)
    late_reviews_sql = (
        f"SELECT * FROM reviews SEMI JOIN reviewers USING (reviewer_id) WHERE {is_late}"
    )
    assert_matches_sql(risk.late_reviews(spark, path), late_reviews_sql, awkward_dir)


def test_quarterly_totals_match_full_recompute_from_merged_reviews(
    tables, feed, path, awkward_dir
):
    def start_query():
        return contributions.follow_quarterly_contributions(
            feed, tables["reviews"], path
        )

    run_feed_with_failures(feed, "review_changes", start_query)
    expected_sql = f"""
        WITH {MERGED_REVIEWS_CTE}
        SELECT date_trunc('quarter', reviewed_at)::DATE AS quarter_start, reviewer_id, name,
            {POINTS_AGGREGATE}, count(*) AS addons_reviewed
        FROM merged JOIN reviewers USING (reviewer_id) WHERE reviewed_at IS NOT NULL GROUP BY ALL"""
    actual_df = contributions.quarterly_contributions(tables["reviewers"], path)
    assert_matches_sql(actual_df, expected_sql, awkward_dir)


def test_archive_deduplicates_changes(spark, feed, path, awkward_dir):
    run_feed_with_failures(
        feed, "review_changes", lambda: archive.follow_changes(feed, path)
    )
    expected_sql = (
        "SELECT DISTINCT *, changed_at::DATE AS change_date FROM review_changes"
    )
    assert_matches_sql(
        archive.read_archived_changes(spark, path), expected_sql, awkward_dir
    )


def test_milestones_match_fifth_review_per_reviewer_and_week(
    spark, tables, feed, path, awkward_dir
):
    reviewers = tables["reviewers"]
    run_feed_with_failures(
        feed, "reviews", lambda: milestones.follow_milestones(feed, reviewers, path)
    )
    sorted_reviews_sql = f"""
        WITH {COUNTED_REVIEWS_CTE}
        SELECT * FROM counted WHERE reviewed_at IS NOT NULL ORDER BY reviewed_at, review_id"""
    reviews_by_key = defaultdict(list)
    for row in run_duckdb_sql(sorted_reviews_sql, awkward_dir).to_pylist():
        week_start = row["review_date"] - timedelta(days=row["review_date"].weekday())
        reviews_by_key[week_start, row["reviewer_id"]].append(row)
    expected = [
        (
            *key,
            fifth["review_id"],
            fifth["reviewed_at"],
            sum(r["points"] or 0 for r in week_reviews[:5]),
        )
        for key, week_reviews in reviews_by_key.items()
        for fifth in week_reviews[4:5]
    ]
    assert collect_sorted_rows(milestones.read_milestones(spark, path)) == sorted(
        expected
    )


def test_milestone_is_emitted_immediately_and_updated_by_late_review(
    spark, reviewers, feed, path
):
    def ingest_and_get_milestones(*days):
        rows = [
            make_review(1, f"2024-04-0{day}", review_id=day, points=day) for day in days
        ]
        write_feed_file(feed, "reviews", rows)
        milestones.follow_milestones(feed, reviewers, path).awaitTermination()
        return collect_sorted_rows(
            milestones.read_milestones(spark, path).drop("week_start", "reviewer_id")
        )

    assert ingest_and_get_milestones(2, 3, 4, 5) == []
    assert ingest_and_get_milestones(6, 7, 8) == [(6, datetime(2024, 4, 6), 20)]
    assert ingest_and_get_milestones(1) == [(5, datetime(2024, 4, 5), 15)]


def test_processing_time_trigger_ingests_new_files(spark, feed, path):
    query = archive.follow_changes(replace(feed, interval="100 milliseconds"), path)
    try:
        for change_id in (1, 2):
            write_feed_file(
                feed, "review_changes", [make_change(1, 7), make_change(change_id, 7)]
            )
            query.processAllAvailable()
            assert archive.read_archived_changes(spark, path).count() == change_id
    finally:
        query.stop()


def test_store_rejects_stream_with_different_checkpoint(spark, feed, path):
    TableStore(spark, path).commit(stream_id="an earlier stream", batch_id=9)
    write_feed_file(feed, "review_changes", [])
    with pytest.raises(Exception, match="no longer there"):
        archive.follow_changes(feed, path).awaitTermination()


@pytest.mark.parametrize(
    ("follow", "rows"),
    [
        (contributions.follow_weekly_contributions, 2 * 7),
        (milestones.follow_milestones, 1),
    ],
)
def test_micro_batch_writes_only_changed_keys(spark, feed, path, follow, rows):
    reviewers = spark.range(200).selectExpr(
        "id AS reviewer_id", "'' AS name", "true AS is_staff"
    )
    pq.write_table(
        generate_reviews(spark, 40_000).toArrow(), f"{feed.folder}/january.parquet"
    )
    follow(feed, reviewers, path).awaitTermination()
    # Only the first review is early enough in its week to update a milestone.
    write_feed_file(
        feed, "reviews", [make_review(1, "2024-01-08"), make_review(2, "2024-01-21")]
    )
    with observed(spark) as metrics:
        follow(feed, reviewers, path).awaitTermination()
    assert metrics.rows_written == rows


def test_compaction_after_every_batch_preserves_results(
    spark, tables, tmp_path, monkeypatch
):
    def run_streams(scenario):
        base_dir = tmp_path / scenario
        for table_name in ("reviews", "review_changes"):
            tables[table_name].repartition(3).write.parquet(f"{base_dir}/{table_name}")
        files_per_batch = 1 if scenario == "compacted" else None
        reviews_feed = FileFeed(
            spark, f"{base_dir}/reviews", files_per_batch=files_per_batch
        )
        changes_feed = replace(reviews_feed, folder=f"{base_dir}/review_changes")
        for query in (
            contributions.follow_weekly_contributions(
                reviews_feed, reviewers, f"{base_dir}/w"
            ),
            milestones.follow_milestones(reviews_feed, reviewers, f"{base_dir}/m"),
            contributions.follow_quarterly_contributions(
                changes_feed, tables["reviews"], f"{base_dir}/q"
            ),
        ):
            query.awaitTermination()
        return [
            collect_sorted_rows(
                contributions.weekly_contributions(spark, f"{base_dir}/w")
            ),
            collect_sorted_rows(milestones.read_milestones(spark, f"{base_dir}/m")),
            collect_sorted_rows(
                contributions.quarterly_contributions(reviewers, f"{base_dir}/q")
            ),
        ]

    reviewers = tables["reviewers"]
    single_batch_results = run_streams("at-once")
    monkeypatch.setattr(
        TableStore, "compact", partialmethod(TableStore.compact, max_folders=1)
    )
    assert run_streams("compacted") == single_batch_results

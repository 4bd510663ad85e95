import random
from datetime import date, datetime
from functools import partial
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from review_ledger.maintenance import (
    accounts,
    changes,
    dump_ingest,
    history,
    totals,
    validation,
)
from review_ledger.plans import upkeep
from review_ledger.reports import people, trends, weekly
from review_ledger.sources.tables import InvalidTableError, InputTables
from tests.awkward_tables import generate_edge_case_tables
from tests.event_log import observed
from tests.small_week import AS_OF
from tests.support import (
    assert_matches_sql,
    make_change,
    make_df,
    generate_reviews,
    make_review,
    collect_sorted_rows,
    stop_at_commit,
)


def make_overlapping_batches(spark, table_name):
    """Shuffle an edge-case table and split it into three overlapping batches."""
    rows = generate_edge_case_tables()[table_name]
    random.Random(7).shuffle(rows)
    return [
        make_df(spark, table_name, batch)
        for batch in (rows[::2], rows[::3], rows[1::2])
    ]


@pytest.mark.usefixtures("either_join")
def test_validation_splits_reviews_into_usable_and_quarantined(spark, reviewers, path):
    reviews = make_df(
        spark,
        "reviews",
        [
            make_review(review_id=1, risk=None, points=-4, remark="sound"),
            make_review(1, "1970-01-01 08:00", review_id=2, addon_id=999, risk=-1),
            make_review(99, None, review_id=3, addon_id=None),
            make_review(None, review_id=4, recorded_at="2024-01-01"),
        ],
    )
    for _ in range(2):
        validation.validate_reviews(
            reviews, reviewers, make_df(spark, "addons", [(100,)]), path
        )
    usable = validation.read_usable_reviews(spark, path)
    quarantined = validation.read_quarantined_reviews(spark, path)
    assert collect_sorted_rows(usable, "review_id", "problems") == [
        (1, []),
        (2, ["unknown_addon", "reset_clock", "negative_risk"]),
    ]
    assert collect_sorted_rows(quarantined, "review_id", "problems") == [
        (3, ["unknown_reviewer", "no_addon", "no_time"]),
        (4, ["no_reviewer", "future_time"]),
    ]
    assert collect_sorted_rows(
        usable.union(quarantined).drop("problems")
    ) == collect_sorted_rows(reviews)


def test_validation_checks_schema_first(spark, reviews, reviewers, path):
    with pytest.raises(
        InvalidTableError, match="addons: addon_id should be bigint, but is int"
    ):
        validation.validate_reviews(
            reviews, reviewers, make_df(spark, "addon_id int", []), path
        )


def test_history_load_is_resumable_and_idempotent(spark, path):
    cutoff = datetime(2024, 3, 10, 2, 30)
    rows = [
        make_review(1, "2024-02-01", remark="on time"),
        make_review(
            1, "2024-02-02", recorded_at=cutoff, remark="late, into an old month"
        ),
        make_review(None, None, recorded_at="2024-04-01"),
    ]
    reviews = make_df(spark, "reviews", rows)
    assert history.load_reviews(reviews, path, until=cutoff) == 1
    assert history.load_reviews(reviews, path, until=cutoff) is None
    with stop_at_commit():
        history.load_reviews(reviews, path)
    assert history.review_history(spark, path).count() == 1
    assert history.load_reviews(reviews, path) == 2
    assert history.load_reviews(reviews, path) is None

    all_reviews = make_df(
        spark, "reviews", [*rows, make_review(1, "2024-04-01 00:00:00.000001")]
    )
    assert history.load_reviews(all_reviews, path) == 3
    stored = history.review_history(spark, path)
    assert collect_sorted_rows(stored, *all_reviews.columns) == collect_sorted_rows(
        all_reviews
    )
    expected_months = [(1, "2024-02"), (2, "2024-02"), (2, "undated"), (3, "2024-04")]
    assert collect_sorted_rows(stored, "load_no", "review_month") == expected_months


def test_reports_prune_history_partitions_by_month(spark, reviews, reviewers, path):
    history.load_reviews(reviews, path)
    stored = history.review_history(spark, path)
    # Corrupt the July partition so that any report that reads it fails.
    for file in Path(path).glob("**/review_month=2024-07/part-*"):
        file.write_bytes(b"spoilt")
    for report in (weekly.weekly_contributions, weekly.quarterly_contributions):
        expected = report(reviews, reviewers, AS_OF)
        assert collect_sorted_rows(
            report(stored, reviewers, AS_OF)
        ) == collect_sorted_rows(expected)
    with pytest.raises(Exception, match="2024-07"):
        stored.count()


def test_merge_keeps_latest_change_regardless_of_arrival_order(spark, path):
    # Each review receives the same three changes in a different order.
    orders = list(permutations([(1, "update"), (2, "delete"), (3, "insert")]))
    reviews = make_df(
        spark, "reviews", [make_review(review_id=n) for n in range(len(orders))]
    )
    for step in range(3):
        arrivals = [(n, *order[step]) for n, order in enumerate(orders)]
        batch = [
            make_change(10 * version + n, n, op, points=version)
            for n, version, op in arrivals
        ]
        changes.merge_changes(reviews, make_df(spark, "review_changes", batch), path)
        latest = [max(order[: step + 1]) for order in orders]
        expected = [
            (n, version) for n, (version, op) in enumerate(latest) if op != "delete"
        ]
        assert (
            collect_sorted_rows(
                changes.merged_reviews(spark, path), "review_id", "points"
            )
            == expected
        )


def test_incremental_merge_recovers_from_interrupted_commit(spark, awkward_dir, path):
    reviews = InputTables(spark, awkward_dir)["reviews"]
    first_batch, *later_batches = make_overlapping_batches(spark, "review_changes")
    changes.merge_changes(reviews, first_batch, path)
    before = collect_sorted_rows(changes.merged_reviews(spark, path))
    with stop_at_commit():
        changes.merge_changes(reviews, later_batches[-1], path)
    assert collect_sorted_rows(changes.merged_reviews(spark, path)) == before
    for batch in later_batches:
        changes.merge_changes(reviews, batch, path)
    merged = changes.merged_reviews(spark, path)
    assert_matches_sql(merged, upkeep.REVIEW_CHANGES_MERGE_SQL, awkward_dir)


def test_totals_reflect_review_update_and_delete(spark, path):
    rows = [make_review(review_id=1, risk=30), make_review(review_id=2, risk=None)]
    reviews = make_df(spark, "reviews", rows)
    april, may = date(2024, 4, 1), date(2024, 5, 1)

    def refresh_and_collect(*batch):
        totals.refresh_daily_totals(
            reviews, make_df(spark, "review_changes", batch), path
        )
        return collect_sorted_rows(totals.daily_totals(spark, path))

    assert refresh_and_collect() == [(april, 1, 2, 1, 30.0, 2)]
    update = make_change(5, 1, reviewer_id=2, reviewed_at="2024-05-01", risk=7)
    assert refresh_and_collect(update) == [
        (april, 1, 1, 0, None, 1),
        (may, 2, 1, 1, 7.0, 1),
    ]
    assert refresh_and_collect(make_change(6, 1, "delete"), update) == [
        (april, 1, 1, 0, None, 1)
    ]


def test_incremental_totals_refresh_recovers_from_interrupted_commit(
    spark, awkward_dir, path
):
    reviews = InputTables(spark, awkward_dir)["reviews"]
    first_batch, *later_batches = make_overlapping_batches(spark, "review_changes")
    totals.refresh_daily_totals(reviews, first_batch, path)
    with stop_at_commit():
        totals.refresh_daily_totals(reviews, later_batches[-1], path)
    for batch in later_batches:
        totals.refresh_daily_totals(reviews, batch, path)
    stored = totals.daily_totals(spark, path)
    assert_matches_sql(stored, upkeep.DAILY_TOTALS_REFRESH_SQL, awkward_dir)


def test_reports_match_for_daily_totals_and_raw_reviews(
    spark, reviews, reviewers, path
):
    totals.initialize_totals(totals.DAILY_TOTALS, reviews, path)
    tallies = totals.read_daily_tallies(spark, path)
    for report in (
        partial(weekly.weekly_contributions, as_of=AS_OF),
        partial(weekly.volunteer_ratio, as_of=AS_OF),
        partial(weekly.quarterly_contributions, as_of=AS_OF, to_date=True),
        partial(trends.weekly_list_changes, as_of=AS_OF),
        partial(people.reviewer_streaks, min_reviews=3),
        people.quarterly_leaderboard,
    ):
        assert collect_sorted_rows(report(tallies, reviewers)) == collect_sorted_rows(
            report(reviews, reviewers)
        )


def test_reviewer_upsert_is_incremental_and_idempotent(spark, awkward_dir, path):
    tables = InputTables(spark, awkward_dir)
    for batch in (
        *make_overlapping_batches(spark, "reviewer_changes"),
        tables["reviewer_changes"],
    ):
        accounts.upsert_reviewers(tables["reviewers"], batch, path)
    stored = accounts.read_stored_reviewers(spark, path)
    expected = upkeep.reviewer_upsert(spark, awkward_dir)
    assert collect_sorted_rows(stored) == collect_sorted_rows(
        expected.withColumn("outcome", lit("unchanged"))
    )


def test_reingesting_dump_adds_only_new_lines(spark, path):
    # Synthetic dump with one malformed line of each type.
    valid_line = "Ada\t7\t1\t100\t2024-04-01 12:00:00\t2.5\t\tNULL"
    bad_value_line = valid_line.replace("2.5", "2,5")
    lines = [
        (1, n, text)
        for n, text in enumerate(
            ["header", valid_line, "Notice", bad_value_line, valid_line], 1
        )
    ]
    dump_ingest.ingest_dumps(make_df(spark, "export_lines", lines[:3]), path)
    for _ in range(2):
        dump_ingest.ingest_dumps(make_df(spark, "export_lines", lines * 2), path)
    typed = dump_ingest.read_typed_reviews(spark, path)
    assert collect_sorted_rows(typed, "line_no", "risk", "points") == [
        (2, 2.5, None),
        (5, 2.5, None),
    ]
    assert collect_sorted_rows(dump_ingest.read_quarantined_lines(spark, path)) == [
        (1, 3, "Notice", "cell_count"),
        (1, 4, bad_value_line, "bad_value"),
    ]


@pytest.mark.parametrize("apply", [changes.merge_changes, totals.refresh_daily_totals])
def test_batch_with_distant_ids_reads_and_writes_few_rows(spark, path, apply):
    reviews = generate_reviews(spark, 200_000)
    apply(reviews, make_df(spark, "review_changes", [make_change(1, 100_000)]), path)
    batch = make_df(
        spark, "review_changes", [make_change(2, 3), make_change(3, 199_990, "delete")]
    )
    with observed(spark) as metrics:
        apply(reviews, batch, path)
    assert metrics.rows_read < 5000
    assert 0 < metrics.rows_written < 10


def test_totals_are_correct_when_sparse_ids_exceed_range_limit(spark, path):
    ids = [-(2**63), 2**63 - 1, *range(-300_000, 300_000, 1000)]
    reviews = make_df(spark, "reviews", [make_review(review_id=n) for n in ids])
    batch = make_df(
        spark,
        "review_changes",
        [make_change(n, i, points=3) for n, i in enumerate(ids)],
    )
    totals.refresh_daily_totals(reviews, batch, path)
    stored = totals.daily_totals(spark, path)
    assert collect_sorted_rows(stored, "review_count", "points") == [
        (len(ids), 3 * len(ids))
    ]


def test_incremental_dump_ingest_reads_only_nearby_file_ids(spark, path):
    lines = spark.range(60_000).selectExpr("id div 20", "int(id % 20)", "''")
    dump_ingest.ingest_dumps(lines.toDF("file_id", "line_no", "raw_line"), path)
    with observed(spark) as metrics:
        second_batch = [(0, 2, ""), (2999, 2, ""), (2999, 20, "new")]
        dump_ingest.ingest_dumps(make_df(spark, "export_lines", second_batch), path)
    assert metrics.rows_read < 5000
    assert metrics.rows_written == 1

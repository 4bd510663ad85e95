"""Report tests with hand-computed expected rows, mostly using the `small_week` dataset."""

from datetime import date, timedelta

import pytest

from review_ledger.functions.bands import RiskBands
from review_ledger.reports import (
    addons,
    audits,
    dumps,
    ledger,
    people,
    repeats,
    subtotals,
    trends,
)
from tests.event_log import observed
from tests.small_week import AS_OF
from tests.support import (
    make_change,
    make_df,
    generate_reviews,
    make_review,
    collect_sorted_rows,
)

JANUARY = date(2024, 1, 1)
APRIL = date(2024, 4, 1)
WEEK_BEFORE = date(2024, 3, 27)
WEEK_AFTER = date(2024, 4, 10)


@pytest.fixture
def dump_lines(spark):
    """Return lines of three synthetic dumps: the second rescores review 1, the third is header-only."""
    files = {
        1: ["Al\t1\t1\t100\t2024-04-01 12:00:00\t10\t9\tNULL", "cut\tshort"],
        2: [
            "A&l\t1\t1\t100\t2024-04-01 12:00:00\t10.0\t1\t<ok>",
            "\t2\t1\t100\t2024-03-31 12:00:00\tNULL\t4\t",
        ],
        3: [],
    }
    lines = [
        (n, i, line)
        for n in files
        for i, line in enumerate(["header", *files[n]], start=1)
    ]
    return make_df(spark, "export_lines", lines + lines[:2])


def test_renders_dumps_as_html_tables(dump_lines):
    def html_row(cells):
        return "<tr><td>" + cells.replace("|", "</td><td>") + "</td></tr>\n"

    tables = collect_sorted_rows(dumps.render_dump_tables(dump_lines))
    assert [table[:3] for table in tables] == [(1, 1, 1), (2, 2, 0), (3, 0, 0)]
    assert [
        table[3].split("</th></tr>\n")[1].removesuffix("</table>\n") for table in tables
    ] == [
        html_row("Al|1|1|100|2024-04-01 12:00:00|10|9|"),
        html_row("A&amp;l|1|1|100|2024-04-01 12:00:00|10.0|1|&lt;ok&gt;")
        + html_row("|2|1|100|2024-03-31 12:00:00||4|"),
        "",
    ]


def test_quarterly_contributions_use_latest_dump_record(dump_lines):
    actual = collect_sorted_rows(dumps.quarterly_contributions(dump_lines))
    assert actual == [(JANUARY, 1, None, 4, 1), (APRIL, 1, "A&l", 1, 1)]


@pytest.mark.usefixtures("either_join")
def test_dump_reconciliation(spark, dump_lines):
    drift_df = dumps.reconcile_dumps(
        dump_lines, make_df(spark, "reviews", [make_review(review_id=1)])
    )
    assert collect_sorted_rows(drift_df) == [
        (1, 0, 1, 0, 1),
        (2, 1, 0, 1, 0),
        (3, 0, 0, 0, 0),
    ]


def test_report_reconciliation(reviews, reviewers):
    actual = collect_sorted_rows(
        audits.report_reconciliation(reviews, reviewers, [JANUARY, AS_OF])
    )
    assert actual == [(JANUARY, *[0] * 8), (AS_OF, 16, 1, 10, 5, 5, 10, 14, 1)]


def test_report_completeness(spark, reviewers):
    recorded_times = [
        "2024-04-01",
        "2024-04-02 23:59:59",
        "2024-04-03",
        "2024-04-09 08:00",
    ]
    rows = [
        make_review(1),
        *(make_review(2, "2024-04-01", recorded_at=ts) for ts in recorded_times),
    ]
    assert collect_sorted_rows(
        audits.report_completeness(make_df(spark, "reviews", rows), reviewers, AS_OF)
    ) == [
        ("Staff", 0, 1, 1.0),
        ("Volunteers", 0, 2, 0.5),
        ("Volunteers", 1, 1, 0.75),
        ("Volunteers", 7, 1, 1.0),
    ]


def test_duplicate_submission_is_deducted_from_its_own_quarter(spark, reviewers):
    timestamps = ["2024-03-31 23:59:30", "2024-04-01 00:00:10", "2024-04-01 00:05:00"]
    reviews = make_df(
        spark, "reviews", [make_review(1, ts, points=7) for ts in timestamps]
    )
    actual = collect_sorted_rows(
        repeats.net_quarterly_contributions(reviews, reviewers)
    )
    assert actual == [(JANUARY, 1, "Ada", 7, 1, 0, 0), (APRIL, 1, "Ada", 7, 1, 1, 7)]


def test_volunteer_share_trend(reviews, reviewers):
    assert collect_sorted_rows(
        trends.volunteer_share_trend(reviews, reviewers, [AS_OF, WEEK_AFTER])
    ) == [
        (AS_OF, 5, 10, 10 / 15, 250 / 450, 1.0),
        (WEEK_AFTER, 1, 0, 0.0, 0.0, 10 / 15),
    ]


def test_weekly_list_changes(reviews, reviewers):
    changes_df = trends.weekly_list_changes(reviews, reviewers, [AS_OF, WEEK_AFTER])
    assert collect_sorted_rows(changes_df.drop("name")) == [
        (AS_OF, 1, "entered", 5, 0),
        (AS_OF, 2, "entered", 5, 0),
        (WEEK_AFTER, 1, "slipped", 1, 5),
        (WEEK_AFTER, 2, "idle", 0, 5),
    ]


def test_trailing_week_activity(reviews, reviewers):
    rows = collect_sorted_rows(trends.trailing_week_activity(reviews, reviewers))
    metrics_by_date = {row[0]: row[1:] for row in rows}
    # One row per day from 27 March to 10 April and from 1 to 8 July.
    assert len(metrics_by_date) == 15 + 8
    assert metrics_by_date[WEEK_BEFORE] == metrics_by_date[WEEK_AFTER] == (1, 1, 0, 1)
    assert metrics_by_date[AS_OF] == (15, 4, 2, 13)


def test_subtotals_count_distinct_ids_per_grouping_set(reviews, reviewers):
    rows = collect_sorted_rows(subtotals.contribution_subtotals(reviews, reviewers))
    metrics_by_group = {row[:3]: row[3:] for row in rows}
    assert metrics_by_group["all", "all", "all"] == (19, 4, 17, 477.0, 477 / 18, 138)
    assert metrics_by_group["2024-Q1", "Staff", "all"] == (3, 1, 2, 110.0, 110 / 3, 30)
    assert metrics_by_group["all", "Volunteers", "medium"] == (
        3,
        2,
        3,
        145.0,
        145 / 3,
        20,
    )
    assert metrics_by_group["2024-Q2", "Staff", "unscored"] == (1, 1, 1, None, None, 10)
    assert ("all", "all", "highest") not in metrics_by_group


def test_subtotals_do_not_expand_ids_across_all_eight_grouping_sets(spark):
    reviews = generate_reviews(spark, 5000)
    reviews = reviews.withColumn("addon_id", reviews.review_id)
    reviewers = make_df(
        spark, "reviewers", [(n, "name", n % 2 == 0) for n in range(200)]
    )
    with observed(spark) as metrics:
        rows = collect_sorted_rows(subtotals.contribution_subtotals(reviews, reviewers))
    assert ("all", "all", "all", 5000, 200, 5000, 50_000.0, 10.0, 5000) in rows
    assert 5000 <= max(metrics.rows_by_operator.values()) <= 2 * 5000


def test_subtotals_support_any_number_of_bands(spark, reviewers):
    bands = RiskBands(tuple(f"band {n:02}" for n in range(40)), tuple(range(1, 40)))
    reviews = make_df(
        spark, "reviews", [make_review(1 + n % 2, risk=n) for n in range(40)]
    )
    subtotals_df = subtotals.contribution_subtotals(reviews, reviewers, bands)
    overall_df = subtotals_df.filter("quarter_name = 'all' AND reviewer_group = 'all'")
    actual = collect_sorted_rows(
        overall_df, "risk_category", "review_count", "reviewer_count", "addon_count"
    )
    assert actual == [("all", 40, 2, 1), *((name, 1, 1, 1) for name in bands.names)]


def test_volunteer_retention(reviews, reviewers):
    march = date(2024, 3, 1)
    assert collect_sorted_rows(people.volunteer_retention(reviews, reviewers)) == [
        (march, 0, 2, 2, 1.0),
        (march, 1, 2, 2, 1.0),
        (march, 3, 1, 2, 0.5),
        (march, 4, 1, 2, 0.5),
        (APRIL, 0, 1, 1, 1.0),
    ]


def test_review_coverage(spark, reviews, reviewers):
    # Add-ons reviewed by staff this quarter (102), by a volunteer this quarter (107),
    # before this quarter (100), and by a reviewer without an account (115).
    user_counts = {102: 10, 107: 20, 100: 30, 115: 40}
    addons_df = make_df(
        spark,
        "addons",
        [(1,), *((n, "", "theme", user_counts[n]) for n in user_counts)],
    )
    actual = collect_sorted_rows(
        addons.review_coverage(reviews, reviewers, addons_df, AS_OF)
    )
    assert actual == [("theme", 4, 2, 1, 1, 0.3), ("unknown", 1, 0, 0, 1, None)]


def test_credit_ledger_tracks_review_across_changes(spark):
    large_id = 2**40
    changes = [
        make_change(1, 7, risk=99, points=5),
        make_change(2, 7, points=8),
        make_change(large_id, 7, reviewer_id=2, reviewed_at="2024-03-01", points=None),
        make_change(large_id + 1, 7, "delete"),
        make_change(large_id + 2, 8, "delete"),
        make_change(2 * large_id, 7, "insert", points=3),
        make_change(3 * large_id, 7, reviewed_at=None),
    ]
    reviews = make_df(
        spark, "reviews", [make_review(review_id=7, points=5), make_review(review_id=9)]
    )
    ledger_df = ledger.credit_ledger(
        reviews, make_df(spark, "review_changes", changes[::-1] + changes[:3])
    )
    assert collect_sorted_rows(ledger_df.drop("review_id", "changed_at")) == [
        (2, 1, APRIL, 0, 3),
        (large_id, 1, APRIL, -1, -8),
        (large_id, 2, JANUARY, 1, 0),
        (large_id + 1, 2, JANUARY, -1, 0),
        (2 * large_id, 1, APRIL, 1, 3),
        (3 * large_id, 1, APRIL, -1, -3),
    ]

"""Jobs for review activity trends and contribution subtotals."""

from pyspark.sql import DataFrame, SparkSession

from review_ledger.operators.periods import run_dates
from review_ledger.plans.shared_sql import (
    COUNTED_REVIEWS_CTE,
    ALL_WEEKS_CTES,
    POINTS_AGGREGATE,
    RISK_AGGREGATES,
)
from review_ledger.reports import subtotals, trends
from review_ledger.sources.tables import Source, InputTables

_FORTNIGHT_CTE = """
fortnight AS (
    SELECT *, review_date >= as_of - 7 AS in_week
    FROM dates JOIN counted ON review_date >= as_of - 14 AND review_date < as_of
)"""


def volunteer_share_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the volunteer share of reviews and of total risk for each report date."""
    tables = InputTables(spark, source)
    report_dates = run_dates(tables["report_runs"])
    return trends.volunteer_share_trend(
        tables["reviews"], tables["reviewers"], report_dates
    )


VOLUNTEER_SHARE_TREND_SQL = f"""
WITH {ALL_WEEKS_CTES}, {_FORTNIGHT_CTE}
SELECT as_of, count(*) FILTER (in_week AND is_staff) AS staff_reviews,
    count(*) FILTER (in_week AND NOT is_staff) AS volunteer_reviews,
    volunteer_reviews / nullif(staff_reviews + volunteer_reviews, 0) AS volunteer_share,
    coalesce(sum(risk) FILTER (in_week AND NOT is_staff), 0)::DOUBLE
        / nullif(sum(risk) FILTER (in_week), 0)::DOUBLE AS volunteer_risk_share,
    count(*) FILTER (NOT in_week AND NOT is_staff) / nullif(count(*) FILTER (NOT in_week), 0)
        AS previous_share
FROM dates LEFT JOIN fortnight USING (as_of) GROUP BY as_of
"""


def weekly_list_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find reviewers who entered or left the weekly list (5+ reviews) on each report date."""
    tables = InputTables(spark, source)
    report_dates = run_dates(tables["report_runs"])
    return trends.weekly_list_changes(
        tables["reviews"], tables["reviewers"], report_dates
    )


WEEKLY_LIST_CHANGES_SQL = f"""
WITH {ALL_WEEKS_CTES}, {_FORTNIGHT_CTE}, counts AS (
    SELECT as_of, reviewer_id, name, count(*) FILTER (in_week) AS week_reviews,
        count(*) FILTER (NOT in_week) AS previous_reviews
    FROM fortnight GROUP BY ALL
)
SELECT as_of, reviewer_id, name,
    CASE WHEN week_reviews >= 5 THEN 'entered' WHEN week_reviews = 0 THEN 'idle' ELSE 'slipped' END
        AS movement,
    week_reviews, previous_reviews
FROM counts WHERE (week_reviews >= 5) <> (previous_reviews >= 5)
"""


def trailing_week_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the weekly report's summary metrics for each day over a trailing 7-day window."""
    tables = InputTables(spark, source)
    return trends.trailing_week_activity(tables["reviews"], tables["reviewers"])


TRAILING_WEEK_ACTIVITY_SQL = f"""
WITH {COUNTED_REVIEWS_CTE},
copies AS (
    SELECT *, review_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS as_of
    FROM counted WHERE reviewed_at IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY as_of, reviewer_id) AS own FROM copies)
SELECT as_of, count(*) AS review_count, count(DISTINCT reviewer_id) AS active_reviewers,
    count(DISTINCT reviewer_id) FILTER (own >= 5) AS listed_reviewers,
    count(DISTINCT addon_id) AS addon_count
FROM sized GROUP BY as_of
"""


def contribution_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the full review history as a cube of quarter, reviewer group and risk category."""
    tables = InputTables(spark, source)
    return subtotals.contribution_subtotals(tables["reviews"], tables["reviewers"])


CONTRIBUTION_SUBTOTALS_SQL = f"""
WITH {COUNTED_REVIEWS_CTE}, named AS (
    SELECT *, strftime(reviewed_at, '%Y') || '-Q' || quarter(reviewed_at) AS q
    FROM counted WHERE reviewed_at IS NOT NULL
)
SELECT coalesce(q, 'all') AS quarter_name, coalesce(reviewer_group, 'all') AS reviewer_group,
    coalesce(risk_category, 'all') AS risk_category, count(*) AS review_count,
    count(DISTINCT reviewer_id) AS reviewer_count, count(DISTINCT addon_id) AS addon_count,
    {RISK_AGGREGATES}, {POINTS_AGGREGATE}
FROM named GROUP BY CUBE (q, named.reviewer_group, named.risk_category) HAVING count(*) > 0
"""

"""Rankings, streaks, retention and staff history."""

from pyspark.sql import DataFrame, SparkSession

from review_ledger.plans.shared_sql import (
    COUNTED_REVIEWS_CTE,
    POINTS_AGGREGATE,
    RISK_AGGREGATES,
)
from review_ledger.reports import people, staffing
from review_ledger.sources.tables import Source, InputTables

_STANDINGS_CTE = f"""
standings AS (
    SELECT quarter_start, reviewer_id, reviewer_group, name, {POINTS_AGGREGATE},
        count(*) AS addons_reviewed
    FROM counted WHERE reviewed_at IS NOT NULL GROUP BY ALL
)"""


def quarterly_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten reviewers by points per quarter and group, with prior-quarter rank."""
    tables = InputTables(spark, source)
    return people.quarterly_leaderboard(tables["reviews"], tables["reviewers"])


QUARTERLY_LEADERBOARD_SQL = f"""
WITH {COUNTED_REVIEWS_CTE}, {_STANDINGS_CTE}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY quarter_start, reviewer_group ORDER BY points DESC)
        AS points_rank
    FROM standings
)
SELECT now.*, earlier.points_rank AS previous_rank
FROM ranked now LEFT JOIN ranked earlier ON earlier.reviewer_id = now.reviewer_id
    AND earlier.quarter_start + INTERVAL 3 MONTH = now.quarter_start
WHERE now.points_rank <= 10
"""


def workload_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute workload concentration metrics, including Gini, per quarter and reviewer group."""
    tables = InputTables(spark, source)
    return people.workload_concentration(tables["reviews"], tables["reviewers"])


WORKLOAD_CONCENTRATION_SQL = f"""
WITH {COUNTED_REVIEWS_CTE}, {_STANDINGS_CTE}, placed AS (
    SELECT quarter_start, reviewer_group, addons_reviewed AS n, row_number() OVER busiest AS place,
        sum(n) OVER busiest - n AS ahead, count(*) OVER peers AS people, sum(n) OVER peers AS total
    FROM standings
    WINDOW peers AS (PARTITION BY quarter_start, reviewer_group),
        busiest AS (
            PARTITION BY quarter_start, reviewer_group ORDER BY addons_reviewed DESC, reviewer_id
        )
)
SELECT quarter_start, reviewer_group, sum(n)::BIGINT AS review_count, count(*) AS active_reviewers,
    max(n) / sum(n) AS top_share, count(*) FILTER (2 * ahead < total) AS half_reviewers,
    sum(n * (people + 1 - 2 * place)) / (count(*) * sum(n)) AS gini
FROM placed GROUP BY ALL
"""


def reviewer_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each reviewer's longest streak of consecutive weeks with at least five reviews."""
    tables = InputTables(spark, source)
    return people.reviewer_streaks(tables["reviews"], tables["reviewers"])


REVIEWER_STREAKS_SQL = f"""
WITH {COUNTED_REVIEWS_CTE},
listed AS (
    SELECT reviewer_id, date_trunc('week', reviewed_at)::DATE AS monday
    FROM counted WHERE reviewed_at IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
),
starts AS (SELECT * FROM listed EXCEPT SELECT reviewer_id, monday + 7 FROM listed),
streaks AS (
    SELECT listed.reviewer_id, starts.monday AS start, count(*) AS length
    FROM listed ASOF JOIN starts
        ON listed.reviewer_id = starts.reviewer_id AND listed.monday >= starts.monday
    GROUP BY ALL
)
SELECT reviewer_id, sum(length)::BIGINT AS listed_weeks, count(*) AS streak_count,
    max(length) AS longest_weeks, last(start ORDER BY length, start) AS longest_start
FROM streaks GROUP BY ALL
"""


def volunteer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly volunteer retention, with cohorts defined by month of first review."""
    tables = InputTables(spark, source)
    return people.volunteer_retention(tables["reviews"], tables["reviewers"])


VOLUNTEER_RETENTION_SQL = f"""
WITH {COUNTED_REVIEWS_CTE},
activity AS (
    SELECT reviewer_id, date_trunc('month', reviewed_at)::DATE AS active_month,
        min(active_month) OVER (PARTITION BY reviewer_id) AS cohort_month
    FROM counted WHERE NOT is_staff AND review_date <> DATE '1970-01-01'
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT reviewer_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
    count(DISTINCT reviewer_id) AS active_volunteers, cohort_size,
    active_volunteers / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""


def reviewer_staff_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of staff status from the reviewer change log."""
    return staffing.build_staff_periods(InputTables(spark, source)["reviewer_changes"])


_SAVES_CTE = """
saves AS (
    SELECT reviewer_id, changed_at, coalesce(is_staff, false) AS flag FROM reviewer_changes
    QUALIFY row_number() OVER (PARTITION BY reviewer_id, changed_at ORDER BY change_id DESC) = 1
)"""
REVIEWER_STAFF_PERIODS_SQL = f"""
WITH {_SAVES_CTE}, starts AS (
    SELECT * FROM saves
    QUALIFY flag IS DISTINCT FROM lag(flag) OVER (PARTITION BY reviewer_id ORDER BY changed_at)
)
SELECT reviewer_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY reviewer_id ORDER BY changed_at) AS valid_to,
    flag AS is_staff
FROM starts
"""


def volunteer_ratio_at_review_time(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate reviews and risk by quarter and the reviewer's staff status at review time."""
    tables = InputTables(spark, source)
    return staffing.volunteer_ratio_at_review_time(
        tables["reviews"], tables["reviewers"], tables["reviewer_changes"]
    )


VOLUNTEER_RATIO_AT_REVIEW_TIME_SQL = f"""
WITH {COUNTED_REVIEWS_CTE}, {_SAVES_CTE}, flagged AS (
    SELECT quarter_start, risk, is_staff, coalesce(flag, is_staff) AS was_staff
    FROM counted ASOF LEFT JOIN saves
        ON counted.reviewer_id = saves.reviewer_id AND reviewed_at >= changed_at
    WHERE reviewed_at IS NOT NULL
)
SELECT quarter_start, CASE WHEN was_staff THEN 'Staff' ELSE 'Volunteers' END AS reviewer_group,
    {RISK_AGGREGATES}, count(*) AS addons_reviewed,
    count(*) FILTER (was_staff <> is_staff) AS regrouped_reviews
FROM flagged GROUP BY ALL
"""

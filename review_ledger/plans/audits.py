"""Data quality checks on reviews and audits of past reports."""

from pyspark.sql import DataFrame, SparkSession

from review_ledger.maintenance import validation
from review_ledger.operators.periods import run_dates
from review_ledger.plans.shared_sql import COUNTED_REVIEWS_CTE, ALL_WEEKS_CTES
from review_ledger.reports import audits, ledger, repeats
from review_ledger.sources.files import new_scratch_path
from review_ledger.sources.tables import Source, InputTables


def review_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split reviews into valid and quarantine tables, and return the validation issues."""
    tables = InputTables(spark, source, checked=True)
    output = output or new_scratch_path(spark, "checked-reviews")
    validation.validate_reviews(
        tables["reviews"], tables["reviewers"], tables["addons"], output
    )
    return validation.read_review_problems(spark, output)


REVIEW_VALIDATION_SQL = """
WITH checked AS (
    SELECT review_id,
        r.reviewer_id IS NULL AS no_reviewer,
        r.reviewer_id IS NOT NULL AND p.reviewer_id IS NULL AS unknown_reviewer,
        r.addon_id IS NULL AS no_addon,
        r.addon_id IS NOT NULL AND a.addon_id IS NULL AS unknown_addon,
        reviewed_at IS NULL AS no_time,
        reviewed_at > recorded_at AS future_time,
        reviewed_at::DATE = DATE '1970-01-01' AS reset_clock,
        risk < 0 AS negative_risk
    FROM reviews r
    LEFT JOIN reviewers p ON p.reviewer_id = r.reviewer_id
    LEFT JOIN addons a ON a.addon_id = r.addon_id
)
SELECT review_id, problem, problem IN ('no_reviewer', 'unknown_reviewer', 'no_time') AS blocking
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE review_id) INTO NAME problem VALUE present)
WHERE present
"""


def report_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each report week's review counts: listed, below the threshold, or dropped."""
    tables = InputTables(spark, source)
    report_dates = run_dates(tables["report_runs"])
    return audits.report_reconciliation(
        tables["reviews"], tables["reviewers"], report_dates
    )


REPORT_RECONCILIATION_SQL = f"""
WITH {ALL_WEEKS_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY as_of, reviewer_id) AS own FROM week),
everything AS (
    SELECT as_of, count(review_id) AS week_reviews
    FROM dates LEFT JOIN reviews ON reviewed_at >= as_of - 7 AND reviewed_at < as_of GROUP BY ALL
)
SELECT as_of, week_reviews, week_reviews - count(review_id) AS dropped_reviews,
    count(*) FILTER (own >= 5) AS listed_reviews, count(*) FILTER (own < 5) AS unlisted_reviews,
    count(*) FILTER (is_staff) AS staff_reviews,
    count(*) FILTER (NOT is_staff) AS volunteer_reviews,
    count(risk) AS scored_reviews, count(review_id) - count(risk) AS unscored_reviews
FROM everything LEFT JOIN sized USING (as_of)
GROUP BY as_of, week_reviews
"""


def late_review_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Restate weekly reviewer totals that past runs understated due to late-arriving reviews."""
    tables = InputTables(spark, source)
    return audits.late_review_restatement(
        tables["reviews"], tables["reviewers"], tables["report_runs"]
    )


LATE_REVIEW_RESTATEMENT_SQL = f"""
WITH {ALL_WEEKS_CTES}
SELECT run_id, reviewer_id, as_of,
    count(*) FILTER (recorded_at <= ran_at) AS seen_reviews, count(*) AS final_reviews,
    coalesce(sum(points) FILTER (recorded_at <= ran_at), 0)::BIGINT AS seen_points,
    coalesce(sum(points), 0)::BIGINT AS final_points, seen_reviews < 5 AS missed_list
FROM report_runs JOIN week USING (as_of)
GROUP BY run_id, reviewer_id, as_of
HAVING final_reviews >= 5 AND final_reviews > seen_reviews
"""


def report_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative share of a week's reviews recorded, by days of reporting delay."""
    tables = InputTables(spark, source)
    report_dates = run_dates(tables["report_runs"])
    return audits.report_completeness(
        tables["reviews"], tables["reviewers"], report_dates
    )


REPORT_COMPLETENESS_SQL = f"""
WITH {ALL_WEEKS_CTES}, waits AS (
    SELECT reviewer_group, greatest(recorded_at::DATE - as_of + 1, 0)::INT AS days_waited,
        cume_dist() OVER (PARTITION BY reviewer_group ORDER BY days_waited) AS recorded_share
    FROM week
)
SELECT reviewer_group, days_waited, count(*) AS new_reviews, recorded_share FROM waits GROUP BY ALL
"""


def double_submissions(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate submissions, which inflate a reviewer's review count and points."""
    return repeats.double_submissions(InputTables(spark, source)["reviews"])


DOUBLE_SUBMISSIONS_SQL = """
WITH marked AS (
    SELECT *, coalesce(reviewed_at <= lag(reviewed_at) OVER equal + INTERVAL 60 SECOND, false)
        AS is_repeat
    FROM reviews WHERE reviewer_id IS NOT NULL AND addon_id IS NOT NULL AND reviewed_at IS NOT NULL
    WINDOW equal AS (
        PARTITION BY reviewer_id, addon_id, risk, points ORDER BY reviewed_at, review_id
    )
)
SELECT review_id,
    last_value(CASE WHEN NOT is_repeat THEN review_id END IGNORE NULLS) OVER (
        PARTITION BY reviewer_id, addon_id, risk, points ORDER BY reviewed_at, review_id
    ) AS original_review_id,
    reviewer_id, addon_id, coalesce(points, 0) AS extra_points
FROM marked QUALIFY is_repeat
"""


def net_quarterly_contributions(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate points and reviews per reviewer and quarter, excluding duplicate submissions."""
    tables = InputTables(spark, source)
    return repeats.net_quarterly_contributions(tables["reviews"], tables["reviewers"])


NET_QUARTERLY_CONTRIBUTIONS_SQL = f"""
WITH {COUNTED_REVIEWS_CTE}, repeated AS (SELECT review_id, extra_points FROM ({DOUBLE_SUBMISSIONS_SQL}))
SELECT quarter_start, reviewer_id, name,
    coalesce(sum(points) FILTER (extra_points IS NULL), 0)::BIGINT AS points,
    count(*) FILTER (extra_points IS NULL) AS addons_reviewed, count(extra_points) AS repeats,
    coalesce(sum(extra_points), 0)::BIGINT AS extra_points
FROM counted LEFT JOIN repeated USING (review_id) WHERE reviewed_at IS NOT NULL GROUP BY ALL
"""


def credit_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the quarterly review count and points deltas for each insert, update or delete."""
    tables = InputTables(spark, source)
    return ledger.credit_ledger(tables["reviews"], tables["review_changes"])


CREDIT_LEDGER_SQL = """
WITH states AS (
    SELECT *, lead(change_id) OVER later AS next_id, lead(changed_at) OVER later AS next_at
    FROM (SELECT DISTINCT * FROM review_changes UNION ALL BY NAME SELECT * FROM reviews)
    WINDOW later AS (PARTITION BY review_id ORDER BY change_id NULLS FIRST)
),
entries AS (
    SELECT unnest([change_id, next_id]) AS change_id, unnest([changed_at, next_at]) AS changed_at,
        unnest([1, -1]) AS sign, review_id, reviewer_id, reviewed_at, points
    FROM states WHERE change_type IS DISTINCT FROM 'delete'
)
SELECT change_id, reviewer_id, date_trunc('quarter', reviewed_at)::DATE AS quarter_start, review_id,
    changed_at, sum(sign)::BIGINT AS review_delta,
    sum(sign * coalesce(points, 0))::BIGINT AS points_delta
FROM entries WHERE change_id IS NOT NULL AND reviewer_id IS NOT NULL AND reviewed_at IS NOT NULL
GROUP BY ALL HAVING review_delta <> 0 OR points_delta <> 0
"""

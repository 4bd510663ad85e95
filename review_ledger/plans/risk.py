"""Jobs for risk distribution and add-on review coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from review_ledger.operators.periods import run_dates
from review_ledger.plans.defaults import DEFAULT_REPORT_DATE
from review_ledger.plans.shared_sql import COUNTED_REVIEWS_CTE, ALL_WEEKS_CTES
from review_ledger.reports import addons, risk
from review_ledger.sources.tables import Source, InputTables


def risk_profile_by_scheme(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each report week's risk profile under every band scheme defined by report owners."""
    tables = InputTables(spark, source)
    report_dates = run_dates(tables["report_runs"])
    return risk.risk_profile_by_scheme(
        tables["reviews"], tables["reviewers"], tables["risk_bands"], report_dates
    )


RISK_PROFILE_BY_SCHEME_SQL = f"""
WITH {ALL_WEEKS_CTES}
SELECT as_of, band_id, scheme, b.band_no, b.risk_category, count(*) AS all_reviewers,
    count(*) FILTER (NOT is_staff) AS volunteers, count(DISTINCT addon_id) AS all_addons,
    count(DISTINCT addon_id) FILTER (NOT is_staff) AS volunteer_addons
FROM week JOIN risk_bands b
    ON (min_risk IS NULL OR risk >= min_risk) AND (max_risk IS NULL OR risk < max_risk)
WHERE risk IS NOT NULL GROUP BY ALL
"""


def reviewer_risk_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each reviewer's exact median, 90th percentile, maximum and average risk."""
    tables = InputTables(spark, source)
    return risk.reviewer_risk_percentiles(tables["reviews"], tables["reviewers"])


REVIEWER_RISK_PERCENTILES_SQL = f"""
WITH {COUNTED_REVIEWS_CTE}
SELECT reviewer_id, count(*) AS scored_count, sum(risk)::DOUBLE / count(*) AS average_risk,
    list(risk ORDER BY risk)[(count(*) + 1) // 2] AS median_risk,
    list(risk ORDER BY risk)[(9 * count(*) + 9) // 10] AS p90_risk, max(risk) AS max_risk
FROM counted WHERE risk IS NOT NULL GROUP BY reviewer_id
"""


def approx_risk_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate risk percentiles per quarter to check the risk category thresholds."""
    return risk.approx_risk_cutoffs(InputTables(spark, source)["reviews"])


def addon_review_coverage(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute the quarter's review coverage by add-on count and share of daily users."""
    tables = InputTables(spark, source)
    return addons.review_coverage(
        tables["reviews"], tables["reviewers"], tables["addons"], as_of
    )


ADDON_REVIEW_COVERAGE_SQL = f"""
WITH {COUNTED_REVIEWS_CTE},
in_quarter AS (
    SELECT * FROM counted WHERE quarter_start = date_trunc('quarter', DATE '{DEFAULT_REPORT_DATE}')
),
marked AS (
    SELECT coalesce(kind, 'unknown') AS kind, daily_users,
        EXISTS (FROM counted WHERE addon_id = a.addon_id) AS ever,
        EXISTS (FROM in_quarter WHERE addon_id = a.addon_id) AS reviewed,
        EXISTS (FROM in_quarter WHERE addon_id = a.addon_id AND is_staff) AS by_staff
    FROM addons a
)
SELECT kind, count(*) AS addon_count, count(*) FILTER (reviewed) AS reviewed_addons,
    count(*) FILTER (reviewed AND NOT by_staff) AS volunteer_only_addons,
    count(*) FILTER (NOT ever) AS never_reviewed_addons,
    coalesce(sum(daily_users) FILTER (reviewed), 0) / nullif(sum(daily_users), 0) AS user_share
FROM marked GROUP BY kind
"""


def high_risk_without_staff_review(spark: SparkSession, source: Source) -> DataFrame:
    """Find volunteer reviews in the highest risk band with no staff follow-up within a week."""
    tables = InputTables(spark, source)
    return addons.high_risk_without_staff_review(tables["reviews"], tables["reviewers"])


HIGH_RISK_WITHOUT_STAFF_REVIEW_SQL = f"""
WITH {COUNTED_REVIEWS_CTE},
usable AS (SELECT * FROM counted WHERE addon_id IS NOT NULL AND reviewed_at IS NOT NULL)
SELECT c.review_id, c.reviewer_id, c.addon_id, c.reviewed_at, c.risk,
    s.reviewed_at AS next_staff_review_at
FROM (FROM usable WHERE NOT is_staff AND risk >= 150) c
ASOF LEFT JOIN (FROM usable WHERE is_staff) s
    ON c.addon_id = s.addon_id AND c.reviewed_at < s.reviewed_at
WHERE s.reviewed_at IS NULL OR s.reviewed_at > c.reviewed_at + INTERVAL 168 HOUR
"""

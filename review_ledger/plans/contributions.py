"""Weekly report tables, for a single date or for all past report dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from review_ledger.operators.periods import run_dates
from review_ledger.plans.defaults import DEFAULT_REPORT_DATE
from review_ledger.plans.shared_sql import (
    ALL_WEEKS_CTES,
    SINGLE_WEEK_CTES,
    POINTS_AGGREGATE,
    RISK_AGGREGATES,
)
from review_ledger.reports import weekly
from review_ledger.sources.tables import Source, InputTables


def weekly_contributions(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Aggregate trailing-week risk, points and reviews per reviewer with at least five reviews."""
    tables = InputTables(spark, source)
    return weekly.weekly_contributions(tables["reviews"], tables["reviewers"], as_of)


WEEKLY_CONTRIBUTIONS_SQL = f"""
WITH {SINGLE_WEEK_CTES}
SELECT as_of, reviewer_id, name, is_staff, {RISK_AGGREGATES}, {POINTS_AGGREGATE},
    count(*) AS addons_reviewed
FROM week GROUP BY ALL HAVING count(*) >= 5
"""


def volunteer_ratio(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Aggregate trailing-week reviews and risk by reviewer group (staff or volunteers)."""
    tables = InputTables(spark, source)
    return weekly.volunteer_ratio(tables["reviews"], tables["reviewers"], as_of)


VOLUNTEER_RATIO_SQL = f"""
WITH {SINGLE_WEEK_CTES}
SELECT as_of, reviewer_group, {RISK_AGGREGATES}, count(*) AS addons_reviewed
FROM week GROUP BY ALL
"""


def risk_profile(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count trailing-week reviews by risk category, for all reviewers and for volunteers."""
    tables = InputTables(spark, source)
    return weekly.risk_profile(tables["reviews"], tables["reviewers"], as_of)


RISK_PROFILE_SQL = f"""
WITH {SINGLE_WEEK_CTES}
SELECT as_of, band_no, risk_category, count(*) AS all_reviewers,
    count(*) FILTER (NOT is_staff) AS volunteers
FROM week GROUP BY ALL
"""


def quarterly_contributions(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Aggregate points and reviews per reviewer for the full quarter containing `as_of`."""
    tables = InputTables(spark, source)
    return weekly.quarterly_contributions(tables["reviews"], tables["reviewers"], as_of)


QUARTERLY_CONTRIBUTIONS_SQL = f"""
WITH {SINGLE_WEEK_CTES}
SELECT as_of, reviewer_id, name, {POINTS_AGGREGATE}, count(*) AS addons_reviewed
FROM dates JOIN counted ON quarter_start = date_trunc('quarter', as_of)
GROUP BY ALL
"""


def weekly_contributions_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly contributions for each report date, with review and distinct add-on counts."""
    tables = InputTables(spark, source)
    report_dates = run_dates(tables["report_runs"])
    return weekly.weekly_contributions(
        tables["reviews"], tables["reviewers"], report_dates, distinct_addons=True
    )


WEEKLY_CONTRIBUTIONS_HISTORY_SQL = f"""
WITH {ALL_WEEKS_CTES}
SELECT as_of, reviewer_id, name, is_staff, {RISK_AGGREGATES}, {POINTS_AGGREGATE},
    count(*) AS review_count, count(DISTINCT addon_id) AS addons_reviewed
FROM week GROUP BY ALL HAVING count(*) >= 5
"""


def quarter_to_date_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quarter-to-date totals per reviewer as of each report date."""
    tables = InputTables(spark, source)
    report_dates = run_dates(tables["report_runs"])
    return weekly.quarterly_contributions(
        tables["reviews"],
        tables["reviewers"],
        report_dates,
        to_date=True,
        distinct_addons=True,
    )


QUARTER_TO_DATE_HISTORY_SQL = f"""
WITH {ALL_WEEKS_CTES}
SELECT as_of, reviewer_id, name, {POINTS_AGGREGATE}, count(*) AS review_count,
    count(DISTINCT addon_id) AS addons_reviewed
FROM dates JOIN counted ON quarter_start = date_trunc('quarter', as_of) AND review_date < as_of
GROUP BY ALL
"""

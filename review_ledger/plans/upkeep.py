"""Jobs that load, merge and refresh stored tables. Each is safe to rerun on the same `output`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from review_ledger.maintenance import accounts, changes, history, totals
from review_ledger.operators.periods import run_dates
from review_ledger.plans.defaults import LOAD_CUTOFFS
from review_ledger.plans.shared_sql import (
    MERGED_REVIEWS_CTE,
    POINTS_AGGREGATE,
    RISK_AGGREGATES,
)
from review_ledger.reports.weekly import weekly_contributions
from review_ledger.sources.files import new_scratch_path
from review_ledger.sources.tables import Source, InputTables


def review_history_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    until: datetime | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally load new reviews into the monthly history and return a summary of each load.

    If `until` is set, run a single load up to that time. Otherwise run a backfill that commits at
    each cutoff and then loads the remaining reviews. The load for the last cutoff runs twice to
    simulate a restart; the second run is a no-op.
    """
    reviews = InputTables(spark, source)["reviews"]
    output = output or new_scratch_path(spark, "review-history")
    for cutoff in [until] if until else [*cutoffs, *cutoffs[-1:], None]:
        history.load_reviews(reviews, output, until=cutoff)
    return history.load_summary(history.review_history(spark, output))


REVIEW_HISTORY_LOAD_SQL = f"""
SELECT
    CASE WHEN recorded_at < '{LOAD_CUTOFFS[0]}' THEN 1 WHEN recorded_at < '{LOAD_CUTOFFS[1]}' THEN 2
        ELSE 3 END AS load_no,
    coalesce(strftime(reviewed_at, '%Y-%m'), 'undated') AS review_month,
    count(*) AS review_count, {POINTS_AGGREGATE}, sum(risk)::DOUBLE AS total_risk
FROM reviews GROUP BY ALL
"""


def review_changes_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the change feed (inserts, updates and deletes) and return the stored reviews."""
    tables = InputTables(spark, source)
    output = output or new_scratch_path(spark, "merged-reviews")
    changes.merge_changes(tables["reviews"], tables["review_changes"], output)
    return changes.merged_reviews(spark, output)


REVIEW_CHANGES_MERGE_SQL = f"WITH {MERGED_REVIEWS_CTE} SELECT * FROM merged"


def daily_totals_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write daily totals per reviewer, update them from the change feed, and return them."""
    tables = InputTables(spark, source)
    output = output or new_scratch_path(spark, "daily-totals")
    totals.refresh_daily_totals(tables["reviews"], tables["review_changes"], output)
    return totals.daily_totals(spark, output)


DAILY_TOTALS_REFRESH_SQL = f"""
WITH {MERGED_REVIEWS_CTE}
SELECT reviewed_at::DATE AS review_date, reviewer_id, count(*) AS review_count,
    count(risk) AS scored_count, sum(risk)::DOUBLE AS total_risk, {POINTS_AGGREGATE}
FROM merged WHERE reviewer_id IS NOT NULL AND reviewed_at IS NOT NULL GROUP BY ALL
"""


def corrected_weekly_contributions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh the stored daily totals and compute each report date's weekly list from them."""
    tables = InputTables(spark, source)
    output = output or new_scratch_path(spark, "daily-totals")
    totals.refresh_daily_totals(tables["reviews"], tables["review_changes"], output)
    report_dates = run_dates(tables["report_runs"])
    return weekly_contributions(
        totals.read_daily_tallies(spark, output), tables["reviewers"], report_dates
    )


CORRECTED_WEEKLY_CONTRIBUTIONS_SQL = f"""
WITH {MERGED_REVIEWS_CTE}
SELECT as_of, reviewer_id, name, coalesce(is_staff, false) AS is_staff, {RISK_AGGREGATES},
    {POINTS_AGGREGATE}, count(*) AS addons_reviewed
FROM merged JOIN reviewers USING (reviewer_id)
JOIN (SELECT DISTINCT as_of FROM report_runs) ON reviewed_at >= as_of - 7 AND reviewed_at < as_of
GROUP BY ALL HAVING count(*) >= 5
"""


def reviewer_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert name changes, staff status changes and new accounts into the stored reviewers."""
    tables = InputTables(spark, source)
    output = output or new_scratch_path(spark, "reviewers")
    accounts.upsert_reviewers(tables["reviewers"], tables["reviewer_changes"], output)
    return accounts.read_stored_reviewers(spark, output)


REVIEWER_UPSERT_SQL = """
WITH current AS (
    SELECT reviewer_id, name, is_staff FROM reviewer_changes
    QUALIFY
        row_number() OVER (PARTITION BY reviewer_id ORDER BY changed_at DESC, change_id DESC) = 1
    UNION ALL
    SELECT reviewer_id, name, is_staff FROM reviewers ANTI JOIN reviewer_changes USING (reviewer_id)
)
SELECT c.*, CASE WHEN r.reviewer_id IS NULL THEN 'inserted'
    WHEN c.name IS DISTINCT FROM r.name OR c.is_staff IS DISTINCT FROM r.is_staff THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM current c LEFT JOIN reviewers r ON c.reviewer_id = r.reviewer_id
"""

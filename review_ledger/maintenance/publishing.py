"""Publish reports and reviewer statements, and refresh stale reports."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from review_ledger.operators.periods import ReportDates, distinct_dates, quarter_periods
from review_ledger.reports.audits import stale_reports
from review_ledger.reports.documents import (
    DEFAULT_OPTIONS,
    ReportOptions,
    render_report_fragments,
)
from review_ledger.reports.pages import render_reviewer_statements
from review_ledger.sources.documents import list_published_dates, write_reports
from review_ledger.sources.files import materialize
from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.sources.tables import (
    REVIEW_VALUE_COLUMNS,
    validate_columns,
    validate_unique_key,
)

_STATEMENTS_TABLE = StoredTable(
    "statements", "reviewer_id bigint, html string, quarter_start date", "quarter_start"
)


def publish_reports(
    reviews: DataFrame,
    reviewers: DataFrame,
    as_of: ReportDates,
    path: str,
    options: ReportOptions = DEFAULT_OPTIONS,
    *,
    only_missing: bool = False,
) -> list[date]:
    """Validate the inputs, publish one report per date to `path`, and return the dates published.

    Set `only_missing` to skip dates that already have a report and resume an interrupted backfill.
    """
    validate_columns(reviews, "reviews", only=REVIEW_VALUE_COLUMNS)
    validate_columns(reviewers, "reviewers")
    report_dates = distinct_dates(as_of)
    if only_missing:
        report_dates = sorted(
            set(report_dates) - set(list_published_dates(reviews.sparkSession, path))
        )
    if report_dates:
        validate_unique_key(reviewers, "reviewer_id", "reviewers")
        write_reports(
            render_report_fragments(reviews, reviewers, report_dates, options), path
        )
    return report_dates


def refresh_stale_reports(
    reviews: DataFrame,
    reviewers: DataFrame,
    report_runs: DataFrame,
    path: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Regenerate only the reports made stale by reviews recorded since their last run.

    A regenerated report excludes reviews performed after its date. Returns each date's late review
    counts and a `remade` flag. A date stays stale until the new run is added to `report_runs`.
    """
    report_status = materialize(
        stale_reports(reviews, reviewers, report_runs), "stale-reports"
    )
    stale_dates = [
        row.as_of for row in report_status.filter("is_stale").select("as_of").collect()
    ]
    publish_reports(
        reviews, reviewers, stale_dates, path, replace(options, to_date=True)
    )
    return report_status.withColumnRenamed("is_stale", "remade")


def publish_statements(
    reviews: DataFrame, reviewers: DataFrame, as_of: date, path: str
) -> None:
    """Write all reviewer statements for the quarter of `as_of`, overwriting only that partition.

    Files are range-partitioned and sorted by `reviewer_id`, so a point lookup reads a single file.
    """
    (quarter,) = quarter_periods(as_of)
    statements = (
        render_reviewer_statements(reviews, reviewers, as_of)
        .withColumn("quarter_start", lit(quarter.start))
        .repartitionByRange("reviewer_id")
        .sortWithinPartitions("quarter_start", "reviewer_id")
    )
    store = TableStore(reviews.sparkSession, path)
    store.replace(_STATEMENTS_TABLE, statements, [quarter.start.isoformat()])
    store.commit()


def read_stored_statements(spark: SparkSession, path: str, as_of: date) -> DataFrame:
    """Read the statements for the quarter of `as_of`."""
    (quarter,) = quarter_periods(as_of)
    return (
        TableStore(spark, path)
        .read(_STATEMENTS_TABLE, [quarter.start.isoformat()])
        .drop("quarter_start")
    )


def fetch_statement(
    spark: SparkSession, path: str, as_of: date, reviewer_id: int
) -> str | None:
    """Return a reviewer's HTML statement for the quarter of `as_of`, or None if unpublished."""
    row = (
        read_stored_statements(spark, path, as_of)
        .filter(col("reviewer_id") == reviewer_id)
        .first()
    )
    return row.html if row else None

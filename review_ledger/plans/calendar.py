"""Report periods and their labels."""

from pyspark.sql import DataFrame, SparkSession

from review_ledger.operators import periods
from review_ledger.reports import calendar
from review_ledger.sources.tables import Source, InputTables

# Date dimension: period boundaries and labels for each row of the `dates` CTE.
CALENDAR_CTE = """
calendar AS (
    SELECT as_of, as_of - 7 AS week_start, as_of AS week_end, quarter(as_of)::INT AS quarter,
        date_trunc('quarter', as_of)::DATE AS quarter_start,
        last_day(quarter_start + INTERVAL 2 MONTH) AS quarter_end,
        week_start || ' &ndash; ' || week_end AS week_label,
        quarter_start || ' &ndash; ' || quarter_end AS quarter_label
    FROM dates
)"""

_REVIEW_CALENDAR_CTES = f"""
dates AS (SELECT DISTINCT reviewed_at::DATE AS as_of FROM reviews), {CALENDAR_CTE},
dated AS (SELECT * FROM reviews LEFT JOIN calendar ON as_of = reviewed_at::DATE)"""


def reporting_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trailing week, calendar quarter and labels for each review or report date."""
    tables = InputTables(spark, source)
    return calendar.reporting_calendar(tables["reviews"], tables["report_runs"])


REPORTING_CALENDAR_SQL = f"""
WITH dates AS (
    SELECT reviewed_at::DATE AS as_of FROM reviews WHERE reviewed_at IS NOT NULL
    UNION SELECT as_of FROM report_runs
), {CALENDAR_CTE}
SELECT * FROM calendar
"""


def trailing_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trailing week boundaries for each review, as of its review date."""
    return periods.with_trailing_week(_load_review_times(spark, source), "reviewed_at")


TRAILING_WEEK_SQL = f"""
WITH {_REVIEW_CALENDAR_CTES}
SELECT review_id, reviewed_at, week_start, week_end FROM dated
"""


def calendar_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar quarter that each review falls in."""
    return periods.with_calendar_quarter(
        _load_review_times(spark, source), "reviewed_at"
    )


CALENDAR_QUARTER_SQL = f"""
WITH {_REVIEW_CALENDAR_CTES}
SELECT review_id, reviewed_at, quarter, quarter_start, quarter_end FROM dated
"""


def period_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return the week and quarter labels for each review, as of its review date."""
    return calendar.with_period_labels(_load_review_times(spark, source), "reviewed_at")


PERIOD_LABEL_SQL = f"""
WITH {_REVIEW_CALENDAR_CTES}
SELECT review_id, reviewed_at, week_label, quarter_label FROM dated
"""


def _load_review_times(spark: SparkSession, source: Source) -> DataFrame:
    return InputTables(spark, source)["reviews"].select("review_id", "reviewed_at")

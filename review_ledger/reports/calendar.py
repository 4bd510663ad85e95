"""Reporting calendar: available report dates with their periods and labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from review_ledger.functions.dates import quarter_label, week_label
from review_ledger.operators.periods import with_calendar_quarter, with_trailing_week


def reporting_calendar(reviews: DataFrame, report_runs: DataFrame) -> DataFrame:
    """Return one row per review or report date, with its trailing week and calendar quarter."""
    review_dates = reviews.select(to_date("reviewed_at").alias("as_of"))
    all_dates = review_dates.union(report_runs.select("as_of")).dropna().distinct()
    return with_period_labels(
        with_calendar_quarter(with_trailing_week(all_dates, "as_of"), "as_of"), "as_of"
    )


def with_period_labels(df: DataFrame, date_column: str) -> DataFrame:
    """Add `week_label` and `quarter_label` columns, using `date_column` as the report date."""
    report_date = to_date(date_column)
    return df.withColumns(
        {
            "week_label": week_label(report_date),
            "quarter_label": quarter_label(report_date),
        }
    )

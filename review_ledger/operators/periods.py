"""Define report periods and assign rows to them."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_sub,
    explode,
    lit,
    quarter,
    sequence,
)

from review_ledger.functions import dates
from review_ledger.functions.dates import WEEK_DAYS

# One or more report dates.
ReportDates = date | Iterable[date]

# Each calendar row holds two dates, so a calendar of this size is only a few megabytes.
_MAX_BROADCAST_DAYS = 250_000


class Period(NamedTuple):
    """The half-open date range `[start, end)` for the report date `as_of`."""

    as_of: date
    start: date
    end: date


def distinct_dates(as_of: ReportDates) -> list[date]:
    """Return the report dates, deduplicated and sorted."""
    days = {as_of} if isinstance(as_of, date | str) else set(as_of)
    if invalid := [day for day in days if type(day) is not date]:
        raise TypeError(f"a report date must be a datetime.date, not {invalid[0]!r}")
    return sorted(days)


def run_dates(report_runs: DataFrame) -> list[date]:
    """Collect the sorted dates of all report runs, at most one per calendar day."""
    return sorted(row.as_of for row in report_runs.select("as_of").distinct().collect())


def weeks(as_of: ReportDates, count: int = 1) -> list[Period]:
    """Return a period of `count` weeks before each date, which itself falls in the next report."""
    return [
        Period(day, day - timedelta(weeks=count), day) for day in distinct_dates(as_of)
    ]


def quarter_periods(as_of: ReportDates, *, to_date: bool = False) -> list[Period]:
    """Return each date's calendar quarter, or with `to_date` only the part before that date."""
    periods = []
    for day in distinct_dates(as_of):
        start = day.replace(month=day.month - (day.month - 1) % 3, day=1)
        next_start = (start + timedelta(days=92)).replace(day=1)
        periods.append(Period(day, start, day if to_date else next_start))
    return periods


def get_date_span(periods: Sequence[Period]) -> tuple[date, date]:
    """Return the earliest start and latest end of the periods."""
    return min(period.start for period in periods), max(
        period.end for period in periods
    )


def create_report_dates_df(spark: SparkSession, as_of: ReportDates) -> DataFrame:
    """Create a DataFrame with one `as_of` row per report date."""
    return spark.createDataFrame(
        pa.table({"as_of": pa.array(distinct_dates(as_of), pa.date32())})
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow date table, or a sort-merge join if it is too large."""
    return broadcast(df) if row_count <= _MAX_BROADCAST_DAYS else df.hint("merge")


def filter_to_period_range(
    df: DataFrame, periods: Sequence[Period], time: str = "reviewed_at"
) -> DataFrame:
    """Filter to rows from the earliest period start up to but excluding the latest period end.

    For reviews partitioned by `review_month`, this also enables partition pruning.
    """
    if not periods:
        return df.limit(0)
    start, end = get_date_span(periods)
    if time == "reviewed_at" and "review_month" in df.columns:
        months = dates.format_year_month(lit(start)), dates.format_year_month(
            lit(end - date.resolution)
        )
        df = df.filter(col("review_month").between(*months))
    return df.filter((col(time) >= start.isoformat()) & (col(time) < end.isoformat()))


def join_periods(
    df: DataFrame, periods: Sequence[Period], time: str = "reviewed_at"
) -> DataFrame:
    """Join each row to every period that contains its `time`, adding the period's `as_of`.

    Periods may overlap. They are exploded into a daily calendar, which turns the range join
    into an equi-join.
    """
    df = filter_to_period_range(df, periods, time)
    if len(periods) == 1:
        return df.withColumn("as_of", lit(periods[0].as_of))
    calendar = _build_period_calendar(df.sparkSession, periods)
    return df.withColumn("day", F.to_date(time)).join(calendar, "day").drop("day")


def with_trailing_week(
    df: DataFrame, date_column: str, days: int = WEEK_DAYS
) -> DataFrame:
    """Add `week_start` and `week_end` for the week ending on the date, regardless of weekday."""
    day = F.to_date(date_column)
    return df.withColumns({"week_start": date_sub(day, days), "week_end": day})


def with_calendar_quarter(df: DataFrame, date_column: str) -> DataFrame:
    """Add the date's `quarter` (1 to 4), `quarter_start` and `quarter_end`."""
    day = F.to_date(date_column)
    return df.withColumns(
        {
            "quarter": quarter(day),
            "quarter_start": dates.quarter_start(day),
            "quarter_end": dates.quarter_end(day),
        }
    )


def _build_period_calendar(spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
    bounds = pa.Table.from_pylist(
        [period._asdict() for period in periods if period.start < period.end],
        pa.schema([(name, pa.date32()) for name in Period._fields]),
    )
    days = sequence("start", date_sub("end", 1))
    calendar = spark.createDataFrame(bounds).select("as_of", explode(days).alias("day"))
    return broadcast_if_small(
        calendar, sum((period.end - period.start).days for period in periods)
    )

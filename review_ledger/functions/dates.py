"""Calendar arithmetic on dates and `timestamp_ntz` values.

Values are never converted to instants, so time zone settings cannot change a review's date.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    concat,
    date_add,
    date_sub,
    last_day,
    lit,
    quarter,
    substring_index,
    to_date,
    trunc,
)

WEEK_DAYS = 7

# The Unix epoch, which is the date a system clock reports after a reset.
EPOCH_DATE = "1970-01-01"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal; plain `F.lit` would apply the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_whole_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole seconds since 0001-01-01."""
    return (timestamp - timestamp_ntz_literal(datetime.min)).cast("bigint")


def report_dates_after(day: Column | str) -> Column:
    """Return the seven report dates whose trailing week includes `day`, in ascending order."""
    return array(*(date_add(day, offset) for offset in range(1, WEEK_DAYS + 1)))


def start_of_week(day: Column | str) -> Column:
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def quarter_start(day: Column | str) -> Column:
    return trunc(day, "quarter")


def quarter_end(day: Column | str) -> Column:
    return last_day(add_months(quarter_start(day), 2))


def format_year_month(day: Column | str) -> Column:
    """Format the month, e.g. `2024-04`."""
    return substring_index(to_date(day).cast("string"), "-", 2)


def quarter_name(day: Column | str) -> Column:
    """Format the quarter, e.g. `2024-Q2`."""
    year = substring_index(to_date(day).cast("string"), "-", 1)
    return concat(year, lit("-Q"), quarter(day).cast("string"))


def period_label(start: Column, end: Column) -> Column:
    """Two dates as a report heading shows them: `2024-03-27 &ndash; 2024-04-03`."""
    return concat(start.cast("string"), lit(" &ndash; "), end.cast("string"))


def week_label(as_of: Column) -> Column:
    return period_label(date_sub(as_of, WEEK_DAYS), as_of)


def quarter_label(as_of: Column) -> Column:
    return period_label(quarter_start(as_of), quarter_end(as_of))


def is_epoch_date(timestamp: Column | str) -> Column:
    return to_date(timestamp) == EPOCH_DATE

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from review_ledger.operators import periods
from tests.support import make_df, get_physical_plan, collect_sorted_rows

# Each case is (date, trailing week start, quarter, first day of quarter, last day of quarter).
CASES = [
    ("2023-03-07", "2023-02-28", 1, "2023-01-01", "2023-03-31"),
    ("2024-01-01", "2023-12-25", 1, "2024-01-01", "2024-03-31"),
    ("2024-03-07", "2024-02-29", 1, "2024-01-01", "2024-03-31"),
    ("2024-03-31", "2024-03-24", 1, "2024-01-01", "2024-03-31"),
    ("2024-04-03", "2024-03-27", 2, "2024-04-01", "2024-06-30"),
    ("2024-09-30", "2024-09-23", 3, "2024-07-01", "2024-09-30"),
    ("2024-12-31", "2024-12-24", 4, "2024-10-01", "2024-12-31"),
]


def test_week_and_quarter_columns(spark):
    schema = "week_end date, week_start date, quarter int, quarter_start date, quarter_end date"
    expected = make_df(spark, schema, CASES)
    days = expected.selectExpr("week_end AS day")
    result = periods.with_calendar_quarter(
        periods.with_trailing_week(days, "day"), "day"
    )
    assert collect_sorted_rows(result, *expected.columns) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("case", CASES)
def test_period_bounds_match_week_and_quarter_columns(case):
    day, week_start, quarter_start, quarter_end = map(
        date.fromisoformat, (*case[:2], *case[3:])
    )
    assert periods.weeks(day) == [(day, week_start, day)]
    assert periods.quarter_periods(day, to_date=True) == [(day, quarter_start, day)]
    assert periods.quarter_periods(day) == [
        (day, quarter_start, quarter_end + date.resolution)
    ]


@given(st.dates(max_value=date(9999, 9, 30)))
def test_quarter_contains_date_and_spans_three_full_months(day):
    (quarter,) = periods.quarter_periods(day)
    assert quarter.start <= day < quarter.end
    assert (quarter.start.day, quarter.end.day) == (1, 1)
    assert (quarter.start.month, quarter.end.month) in {
        (1, 4),
        (4, 7),
        (7, 10),
        (10, 1),
    }


@pytest.mark.parametrize(
    "as_of", ["2024-04-03", datetime(2024, 4, 3), [date(2024, 4, 3), None]]
)
def test_rejects_invalid_report_date_types(as_of):
    with pytest.raises(TypeError, match="report date"):
        periods.weeks(as_of)


def test_rows_join_to_each_overlapping_period(spark):
    timestamps = [
        "2024-03-26 23:59:59.999999",
        "2024-03-27",
        "2024-04-01",
        "2024-04-05",
        None,
    ]
    df = make_df(spark, "n int, reviewed_at timestamp_ntz", list(enumerate(timestamps)))
    first_date = date(2024, 4, 3)
    second_date = date(2024, 4, 5)
    joined = periods.join_periods(df, periods.weeks([first_date, second_date]))
    assert collect_sorted_rows(joined, "n", "as_of") == [
        (1, first_date),
        (2, first_date),
        (2, second_date),
    ]


def test_large_calendar_is_not_broadcast(spark):
    df = make_df(spark, "reviewed_at timestamp_ntz", [("2024-04-01",)])
    joined = periods.join_periods(
        df, periods.weeks([date(2024, 4, 3), date(2024, 1, 1)], 20_000)
    )
    assert "BroadcastExchange" not in get_physical_plan(joined)
    assert collect_sorted_rows(joined, "as_of") == [(date(2024, 4, 3),)]

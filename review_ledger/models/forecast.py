"""Forecast daily review volume for staff and volunteers.

Spark aggregates reviews to daily counts per group. The model is fitted to those two short time
series: a weekly level with a damped trend, distributed by day-of-week shares, with a seasonal
adjustment for the last week of a quarter that is estimated from earlier quarters.
"""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_diff, lit

from review_ledger.functions.dates import WEEK_DAYS, is_epoch_date
from review_ledger.functions.measures import STAFF, VOLUNTEERS
from review_ledger.operators.accounts import sum_by_reviewer_group
from review_ledger.operators.tallies import to_metrics

# Recency weight half-lives in weeks: short for the level, long for slowly changing patterns.
_SHORT_HALF_LIFE, _LONG_HALF_LIFE = 4, 13

# Size in weeks of the centered rolling window used to detect outliers.
_OUTLIER_WINDOW = 13

# Fraction of the recent growth rate that is carried into the forecast.
_TREND_DAMPING = 0.5

# Seasonal day types. Year end is separate because holidays make it unlike other quarter ends.
_SEASONS = _QUARTER_END, _YEAR_END, _ORDINARY = range(3)


def forecast_review_volume(
    reviews: DataFrame, reviewers: DataFrame, start: date, *, days: int = 28
) -> DataFrame:
    """Return forecast and actual review counts per group for `days` days from `start`.

    The history runs from a group's first review up to but excluding `start`, with recent days
    weighted most. Epoch timestamps from a reset clock are ignored. The forecast is 0 for a group
    with no history.
    """
    before_end = col("reviewed_at") < (start + timedelta(days=days)).isoformat()
    metrics = to_metrics(
        reviews.where(before_end & ~is_epoch_date("reviewed_at"))
    ).withColumn("offset", date_diff("reviewed_at", lit(start)))
    daily = sum_by_reviewer_group(metrics, reviewers, "offset").collect()

    def forecast_group(group: str) -> pa.Table:
        counts = {
            row.offset: row.review_count
            for row in daily
            if row.is_staff == (group == STAFF)
        }
        return pa.table(
            {
                "reviewer_group": [group] * days,
                "review_date": [
                    start + timedelta(days=offset) for offset in range(days)
                ],
                "actual_reviews": [counts.get(offset, 0) for offset in range(days)],
                "forecast_reviews": _forecast(counts, start, days).round(6),
            }
        )

    return reviews.sparkSession.createDataFrame(
        pa.concat_tables(map(forecast_group, (STAFF, VOLUNTEERS)))
    )


def _forecast(counts: Mapping[int, int], start: date, days: int) -> np.ndarray:
    """Forecast from `counts`, keyed by day offset from `start`. Only negative offsets are used."""
    if min(counts, default=0) >= 0:
        return np.zeros(days)
    weeks = _build_weekly_history(counts)
    offsets = np.arange(days)
    past_seasons = _classify_seasons(start, np.arange(-weeks.size, 0)).reshape(
        weeks.shape
    )
    factors = _season_factors(weeks, past_seasons)
    totals, shares = _totals_and_shares(weeks / factors[past_seasons])
    ages = np.arange(len(totals))[::-1] + 0.5
    (level, level_age), (baseline, baseline_age) = (
        np.average(
            [totals, ages], axis=1, weights=_recency_weights(len(totals), half_life)
        )
        for half_life in (_SHORT_HALF_LIFE, _LONG_HALF_LIFE)
    )
    # Add-one smoothing of counts and weeks avoids a steep trend on a short or sparse history.
    growth = (
        np.log((level + 1) / (baseline + 1))
        / (baseline_age - level_age + 1)
        * _TREND_DAMPING
    )
    trend = np.exp(growth * (level_age + offsets / WEEK_DAYS))
    return (
        level
        * trend
        * shares[offsets % WEEK_DAYS]
        * factors[_classify_seasons(start, offsets)]
    )


def _build_weekly_history(counts: Mapping[int, int]) -> np.ndarray:
    """Reshape past daily counts to one row per week, padding the first week with its mean."""
    observed = np.array(
        [counts.get(offset, 0) for offset in range(min(counts), 0)], float
    )
    pad_days = -len(observed) % WEEK_DAYS
    padded = np.r_[np.full(pad_days, observed[: WEEK_DAYS - pad_days].mean()), observed]
    return padded.reshape(-1, WEEK_DAYS)


def _totals_and_shares(weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return winsorized weekly totals and day-of-week shares.

    An isolated outlier, such as an outage or a bulk import, is clipped to the next most extreme
    total in its rolling window and excluded from the shares. Recurring swings are preserved.
    """
    raw_totals = weeks.sum(axis=1)
    window = pd.Series(raw_totals).rolling(_OUTLIER_WINDOW, min_periods=4, center=True)
    low = window.quantile(0.01, "higher")
    high = window.quantile(0.99, "lower")
    totals = pd.Series(raw_totals).clip(low, high.where(high > 0)).to_numpy()
    is_inlier = np.abs(raw_totals - totals) <= totals / 2
    weekday_totals = (
        _recency_weights(len(weeks), _LONG_HALF_LIFE) * is_inlier
    ) @ weeks + 1e-12
    return totals, weekday_totals / weekday_totals.sum()


def _season_factors(weeks: np.ndarray, seasons: np.ndarray) -> np.ndarray:
    """Estimate the multiplicative factor of each season, relative to an ordinary day."""
    totals, shares = _totals_and_shares(weeks)
    levels = (
        pd.Series(totals).rolling(_OUTLIER_WINDOW, min_periods=1, center=True).mean()
    )
    # Seasonal peaks also look like outliers, so only clip ordinary weeks.
    clipped = np.where(seasons == _ORDINARY, np.outer(totals, shares), weeks)
    observed, expected = (
        np.bincount(seasons.ravel(), counts.ravel(), len(_SEASONS))
        for counts in (clipped, np.outer(levels, shares))
    )
    # A pseudocount of one ordinary day shrinks the factors towards 1 when the history is short.
    pseudocount = totals.mean() / WEEK_DAYS + 1
    factors = (observed + pseudocount) / (expected + pseudocount)
    return factors / factors[_ORDINARY]


def _classify_seasons(start: date, offsets: np.ndarray) -> np.ndarray:
    """Assign each day a season by comparing its month with the month one week later."""
    month, next_week_month = (
        (np.datetime64(start) + offsets + shift).astype("datetime64[M]").astype(int)
        for shift in (0, WEEK_DAYS)
    )
    conditions = [
        month // 12 != next_week_month // 12,
        month // 3 != next_week_month // 3,
    ]
    return np.select(conditions, [_YEAR_END, _QUARTER_END], _ORDINARY)


def _recency_weights(num_weeks: int, half_life: float) -> np.ndarray:
    return 0.5 ** (np.arange(num_weeks)[::-1] / half_life)

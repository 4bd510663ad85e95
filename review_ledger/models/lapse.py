"""Predict which active volunteers will lapse (stop reviewing)."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    date_diff,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    to_date,
    when,
    zeroifnull,
)

from review_ledger.functions.measures import sum_if
from review_ledger.models.linear import fit, linear_score
from review_ledger.operators.accounts import staff_flag
from review_ledger.operators.periods import Period, join_periods, filter_to_period_range
from review_ledger.operators.tallies import aggregate_reviews
from review_ledger.sources.files import materialize

# Length of the activity and label windows. A volunteer is active with a review in the preceding
# window, and lapses with no review in the following one.
WINDOW_DAYS = 28

# Lookback window for features.
_HISTORY_DAYS = 3 * WINDOW_DAYS

# Weight of each of the two synthetic prior examples (one per class, with mean feature values).
_PRIOR_WEIGHT = 0.1


def predict_lapses(
    reviews: DataFrame, reviewers: DataFrame, as_of: date, *, training_dates: int = 6
) -> DataFrame:
    """Return `lapse_probability` and the actual outcome for each volunteer active on `as_of`.

    A logistic regression is trained on snapshots from `training_dates` earlier dates, four weeks
    apart. All training labels are known by `as_of`, so later reviews cannot leak into the model.
    """
    window = timedelta(days=WINDOW_DAYS)
    snapshot_dates = [as_of - lag * window for lag in range(training_dates + 1)]
    examples = materialize(
        _build_snapshots(reviews, reviewers, snapshot_dates), "lapse-examples"
    )
    probability = _fit_lapse_model(examples.filter(col("as_of") < as_of))
    return examples.filter(col("as_of") == as_of).select(
        "reviewer_id",
        "recent_reviews",
        "lapsed",
        probability.alias("lapse_probability"),
    )


def _build_snapshots(
    reviews: DataFrame, reviewers: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Compute past activity and the lapse label for each volunteer active on each date."""
    lookback = timedelta(days=_HISTORY_DAYS)
    horizon = timedelta(days=WINDOW_DAYS)
    periods = [Period(day, day - lookback, day + horizon) for day in snapshot_dates]
    review_date = to_date("reviewed_at").alias("review_date")
    daily = aggregate_reviews(
        filter_to_period_range(reviews, periods), "reviewer_id", review_date
    ).join(reviewers.filter(~staff_flag()), "reviewer_id", "semi")
    days_ago = date_diff("as_of", "review_date")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, WINDOW_DAYS)
    return (
        join_periods(daily, periods, "review_date")
        .groupBy("as_of", "reviewer_id")
        .agg(
            sum_if(is_recent, "review_count").alias("recent_reviews"),
            sum_if(is_past & ~is_recent, "review_count").alias("earlier_reviews"),
            count_if(is_recent).alias("recent_days"),
            F.min(when(is_past, days_ago)).alias("idle_days"),
            F.max(when(is_past, days_ago)).alias("known_days"),
            bool_and(is_past).alias("lapsed"),
        )
        .filter(col("recent_reviews") > 0)
    )


def _build_features() -> dict[str, Column]:
    daily_rate = (col("recent_reviews") + col("earlier_reviews")) / (
        col("known_days") + 7
    )
    return {
        "recent_volume": log("recent_reviews"),
        "earlier_volume": log1p("earlier_reviews"),
        "regularity": log("recent_days"),
        "silence": sqrt("idle_days"),
        "tenure": log("known_days"),
        "reviews_missed": log1p(daily_rate * (col("idle_days") - 1)),
    }


def _fit_lapse_model(examples: DataFrame) -> Column:
    """Fit the model and return the lapse probability as an expression over snapshot columns.

    Synthetic prior examples ensure that both classes are present, and regularization is stronger
    with fewer real examples, so the same model works for any amount of history, including none.
    """
    features = _build_features()
    labelled = examples.select(
        *(value.alias(name) for name, value in features.items()),
        col("lapsed").cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    # Clamp each mean to [min, max] so rounding error cannot add variance to a constant feature.
    mean_exprs = (
        least(greatest(avg(name), F.min(name)), F.max(name)) for name in features
    )
    num_examples, *means = labelled.agg(
        count("*"), *map(zeroifnull, mean_exprs)
    ).first()
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *map(lit, means), col("id").cast("double"), lit(_PRIOR_WEIGHT)
    )
    regression = LogisticRegression(
        regParam=0.01 + 1 / (num_examples + 1), weightCol="weight"
    )
    model = fit(
        regression, labelled.union(prior), {name: col(name) for name in features}
    )
    return 1 / (1 + exp(-linear_score(model, features)))

"""Estimate the risk of unscored reviews."""

from collections.abc import Callable
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    asinh,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    sinh,
    try_divide,
    zeroifnull,
)

from review_ledger.models.linear import fit, linear_score
from review_ledger.operators.joins import SkewedKey
from review_ledger.sources.files import materialize
from review_ledger.sources.tables import empty_table

_RESULT_SCHEMA = (
    "review_id bigint, held_out boolean, risk decimal(12,2), estimated_risk double"
)

# Categorical columns encoded by the mean transformed risk of each value.
_TARGET_ENCODED_COLUMNS = ("points", "addon_id", "reviewer_id")

# Smoothing strength, in reviews, that shrinks each target encoding towards the global mean.
_PRIOR_REVIEWS = 3


def estimate_unscored_risk(
    reviews: DataFrame, addons: DataFrame, train_before: date
) -> DataFrame:
    """Estimate the risk of every unscored review and every scored review in the holdout set.

    Scored reviews before `train_before` form the training set, and later ones are marked
    `held_out` for evaluation. The model is a linear regression on target-encoded points, add-on
    and reviewer, plus the add-on's permission and user counts. Risk is transformed with the
    inverse hyperbolic sine, which compresses outliers like a logarithm.
    """
    is_scored = isnotnull("risk")
    training = reviews.filter(is_scored & (col("reviewed_at") < train_before)).select(
        "review_id", *_TARGET_ENCODED_COLUMNS, "risk", asinh("risk").alias("score")
    )
    mean, min_risk, max_risk = training.agg(
        avg("score"), F.min("risk"), F.max("risk")
    ).first()
    if mean is None:
        return empty_table(reviews.sparkSession, _RESULT_SCHEMA)

    join_context = _make_context_joiner(reviews, training, addons)
    examples = materialize(join_context(training), "risk-examples")
    features = _build_features(mean)
    regression = LinearRegression(labelCol="score", solver="normal", regParam=1e-4)
    model = fit(regression, examples, features)
    prediction = sinh(linear_score(model, features))
    clipped = greatest(least(prediction, lit(float(max_risk))), lit(float(min_risk)))
    # The back-transformed prediction is close to a median, so rescale it to the training total.
    (scale,) = examples.agg(
        try_divide(F.sum(F.abs("risk")), F.sum(F.abs(clipped)))
    ).first()

    to_predict = reviews.filter(~is_scored | (col("reviewed_at") >= train_before))
    return join_context(
        to_predict.withColumn("score", lit(None).cast("double"))
    ).select(
        "review_id",
        is_scored.alias("held_out"),
        "risk",
        F.round(clipped * (scale or 1.0), 2).alias("estimated_risk"),
    )


def _make_context_joiner(
    reviews: DataFrame, training: DataFrame, addons: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins training stats and add-on features to a subset of `reviews`."""
    lookups = {
        key: _sum_scores_by_key(training, key) for key in _TARGET_ENCODED_COLUMNS
    }
    lookups["addon_id"] = lookups["addon_id"].join(
        _select_addon_features(addons), "addon_id", "full"
    )
    joins = [
        (
            SkewedKey(reviews, [key], spread_by=["review_id"]),
            materialize(lookup, "risk-context"),
        )
        for key, lookup in lookups.items()
    ]

    def join_context(df: DataFrame) -> DataFrame:
        for skewed_key, lookup in joins:
            df = skewed_key.join(df, lookup, "left")
        return df

    return join_context


def _sum_scores_by_key(training: DataFrame, key: str) -> DataFrame:
    return training.groupBy(key).agg(
        F.sum("score").alias(f"{key}_sum"), count("*").alias(f"{key}_count")
    )


def _select_addon_features(addons: DataFrame) -> DataFrame:
    return addons.select(
        "addon_id",
        array_size(array_distinct("permissions")).alias("permission_count"),
        greatest("daily_users", lit(0)).alias("users"),
    )


def _build_features(global_mean: float) -> dict[str, Column]:
    features = {}
    for key in _TARGET_ENCODED_COLUMNS:
        # Leave-one-out encoding: exclude a training review's own score to avoid target leakage.
        other_count = zeroifnull(f"{key}_count") - isnotnull("score").cast("int")
        residual = (
            zeroifnull(f"{key}_sum") - zeroifnull("score") - other_count * global_mean
        )
        features[f"{key}_effect"] = residual / (other_count + _PRIOR_REVIEWS)

    # Interaction terms: without points, the estimate relies on the add-on and reviewer effects.
    no_points = (zeroifnull("points") <= 0).cast("double")
    return features | {
        "addon_alone": features["addon_id_effect"] * no_points,
        "reviewer_alone": features["reviewer_id_effect"] * no_points,
        "permission_effect": log1p(zeroifnull("permission_count")),
        "audience_effect": log1p(zeroifnull("users")),
    }

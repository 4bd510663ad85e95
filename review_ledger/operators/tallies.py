"""Additive review metrics that can be re-aggregated at any grain.

The metric columns are `review_count`, `scored_count`, `risk_sum` and `points`. A row can represent
a single review, a reviewer's daily total or a negative correction. Jobs pre-aggregate metrics
before joining, which reduces even the busiest account to a few rows. Risk is kept as a decimal
so that sums do not depend on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, negative, zeroifnull

_RISK_SUM_TYPE = "decimal(22,2)"

METRIC_COLUMNS = ("review_count", "scored_count", "risk_sum", "points")
METRIC_SCHEMA = f"review_count bigint, scored_count bigint, risk_sum {_RISK_SUM_TYPE}, points bigint"


def to_metrics(reviews: DataFrame) -> DataFrame:
    """Add metric columns to each review, keeping other columns. No-op if all are present."""
    if set(METRIC_COLUMNS) <= set(reviews.columns):
        return reviews
    return reviews.withColumns(
        {
            "review_count": lit(1).cast("bigint"),
            "scored_count": isnotnull("risk").cast("bigint"),
            "risk_sum": col("risk"),
            "points": zeroifnull("points"),
        }
    )


def negate_metrics(metrics: DataFrame) -> DataFrame:
    """Negate the metric columns to produce retractions."""
    return metrics.withColumns({name: negative(name) for name in METRIC_COLUMNS})


def sums() -> list[Column]:
    """Return the aggregate expressions that sum each metric column."""
    return [
        F.sum("review_count").alias("review_count"),
        F.sum("scored_count").alias("scored_count"),
        F.sum("risk_sum").cast(_RISK_SUM_TYPE).alias("risk_sum"),
        F.sum("points").alias("points"),
    ]


def sum_metrics(metrics: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up finer-grained metrics to one row per key."""
    return metrics.groupBy(*keys).agg(*sums())


def aggregate_reviews(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate reviews to one row of metrics per key."""
    return sum_metrics(to_metrics(reviews), *keys)

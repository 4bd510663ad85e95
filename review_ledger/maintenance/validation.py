"""Data quality checks applied to reviews before reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from review_ledger.functions.dates import is_epoch_date
from review_ledger.operators.joins import fits_broadcast, lookup_join
from review_ledger.sources.files import materialize
from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.sources.tables import SCHEMAS, validate_columns

# Problems that exclude a review from all reports.
BLOCKING_PROBLEMS = ["no_reviewer", "unknown_reviewer", "no_time"]

_USABLE, _QUARANTINE = "usable", "quarantine"
_CHECKED_REVIEWS_TABLE = StoredTable(
    "checked_reviews",
    f"{SCHEMAS['reviews']}, problems array<string>, verdict string",
    "verdict",
)


def validate_reviews(
    reviews: DataFrame, reviewers: DataFrame, addons: DataFrame, path: str
) -> None:
    """Split the reviews into usable and quarantine partitions at `path` in a single write."""
    checked_reviews = with_problems(
        validate_columns(reviews, "reviews"),
        validate_columns(reviewers, "reviewers"),
        validate_columns(addons, "addons"),
    )
    has_blocking_problem = arrays_overlap("problems", lit(BLOCKING_PROBLEMS))
    verdict = when(has_blocking_problem, _QUARANTINE).otherwise(_USABLE)
    store = TableStore(reviews.sparkSession, path)
    store.replace(
        _CHECKED_REVIEWS_TABLE, checked_reviews.withColumn("verdict", verdict)
    )
    store.commit()


def read_usable_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the reviews eligible for reporting, with any non-blocking `problems`."""
    return (
        TableStore(spark, path).read(_CHECKED_REVIEWS_TABLE, [_USABLE]).drop("verdict")
    )


def read_quarantined_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the reviews that have a blocking problem, with all their `problems`."""
    return (
        TableStore(spark, path)
        .read(_CHECKED_REVIEWS_TABLE, [_QUARANTINE])
        .drop("verdict")
    )


def read_review_problems(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per review and problem, with a `blocking` flag."""
    checked_reviews = TableStore(spark, path).read(_CHECKED_REVIEWS_TABLE)
    problems = checked_reviews.select("review_id", explode("problems").alias("problem"))
    return problems.withColumn("blocking", col("problem").isin(BLOCKING_PROBLEMS))


def with_problems(
    reviews: DataFrame, reviewers: DataFrame, addons: DataFrame
) -> DataFrame:
    """Add a `problems` array naming the checks that each review fails."""
    flagged = _flag_unmatched_keys(
        reviews, reviewers, "reviewer_id", "unknown_reviewer"
    )
    flagged = _flag_unmatched_keys(flagged, addons, "addon_id", "unknown_addon")
    problem_conditions = {
        "no_reviewer": isnull("reviewer_id"),
        "unknown_reviewer": col("unknown_reviewer"),
        "no_addon": isnull("addon_id"),
        "unknown_addon": col("unknown_addon"),
        "no_time": isnull("reviewed_at"),
        "future_time": col("reviewed_at") > col("recorded_at"),
        "reset_clock": is_epoch_date("reviewed_at"),
        "negative_risk": col("risk") < 0,
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in problem_conditions.items())
    )
    return flagged.select(
        *reviews.columns, array_compact(failed_checks).alias("problems")
    )


def _flag_unmatched_keys(
    reviews: DataFrame, lookup: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is true when a non-null `join_key` has no match in `lookup`."""
    lookup_keys = lookup.select(join_key)
    if fits_broadcast(lookup_keys):
        joined = reviews.join(
            broadcast(lookup_keys.withColumn(flag_column, lit(False))), join_key, "left"
        )
        return joined.withColumn(
            flag_column, coalesce(flag_column, isnotnull(join_key))
        )
    # Unmatched keys are usually few enough to broadcast, which avoids shuffling full review rows.
    unmatched_keys = (
        reviews.select(join_key).dropna().distinct().join(lookup_keys, join_key, "anti")
    )
    flagged_keys = materialize(unmatched_keys, "unknown-ids").withColumn(
        flag_column, lit(True)
    )
    return lookup_join(
        reviews, flagged_keys, [join_key], spread_by=["review_id"], how="left"
    )

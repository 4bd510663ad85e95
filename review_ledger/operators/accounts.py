"""Join reviews to reviewer accounts. Reviews without an account are excluded from all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit

from review_ledger.operators.joins import fits_broadcast, lookup_join
from review_ledger.operators.tallies import sum_metrics


def staff_flag() -> Column:
    """Return the `is_staff` column, treating null as false (a volunteer)."""
    return coalesce("is_staff", lit(False)).alias("is_staff")


def with_accounts(per_reviewer: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Add `name` and `is_staff` to data already aggregated to a few rows per reviewer."""
    return per_reviewer.join(
        reviewers.select("reviewer_id", "name", staff_flag()), "reviewer_id"
    )


def with_staff_flag(df: DataFrame, reviewers: DataFrame, *spread_by: str) -> DataFrame:
    """Add `is_staff` to a DataFrame that may be skewed on `reviewer_id`.

    `spread_by` names salt columns that distinguish a reviewer's rows. Defaults to `review_id`.
    """
    flags = reviewers.select("reviewer_id", staff_flag())
    return lookup_join(df, flags, ["reviewer_id"], spread_by=spread_by or ["review_id"])


def sum_by_reviewer_group(
    metrics: DataFrame, reviewers: DataFrame, *keys: str
) -> DataFrame:
    """Sum metrics by `keys` and `is_staff`."""
    flags = reviewers.select("reviewer_id", staff_flag())
    if fits_broadcast(flags):
        flags = broadcast(flags)
    else:
        metrics = sum_metrics(metrics, *keys, "reviewer_id")
    return sum_metrics(metrics.join(flags, "reviewer_id"), *keys, "is_staff")

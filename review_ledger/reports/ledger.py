"""Audit trail for quarterly totals: the review count and points deltas caused by each change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from review_ledger.functions.dates import quarter_start
from review_ledger.operators.neighbours import with_previous

# Each review's changes are sorted in blocks of 2**16 change IDs.
_BLOCK_BITS = 16


def credit_ledger(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per change, reviewer and quarter with a nonzero review count or points delta.

    Each change is compared with the review's previous change, falling back to its row in
    `reviews`. Moving a review to another reviewer or quarter produces two rows, and changing only
    its risk score produces none. Duplicate changes are applied once.
    """
    is_active = col("change_type") != "delete"
    deduplicated_changes = changes.select(
        "review_id", "change_id", "changed_at", _build_credit(is_active)
    ).distinct()
    original_reviews = reviews.join(
        changes.select("review_id").distinct(), "review_id", "semi"
    )
    # Original rows have a null `change_id`, which sorts before every change.
    versions = deduplicated_changes.unionByName(
        original_reviews.select("review_id", _build_credit(lit(True))),
        allowMissingColumns=True,
    )
    block_no = shiftright("change_id", _BLOCK_BITS)
    versions_with_previous = with_previous(
        versions, ["review_id"], "change_id", "credit", "before", block_no
    )

    after, before = col("credit"), col("before")
    adjustment_entries = [
        _build_ledger_entry(after, 0, after["points"] - before["points"])
    ]
    transfer_entries = [
        _build_ledger_entry(before, -1, -before["points"]),
        _build_ledger_entry(after, 1, after["points"]),
    ]
    is_same_account = after["account"] == before["account"]
    entries = when(is_same_account, array(*adjustment_entries)).otherwise(
        array(*transfer_entries)
    )
    return (
        versions_with_previous.filter(isnotnull("change_id"))
        .select("change_id", "review_id", "changed_at", inline(entries))
        .filter(isnotnull("account"))
        .filter((col("review_delta") != 0) | (col("points_delta") != 0))
        .select(
            "change_id",
            "account.*",
            "review_id",
            "changed_at",
            "review_delta",
            "points_delta",
        )
    )


def _build_credit(is_active: Column) -> Column:
    """Build a struct of the credited reviewer, quarter and points; null if no credit applies."""
    account = struct("reviewer_id", quarter_start("reviewed_at").alias("quarter_start"))
    credit = struct(account.alias("account"), zeroifnull("points").alias("points"))
    is_credited = is_active & isnotnull("reviewer_id") & isnotnull("reviewed_at")
    return when(is_credited, credit).alias("credit")


def _build_ledger_entry(
    credit: Column, review_delta: int, points_delta: Column
) -> Column:
    return struct(
        credit["account"].alias("account"),
        lit(review_delta).cast("bigint").alias("review_delta"),
        points_delta.alias("points_delta"),
    )

"""Report metrics, computed from the aggregate columns produced by `operators.tallies`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

# Minimum number of reviews in a week for a reviewer to appear on the weekly list.
MIN_REVIEWS = 5

STAFF = "Staff"
VOLUNTEERS = "Volunteers"


def reviewer_group(is_staff_column: str = "is_staff") -> Column:
    """Classify reviewers as staff or volunteers. A null staff flag counts as volunteer."""
    return (
        when(col(is_staff_column), STAFF).otherwise(VOLUNTEERS).alias("reviewer_group")
    )


def total_risk() -> Column:
    """Return the total risk, or null if no review was scored."""
    has_scores = col("scored_count") > 0
    return when(has_scores, col("risk_sum").cast("double")).alias("total_risk")


def average_risk() -> Column:
    """Return the mean risk of the scored reviews, or null if there are none."""
    return try_divide(col("risk_sum").cast("double"), "scored_count").alias(
        "average_risk"
    )


def exact_average_risk() -> Column:
    """Return the mean risk as a decimal, which unlike a double is exact on ties such as 0.005."""
    return try_divide("risk_sum", "scored_count")


def sum_if(condition: Column, value_column: str) -> Column:
    """Sum `value_column` over the rows that match `condition`, giving 0 if none match."""
    return F.sum(when(condition, col(value_column)).otherwise(0))

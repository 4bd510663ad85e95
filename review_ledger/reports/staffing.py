"""Staff status history and point-in-time reports, derived from the account change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, lit, max_by

from review_ledger.functions.dates import quarter_start
from review_ledger.functions.measures import (
    average_risk,
    reviewer_group,
    sum_if,
    total_risk,
)
from review_ledger.operators.accounts import (
    sum_by_reviewer_group,
    staff_flag,
    with_staff_flag,
)
from review_ledger.operators.joins import interval_join
from review_ledger.operators.neighbours import with_next, with_previous
from review_ledger.operators.tallies import (
    METRIC_COLUMNS,
    sum_metrics,
    to_metrics,
    negate_metrics,
    sums,
)


def build_staff_periods(reviewer_changes: DataFrame) -> DataFrame:
    """Build each reviewer's alternating staff and volunteer periods (SCD Type 2).

    A period covers [`valid_from`, `valid_to`), with a null `valid_to` for the current one. When
    changes share a timestamp, the one with the highest `change_id` is used.
    """
    deduplicated_changes = reviewer_changes.groupBy(
        "reviewer_id", col("changed_at").alias("valid_from")
    ).agg(max_by(staff_flag(), "change_id").alias("is_staff"))
    transitions = with_previous(
        deduplicated_changes, ["reviewer_id"], "valid_from", "is_staff", "was_staff"
    ).filter(~equal_null("is_staff", "was_staff"))
    periods = with_next(
        transitions, ["reviewer_id"], "valid_from", "valid_from", "valid_to"
    )
    return periods.select("reviewer_id", "valid_from", "valid_to", "is_staff")


def volunteer_ratio_at_review_time(
    reviews: DataFrame, reviewers: DataFrame, reviewer_changes: DataFrame
) -> DataFrame:
    """Aggregate each quarter's reviews by the reviewer's staff status at review time.

    Reviews before a reviewer's first logged change use the current staff flag. `regrouped_reviews`
    counts the reviews that the current flag would put in the other group. Since those are rare, all
    reviews are first aggregated by the current flag, and only the mismatches are then reassigned.
    """
    metrics = to_metrics(reviews.filter(isnotnull("reviewed_at"))).select(
        "review_id",
        "reviewer_id",
        "reviewed_at",
        quarter_start("reviewed_at").alias("quarter_start"),
        *METRIC_COLUMNS,
    )
    periods = build_staff_periods(reviewer_changes).withColumnRenamed(
        "is_staff", "was_staff"
    )
    mismatched_periods = with_staff_flag(periods, reviewers, "valid_from").filter(
        col("was_staff") != col("is_staff")
    )
    mismatched_totals = sum_metrics(
        interval_join(
            metrics,
            mismatched_periods,
            "reviewer_id",
            "reviewed_at",
            spread_by=["review_id"],
        ),
        "quarter_start",
        "is_staff",
    )
    reassigned_totals = mismatched_totals.withColumns(
        {"is_staff": ~col("is_staff"), "moved_in": lit(True)}
    )
    return (
        sum_by_reviewer_group(metrics, reviewers, "quarter_start")
        .unionByName(negate_metrics(mismatched_totals))
        .unionByName(reassigned_totals, allowMissingColumns=True)
        .groupBy("quarter_start", reviewer_group())
        .agg(
            *sums(), sum_if(col("moved_in"), "review_count").alias("regrouped_reviews")
        )
        .filter(col("review_count") > 0)
        .select(
            "quarter_start",
            "reviewer_group",
            total_risk(),
            average_risk(),
            col("review_count").alias("addons_reviewed"),
            "regrouped_reviews",
        )
    )

"""Review coverage of the add-on catalogue, its users, and high-risk add-ons."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    try_divide,
    when,
)

from review_ledger.functions.bands import DEFAULT_BANDS, RiskBands
from review_ledger.functions.dates import start_of_week
from review_ledger.functions.measures import sum_if
from review_ledger.operators.accounts import with_staff_flag
from review_ledger.operators.joins import lookup_join
from review_ledger.operators.periods import quarter_periods
from review_ledger.sources.files import materialize


def review_coverage(
    reviews: DataFrame, reviewers: DataFrame, addons: DataFrame, as_of: date
) -> DataFrame:
    """Compute the quarter's review coverage per add-on kind, by add-on count and user share."""
    (quarter,) = quarter_periods(as_of)
    in_quarter = (col("reviewed_at") >= quarter.start) & (
        col("reviewed_at") < quarter.end
    )
    review_counts = (
        with_staff_flag(reviews, reviewers)
        .groupBy("addon_id")
        .agg(
            count_if(in_quarter).alias("quarter_reviews"),
            count_if(in_quarter & col("is_staff")).alias("staff_reviews"),
        )
    )
    is_reviewed = col("quarter_reviews") > 0
    return (
        addons.withColumn("users", col("daily_users").cast("decimal(19,0)"))
        .join(review_counts, "addon_id", "left")
        .groupBy(coalesce("kind", lit("unknown")).alias("kind"))
        .agg(
            count("*").alias("addon_count"),
            count_if(is_reviewed).alias("reviewed_addons"),
            count_if(is_reviewed & (col("staff_reviews") == 0)).alias(
                "volunteer_only_addons"
            ),
            count_if(isnull("quarter_reviews")).alias("never_reviewed_addons"),
            try_divide(
                sum_if(is_reviewed, "users").cast("double"), F.sum("users")
            ).alias("user_share"),
        )
    )


def high_risk_without_staff_review(
    reviews: DataFrame, reviewers: DataFrame, bands: RiskBands = DEFAULT_BANDS
) -> DataFrame:
    """Find volunteer reviews in the top risk band with no staff follow-up within 168 hours.

    `next_staff_review_at` is the add-on's first staff review after that window, or null if none.

    To avoid a review-level self-join, only the first and last staff review per add-on and calendar
    week are used. A later staff review in the same week is always within the window; otherwise
    the next staff review is the first one of a later week.
    """
    is_staff = col("is_staff")
    staff_or_high_risk_reviews = (
        with_staff_flag(reviews.dropna(subset=["addon_id", "reviewed_at"]), reviewers)
        .filter(is_staff | (col("risk") >= bands.cuts[-1]))
        .withColumn("week", start_of_week("reviewed_at"))
    )
    staff_reviewed_at = when(is_staff, col("reviewed_at"))
    later_weeks_window = (
        Window.partitionBy("addon_id")
        .orderBy(desc("week"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_risk_weeks = (
        staff_or_high_risk_reviews.groupBy("addon_id", "week")
        .agg(
            F.min(staff_reviewed_at).alias("first_staff_at"),
            F.max(staff_reviewed_at).alias("last_staff_at"),
            bool_or(~is_staff).alias("is_risky"),
        )
        .withColumn(
            "next_staff_review_at", F.min("first_staff_at").over(later_weeks_window)
        )
        .filter("is_risky")
        .select("addon_id", "week", "last_staff_at", "next_staff_review_at")
    )
    candidates = lookup_join(
        staff_or_high_risk_reviews.filter(~is_staff),
        materialize(high_risk_weeks, "risky-weeks"),
        ["addon_id", "week"],
        spread_by=["review_id"],
    )
    has_follow_up = (col("last_staff_at") > col("reviewed_at")) | (
        col("next_staff_review_at") - col("reviewed_at") <= lit(timedelta(weeks=1))
    )
    return candidates.filter(~coalesce(has_follow_up, lit(False))).select(
        "review_id",
        "reviewer_id",
        "addon_id",
        "reviewed_at",
        "risk",
        "next_staff_review_at",
    )

"""Week-over-week trends and rolling seven-day metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    to_date,
    try_divide,
    when,
)

from review_ledger.functions.dates import WEEK_DAYS, report_dates_after
from review_ledger.functions.measures import MIN_REVIEWS, sum_if
from review_ledger.operators.accounts import (
    sum_by_reviewer_group,
    with_accounts,
    with_staff_flag,
)
from review_ledger.operators.periods import (
    ReportDates,
    create_report_dates_df,
    distinct_dates,
    join_periods,
    weeks,
)
from review_ledger.operators.tallies import to_metrics


def volunteer_share_trend(
    reviews: DataFrame, reviewers: DataFrame, as_of: ReportDates
) -> DataFrame:
    """Return the volunteer share of each week's reviews and risk, and the prior week's reviews."""
    report_dates = distinct_dates(as_of)
    totals = sum_by_reviewer_group(
        _get_two_week_metrics(reviews, report_dates), reviewers, "as_of", "in_week"
    )
    in_week = col("in_week")
    is_volunteer = ~col("is_staff")

    def volunteer_share(in_period: Column, metric: str) -> Column:
        volunteer_total = sum_if(in_period & is_volunteer, metric)
        total = sum_if(in_period, metric)
        return try_divide(volunteer_total.cast("double"), total.cast("double"))

    shares = totals.groupBy("as_of").agg(
        sum_if(in_week & ~is_volunteer, "review_count").alias("staff_reviews"),
        sum_if(in_week & is_volunteer, "review_count").alias("volunteer_reviews"),
        volunteer_share(in_week, "review_count").alias("volunteer_share"),
        volunteer_share(in_week, "risk_sum").alias("volunteer_risk_share"),
        volunteer_share(~in_week, "review_count").alias("previous_share"),
    )
    return (
        create_report_dates_df(reviews.sparkSession, report_dates)
        .join(shares, "as_of", "left")
        .fillna(0, ["staff_reviews", "volunteer_reviews"])
    )


def weekly_list_changes(
    reviews: DataFrame,
    reviewers: DataFrame,
    as_of: ReportDates,
    *,
    min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return reviewers who joined or left the weekly list since the previous week.

    `movement` is `entered` (reached `min_reviews`), `slipped` (fell below) or `idle` (no reviews).
    """
    counts = (
        _get_two_week_metrics(reviews, as_of)
        .groupBy("as_of", "reviewer_id")
        .agg(
            sum_if(col("in_week"), "review_count").alias("week_reviews"),
            sum_if(~col("in_week"), "review_count").alias("previous_reviews"),
        )
    )
    is_listed = col("week_reviews") >= min_reviews
    changes = counts.filter(is_listed != (col("previous_reviews") >= min_reviews))
    movement = (
        when(is_listed, "entered")
        .when(col("week_reviews") == 0, "idle")
        .otherwise("slipped")
    )
    return with_accounts(changes, reviewers).select(
        "as_of",
        "reviewer_id",
        "name",
        movement.alias("movement"),
        "week_reviews",
        "previous_reviews",
    )


def trailing_week_activity(
    reviews: DataFrame, reviewers: DataFrame, *, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return exact trailing seven-day counts for every date with a review in the preceding week."""
    dated_reviews = reviews.filter(isnotnull("reviewed_at")).withColumn(
        "day", to_date("reviewed_at")
    )
    reviewer_counts = _count_trailing_reviewers(dated_reviews, reviewers, min_reviews)
    return reviewer_counts.join(
        _count_trailing_addons(dated_reviews, reviewers), "as_of", "left"
    ).fillna(0)


def _count_trailing_reviewers(
    dated_reviews: DataFrame, reviewers: DataFrame, min_reviews: int
) -> DataFrame:
    # Repartition by reviewer so the seven rows exploded from each day are summed without a shuffle.
    daily_counts = (
        dated_reviews.groupBy("reviewer_id", "day").count().repartition("reviewer_id")
    )
    return (
        daily_counts.join(reviewers, "reviewer_id", "semi")
        .withColumn("as_of", explode(report_dates_after("day")))
        .groupBy("reviewer_id", "as_of")
        .agg(F.sum("count").alias("review_count"))
        .groupBy("as_of")
        .agg(
            F.sum("review_count").alias("review_count"),
            count("*").alias("active_reviewers"),
            count_if(col("review_count") >= min_reviews).alias("listed_reviewers"),
        )
    )


def _count_trailing_addons(dated_reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Count distinct add-ons in each trailing week.

    Each review day counts until the add-on's next review day, for at most seven days.
    """
    addon_days = (
        with_staff_flag(dated_reviews, reviewers)
        .select("addon_id", "day")
        .dropna()
        .distinct()
    )
    next_review_day = lead("day").over(Window.partitionBy("addon_id").orderBy("day"))
    return (
        addon_days.withColumn(
            "reach", least(date_diff(next_review_day, "day"), lit(WEEK_DAYS))
        )
        .groupBy("day", "reach")
        .count()
        .withColumn(
            "as_of", explode(F.slice(report_dates_after("day"), 1, col("reach")))
        )
        .groupBy("as_of")
        .agg(F.sum("count").alias("addon_count"))
    )


def _get_two_week_metrics(reviews: DataFrame, as_of: ReportDates) -> DataFrame:
    """Return review metrics for the two weeks before each date; `in_week` flags the later week."""
    in_week = col("reviewed_at") >= date_sub("as_of", WEEK_DAYS)
    return join_periods(to_metrics(reviews), weeks(as_of, count=2)).withColumn(
        "in_week", in_week
    )

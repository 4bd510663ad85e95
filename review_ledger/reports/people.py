"""Who does the work: rankings, streaks, retention, and reliance on a few people.

Rankings never sort a quarter's reviewers in one task. They count the reviewers per value and run
over those counts, as n different whole numbers need a total of the order of n squared.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count,
    date_sub,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    months_between,
    row_number,
    struct,
)

from review_ledger.functions import dates
from review_ledger.functions.measures import MIN_REVIEWS, reviewer_group
from review_ledger.operators.accounts import staff_flag, with_accounts
from review_ledger.operators.joins import lookup_join
from review_ledger.operators.tallies import aggregate_reviews
from review_ledger.sources.files import materialize

_QUARTER_GROUP_KEYS = ["quarter_start", "reviewer_group"]


def quarterly_leaderboard(
    reviews: DataFrame, reviewers: DataFrame, *, top: int = 10
) -> DataFrame:
    """The `top` staff and volunteers of each quarter by points, with their previous rank.

    Ties share a rank and are all shown. `previous_rank` is the rank in the quarter just before,
    however low, and null for someone who did not review then.
    """
    standings = materialize(
        _aggregate_reviewer_quarters(reviews, reviewers), "standings"
    )
    score = [*_QUARTER_GROUP_KEYS, "points"]
    best_first = Window.partitionBy(*_QUARTER_GROUP_KEYS).orderBy(desc("points"))
    ranks = (
        standings.groupBy(*score)
        .count()
        .select(
            *score,
            (_exclusive_running_sum("count", best_first) + 1).alias("points_rank")
        )
    )
    ranked = lookup_join(
        standings, materialize(ranks, "ranks"), score, spread_by=["reviewer_id"]
    )

    # Ties can make the leaders many, so their measured size decides whether they are broadcast.
    leaders = materialize(ranked.filter(col("points_rank") <= top), "leaders")
    person = ["quarter_start", "reviewer_id"]
    earlier = ranked.select(
        add_months("quarter_start", 3).alias("quarter_start"),
        "reviewer_id",
        col("points_rank").alias("previous_rank"),
    )
    return (
        leaders.join(earlier.join(leaders, person, "semi"), person, "left")
        .join(reviewers.select("reviewer_id", "name"), "reviewer_id")
        .select(
            "quarter_start",
            "reviewer_id",
            "reviewer_group",
            "name",
            "points",
            col("review_count").alias("addons_reviewed"),
            "points_rank",
            "previous_rank",
        )
    )


def workload_concentration(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """How unevenly each quarter's reviews are shared within staff and within volunteers.

    `top_share` is the busiest reviewer's share, `half_reviewers` the fewest who together did half
    of the reviews, and `gini` the Gini coefficient of the review counts.
    """
    levels = (
        _aggregate_reviewer_quarters(reviews, reviewers)
        .groupBy(*_QUARTER_GROUP_KEYS, col("review_count").alias("each"))
        .agg(count("*").alias("people"), F.sum("review_count").alias("work"))
    )
    group = Window.partitionBy(*_QUARTER_GROUP_KEYS)
    busiest_first = group.orderBy(desc("each"))
    people = col("people")
    busier = _exclusive_running_sum("people", busiest_first)
    quieter = F.sum("people").over(group) - busier - people
    short_of_half = F.sum("work").over(group) / 2 - _exclusive_running_sum(
        "work", busiest_first
    )
    needed = greatest(ceil(short_of_half / col("each")), lit(0))
    placed = levels.withColumns(
        {
            "in_half": least(needed, people),
            # A count is added for each quieter reviewer and taken off for each busier one. Over
            # all levels, that is the sum of the differences within every pair.
            "differences": col("work").cast("decimal(19,0)") * (quieter - busier),
        }
    )
    return placed.groupBy(*_QUARTER_GROUP_KEYS).agg(
        F.sum("work").alias("review_count"),
        F.sum("people").alias("active_reviewers"),
        (F.max("each") / F.sum("work")).alias("top_share"),
        F.sum("in_half").alias("half_reviewers"),
        (F.sum("differences") / (F.sum("people").cast("double") * F.sum("work"))).alias(
            "gini"
        ),
    )


def reviewer_streaks(
    reviews: DataFrame, reviewers: DataFrame, *, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Each reviewer's runs of Monday-to-Sunday weeks with at least `min_reviews` reviews.

    Of equally long streaks, the latest is the longest.
    """
    dated = reviews.filter(isnotnull("reviewed_at"))
    listed = (
        aggregate_reviews(
            dated, "reviewer_id", dates.start_of_week("reviewed_at").alias("monday")
        )
        .filter(col("review_count") >= min_reviews)
        .join(reviewers, "reviewer_id", "semi")
    )
    # Going back one week per listed week so far leads to the same day throughout a streak.
    listed_so_far = row_number().over(
        Window.partitionBy("reviewer_id").orderBy("monday")
    )
    streaks = (
        listed.withColumn("streak", date_sub("monday", listed_so_far * dates.WEEK_DAYS))
        .groupBy("reviewer_id", "streak")
        .agg(count("*").alias("weeks"), F.min("monday").alias("start"))
    )
    return streaks.groupBy("reviewer_id").agg(
        F.sum("weeks").alias("listed_weeks"),
        count("*").alias("streak_count"),
        F.max("weeks").alias("longest_weeks"),
        max_by("start", struct("weeks", "start")).alias("longest_start"),
    )


def volunteer_retention(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Of the volunteers who began in a month, how many reviewed in each month since.

    Reviews with a reset clock are ignored, as they would put a volunteer in a cohort of 1970.
    """
    active_months = (
        reviews.filter(~dates.is_epoch_date("reviewed_at"))
        .select("reviewer_id", dates.month_start("reviewed_at").alias("month"))
        .distinct()
        .join(reviewers.filter(~staff_flag()), "reviewer_id")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("reviewer_id"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    # Everyone is active in their first month, so a cohort's largest count is its size.
    cohort_size = F.max("active_volunteers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_volunteers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_volunteers") / col("cohort_size"))
    )


def _aggregate_reviewer_quarters(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Points and reviews of each reviewer in each calendar quarter."""
    totals = aggregate_reviews(
        reviews.filter(isnotnull("reviewed_at")),
        dates.quarter_start("reviewed_at").alias("quarter_start"),
        "reviewer_id",
    )
    return with_accounts(totals, reviewers).select(
        "quarter_start", "reviewer_id", reviewer_group(), "points", "review_count"
    )


def _exclusive_running_sum(amount: str, in_order: WindowSpec) -> Column:
    return F.sum(amount).over(in_order) - col(amount)

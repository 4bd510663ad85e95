"""Track the review with which a reviewer reaches the minimum count for a Monday-to-Sunday week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    get,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from review_ledger.functions.dates import start_of_week, month_start
from review_ledger.functions.measures import MIN_REVIEWS
from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.streaming.feeds import FileFeed, follow

_KEY_COLUMNS = ["month", "week_start", "reviewer_id"]


def _get_latest_records(rows: DataFrame) -> DataFrame:
    version_rank = row_number().over(
        Window.partitionBy(*_KEY_COLUMNS).orderBy(desc("version"))
    )
    return rows.withColumn("age", version_rank).filter(col("age") == 1).drop("age")


# The milestone columns are null until the reviewer reaches the week's minimum review count.
_REVIEWER_WEEKS_TABLE = StoredTable(
    "reviewer_weeks",
    "week_start date, reviewer_id bigint, "
    "first_reviews array<struct<reviewed_at: timestamp_ntz, review_id: bigint, points: bigint>>, "
    "review_id bigint, reached_at timestamp_ntz, points_so_far bigint, version bigint, month date",
    partition_by="month",
    rebalance=True,
    sort_by="week_start",
    resolve=_get_latest_records,
)


def follow_milestones(
    reviews: FileFeed,
    reviewers: DataFrame,
    path: str,
    *,
    min_reviews: int = MIN_REVIEWS
) -> StreamingQuery:
    """Start a stream that tracks the first `min_reviews` reviews per reviewer and week.

    The last of these is the milestone. Late-arriving reviews are merged in event-time order, which
    corrects the milestone. A batch appends one row per week and reviewer, and only if their first
    reviews changed.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        dated_df = (
            batch_df.filter(isnotnull("reviewed_at"))
            .withColumn("week_start", start_of_week("reviewed_at"))
            .withColumn("month", month_start("week_start"))
        )
        month_by_week = dict(
            dated_df.select("week_start", col("month").cast("string"))
            .distinct()
            .collect()
        )
        stored_df = store.read(
            _REVIEWER_WEEKS_TABLE, set(month_by_week.values())
        ).filter(col("week_start").isin(*month_by_week))
        previous_df = _get_latest_records(stored_df).select(
            *_KEY_COLUMNS, col("first_reviews").alias("earlier")
        )

        merged_reviews = coalesce(concat("earlier", "arrived"), "arrived")
        changed_df = (
            _collect_first_reviews(dated_df, min_reviews)
            .join(reviewers, "reviewer_id", "semi")
            .join(previous_df, _KEY_COLUMNS, "left")
            .withColumn(
                "first_reviews", F.slice(sort_array(merged_reviews), 1, min_reviews)
            )
            .filter(~col("first_reviews").eqNullSafe(col("earlier")))
            .withColumn("version", lit(store.version))
        )
        store.append(_REVIEWER_WEEKS_TABLE, _with_milestone(changed_df, min_reviews))
        store.compact(_REVIEWER_WEEKS_TABLE)

    return follow(reviews, "reviews", path, process_batch)


def read_milestones(spark: SparkSession, path: str) -> DataFrame:
    """Read the milestone review and cumulative points for each week and qualifying reviewer."""
    milestones_df = _get_latest_records(
        TableStore(spark, path)
        .read(_REVIEWER_WEEKS_TABLE)
        .filter(isnotnull("review_id"))
    )
    return milestones_df.select(
        "week_start", "reviewer_id", "review_id", "reached_at", "points_so_far"
    )


def _collect_first_reviews(reviews: DataFrame, limit: int) -> DataFrame:
    # Spark pushes the row number limit down into each task, before the shuffle.
    window = Window.partitionBy(*_KEY_COLUMNS).orderBy("reviewed_at", "review_id")
    review_struct = struct(
        "reviewed_at", "review_id", zeroifnull("points").alias("points")
    )
    return (
        reviews.withColumn("place", row_number().over(window))
        .filter(col("place") <= limit)
        .groupBy(*_KEY_COLUMNS)
        .agg(collect_list(review_struct).alias("arrived"))
    )


def _with_milestone(weekly_df: DataFrame, min_reviews: int) -> DataFrame:
    milestone_review = get("first_reviews", min_reviews - 1)
    total_points = aggregate(
        "first_reviews.points", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return weekly_df.withColumns(
        {
            "review_id": milestone_review["review_id"],
            "reached_at": milestone_review["reviewed_at"],
            "points_so_far": when(milestone_review.isNotNull(), total_points),
        }
    )

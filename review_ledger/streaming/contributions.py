"""Weekly and quarterly contributions, updated incrementally as reviews and changes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, max_by, to_date
from pyspark.sql.streaming import StreamingQuery

from review_ledger.functions.dates import month_start, report_dates_after
from review_ledger.functions.measures import MIN_REVIEWS, average_risk, total_risk
from review_ledger.maintenance.totals import QUARTERLY_TOTALS, initialize_totals
from review_ledger.operators.accounts import with_accounts
from review_ledger.operators.tallies import (
    METRIC_SCHEMA,
    sum_metrics,
    sums,
    aggregate_reviews,
)
from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.streaming.feeds import FileFeed, follow


def _merge_weekly_metrics(tallies: DataFrame) -> DataFrame:
    """Sum the metrics per report date and reviewer, keeping the latest batch's staff flag."""
    latest_columns = max_by("is_staff", "version").alias("is_staff"), F.max(
        "version"
    ).alias("version")
    return tallies.groupBy("month", "as_of", "reviewer_id").agg(
        *sums(), *latest_columns
    )


_WEEKLY_METRICS_TABLE = StoredTable(
    "weekly_tallies",
    f"as_of date, reviewer_id bigint, is_staff boolean, {METRIC_SCHEMA}, version bigint, month date",
    partition_by="month",
    rebalance=True,
    resolve=_merge_weekly_metrics,
)


def follow_weekly_contributions(
    reviews: FileFeed,
    reviewers: DataFrame,
    path: str,
    *,
    min_reviews: int = MIN_REVIEWS,
) -> StreamingQuery:
    """Start a stream that maintains the weekly contributions for every calendar date.

    A batch does not read stored state. It appends one partial aggregate per affected report date
    and reviewer, and the partial aggregates are merged on read and during compaction.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        metrics_df = _compute_weekly_metrics(batch_df, reviewers).withColumn(
            "version", lit(store.version)
        )
        store.append(_WEEKLY_METRICS_TABLE, metrics_df)
        store.compact(_WEEKLY_METRICS_TABLE)
        store.progress["min_reviews"] = min_reviews

    return follow(reviews, "reviews", path, process_batch)


def weekly_contributions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current weekly contributions, including incomplete weeks."""
    store = TableStore(spark, path)
    has_min_reviews = col("review_count") >= store.progress.get(
        "min_reviews", MIN_REVIEWS
    )
    weekly_df = _WEEKLY_METRICS_TABLE.resolve(store.read(_WEEKLY_METRICS_TABLE)).filter(
        has_min_reviews
    )
    return weekly_df.select(
        "as_of",
        "reviewer_id",
        "is_staff",
        total_risk(),
        average_risk(),
        "points",
        col("review_count").alias("addons_reviewed"),
    )


def follow_quarterly_contributions(
    changes: FileFeed, reviews: DataFrame, path: str
) -> StreamingQuery:
    """Initialize quarterly totals from `reviews` and start a stream that applies the change feed.

    A review's previous contribution is retracted when it is corrected, moved or deleted.
    """
    initialize_totals(QUARTERLY_TOTALS, reviews, path)
    return follow(changes, "review_changes", path, QUARTERLY_TOTALS.apply_changes)


def quarterly_contributions(reviewers: DataFrame, path: str) -> DataFrame:
    """Read the current quarterly totals for reviewers with an account."""
    totals_df = QUARTERLY_TOTALS.read(TableStore(reviewers.sparkSession, path))
    return with_accounts(totals_df, reviewers).select(
        "quarter_start",
        "reviewer_id",
        "name",
        "points",
        col("review_count").alias("addons_reviewed"),
    )


def _compute_weekly_metrics(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    dated_df = reviews.filter(isnotnull("reviewed_at"))
    daily_df = aggregate_reviews(
        dated_df, "reviewer_id", to_date("reviewed_at").alias("review_date")
    )
    # Repartition by reviewer first, so the seven exploded rows per day aggregate without a shuffle.
    exploded_df = with_accounts(
        daily_df.repartition("reviewer_id"), reviewers
    ).withColumn("as_of", explode(report_dates_after("review_date")))
    weekly_df = sum_metrics(exploded_df, "reviewer_id", "is_staff", "as_of")
    return weekly_df.withColumn("month", month_start("as_of"))

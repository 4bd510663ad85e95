"""Duplicate review detection and deduplicated quarterly totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    floor,
    isnotnull,
    lag,
    last,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from review_ledger.functions.dates import quarter_start, to_whole_seconds
from review_ledger.operators.accounts import with_accounts
from review_ledger.operators.joins import lookup_join
from review_ledger.operators.tallies import aggregate_reviews
from review_ledger.sources.files import materialize

# A matching review within this many seconds is treated as a duplicate form submission.
DUPLICATE_WINDOW_SECONDS = 60

# The deduplication key: columns that must match for two reviews to be duplicates.
_DEDUP_COLUMNS = ("reviewer_id", "addon_id", "risk", "points")

_BUCKETS_PER_BLOCK = 1024


def double_submissions(
    reviews: DataFrame, *, within_seconds: int = DUPLICATE_WINDOW_SECONDS
) -> DataFrame:
    """Return reviews that duplicate one submitted at most `within_seconds` earlier.

    Reviews match on reviewer, add-on, risk and points. Consecutive duplicates can form a longer
    chain, and each references the first review of its chain.
    """
    return _find_duplicates(reviews, within_seconds).select(
        "review_id",
        "original_review_id",
        "reviewer_id",
        "addon_id",
        zeroifnull("points").alias("extra_points"),
    )


def net_quarterly_contributions(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Return deduplicated points and review counts per reviewer and quarter, with duplicate totals.

    A duplicate is subtracted from its own quarter, even if its original is in the previous one.
    """
    keys = ["quarter_start", "reviewer_id"]
    dated_reviews = reviews.filter(isnotnull("reviewed_at"))
    quarter = quarter_start("reviewed_at").alias("quarter_start")
    duplicate_totals = aggregate_reviews(
        _find_duplicates(dated_reviews, DUPLICATE_WINDOW_SECONDS),
        quarter,
        "reviewer_id",
    ).select(
        *keys, col("review_count").alias("repeats"), col("points").alias("extra_points")
    )
    totals = aggregate_reviews(dated_reviews, quarter, "reviewer_id").join(
        duplicate_totals, keys, "left"
    )
    return with_accounts(
        totals.fillna(0, ["repeats", "extra_points"]), reviewers
    ).select(
        *keys,
        "name",
        (col("points") - col("extra_points")).alias("points"),
        (col("review_count") - col("repeats")).alias("addons_reviewed"),
        "repeats",
        "extra_points",
    )


def _find_duplicates(reviews: DataFrame, within_seconds: int) -> DataFrame:
    """Return the duplicate reviews, each with its `original_review_id`.

    Reviews are grouped into time buckets of `within_seconds`. Matching reviews in the same bucket
    always belong to the same chain, so they are aggregated to one row before any sorting.
    """
    valid_reviews = reviews.dropna(subset=["reviewer_id", "addon_id", "reviewed_at"])
    # Wrap the deduplication key in a struct for null-safe equality.
    candidates = _filter_duplicate_candidates(
        valid_reviews.select("review_id", "reviewed_at", *_DEDUP_COLUMNS)
    ).withColumns(
        {
            "form": struct(*_DEDUP_COLUMNS),
            "slot": floor(to_whole_seconds(col("reviewed_at")) / within_seconds),
        }
    )
    buckets = candidates.groupBy("form", "slot").agg(
        F.min(struct("reviewed_at", "review_id")).alias("first"),
        F.max("reviewed_at").alias("last_at"),
    )
    originals = materialize(
        _resolve_bucket_originals(buckets, within_seconds), "originals"
    )
    with_originals = lookup_join(
        candidates, originals, ["form", "slot"], spread_by=["review_id"]
    )
    return with_originals.filter(col("review_id") != col("original_review_id"))


def _resolve_bucket_originals(buckets: DataFrame, within_seconds: int) -> DataFrame:
    """Return the `original_review_id` for each deduplication key and time bucket.

    Chains are first resolved within blocks of buckets. Only the chain segments that touch a block
    boundary are then linked across blocks.
    """
    block = floor(col("slot") / _BUCKETS_PER_BLOCK)
    offset = col("slot") % _BUCKETS_PER_BLOCK
    block_chains = _with_chain_start(
        buckets.withColumn("block", block), ["form", "block"], within_seconds
    )
    boundary_segments = (
        block_chains.groupBy("form", "block", col("origin").alias("first"))
        .agg(
            F.max("last_at").alias("last_at"),
            bool_or(offset.isin(0, _BUCKETS_PER_BLOCK - 1)).alias("touches_end"),
        )
        .filter("touches_end")
    )
    segment_links = _with_chain_start(
        boundary_segments, ["form"], within_seconds
    ).select(
        col("first.review_id").alias("piece"),
        col("origin.review_id").alias("linked_to"),
    )
    return (
        block_chains.withColumn("piece", col("origin.review_id"))
        .join(segment_links, "piece", "left")
        .select(
            "form", "slot", coalesce("linked_to", "piece").alias("original_review_id")
        )
    )


def _with_chain_start(
    intervals: DataFrame, keys: list[str], within_seconds: int
) -> DataFrame:
    """Sessionize `first` to `last_at` intervals, adding each chain's first review as `origin`."""
    window = Window.partitionBy(*keys).orderBy("last_at")
    gap = col("first.reviewed_at") - lag("last_at").over(window)
    is_chain_start = coalesce(gap > lit(timedelta(seconds=within_seconds)), lit(True))
    with_starts = intervals.withColumn("origin", when(is_chain_start, col("first")))
    return with_starts.withColumn(
        "origin", last("origin", ignorenulls=True).over(window)
    )


def _filter_duplicate_candidates(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose deduplication key hash occurs more than once, dropping most unique ones.

    A hash collision only causes a false positive, which the exact comparison later removes.
    """
    hashed = reviews.withColumn("form_hash", xxhash64(*_DEDUP_COLUMNS))
    duplicate_hashes = (
        hashed.groupBy("form_hash").count().filter(col("count") > 1).drop("count")
    )
    candidates = lookup_join(
        hashed,
        materialize(duplicate_hashes, "forms"),
        ["form_hash"],
        spread_by=["review_id"],
        how="semi",
    )
    return materialize(candidates.drop("form_hash"), "suspects")

"""A streaming daily risk profile with a cutoff for late reviews."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from review_ledger.functions.bands import DEFAULT_BANDS, RiskBands
from review_ledger.functions.dates import month_start
from review_ledger.operators.accounts import sum_by_reviewer_group, with_staff_flag
from review_ledger.operators.tallies import to_metrics
from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.sources.tables import SCHEMAS
from review_ledger.streaming.feeds import FileFeed, follow

# This table has only a few rows per day, so each batch overwrites it in full.
_RISK_PROFILE_TABLE = StoredTable(
    "risk_profile",
    "review_date date, band_no int, risk_category string, all_reviewers bigint, "
    "volunteers bigint, late_reviews bigint",
)
_LATE_REVIEWS_TABLE = StoredTable(
    "late_reviews", f"{SCHEMAS['reviews']}, month date", partition_by="month"
)


def follow_risk_profile(
    reviews: FileFeed,
    reviewers: DataFrame,
    path: str,
    *,
    closes_after: timedelta = timedelta(hours=72),
    bands: RiskBands = DEFAULT_BANDS,
) -> StreamingQuery:
    """Start a stream that counts on-time reviews per day and band, and stores late ones separately.

    A review is late if `recorded_at` is more than `closes_after` after `reviewed_at`. Unlike a
    watermark, this does not depend on the order in which files arrive.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        dated_df = batch_df.filter(isnotnull("reviewed_at")).withColumns(
            {
                "review_date": to_date("reviewed_at"),
                "band_no": bands.band_no(),
                "is_late": col("recorded_at") - col("reviewed_at") > lit(closes_after),
            }
        )
        totals_df = sum_by_reviewer_group(
            to_metrics(dated_df), reviewers, "review_date", "band_no", "is_late"
        )
        store.replace(
            _RISK_PROFILE_TABLE,
            _merge_into_profile(store.read(_RISK_PROFILE_TABLE), totals_df, bands),
        )
        late_df = with_staff_flag(dated_df.filter("is_late"), reviewers)
        store.append(
            _LATE_REVIEWS_TABLE, late_df.withColumn("month", month_start("recorded_at"))
        )
        store.compact(_LATE_REVIEWS_TABLE)

    return follow(reviews, "reviews", path, process_batch)


def risk_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read the current risk profile, including days that are not yet final."""
    return TableStore(spark, path).read(_RISK_PROFILE_TABLE)


def late_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the late reviews, each of which is stored exactly once."""
    return TableStore(spark, path).read(_LATE_REVIEWS_TABLE).drop("month")


def _merge_into_profile(
    profile_df: DataFrame, totals_df: DataFrame, bands: RiskBands
) -> DataFrame:
    is_late = col("is_late")
    count_conditions = {
        "all_reviewers": ~is_late,
        "volunteers": ~is_late & ~col("is_staff"),
        "late_reviews": is_late,
    }
    incoming_df = totals_df.select(
        "review_date",
        "band_no",
        bands.category().alias("risk_category"),
        *(
            when(condition, col("review_count")).otherwise(0).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    return (
        profile_df.unionByName(incoming_df)
        .groupBy("review_date", "band_no", "risk_category")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )

"""Review history, partitioned by review month and loaded incrementally by `recorded_at`."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from review_ledger.functions.dates import format_year_month, timestamp_ntz_literal
from review_ledger.functions.measures import total_risk
from review_ledger.operators.tallies import aggregate_reviews
from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.sources.tables import SCHEMAS

_HISTORY_TABLE = StoredTable(
    "review_history",
    f"{SCHEMAS['reviews']}, load_no int, review_month string",
    partition_by="review_month",
)


def load_reviews(
    reviews: DataFrame, path: str, *, until: datetime | None = None
) -> int | None:
    """Append the reviews recorded since the last load and, if given, before `until`.

    `reviews` must be complete up to that time, so pass `until` if the source is still being
    written. Returns the load number, or None if the watermark has already reached that time.

    The rows and the new watermark are committed atomically, so an interrupted or repeated load
    creates no duplicates. Late-arriving reviews are appended to their month's partition, which is
    never rewritten.
    """
    store = TableStore(reviews.sparkSession, path)
    new_reviews = get_incremental_reviews(store, reviews, until)
    if new_reviews is None:
        return None
    load_no = store.progress.get("load_no", 0) + 1
    metadata_columns = {"load_no": lit(load_no), "review_month": review_month()}
    store.append(_HISTORY_TABLE, new_reviews.withColumns(metadata_columns))
    store.commit(load_no=load_no)
    return load_no


def get_incremental_reviews(
    store: TableStore, reviews: DataFrame, until: datetime | None
) -> DataFrame | None:
    """Return the reviews recorded at or after the watermark and, if given, before `until`.

    The new watermark is persisted by the store's next commit. Returns None if the watermark
    would not advance.
    """
    watermark = loaded_until(store)
    pending = reviews.filter(col("recorded_at") >= timestamp_ntz_literal(watermark))
    if until is None:
        (max_recorded_at,) = pending.agg(F.max("recorded_at")).first()
        until = max_recorded_at + timedelta.resolution if max_recorded_at else watermark
    if until <= watermark:
        return None
    store.progress["loaded_until"] = until.isoformat()
    return pending.filter(col("recorded_at") < timestamp_ntz_literal(until))


def loaded_until(store: TableStore) -> datetime:
    """Return the watermark: the exclusive upper bound on `recorded_at` of the loaded reviews."""
    return datetime.fromisoformat(
        store.progress.get("loaded_until", datetime.min.isoformat())
    )


def review_month() -> Column:
    """Return a review's month partition value, or `undated` if `reviewed_at` is null."""
    return coalesce(format_year_month("reviewed_at"), lit("undated"))


def review_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored reviews with their `load_no` and `review_month`."""
    return TableStore(spark, path).read(_HISTORY_TABLE)


def read_required_history(spark: SparkSession, path: str) -> DataFrame:
    """Like `review_history`, but raise FileNotFoundError if nothing has been loaded at `path`."""
    if "load_no" not in TableStore(spark, path).progress:
        raise FileNotFoundError(f"no history has been loaded under {path}")
    return review_history(spark, path)


def load_summary(history: DataFrame) -> DataFrame:
    """Aggregate review count, points and total risk by load and month."""
    return aggregate_reviews(history, "load_no", "review_month").select(
        "load_no", "review_month", "review_count", "points", total_risk()
    )

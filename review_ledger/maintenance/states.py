"""Current state of each review, bucketed by ID so a batch scans only the relevant ID ranges.

The change with the highest `change_id` wins. That ID is stored with the review and retained as a
tombstone after a delete, so replayed and out-of-order changes are safe to apply.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct

from review_ledger.operators.id_buckets import IdBuckets
from review_ledger.sources.files import scratch_table
from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.sources.tables import REVIEW_VALUE_COLUMNS, REVIEW_VALUES_SCHEMA

_REVIEW_ID_BUCKETS = IdBuckets("review_id", run_bits=20, range_bits=8)
_STATE_COLUMNS = (*REVIEW_VALUE_COLUMNS, "last_change_id", "is_deleted")


def unchanged(reviews: DataFrame) -> DataFrame:
    """Convert reviews to initial states, which any change supersedes."""
    null_change_id = lit(None).cast("bigint").alias("last_change_id")
    return reviews.select(
        "review_id",
        *REVIEW_VALUE_COLUMNS,
        null_change_id,
        lit(False).alias("is_deleted"),
    )


def changed(changes: DataFrame) -> DataFrame:
    """Convert each change record to the resulting review state."""
    return changes.select(
        "review_id",
        *REVIEW_VALUE_COLUMNS,
        col("change_id").alias("last_change_id"),
        (col("change_type") == "delete").alias("is_deleted"),
    )


def newest(states: DataFrame) -> DataFrame:
    """Deduplicate to the latest state per review and add its `id_bucket`."""
    latest_values = (
        max_by(name, _version_order("last_change_id")).alias(name)
        for name in _STATE_COLUMNS
    )
    return (
        states.groupBy("review_id")
        .agg(*latest_values)
        .withColumn("id_bucket", _REVIEW_ID_BUCKETS.bucket())
    )


_STATES_TABLE = StoredTable(
    "review_states",
    f"review_id bigint, {REVIEW_VALUES_SCHEMA}, last_change_id bigint, is_deleted boolean, "
    "id_bucket int",
    partition_by="id_bucket",
    rebalance=True,
    sort_by="review_id",
    resolve=newest,
)


def start(store: TableStore, reviews: DataFrame) -> None:
    """Run the one-time initial load, writing files with non-overlapping ID ranges."""
    states = unchanged(reviews).withColumn("id_bucket", _REVIEW_ID_BUCKETS.bucket())
    range_partitioned = states.repartitionByRange("id_bucket", "review_id")
    store.append(replace(_STATES_TABLE, rebalance=False), range_partitioned)


def append_states(store: TableStore, states: DataFrame) -> None:
    """Append the output of `newest` without a lookup. Superseded states are dropped on read."""
    store.append(_STATES_TABLE, states)
    store.compact(_STATES_TABLE)


def current(store: TableStore) -> DataFrame:
    """Read the latest stored state of each review."""
    return newest(store.read(_STATES_TABLE))


@contextmanager
def advancing(store: TableStore, states: DataFrame) -> Iterator[DataFrame]:
    """Yield the states that are newer than the stored ones, then append them on successful exit.

    The `previous` column holds the superseded state, or null for a review not yet stored.
    """
    buckets, id_range_filter = _REVIEW_ID_BUCKETS.locate(states)
    review_ids = states.select("review_id").distinct()
    stored = newest(
        store.read(_STATES_TABLE, buckets)
        .filter(id_range_filter)
        .join(review_ids, "review_id", "semi")
    )
    previous = stored.select("review_id", struct(*_STATE_COLUMNS).alias("previous"))
    is_newer = isnull("previous") | (
        _version_order("last_change_id") > _version_order("previous.last_change_id")
    )
    joined = newest(states).join(previous, "review_id", "left")
    with scratch_table(joined.filter(is_newer), "new-states") as new_states:
        yield new_states
        append_states(store, new_states)


def _version_order(change_id_column: str) -> Column:
    """Return the sort key for states, with a null change ID sorting first."""
    return coalesce(change_id_column, lit(-(2**63)))

"""Merge a change feed of inserts, updates and deletes into the stored reviews.

The table is merge-on-read: a base snapshot, written once without a shuffle, is overlaid with the
states of reviews that have changed since. A merge only appends states, so its cost is
proportional to the size of the feed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from review_ledger.maintenance import states
from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.sources.tables import REVIEW_VALUES_SCHEMA

_BASE_REVIEWS_TABLE = StoredTable(
    "base_reviews", f"review_id bigint, {REVIEW_VALUES_SCHEMA}"
)


def merge_changes(reviews: DataFrame, changes: DataFrame, path: str) -> None:
    """Merge `changes` into the table at `path`, seeding a new table from `reviews`."""
    store = TableStore(reviews.sparkSession, path)
    if store.is_new:
        store.append(_BASE_REVIEWS_TABLE, reviews)
    states.append_states(store, states.newest(states.changed(changes)))
    store.commit()


def merged_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the current, non-deleted reviews; `last_change_id` is null for unchanged reviews."""
    store = TableStore(spark, path)
    changed_states = states.current(store).drop("id_bucket")
    base_states = states.unchanged(
        store.read(_BASE_REVIEWS_TABLE).join(changed_states, "review_id", "anti")
    )
    return (
        base_states.unionByName(changed_states)
        .filter(~col("is_deleted"))
        .drop("is_deleted")
    )

"""A deduplicated archive of the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from review_ledger.sources.store import TableStore, StoredTable
from review_ledger.sources.tables import SCHEMAS
from review_ledger.streaming.feeds import FileFeed, follow

_ARCHIVE_TABLE = StoredTable(
    "change_archive",
    f"{SCHEMAS['review_changes']}, change_date date",
    partition_by="change_date",
    rebalance=True,
)


def follow_changes(changes: FileFeed, path: str) -> StreamingQuery:
    """Start a stream that appends changes not yet in the archive.

    Duplicates of a change are identical, so they share a date partition. Checking only the
    partitions in a batch therefore finds every duplicate, however late it arrives.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        incoming_df = batch_df.withColumn("change_date", to_date("changed_at"))
        archived_df = store.read(
            _ARCHIVE_TABLE, _ARCHIVE_TABLE.partitions_of(incoming_df)
        )
        store.append(
            _ARCHIVE_TABLE,
            incoming_df.distinct().join(archived_df, "change_id", "anti"),
        )
        store.compact(_ARCHIVE_TABLE)

    return follow(changes, "review_changes", path, process_batch)


def read_archived_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived changes, including their `change_date`."""
    return TableStore(spark, path).read(_ARCHIVE_TABLE)

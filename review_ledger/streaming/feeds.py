"""Stream files from a folder into a table store with exactly-once processing.

These jobs accept arbitrarily late reviews and changes, so a watermark could never evict entries
from Spark's state store. They keep their state in stored tables instead, where a batch appends rows
only for the keys it changes, and closed periods add no processing cost.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from review_ledger.sources.store import TableStore
from review_ledger.sources.tables import SCHEMAS


@dataclass(frozen=True)
class FileFeed:
    """A streaming source that reads Parquet files from a folder.

    With a trigger `interval` such as "5 minutes", the stream keeps polling for new files. Without
    one, it processes the available files and then stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    files_per_batch: int | None = None


def follow(
    feed: FileFeed,
    table_name: str,
    path: str,
    process_batch: Callable[[TableStore, DataFrame], None],
) -> StreamingQuery:
    """Start or resume a stream that passes each micro-batch of `table_name` to `process_batch`.

    A batch's writes are committed atomically with its batch ID. If Spark replays a batch after a
    restart, that ID shows whether it has already been applied.
    """
    spark = feed.spark
    # Open the store once to avoid listing manifests per batch. A failed batch stops the stream.
    store = TableStore(spark, path)

    def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if store.progress.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{path} was filled under a checkpoint that is no longer there"
            )
        if batch_id > store.progress.get("batch_id", -1):
            process_batch(store, batch_df)
            store.commit(stream_id=stream_id, batch_id=batch_id)

    reader = spark.readStream.schema(SCHEMAS[table_name])
    if feed.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", feed.files_per_batch)
    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    return (
        reader.parquet(feed.folder)
        .writeStream.foreachBatch(process_batch_idempotently)
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(**trigger)
        .start()
    )

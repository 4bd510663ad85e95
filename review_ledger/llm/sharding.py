"""Assign records to shards using weighted rendezvous hashing on their keys.

Each key is scored against every shard and assigned to the highest-scoring one. Adding a shard only
moves records into that shard, and removing one only moves its own records. The implementation uses
only built-in Spark functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from review_ledger.llm.common.tasks import unique_column_name
from review_ledger.operators.joins import fits_broadcast

_CELLS_PER_TASK = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key. Shard `i` gets a share of keys proportional to `weights[i]`.

    A weight of 0 disables a shard. Keys are hashed as strings, so widening a numeric type does not
    change assignments. Null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(key.cast("string"), shard), 12)
        return struct(
            (weight / -log((hash_bits + 0.5) / 2**52)).alias("draw"),
            shard.alias("shard"),
        )

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    *,
    key_column: str = "doc_id",
    tie_columns: Sequence[str] = (),
) -> DataFrame:
    """Add `shard` and `slot`, the row's 0-based index in its shard in a fixed pseudo-random order.

    Rows with the same key, including null, get the same shard but distinct slots; `tie_columns`
    break ties between them and reduce skew. Existing columns with the output names are replaced.
    Empty input gives empty output.

    To avoid numbering a whole shard in one task, each shard is split into cells by the leading
    bits of a hash. A slot is the row's index within its cell plus the row count of all preceding
    cells. `df` is scanned twice.
    """
    shard_col, order_col, cell_col, offset_col, index_col = (
        unique_column_name(df, name)
        for name in ("new_shard", "order", "cell", "before", "place")
    )
    hashed = df.withColumns(
        {
            shard_col: rendezvous_shard(col(key_column), weights),
            order_col: xxhash64(col(key_column).cast("string"), *tie_columns),
        }
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell_bits = math.ceil(
        n_partitions * _CELLS_PER_TASK * max(weights) / sum(weights)
    ).bit_length()
    bucketed = hashed.withColumn(cell_col, shiftright(order_col, 64 - cell_bits))

    running_total = F.sum("count").over(Window.partitionBy(shard_col).orderBy(cell_col))
    cell_counts = bucketed.groupBy(shard_col, cell_col).count()
    offsets = cell_counts.select(
        shard_col, cell_col, (running_total - col("count")).alias(offset_col)
    )
    if fits_broadcast(offsets, table_rows=len(weights) << cell_bits):
        offsets = broadcast(offsets)

    cell_window = Window.partitionBy(shard_col, cell_col).orderBy(
        order_col, key_column, *tie_columns
    )
    return (
        bucketed.withColumn(index_col, row_number().over(cell_window) - 1)
        .join(offsets, [shard_col, cell_col], "left")
        .withColumns(
            {"shard": col(shard_col), "slot": col(offset_col) + col(index_col)}
        )
        .drop(shard_col, order_col, cell_col, offset_col, index_col)
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory as `shard=S/part=P`, sorted by slot."""
    part_col = unique_column_name(sharded, "part")
    (
        sharded.withColumn(part_col, floor(col("slot") / rows_per_file))
        .repartition("shard", part_col)
        .sortWithinPartitions("shard", part_col, "slot")
        .write.partitionBy("shard", part_col)
        .parquet(output_dir)
    )

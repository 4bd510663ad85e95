"""Skew-safe joins that use broadcasting or salting to handle hot keys."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from review_ledger.functions.dates import timestamp_ntz_literal, to_whole_seconds
from review_ledger.sources.files import materialize

# Keys with more than 1 / _MAX_HOT_KEYS of the rows are salted, which also bounds their number.
# Adaptive query execution handles any remaining skew from less frequent keys.
_MAX_HOT_KEYS = 500

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 4

# Estimated size of a row with a few numeric columns.
_NARROW_ROW_BYTES = 32

# Cell length grows by a factor of 2**4 at each level of the time grid in `interval_join`.
_BITS_PER_LEVEL = 4


def fits_broadcast(df: DataFrame, table_rows: int | None = None) -> bool:
    """Whether a table is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    The size is Spark's estimate, which is sound for a stored table or a selection from one. For a
    computed table of a few numbers, the caller gives a bound on its rows instead.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if table_rows is not None:
        return table_rows * _NARROW_ROW_BYTES <= threshold
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


@dataclass(frozen=True)
class SkewedKey:
    """A join key of `source` for which a few values may account for most rows.

    `spread_by` names the salt columns, which should distinguish rows with the same key. Hot keys
    are detected lazily and at most once.
    """

    source: DataFrame
    columns: Sequence[str]
    spread_by: Sequence[str]

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        table_rows: int | None = None,
    ) -> DataFrame:
        """Join `df`, which is derived from `source`, to a `lookup` table with few rows per key.

        The lookup table is broadcast if it is small enough. Otherwise hot keys are salted across
        all tasks, and only the lookup rows for those keys are replicated. The salt is a hash, so
        it is deterministic across task retries. `how` is `inner`, `left`, `semi` or `anti`.
        """
        if fits_broadcast(lookup, table_rows):
            return df.join(broadcast(lookup), list(self.columns), how)
        return self._join_salted(self._salted(df), lookup, how)

    @contextmanager
    def laid_out(self, table_rows: int) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function for repeatedly inner-joining `source` to narrow lookup tables.

        The source is shuffled at most once. The repartitioned data is cached, and partitions lost
        to an executor failure are recomputed from lineage.
        """
        if fits_broadcast(self.source, table_rows):
            yield lambda lookup: self.join(self.source, lookup, table_rows=table_rows)
            return
        keys = [*self.columns, "salt"]
        salted = (
            self._salted(self.source)
            .repartition(self._tasks, *keys)
            .sortWithinPartitions(*keys)
        )
        salted.persist()
        try:
            yield lambda lookup: self._join_salted(salted, lookup, "inner")
        finally:
            salted.unpersist()

    def _salted(self, df: DataFrame) -> DataFrame:
        return df.withColumn("salt", pmod(F.hash(*self.spread_by), self._salt_count))

    def _join_salted(self, salted: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        replicated = lookup.withColumn(
            "salt", explode(sequence(lit(0), self._salt_count - 1))
        )
        return salted.join(replicated, [*self.columns, "salt"], how).drop("salt")

    @property
    def _tasks(self) -> int:
        return int(self.source.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @cached_property
    def _salt_count(self) -> Column:
        key_hash = xxhash64(*self.columns)
        keys = self.source.select(key_hash.alias("key"))
        hot_keys = _find_hot_keys(
            _KeysCacheEntry(keys.semanticHash(), keys), self._tasks
        )
        return when(key_hash.isin(hot_keys), self._tasks * _SALTS_PER_TASK).otherwise(1)


@dataclass(frozen=True)
class _KeysCacheEntry:
    """A DataFrame with a `key` column, hashed and compared by its query plan for caching."""

    plan: int
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=32)
def _find_hot_keys(keys: _KeysCacheEntry, tasks: int) -> list[int]:
    """Find hot keys using approximate top-k sketches merged in two stages.

    The result is cached across jobs with the same input. A stale result can only affect how
    balanced a join is, not its correctness.
    """
    top_k = expr(f"approx_top_k(key, {_MAX_HOT_KEYS}, {6 * _MAX_HOT_KEYS})")
    total_entry = struct(
        lit(None).cast("bigint").alias("item"), F.count("*").alias("count")
    )
    counts = dict(
        keys.rows.withColumn("merger", spark_partition_id() % math.isqrt(tasks))
        .groupBy("merger")
        .agg(concat(top_k, array(total_entry)).alias("counts"))
        .select(inline("counts"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS + 1)
    )
    total = counts.pop(None, 0)
    return [
        key for key, count in counts.items() if count > max(1, total / _MAX_HOT_KEYS)
    ]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df`, which may be skewed on `keys`, to a `lookup` table with few rows per key."""
    return SkewedKey(df, keys, spread_by).join(df, lookup, how)


def interval_join(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    time_column: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner-join each row to the interval with the same `key` that contains its `time_column`.

    Intervals are half-open, `[valid_from, valid_to)`, and a null `valid_to` means open-ended.
    Intervals with the same key must not overlap.

    Joining on the key alone would pair each row with every interval for that key. Instead, each
    interval is binned on a time grid with cells of about its own length. An interval spans at most
    two cells and a cell holds few intervals, so each row has a bounded number of candidates.
    """
    start = to_whole_seconds(col("valid_from"))
    end = to_whole_seconds(coalesce("valid_to", timestamp_ntz_literal(datetime.max)))
    level = ceil(log2(end - start + 1) / _BITS_PER_LEVEL)

    def to_cell(seconds: Column) -> Column:
        return floor(seconds / col("cell_seconds"))

    with_cell_size = intervals.withColumn(
        "cell_seconds", F.pow(2, level * _BITS_PER_LEVEL).cast("bigint")
    )
    cells = explode(sequence(to_cell(start), to_cell(end)))
    binned = materialize(with_cell_size.withColumn("cell", cells), "intervals")

    cell_sizes = binned.select(key, "cell_seconds").distinct()
    probes = lookup_join(df, cell_sizes, [key], spread_by=spread_by).withColumn(
        "cell", to_cell(to_whole_seconds(col(time_column)))
    )
    if not fits_broadcast(cell_sizes):
        # Materialize so that hot key detection in the next join does not repeat the shuffle above.
        probes = materialize(probes, "probes")
    return (
        lookup_join(probes, binned, [key, "cell_seconds", "cell"], spread_by=spread_by)
        .filter(col(time_column) >= col("valid_from"))
        .filter(isnull("valid_to") | (col(time_column) < col("valid_to")))
        .drop("cell_seconds", "cell")
    )

"""Bucket a table by id range, and prune reads to the ranges that contain a batch's ids."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    size,
)

NUM_BUCKETS = 1024

# Maximum number of ranges used to cover a batch's ids. Ranges are widened until they fit the limit.
_MAX_RANGES = 256
_WIDENING_BITS = 4


@dataclass(frozen=True)
class IdBuckets:
    """Buckets blocks of `2**run_bits` consecutive ids. Lookups resolve to `2**range_bits` ids."""

    column: str
    run_bits: int
    range_bits: int

    def bucket(self) -> Column:
        return pmod(shiftright(self.column, self.run_bits), NUM_BUCKETS).cast("int")

    def locate(self, batch: DataFrame) -> tuple[set[str], Column]:
        """Return the buckets and a range predicate that cover all ids in the batch.

        In sorted Parquet files, predicate pushdown skips row groups and pages outside the ranges.
        """
        ranges = self._ranges(batch)
        buckets = {
            str(block % NUM_BUCKETS)
            for low, high in ranges
            for block in range(low >> self.run_bits, (high >> self.run_bits) + 1)[
                :NUM_BUCKETS
            ]
        }
        return buckets, expr(self._any_of(ranges)) if ranges else lit(False)

    def _ranges(self, batch: DataFrame) -> list[tuple[int, int]]:
        """Collect a bounded list of ranges covering the batch, trying all widths in one pass."""
        shifts = lit(list(range(0, 64 - self.range_bits, _WIDENING_BITS)))
        row_number = F.row_number().over(Window.partitionBy("wider").orderBy("cell"))
        levels = (
            batch.select(shiftright(self.column, self.range_bits).alias("cell"))
            .distinct()
            .withColumn("wider", explode(shifts))
            .withColumn("cell", expr("shiftright(cell, wider)"))
            .distinct()
            .withColumn("place", row_number)
            .filter(col("place") <= _MAX_RANGES + 1)
            .groupBy("wider")
            .agg(collect_list("cell").alias("cells"))
            .filter(size("cells") <= _MAX_RANGES)
        )
        extra_bits, cells = min(levels.collect(), default=(0, []))
        bits, ranges = self.range_bits + extra_bits, []
        for cell in sorted(cells):
            is_adjacent = ranges and ranges[-1][1] + 1 == cell << bits
            ranges.append(
                (
                    ranges.pop()[0] if is_adjacent else cell << bits,
                    (cell + 1 << bits) - 1,
                )
            )
        return ranges

    def _any_of(self, ranges: list[tuple[int, int]]) -> str:
        """Build a SQL predicate as a balanced OR tree, since Spark traverses it recursively."""
        if mid := len(ranges) // 2:
            return f"({self._any_of(ranges[:mid])} OR {self._any_of(ranges[mid:])})"
        ((low, high),) = ranges
        return f"({self.column} >= {low}L AND {self.column} <= {high}L)"

"""A bounded-size Bloom filter for dropping wide, unmatched rows before a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, pmod, shiftright, xxhash64

from review_ledger.llm.common.tasks import with_computed_columns

_BITS_PER_ID = 64
_MAX_WORDS = 1 << 21


class IdFilter:
    """A single-hash Bloom filter over ids, capped at 16 MB regardless of the number of ids.

    It has no false negatives, and a false positive rate of about 2% for up to two million ids.
    Beyond that the rate rises, leaving more work for the exact join that must follow the filter.
    """

    def __init__(self, ids: DataFrame):
        """Build the filter. `ids` should be materialized, as its `id` column is scanned twice."""
        self._words = min(ids.count() * _BITS_PER_ID // 64 + 1, _MAX_WORDS)
        bit_positions = ids.select(self.position(col("id")).alias("bit"))
        nonzero_words = (
            bit_positions.groupBy(shiftright("bit", 6).alias("word"))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(self._words, np.int64)
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._bitmap = ids.sparkSession.sparkContext.broadcast(bitmap)

    def mark(self, df: DataFrame, id_column: Column, output_col: str) -> DataFrame:
        """Add a boolean column that is false only if the row's id is definitely not in the set."""
        inputs = [self.position(id_column)]
        return with_computed_columns(
            df, lambda bits: [self.may_hold(bits)], inputs, f"{output_col} boolean"
        )

    def may_hold(self, positions: pa.Array) -> np.ndarray:
        """Test for possible membership inside a task, given the `position` of each id."""
        word, bit = np.divmod(positions.to_numpy(), 64)
        return (self._bitmap.value[word] >> bit) & 1 == 1

    def position(self, id_column: Column) -> Column:
        return pmod(xxhash64(id_column.cast("bigint")), self._words * 64)

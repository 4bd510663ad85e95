"""Aggregate word counts over a corpus and compute frequency thresholds."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

_ROWS_PER_FLUSH = 500_000


def combine_counts(tables: Iterable[pa.Table]) -> Iterator[list[pa.Array]]:
    """Yield partial sums of `n` grouped by all other columns, buffering a bounded row count."""
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += len(table)
        if num_rows >= _ROWS_PER_FLUSH:
            yield from _sum_counts(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield from _sum_counts(buffer)


def compute_count_thresholds(counts: DataFrame, *limits: int) -> list[int]:
    """For each limit, return the lowest threshold with at most `limit` rows of `n >= threshold`.

    Collects one row per distinct count to the driver, which is at most `sqrt(2 * sum(n))` rows.
    """
    histogram = sorted(counts.groupBy("n").agg(count("*")).collect(), reverse=True)

    def find_threshold(limit: int) -> int:
        for n, num_rows in histogram:
            limit -= num_rows
            if limit < 0:
                return n + 1
        return 1

    return [find_threshold(limit) for limit in limits]


def _sum_counts(tables: list[pa.Table]) -> Iterator[list[pa.Array]]:
    keys = [name for name in tables[0].column_names if name != "n"]
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return (batch.columns for batch in sums.select([*keys, "n_sum"]).to_batches())

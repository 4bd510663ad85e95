"""Skew-safe `lag` and `lead` for keys with too many rows for one task.

Rows are sorted within blocks of `time`. Blocks are calendar days by default, or the values of a
`block` expression that must be non-decreasing in `time`. Times must be unique within each key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lag, lead, to_date


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Add a column `name` containing `value` from the previous row with the same key."""
    return _with_neighbour(rows, keys, time, value, name, asc, block)


def with_next(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, name: str
) -> DataFrame:
    """Add a column `name` containing `value` from the next row with the same key."""
    return _with_neighbour(rows, keys, time, value, name, desc)


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    name: str,
    sort_order: Callable[[str], Column],
    block: Column | None = None,
) -> DataFrame:
    """Apply `lag` within each block, then across blocks using only their first and last rows."""
    block = to_date(time) if block is None else block
    block_window = Window.partitionBy(*keys, block).orderBy(sort_order(time))
    key_window = Window.partitionBy(*keys).orderBy(sort_order(time))
    lagged = rows.withColumns(
        {
            name: lag(value).over(block_window),
            "opens": lag(time).over(block_window).isNull(),
            "closes": lead(time).over(block_window).isNull(),
        }
    )
    first_rows = (
        lagged.filter(col("opens") | col("closes"))
        .withColumn(name, lag(value).over(key_window))
        .filter("opens")
    )
    return lagged.filter("not opens").unionByName(first_rows).drop("opens", "closes")

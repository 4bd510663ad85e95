"""Build HTML tables, sections and documents per key on the executors.

Output is assembled from fragments: rows with key columns, a sortable `position` and an `html`
string. Fragments are rendered in place, sorted globally and concatenated in blocks. Only the final
aggregation moves all blocks of a key to one task, because its result is a single value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from review_ledger.functions import markup

# A block holds up to 2**12 consecutive fragments from one partition.
_BLOCK_BITS = 12


def label_columns(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Rename the columns to `headers` by position."""
    _check_headers(headers, len(df.columns))
    return df.toDF(*headers)


def row_markup(df: DataFrame, columns: Sequence[Column | str]) -> Column:
    """Return an `html` column that renders each row as a `<tr>` element."""
    fields = df.select(*columns).schema
    cells = [
        markup.format_html_value(_to_column(c), field.dataType)
        for c, field in zip(columns, fields)
    ]
    return markup.table_row(cells).alias("html")


def with_position(sorted_df: DataFrame) -> DataFrame:
    """Add a `position` column that captures the sort order within and across partitions."""
    return sorted_df.withColumn("position", monotonically_increasing_id())


def concat_html_agg() -> Column:
    """Return an aggregate that concatenates a bounded number of fragments or blocks by position."""
    sorted_fragments = sort_array(collect_list(struct("position", "html")))
    return array_join(sorted_fragments["html"], "").alias("html")


def concat_fragments(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort fragments and concatenate them into one `html` value per key."""
    return concat_positioned_fragments(
        with_position(fragments.orderBy(*keys, "position", "html")), keys
    )


def concat_positioned_fragments(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate fragments into one `html` per key. Positions must come from `with_position`."""
    block = shiftright("position", _BLOCK_BITS).alias("block")
    blocks = fragments.groupBy(*keys, block).agg(concat_html_agg())
    return (
        blocks.withColumnRenamed("block", "position")
        .groupBy(*keys)
        .agg(concat_html_agg())
    )


def wrap_in_table(headers: Sequence[str]) -> Column:
    """Wrap the `html` column in a table element. A null value gives a header-only table."""
    return concat_ws(
        "", lit(markup.table_start(headers)), "html", lit(markup.TABLE_END)
    )


def html_table(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[Column | str],
    headers: Sequence[str],
    order_by: Sequence[Column | str],
    all_keys: DataFrame | None = None,
    *,
    few_rows: bool = False,
) -> DataFrame:
    """Render one sorted, escaped table per key in the `html` column. Null keys are supported.

    `order_by` accepts the same values as `DataFrame.orderBy`. If `all_keys` is given, the result
    has exactly one table for each of its rows and retains its other columns. Keys with no data
    get a header-only table.

    Set `few_rows` only if each key has at most a few thousand rows and `order_by` is ascending.
    Each table is then sorted locally, which saves two shuffles.
    """
    _check_headers(headers, len(columns))
    html = row_markup(df, columns)
    # A struct key makes the join null-safe, and grouping by it avoids another shuffle for the join.
    df = df.withColumn("table_key", struct(*keys))
    group_keys = keys if all_keys is None else ["table_key"]
    if few_rows:
        fragments = df.select(*group_keys, struct(*order_by).alias("position"), html)
        bodies = fragments.groupBy(*group_keys).agg(concat_html_agg())
    else:
        # Break ties on the cell values so the order is deterministic across task retries.
        fragments = df.orderBy(*keys, *order_by, *columns).select(*group_keys, html)
        bodies = concat_positioned_fragments(with_position(fragments), group_keys)
    if all_keys is not None:
        bodies = all_keys.join(bodies, struct(*keys) == col("table_key"), "left")
        bodies = bodies.drop("table_key")
    return bodies.withColumn("html", wrap_in_table(headers))


def html_section(tables: DataFrame, title: Column | str, section_no: int) -> DataFrame:
    """Prepend a heading to each table and add `section_no`. `title` is treated as raw HTML."""
    html = concat(markup.heading(3, lit(title)), "html")
    other_columns = [name for name in tables.columns if name != "html"]
    return tables.select(
        *other_columns, lit(section_no).alias("section_no"), html.alias("html")
    )


def _check_headers(headers: Sequence[str], column_count: int) -> None:
    if len(headers) != column_count:
        raise ValueError(
            f"{len(headers)} headers for {column_count} columns: {list(headers)}"
        )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column

"""Reports on legacy dumps of the review table, stored as raw lines of database client output.

The input is `export_lines`, which may contain duplicate lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnull,
    lit,
    max_by,
    nullif,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructType

from review_ledger.functions import cells, markup
from review_ledger.functions.dates import quarter_start
from review_ledger.operators import html
from review_ledger.operators.joins import SkewedKey
from review_ledger.sources import tsv
from review_ledger.sources.tables import REVIEW_VALUE_COLUMNS, REVIEW_VALUES_SCHEMA

DUMP_SCHEMA = f"name string, review_id bigint, {REVIEW_VALUES_SCHEMA}, remark string"
DUMP_HEADERS = (
    "Name",
    "Review",
    "Reviewer",
    "Add-on",
    "Time",
    "Risk",
    "Points",
    "Remark",
)

_HEADER_LINE_NO = 1

# Each file is rendered in blocks of 2**12 lines.
_BLOCK_BITS = 12


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into `line_status` and the columns of `DUMP_SCHEMA`.

    A line without a review ID is marked `bad_value`. Parsed values are null unless a line is `ok`.
    """
    return (
        _parse_tsv_lines(lines.filter(_is_data_line()))
        .withColumn("values", when(col("line_status") == tsv.OK, col("values")))
        .select(*lines.columns, "line_status", "values.*")
    )


def render_dump_tables(lines: DataFrame) -> DataFrame:
    """Render each file as an HTML table in line order, skipping lines with the wrong cell count.

    Blocks of lines are sorted and concatenated in parallel, so the final task for a large file
    only has to concatenate the blocks.
    """
    # HTML entities never contain tabs, so the whole line can be escaped before splitting.
    escaped_cells = cells.split_cells(markup.escape(col("raw_line")))
    cell_values = [
        nullif(get("cells", i), lit(cells.NULL_CELL)) for i in range(len(DUMP_HEADERS))
    ]
    is_renderable = _is_data_line() & (size("cells") == len(DUMP_HEADERS))
    rendered_line = struct(
        "line_no", when(is_renderable, markup.table_row(cell_values)).alias("html")
    )
    blocks = (
        lines.withColumn("cells", escaped_cells)
        .withColumn("line", rendered_line)
        .groupBy("file_id", shiftright("line_no", _BLOCK_BITS).alias("position"))
        .agg(sort_array(collect_set("line")).alias("lines"))
    )
    return (
        blocks.select(
            "file_id",
            "position",
            array_join("lines.html", "").alias("html"),
            size(array_compact("lines.html")).alias("shown"),
            size(array_remove("lines.line_no", _HEADER_LINE_NO)).alias("data_lines"),
        )
        .groupBy("file_id")
        .agg(
            F.sum("shown").alias("shown_lines"),
            F.sum(col("data_lines") - col("shown")).alias("skipped_lines"),
            html.concat_html_agg(),
        )
        .withColumn("html", html.wrap_in_table(DUMP_HEADERS))
    )


def quarterly_contributions(lines: DataFrame) -> DataFrame:
    """Aggregate points and review counts per quarter and reviewer.

    Reviews are deduplicated by keeping the latest valid line, ordered by `file_id` and then
    `line_no`. The reviewer name comes from the latest remaining line in each group.
    """
    line_struct = struct(
        "file_id", "line_no", "name", "reviewer_id", "reviewed_at", "points"
    )
    latest_reviews = (
        parse_dump_lines(lines)
        .filter(col("line_status") == tsv.OK)
        .groupBy("review_id")
        .agg(F.max(line_struct).alias("line"))
        .select("line.*")
    )
    return (
        latest_reviews.dropna(subset=["reviewer_id", "reviewed_at"])
        .groupBy(quarter_start("reviewed_at").alias("quarter_start"), "reviewer_id")
        .agg(
            max_by("name", struct("file_id", "line_no")).alias("name"),
            zeroifnull(F.sum("points")).alias("points"),
            count("*").alias("addons_reviewed"),
        )
    )


def reconcile_dumps(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each file's unchanged, changed, missing and malformed lines against `reviews`."""
    parsed_lines = _parse_tsv_lines(lines).select(
        "file_id", "line_no", "line_status", "values.*"
    )
    current_reviews = reviews.select(
        "review_id", struct(*REVIEW_VALUE_COLUMNS).alias("current")
    )
    # Hot key detection only needs the review ID, so avoid parsing the full line.
    id_cell = get(split("raw_line", cells.SEPARATOR, 3), 1)
    review_ids = lines.select(cells.typed_value(id_cell, LongType()).alias("review_id"))
    review_key = SkewedKey(review_ids, ["review_id"], spread_by=["file_id", "line_no"])
    joined_df = review_key.join(
        parsed_lines.drop("name", "remark").distinct(), current_reviews, "left"
    )
    outcome = (
        when(~_is_data_line(), "header")
        .when(col("line_status") != tsv.OK, "damaged")
        .when(isnull("current"), "missing")
        .when(struct(*REVIEW_VALUE_COLUMNS) == col("current"), "same")
        .otherwise("changed")
    )
    return (
        joined_df.withColumn("outcome", outcome)
        .groupBy("file_id")
        .agg(
            *(
                count_if(col("outcome") == name).alias(f"{name}_lines")
                for name in ("same", "changed", "missing", "damaged")
            )
        )
    )


def _is_data_line() -> Column:
    return col("line_no") != _HEADER_LINE_NO


def _parse_tsv_lines(lines: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(DUMP_SCHEMA)
    schema["review_id"].nullable = False
    return tsv.parse_lines(lines, "raw_line", schema)

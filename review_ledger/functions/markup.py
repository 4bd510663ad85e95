"""HTML rendering for table cells, rows and headings.

Data values are always escaped. Caller-supplied titles are treated as markup, since they contain
HTML entities.
"""

import html
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    format_number,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
)

TABLE_END = "</table>\n"

# Characters to escape. The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

# Spark may use scientific notation for decimals with a larger scale than this.
_PLAIN_DECIMAL_PLACES = 6

# Enough decimal places to reach the last significant digit of any double.
_DOUBLE_PLACES = 325


def escape(text: Column) -> Column:
    """Escape text for HTML. Null becomes an empty string."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return coalesce(text, lit(""))


def format_html_value(value: Column, data_type: DataType) -> Column:
    """Format a value of any type as HTML. Numbers never use scientific notation."""
    text = value.cast("string")
    match data_type:
        case DecimalType(scale=scale) if scale > _PLAIN_DECIMAL_PLACES:
            return translate(format_number(value, scale), ",", "")
        case FloatType() | DoubleType():
            fixed_point = format_string(f"%.{_DOUBLE_PLACES}f", text.cast("double"))
            trimmed = regexp_replace(fixed_point, r"(\.[0-9]+?)0*$", "$1")
            return when(text.contains("E"), trimmed).otherwise(text)
        case NumericType() | DateType() | BooleanType():
            return text
    return escape(text)


def format_decimal(number: Column, data_type: DataType, places: int) -> Column:
    """Format a number to `places` decimals, rounding half away from zero, with no negative zero.

    Doubles are first rounded to 15 significant digits, so that floating-point error does not
    change how an exact tie in a mean is rounded.
    """
    if not isinstance(data_type, NumericType):
        raise ValueError(f"only numbers have decimals, not {data_type.simpleString()}")
    decimal_type = DecimalType(38, places)
    as_double = number.cast("string").cast("double")
    if isinstance(data_type, FloatType | DoubleType):
        number = format_string("%.14e", as_double)
    overflow_fallback = when(
        isnotnull(as_double), format_string(f"%.{places}f", as_double)
    )
    return coalesce(
        format_html_value(number.try_cast(decimal_type), decimal_type),
        overflow_fallback,
    )


def format_two_decimals(number: Column) -> Column:
    """Round half away from zero to a decimal, which prints two places and has no negative zero."""
    return number.cast("decimal(38,2)")


def heading(level: int, markup: Column) -> Column:
    return concat(lit(f"<h{level}>"), markup, lit(f"</h{level}>"))


def table_start(headers: Sequence[str]) -> str:
    """Return the opening tag and header row of a table."""
    cells = "".join(
        f"<th>{html.escape(header, quote=False)}</th>" for header in headers
    )
    return f"<table>\n<tr>{cells}</tr>\n"


def table_row(cells: Sequence[Column]) -> Column:
    """Build a table row from cells that are already HTML. Null cells are rendered empty."""
    joined = array_join(array(*cells), "</td><td>", "")
    return concat(lit("<tr><td>"), joined, lit("</td></tr>\n"))


def inline_styles(document: Column, styles: Mapping[str, str]) -> Column:
    """Inline CSS declarations as `style` attributes, for email clients that strip style blocks.

    `styles` maps a tag name to its declarations. Those under `td:first-child` are added to the
    first cell of each row. Data is escaped, so only real tags can match.
    """

    def build_styled_tag(tag: str, *selectors: str) -> str:
        declarations = " ".join(styles[name] for name in selectors if name in styles)
        return f'<{tag} style="{html.escape(declarations)}">'

    first_cell = "td:first-child"
    tags = [selector for selector in styles if selector != first_cell]
    if unsupported := [tag for tag in tags if not tag.isalnum()]:
        raise ValueError(
            f"only tag names and {first_cell} can be styled, not {unsupported}"
        )

    replacements = {}
    if first_cell in styles:
        replacements["<tr><td>"] = "<tr>" + build_styled_tag("td", "td", first_cell)
    replacements |= {f"<{tag}>": build_styled_tag(tag, tag) for tag in tags}
    for plain_tag, styled_tag in replacements.items():
        document = replace(document, lit(plain_tag), lit(styled_tag))
    return document

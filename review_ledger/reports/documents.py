"""Render the weekly report as an HTML document for one or more report dates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    format_string,
    get,
    lit,
    negative,
    posexplode,
    regexp_extract,
    sort_array,
    transform,
    when,
)

from review_ledger.functions import markup
from review_ledger.functions.bands import DEFAULT_BANDS, RiskBands
from review_ledger.functions.dates import quarter_label, week_label
from review_ledger.functions.measures import (
    MIN_REVIEWS,
    exact_average_risk,
    reviewer_group,
)
from review_ledger.operators.accounts import with_accounts
from review_ledger.operators.html import concat_fragments, row_markup
from review_ledger.operators.periods import (
    ReportDates,
    create_report_dates_df,
    distinct_dates,
)
from review_ledger.operators.tallies import sum_metrics, sums
from review_ledger.reports import weekly
from review_ledger.reports.scripted import ScriptedSection, section_fragments
from review_ledger.sources.documents import read_report_chunks
from review_ledger.sources.files import materialize

# Minimal styles for emailed reports: names are left-aligned and numbers right-aligned.
MAIL_STYLES = {
    "h1": "font: bold 22px sans-serif;",
    "h2": "font: 16px sans-serif;",
    "h3": "font: bold 15px sans-serif;",
    "table": "font: 14px sans-serif; border-collapse: collapse;",
    "th": "padding: 2px 10px; border-bottom: 1px solid gray;",
    "td": "padding: 2px 10px; text-align: right;",
    "td:first-child": "text-align: left;",
}


@dataclass(frozen=True)
class ReportOptions:
    """Content and styling options for a report.

    `css` is written to the style block, and `inline_styles` are applied to individual tags (see
    `markup.inline_styles`). `to_date` ends the quarterly table on the day before the report date.
    `added_sections` are appended after the built-in sections, and their SQL can reference `tables`.
    """

    title: str = "Weekly Add-on Reviews Report"
    css: str = ""
    inline_styles: Mapping[str, str] = field(default_factory=dict)
    min_reviews: int = MIN_REVIEWS
    bands: RiskBands = DEFAULT_BANDS
    to_date: bool = False
    added_sections: Sequence[ScriptedSection] = ()
    tables: Mapping[str, DataFrame] = field(default_factory=dict)


DEFAULT_OPTIONS = ReportOptions()


@dataclass(frozen=True)
class _ReportSection:
    """A titled table of `rows`. `cells` maps headers to columns; `order_by` takes integer keys."""

    title: Column
    rows: DataFrame
    cells: Mapping[str, Column | str]
    order_by: Sequence[Column | str]


def render_report_documents(
    reviews: DataFrame,
    reviewers: DataFrame,
    as_of: ReportDates,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one (`as_of`, `html`) row per report date, even if its periods have no reviews."""
    return concat_fragments(
        render_report_fragments(reviews, reviewers, as_of, options), ["as_of"]
    )


def render_report_fragments(
    reviews: DataFrame,
    reviewers: DataFrame,
    as_of: ReportDates,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Render reports as whole-line HTML fragments that can be published without concatenation."""
    spark = reviews.sparkSession
    report_dates = distinct_dates(as_of)
    sections = _build_sections(reviews, reviewers, report_dates, options)
    fragment_dfs = [
        _build_layout_fragments(
            create_report_dates_df(spark, report_dates), sections, options
        )
    ]
    for index, section in enumerate(sections):
        row_html = row_markup(section.rows, [*section.cells.values()])
        fragment_dfs.append(
            section.rows.select(
                "as_of", _fragment_position(2 * index + 1, *section.order_by), row_html
            )
        )
    for report_date in report_dates if options.added_sections else ():
        added_fragments = section_fragments(
            spark, options.added_sections, options.tables, {"as_of": report_date}
        )
        position = _fragment_position(2 * len(sections) + col("section_no"), "position")
        fragment_dfs.append(added_fragments.select(lit(report_date), position, "html"))
    styled_html = markup.inline_styles(col("html"), options.inline_styles)
    return reduce(DataFrame.union, fragment_dfs).withColumn("html", styled_html)


def summarize_published_reports(spark: SparkSession, path: str) -> DataFrame:
    """Return each published report's week label and the data row count of each built-in section.

    Documents are read in chunks of one table row. A section's row count is the number of chunks
    between two layout chunks, so only the few layout chunk positions need to be shuffled.
    """
    is_layout = ~col("html").startswith("<tr")
    label = when(is_layout, regexp_extract("html", "<h2[^>]*>(.*?)</h2>", 1))
    split_stats = (
        read_report_chunks(spark, path, "</tr>\n")
        .groupBy("as_of", "split")
        .agg(
            count("*").alias("pieces"),
            F.max("piece_no").alias("last"),
            collect_list(when(is_layout, col("piece_no"))).alias("frames"),
            F.max(label).alias("week_label"),
        )
    )
    split_offset = F.sum("pieces").over(
        Window.partitionBy("as_of").orderBy("split")
    ) - col("last")
    global_positions = transform("frames", lambda chunk_no: chunk_no + col("shift"))
    layout_positions = sort_array(flatten(collect_list(global_positions)))
    count_columns = ("weekly_rows", "ratio_rows", "risk_rows", "quarter_rows")
    row_counts = [
        (get(layout_positions, i + 1) - get(layout_positions, i) - 1).alias(name)
        for i, name in enumerate(count_columns)
    ]
    return (
        split_stats.withColumn("shift", split_offset)
        .groupBy("as_of")
        .agg(F.max("week_label").alias("week_label"), *row_counts)
    )


def _build_sections(
    reviews: DataFrame,
    reviewers: DataFrame,
    report_dates: ReportDates,
    options: ReportOptions,
) -> list[_ReportSection]:
    weekly_totals = _aggregate_reviewer_weeks(
        reviews, reviewers, report_dates, options.bands
    )
    band_counts = weekly_totals.select(
        "as_of", "is_staff", posexplode("per_band").alias("band_no", "review_count")
    ).filter(col("review_count") > 0)
    risk_cells = {
        "Total Risk": markup.format_two_decimals(col("risk_sum")),
        "Average Risk": markup.format_two_decimals(exact_average_risk()),
    }
    count_cell = {"Add-ons Reviewed": "review_count"}
    order_by_points_desc = [negative("points"), "reviewer_id"]
    return [
        _ReportSection(
            title=lit(f"Weekly Contributions, {options.min_reviews} Reviews or More"),
            rows=weekly_totals.filter(col("review_count") >= options.min_reviews),
            cells={
                "Name": "name",
                "Staff": "is_staff",
                **risk_cells,
                "Points": "points",
                **count_cell,
            },
            order_by=order_by_points_desc,
        ),
        _ReportSection(
            title=lit("Volunteer Contribution Ratio"),
            rows=sum_metrics(weekly_totals, "as_of", "is_staff"),
            cells={"Group": reviewer_group(), **risk_cells, **count_cell},
            order_by=[when(col("is_staff"), 1).otherwise(2)],
        ),
        _ReportSection(
            title=lit("Risk Profiles Reviewed"),
            rows=weekly.count_by_risk_band(band_counts, options.bands),
            cells={
                "Risk Category": "risk_category",
                "All Reviewers": "all_reviewers",
                "Volunteers": "volunteers",
            },
            order_by=["band_no"],
        ),
        _ReportSection(
            title=format_string(
                "Quarterly contributions (%s)", quarter_label(col("as_of"))
            ),
            rows=weekly.quarterly_contributions(
                reviews, reviewers, report_dates, to_date=options.to_date
            ),
            cells={
                "Name": "name",
                "Points": "points",
                "Add-ons Reviewed": "addons_reviewed",
            },
            order_by=order_by_points_desc,
        ),
    ]


def _aggregate_reviewer_weeks(
    reviews: DataFrame,
    reviewers: DataFrame,
    report_dates: ReportDates,
    bands: RiskBands,
) -> DataFrame:
    """Materialize totals and band counts per date and reviewer for the three weekly tables."""
    band_no = col("band_no")
    band_counts = array(*(count_if(band_no == i) for i in range(len(bands.categories))))
    totals = (
        weekly.get_weekly_metrics(reviews, report_dates)
        .withColumn("band_no", bands.band_no())
        .groupBy("as_of", "reviewer_id")
        .agg(*sums(), band_counts.alias("per_band"))
    )
    return materialize(with_accounts(totals, reviewers), "reviewer-weeks")


def _build_layout_fragments(
    dates_df: DataFrame, sections: Sequence[_ReportSection], options: ReportOptions
) -> DataFrame:
    """Build each report date's layout: the HTML before, between and after the data rows."""
    document_header = concat(
        lit(f"<style>{options.css}</style>\n<h1>{options.title}</h1>\n"),
        markup.heading(2, week_label(col("as_of"))),
        lit("\n"),
    )
    table_end = lit(markup.TABLE_END)
    section_headers = [
        concat(
            table_end if index else document_header,
            markup.heading(3, section.title),
            lit(markup.table_start([*section.cells])),
        )
        for index, section in enumerate(sections)
    ]
    fragments = dates_df.select(
        "as_of", posexplode(array(*section_headers, table_end)).alias("n", "html")
    )
    return fragments.select("as_of", _fragment_position(2 * col("n")), "html")


def _fragment_position(part_no: Column | int, *order_by: Column | str) -> Column:
    """Build a fragment's sort key. `part_no` is even for layout fragments and odd for data rows."""
    return array(lit(part_no), *order_by).cast("array<bigint>").alias("position")

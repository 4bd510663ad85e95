"""Small HTML pages, one per add-on or per reviewer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_if, desc, lit, to_date

from review_ledger.functions import markup
from review_ledger.functions.bands import DEFAULT_BANDS, RiskBands
from review_ledger.functions.dates import quarter_label
from review_ledger.operators.accounts import with_staff_flag
from review_ledger.operators.html import html_section, html_table
from review_ledger.operators.joins import lookup_join
from review_ledger.operators.periods import quarter_periods, filter_to_period_range
from review_ledger.operators.tallies import aggregate_reviews


def render_addon_reviewer_tables(
    reviews: DataFrame, reviewers: DataFrame, addons: DataFrame
) -> DataFrame:
    """Render an HTML table of each add-on's reviewers, sorted by points in descending order."""
    contributions = lookup_join(
        aggregate_reviews(reviews, "addon_id", "reviewer_id"),
        reviewers.select("reviewer_id", "name"),
        ["reviewer_id"],
        spread_by=["addon_id"],
    )
    return html_table(
        contributions,
        keys=["addon_id"],
        columns=["name", "points", "review_count"],
        headers=["Name", "Points", "Reviews"],
        order_by=[desc("points"), "reviewer_id"],
        all_keys=addons.select("addon_id"),
    )


def render_addon_risk_sections(
    reviews: DataFrame,
    reviewers: DataFrame,
    addons: DataFrame,
    bands: RiskBands = DEFAULT_BANDS,
) -> DataFrame:
    """Render an HTML section for each add-on with its title and review counts by risk category."""
    band_counts = (
        with_staff_flag(reviews, reviewers)
        .groupBy("addon_id", bands.band_no().alias("band_no"))
        .agg(
            count("*").alias("everyone"), count_if(~col("is_staff")).alias("volunteers")
        )
    )
    html_tables = html_table(
        band_counts,
        keys=["addon_id"],
        columns=[bands.category(), "everyone", "volunteers"],
        headers=["Risk Category", "All Reviewers", "Volunteers"],
        order_by=["band_no"],
        all_keys=addons.select("addon_id", "title"),
        few_rows=True,
    )
    return html_section(html_tables, markup.escape(col("title")), section_no=1).drop(
        "title"
    )


def render_reviewer_statements(
    reviews: DataFrame, reviewers: DataFrame, as_of: date
) -> DataFrame:
    """Render an HTML statement of each reviewer's daily totals for the quarter of `as_of`."""
    daily_totals = aggregate_reviews(
        filter_to_period_range(reviews, quarter_periods(as_of)),
        "reviewer_id",
        to_date("reviewed_at").alias("review_date"),
    )
    html_tables = html_table(
        daily_totals,
        keys=["reviewer_id"],
        columns=["review_date", "points", "review_count"],
        headers=["Day", "Points", "Add-ons Reviewed"],
        order_by=["review_date"],
        all_keys=reviewers.select("reviewer_id", "name"),
        few_rows=True,
    )
    title = concat(
        markup.escape(col("name")), lit(" ("), quarter_label(lit(as_of)), lit(")")
    )
    return html_section(html_tables, title, section_no=1).select("reviewer_id", "html")

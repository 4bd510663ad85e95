"""HTML jobs: current and historical weekly reports, scripted sections and reviewer statements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from review_ledger.maintenance import publishing, schedule
from review_ledger.operators import html
from review_ledger.operators.periods import ReportDates, distinct_dates, run_dates
from review_ledger.plans.calendar import CALENDAR_CTE
from review_ledger.plans.defaults import DEFAULT_REPORT_DATE, SCHEDULED_DATES
from review_ledger.plans.shared_sql import (
    COUNTED_REVIEWS_CTE,
    ALL_WEEKS_CTES,
    MERGED_REVIEWS_CTE,
    SINGLE_WEEK_CTES,
    POINTS_AGGREGATE,
)
from review_ledger.reports import documents, pages, scripted, weekly
from review_ledger.reports.documents import MAIL_STYLES, ReportOptions
from review_ledger.sources.documents import read_reports
from review_ledger.sources.files import new_scratch_path
from review_ledger.sources.tables import Source, InputTables


def _escaped_text_sql(value: str) -> str:
    """Build a SQL expression that casts `value` to HTML-escaped text."""
    text_sql = f"coalesce(({value})::VARCHAR, '')"
    return (
        f"replace(replace(replace({text_sql}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )


def _html_table_sql(cells: dict[str, str], rows: str, order_by: str) -> str:
    """Build SQL that renders `rows` (a FROM clause) as an HTML table.

    `cells` maps each column header to its SQL expression.
    """
    header_html = "".join(f"<th>{header}</th>" for header in cells)
    cells_sql = " || ".join(
        f"'<td>' || {_escaped_text_sql(value)} || '</td>'" for value in cells.values()
    )
    body_sql = f"SELECT string_agg('<tr>' || {cells_sql} || '</tr>\n', '' ORDER BY {order_by}) FROM {rows}"
    return f"'<table>\n<tr>{header_html}</tr>\n' || coalesce(({body_sql}), '') || '</table>\n'"


# Mean risk is rounded to two decimal places using integer arithmetic.
_FIGURES = f"""{POINTS_AGGREGATE}, count(*) AS reviews, sum(risk) AS total,
    sign(total) * ((abs(total * 200)::HUGEINT + count(risk)) // (2 * count(risk))) * 0.01 AS mean"""
_RISK_CELLS = {"Total Risk": "total", "Average Risk": "mean"}
_WORK_CELLS = {"Points": "points", "Add-ons Reviewed": "reviews"}
_LIST_CELLS = {"Name": "name", "Staff": "is_staff", **_RISK_CELLS, **_WORK_CELLS}


def _documents_sql(week_ctes: str, quarter_condition: str = "true") -> str:
    """Build SQL that renders the HTML report for each date."""
    date_filter = "WHERE as_of = calendar.as_of"
    points_order = "points DESC, reviewer_id"
    group_cells = {
        "Group": "reviewer_group",
        **_RISK_CELLS,
        "Add-ons Reviewed": "reviews",
    }
    band_cells = {
        "Risk Category": "risk_category",
        "All Reviewers": "reviews",
        "Volunteers": "others",
    }
    return f"""
WITH {week_ctes}, {CALENDAR_CTE},
listed AS (
    SELECT as_of, reviewer_id, name, is_staff, {_FIGURES}
    FROM week GROUP BY as_of, reviewer_id, name, is_staff HAVING count(*) >= 5
),
sides AS (SELECT as_of, reviewer_group, {_FIGURES} FROM week GROUP BY as_of, reviewer_group),
bands AS (
    SELECT as_of, band_no, risk_category, count(*) AS reviews,
        count(*) FILTER (NOT is_staff) AS others
    FROM week GROUP BY ALL
),
standings AS (
    SELECT as_of, reviewer_id, name, {POINTS_AGGREGATE}, count(*) AS reviews
    FROM dates JOIN counted ON quarter_start = date_trunc('quarter', as_of) AND {quarter_condition}
    GROUP BY ALL
)
SELECT as_of,
    '<style></style>\n<h1>Weekly Add-on Reviews Report</h1>\n<h2>' || week_label || '</h2>\n'
    || '<h3>Weekly Contributions, 5 Reviews or More</h3>'
    || {_html_table_sql(_LIST_CELLS, f"listed {date_filter}", points_order)}
    || '<h3>Volunteer Contribution Ratio</h3>'
    || {_html_table_sql(group_cells, f"sides {date_filter}", "reviewer_group")}
    || '<h3>Risk Profiles Reviewed</h3>'
    || {_html_table_sql(band_cells, f"bands {date_filter}", "band_no")}
    || '<h3>Quarterly contributions (' || quarter_label || ')</h3>'
    || {_html_table_sql({"Name": "name", **_WORK_CELLS}, f"standings {date_filter}", points_order)} AS html
FROM calendar
"""


def _publish_and_read_report(
    tables: InputTables, as_of: date, output: str | None, options: ReportOptions
) -> DataFrame:
    output = output or new_scratch_path(tables.spark, "reports")
    publishing.publish_reports(
        tables["reviews"], tables["reviewers"], as_of, output, options
    )
    published_df = read_reports(tables.spark, output)
    return published_df.filter(published_df.as_of == as_of)


def weekly_report(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Validate the input tables, publish the HTML report for `as_of`, and read it back."""
    return _publish_and_read_report(
        InputTables(spark, source, checked=True), as_of, output, ReportOptions()
    )


WEEKLY_REPORT_SQL = _documents_sql(SINGLE_WEEK_CTES)


def mail_report(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the report for `as_of` with inline CSS, which email clients preserve."""
    options = ReportOptions(inline_styles=MAIL_STYLES)
    return _publish_and_read_report(
        InputTables(spark, source, checked=True), as_of, output, options
    )


def configured_report(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_REPORT_DATE,
    output: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Publish the report for `as_of`, appending the sections defined in a TOML config."""
    tables = InputTables(spark, source, checked=True)
    sections = scripted.read_sections(
        spark, config or scripted.packaged_script("added_sections.toml")
    )
    return _publish_and_read_report(
        tables, as_of, output, ReportOptions(added_sections=sections, tables=tables)
    )


_PERMISSION_CELLS = {"Permission": "permission", **_RISK_CELLS, "Reviews": "reviews"}
CONFIGURED_REPORT_SQL = f"""
WITH report AS ({WEEKLY_REPORT_SQL}), {SINGLE_WEEK_CTES},
busiest AS (
    SELECT reviewer_id, name, is_staff, {_FIGURES}
    FROM week GROUP BY reviewer_id, name, is_staff HAVING count(*) >= 10
),
permitted AS (
    SELECT permission, {_FIGURES}
    FROM reviews
    JOIN (SELECT addon_id, unnest(list_distinct(permissions)) AS permission FROM addons)
        USING (addon_id)
    WHERE reviewed_at < DATE '{DEFAULT_REPORT_DATE}' GROUP BY permission
)
SELECT as_of, html
    || '<h3>Weekly Contributions, 10 Reviews or More</h3>'
    || {_html_table_sql(_LIST_CELLS, "busiest", "points DESC, reviewer_id")}
    || '<h3>Risk by Permission</h3>'
    || {_html_table_sql(_PERMISSION_CELLS, "permitted", "reviews DESC, permission")} AS html
FROM report
"""


def scheduled_report_run(
    spark: SparkSession,
    source: Source,
    as_of: ReportDates = SCHEDULED_DATES,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load the store up to each date and publish that date's report from it."""
    tables = InputTables(spark, source, checked=True)
    store = store or new_scratch_path(spark, "review-store")
    output = output or new_scratch_path(spark, "reports")
    for report_date in distinct_dates(as_of):
        schedule.run_scheduled(tables, store, report_date, output)
    return read_reports(spark, output)


def _scheduled_run_sql(as_of: date) -> str:
    """Build the report SQL over a point-in-time snapshot of the tables at the start of `as_of`."""
    week_ctes = SINGLE_WEEK_CTES.replace(str(DEFAULT_REPORT_DATE), str(as_of))
    return _documents_sql(f"""
reviews AS (
    WITH reviews AS (SELECT * FROM main.reviews WHERE recorded_at < '{as_of}'),
    review_changes AS (SELECT * FROM main.review_changes WHERE changed_at < '{as_of}'),
    {MERGED_REVIEWS_CTE} SELECT * FROM merged
),
reviewers AS (
    SELECT reviewer_id, name, is_staff FROM (
        SELECT * FROM main.reviewers UNION ALL BY NAME
        SELECT * FROM reviewer_changes WHERE changed_at < '{as_of}'
    )
    QUALIFY row_number() OVER (
        PARTITION BY reviewer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
), {week_ctes}""")


SCHEDULED_REPORT_RUN_SQL = " UNION ALL ".join(
    f"({_scheduled_run_sql(report_date)})" for report_date in SCHEDULED_DATES
)


def report_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Regenerate the report for each past report date, using only reviews before that date."""
    tables = InputTables(spark, source)
    report_dates = run_dates(tables["report_runs"])
    options = ReportOptions(to_date=True)
    return documents.render_report_documents(
        tables["reviews"], tables["reviewers"], report_dates, options
    )


REPORT_DOCUMENTS_SQL = _documents_sql(ALL_WEEKS_CTES, "review_date < as_of")


def write_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill missing reports, republish the latest, and summarize the published reports."""
    tables = InputTables(spark, source)
    reviews = tables["reviews"]
    reviewers = tables["reviewers"]
    output = output or new_scratch_path(spark, "reports")
    report_dates = run_dates(tables["report_runs"])
    publishing.publish_reports(
        reviews, reviewers, report_dates, output, only_missing=True
    )
    publishing.publish_reports(reviews, reviewers, report_dates[-1:], output)
    return documents.summarize_published_reports(spark, output)


WRITE_REPORTS_SQL = f"""
WITH {ALL_WEEKS_CTES}, {CALENDAR_CTE},
listed AS (SELECT as_of FROM week GROUP BY as_of, reviewer_id HAVING count(*) >= 5)
SELECT as_of, week_label,
    (SELECT count(*) FROM listed WHERE as_of = calendar.as_of) AS weekly_rows,
    (SELECT count(DISTINCT is_staff) FROM week WHERE as_of = calendar.as_of) AS ratio_rows,
    (SELECT count(DISTINCT band_no) FROM week WHERE as_of = calendar.as_of) AS risk_rows,
    (SELECT count(DISTINCT reviewer_id) FROM counted WHERE quarter_start = calendar.quarter_start)
        AS quarter_rows
FROM calendar
"""


def stale_report_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Find reports made stale by late-arriving reviews and republish only those."""
    tables = InputTables(spark, source)
    output = output or new_scratch_path(spark, "reports")
    return publishing.refresh_stale_reports(
        tables["reviews"], tables["reviewers"], tables["report_runs"], output
    )


STALE_REPORT_REFRESH_SQL = f"""
WITH {COUNTED_REVIEWS_CTE}, runs AS (SELECT as_of, max(ran_at) AS last_ran_at FROM report_runs GROUP BY ALL)
SELECT as_of, last_ran_at,
    count(*) FILTER (review_date >= as_of - 7) AS late_in_week,
    count(*) FILTER (quarter_start = date_trunc('quarter', as_of)) AS late_in_quarter,
    late_in_week + late_in_quarter > 0 AS remade
FROM runs LEFT JOIN counted ON recorded_at > last_ran_at AND review_date < as_of
GROUP BY as_of, last_ran_at
"""


def scripted_report(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_REPORT_DATE,
    config: str | None = None,
) -> DataFrame:
    """Render the sections defined in a TOML config, each from its own SQL file."""
    sections = scripted.read_sections(
        spark, config or scripted.packaged_script("sections.toml")
    )
    return scripted.scripted_sections(
        spark, sections, InputTables(spark, source), {"as_of": as_of}
    )


SCRIPTED_REPORT_SQL = f"""
WITH week AS (
    SELECT * FROM reviews
    WHERE reviewed_at >= DATE '{DEFAULT_REPORT_DATE}' - 7 AND reviewed_at < DATE '{DEFAULT_REPORT_DATE}'
),
per_day AS (SELECT reviewed_at::DATE AS review_date, count(*) AS n FROM week GROUP BY ALL),
busy AS (
    SELECT addon_id, title, count(*) AS n FROM week JOIN addons USING (addon_id)
    GROUP BY ALL HAVING n >= 5
)
SELECT 1 AS section_no, 'Reviews by Day' AS title, '<h3>Reviews by Day</h3>'
    || {_html_table_sql({"Day": "review_date", "Reviews": "n"}, "per_day", "review_date")} AS html
UNION ALL
SELECT 2, 'Busiest Add-ons', '<h3>Busiest Add-ons</h3>'
    || {_html_table_sql({"Title": "title", "Reviews": "n"}, "busy", "n DESC, addon_id")}
"""


def label_columns(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return quarterly contributions with display column names for spreadsheet export."""
    tables = InputTables(spark, source)
    quarterly_df = weekly.quarterly_contributions(
        tables["reviews"], tables["reviewers"], as_of
    )
    return html.label_columns(
        quarterly_df, ["Date", "Reviewer", "Name", "Points", "Add-ons Reviewed"]
    )


LABEL_COLUMNS_SQL = f"""
WITH {SINGLE_WEEK_CTES}
SELECT as_of AS "Date", reviewer_id AS "Reviewer", name AS "Name",
    coalesce(sum(points), 0)::BIGINT AS "Points", count(*) AS "Add-ons Reviewed"
FROM dates JOIN counted ON quarter_start = date_trunc('quarter', as_of)
GROUP BY ALL
"""


def html_table(spark: SparkSession, source: Source) -> DataFrame:
    """Render an HTML table of reviewers for each add-on."""
    tables = InputTables(spark, source)
    return pages.render_addon_reviewer_tables(
        tables["reviews"], tables["reviewers"], tables["addons"]
    )


_ADDON_REVIEWERS = _html_table_sql(
    {"Name": "name", "Points": "points", "Reviews": "n"},
    "totals WHERE addon_id = addons.addon_id",
    "points DESC, reviewer_id",
)
HTML_TABLE_SQL = f"""
WITH {COUNTED_REVIEWS_CTE}, totals AS (
    SELECT addon_id, reviewer_id, name, {POINTS_AGGREGATE}, count(*) AS n FROM counted GROUP BY ALL
)
SELECT addon_id, {_ADDON_REVIEWERS} AS html FROM addons
"""


def html_section(spark: SparkSession, source: Source) -> DataFrame:
    """Render an HTML section for each add-on with its title and review counts by risk category."""
    tables = InputTables(spark, source)
    return pages.render_addon_risk_sections(
        tables["reviews"], tables["reviewers"], tables["addons"]
    )


_ADDON_RISKS = _html_table_sql(
    {
        "Risk Category": "risk_category",
        "All Reviewers": "n",
        "Volunteers": "volunteers",
    },
    "bands WHERE addon_id = addons.addon_id",
    "band_no",
)
HTML_SECTION_SQL = f"""
WITH {COUNTED_REVIEWS_CTE}, bands AS (
    SELECT addon_id, band_no, risk_category, count(*) AS n,
        count(*) FILTER (NOT is_staff) AS volunteers
    FROM counted GROUP BY ALL
)
SELECT addon_id, 1 AS section_no,
    '<h3>' || {_escaped_text_sql("title")} || '</h3>' || {_ADDON_RISKS} AS html
FROM addons
"""


def reviewer_statements(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish a quarterly statement with daily totals for each reviewer."""
    tables = InputTables(spark, source)
    output = output or new_scratch_path(spark, "statements")
    publishing.publish_statements(tables["reviews"], tables["reviewers"], as_of, output)
    return publishing.read_stored_statements(spark, output, as_of)


_REVIEWER_DAYS = _html_table_sql(
    {"Day": "review_date", "Points": "points", "Add-ons Reviewed": "n"},
    "per_day WHERE reviewer_id = reviewers.reviewer_id",
    "review_date",
)
REVIEWER_STATEMENTS_SQL = f"""
WITH {SINGLE_WEEK_CTES}, {CALENDAR_CTE}, per_day AS (
    SELECT reviewer_id, review_date, {POINTS_AGGREGATE}, count(*) AS n
    FROM counted JOIN calendar USING (quarter_start) GROUP BY ALL
)
SELECT reviewer_id,
    '<h3>' || {_escaped_text_sql("name")} || ' (' || (SELECT quarter_label FROM calendar) || ')</h3>'
    || {_REVIEWER_DAYS} AS html
FROM reviewers
"""

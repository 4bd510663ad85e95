"""Jobs for SQL scripts, TSV import and export, and legacy dumps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from review_ledger.functions.measures import MIN_REVIEWS
from review_ledger.maintenance import dump_ingest
from review_ledger.plans.defaults import SCRIPTED_REPORT_DATE
from review_ledger.plans.shared_sql import (
    COUNTED_REVIEWS_CTE,
    POINTS_AGGREGATE,
    RISK_AGGREGATES,
)
from review_ledger.reports import dumps
from review_ledger.reports.scripted import packaged_script
from review_ledger.sources import tsv
from review_ledger.sources.files import new_scratch_path
from review_ledger.sources.sql_files import run_sql_file
from review_ledger.sources.tables import SCHEMAS, Source, InputTables

# `lines` splits the deduplicated non-header lines into fields, `sound` parses the valid ones,
# and `typed` holds every line with its parse status and typed columns.
_DUMP_CTES = r"""
lines AS (
    SELECT DISTINCT file_id, line_no, string_split(raw_line, chr(9)) AS cells
    FROM export_lines WHERE line_no <> 1
),
sound AS (
    SELECT file_id, line_no, c[1] AS name, try_cast(c[2] AS BIGINT) AS review_id,
        try_cast(c[3] AS BIGINT) AS reviewer_id, try_cast(c[4] AS BIGINT) AS addon_id,
        try_cast(c[5] AS TIMESTAMP) AS reviewed_at, try_cast(c[6] AS DECIMAL(12, 2)) AS risk,
        try_cast(c[7] AS BIGINT) AS points, c[8] AS remark
    FROM (SELECT *, [nullif(nullif(cell, ''), 'NULL') FOR cell IN cells] AS c FROM lines)
    WHERE len(c) = 8 AND c[2] IS NOT NULL
        AND list_bool_and([
            n IS NULL OR regexp_full_match(n, '-?\d+') AND try_cast(n AS BIGINT) IS NOT NULL
            FOR n IN [c[2], c[3], c[4], c[7]]
        ])
        AND (c[6] IS NULL OR regexp_full_match(c[6], '-?\d{1,10}(\.\d\d?)?'))
        AND (c[5] IS NULL OR year(reviewed_at) >= 1 AND regexp_full_match(
            c[5], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'))
),
typed AS (
    SELECT file_id, line_no,
        CASE WHEN len(cells) <> 8 THEN 'cell_count' WHEN review_id IS NULL THEN 'bad_value'
            ELSE 'ok' END AS line_status,
        name, review_id, reviewer_id, addon_id, reviewed_at, risk, points, remark
    FROM lines LEFT JOIN sound USING (file_id, line_no)
)"""


def sql_script(
    spark: SparkSession,
    source: Source,
    as_of: date = SCRIPTED_REPORT_DATE,
    min_reviews: int = MIN_REVIEWS,
    sql_file: str | None = None,
) -> DataFrame:
    """Run a SQL file against the input tables, defaulting to the weekly contributions query."""
    return run_sql_file(
        spark,
        sql_file or packaged_script("weekly_contributions.sql"),
        {"as_of": as_of, "min_reviews": min_reviews},
        tables=InputTables(spark, source),
    )


SQL_SCRIPT_SQL = f"""
WITH {COUNTED_REVIEWS_CTE}
SELECT DATE '{SCRIPTED_REPORT_DATE}' AS as_of, reviewer_id, name, is_staff, {RISK_AGGREGATES},
    {POINTS_AGGREGATE}, count(*) AS addons_reviewed
FROM counted WHERE review_date >= as_of - 7 AND review_date < as_of
GROUP BY ALL HAVING count(*) >= 5
"""


def tsv_source(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the reviews as TSV files and read them back."""
    output = output or new_scratch_path(spark, "reviews-tsv")
    tsv.write_tsv(InputTables(spark, source)["reviews"], output)
    return tsv.read_tsv(spark, output, SCHEMAS["reviews"])


TSV_SOURCE_SQL = r"""
SELECT review_id, reviewer_id, addon_id, reviewed_at, risk, points, recorded_at,
    replace(replace(replace(replace(nullif(nullif(remark, ''), 'NULL'),
        '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r') AS remark
FROM reviews
"""


def export_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest the dumps into typed and quarantine tables, and return each line's status."""
    output = output or new_scratch_path(spark, "dumps")
    dump_ingest.ingest_dumps(InputTables(spark, source)["export_lines"], output)
    return dump_ingest.read_ingested_lines(spark, output)


EXPORT_INGEST_SQL = f"WITH {_DUMP_CTES} SELECT * FROM typed"


def export_html_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Render each dump as an HTML table, ordered by line number."""
    return dumps.render_dump_tables(InputTables(spark, source)["export_lines"])


EXPORT_HTML_TABLES_SQL = f"""
WITH {_DUMP_CTES}, rendered AS (
    SELECT file_id, line_no, len(cells) = 8 AS shown, array_to_string([
        CASE cell WHEN 'NULL' THEN ''
            ELSE replace(replace(replace(cell, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') END
        FOR cell IN cells], '</td><td>') AS content
    FROM lines
)
SELECT file_id, count(*) FILTER (shown) AS shown_lines,
    count(*) FILTER (NOT shown) AS skipped_lines,
    concat(
        '<table>\n<tr><th>Name</th><th>Review</th><th>Reviewer</th><th>Add-on</th><th>Time</th>',
        '<th>Risk</th><th>Points</th><th>Remark</th></tr>\n',
        string_agg('<tr><td>' || content || '</td></tr>\n', '' ORDER BY line_no) FILTER (shown),
        '</table>\n'
    ) AS html
FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN rendered USING (file_id)
GROUP BY file_id
"""


def export_quarterly_contributions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quarterly contributions from the dumps alone, deduplicating overlapping records."""
    return dumps.quarterly_contributions(InputTables(spark, source)["export_lines"])


EXPORT_QUARTERLY_CONTRIBUTIONS_SQL = f"""
WITH {_DUMP_CTES}, latest AS (
    SELECT * FROM sound
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT date_trunc('quarter', reviewed_at)::DATE AS quarter_start, reviewer_id,
    last(name ORDER BY file_id, line_no) AS name, {POINTS_AGGREGATE}, count(*) AS addons_reviewed
FROM latest WHERE reviewer_id IS NOT NULL AND reviewed_at IS NOT NULL
GROUP BY ALL
"""


def export_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each dump against the reviews table, counting lines by outcome."""
    tables = InputTables(spark, source)
    return dumps.reconcile_dumps(tables["export_lines"], tables["reviews"])


EXPORT_RECONCILIATION_SQL = f"""
WITH {_DUMP_CTES}, compared AS (
    SELECT file_id, CASE
        WHEN line_status <> 'ok' THEN 'damaged'
        WHEN r.review_id IS NULL THEN 'missing'
        WHEN (t.reviewer_id, t.addon_id, t.reviewed_at, t.risk, t.points) IS NOT DISTINCT FROM
            (r.reviewer_id, r.addon_id, r.reviewed_at, r.risk, r.points) THEN 'same'
        ELSE 'changed' END AS outcome
    FROM typed t LEFT JOIN reviews r ON t.review_id = r.review_id
)
SELECT file_id,
    count(*) FILTER (outcome = 'same') AS same_lines,
    count(*) FILTER (outcome = 'changed') AS changed_lines,
    count(*) FILTER (outcome = 'missing') AS missing_lines,
    count(*) FILTER (outcome = 'damaged') AS damaged_lines
FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN compared USING (file_id)
GROUP BY file_id
"""

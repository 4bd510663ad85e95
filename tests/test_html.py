import re
from datetime import date

import pytest
from pyspark.sql.functions import col, desc, lit, negative

from review_ledger.operators.html import html_section, html_table, label_columns
from review_ledger.reports.documents import (
    MAIL_STYLES,
    ReportOptions,
    render_report_documents,
)
from tests.event_log import observed
from tests.small_week import AS_OF, EXPECTED_REPORT
from tests.support import (
    NO_BROADCAST,
    make_df,
    make_review,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def scores(spark):
    rows = [(1, "Cy", None), (1, 'Bo <b>&amp; "x"', 50), (3, "not asked for", 1)]
    return make_df(spark, "key int, name string, points bigint", rows)


def test_section_escapes_cells_and_keeps_keys_without_rows(spark, scores):
    keys_df = make_df(spark, "key int", [(1,), (2,)])
    tables_df = html_table(
        scores, ["key"], ["name", "points"], ["Name", "<5"], ["name"], keys_df
    )
    header = "<h3>A &ndash; B</h3><table>\n<tr><th>Name</th><th>&lt;5</th></tr>\n"
    body = '<tr><td>Bo &lt;b&gt;&amp;amp; "x"</td><td>50</td></tr>\n<tr><td>Cy</td><td></td></tr>\n'
    assert collect_sorted_rows(html_section(tables_df, "A &ndash; B", 7)) == [
        (1, 7, f"{header}{body}</table>\n"),
        (2, 7, f"{header}</table>\n"),
    ]


def test_row_order_is_preserved_across_shuffles(spark):
    df = spark.range(500).withColumn("key", lit(1)).repartition(7)
    html = html_table(df, ["key"], ["id"], ["N"], [negative("id")]).first().html
    assert re.findall(r"<td>(\d+)", html) == [str(n) for n in reversed(range(500))]


def test_large_table_concatenates_blocks_in_descending_string_order(spark):
    df = spark.range(30_000).selectExpr("string(id) AS text", "id < 29990 AS key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        html_by_key = dict(
            collect_sorted_rows(
                html_table(df, ["key"], ["text"], ["T"], [desc("text")])
            )
        )
    assert re.findall(r"<td>(\d+)", html_by_key[True]) == sorted(
        map(str, range(29_990)), reverse=True
    )
    assert html_by_key[False].count("<td>") == 10


@pytest.mark.parametrize("few_rows", [False, True])
def test_keeps_rows_with_null_key(spark, few_rows):
    df = make_df(spark, "key int, name string", [(None, "kept")])
    keys_df = make_df(spark, "key int", [(None,), (1,)])
    tables = collect_sorted_rows(
        html_table(df, ["key"], ["name"], ["N"], ["name"], keys_df, few_rows=few_rows)
    )
    assert [(key, "kept" in html) for key, html in tables] == [(None, True), (1, False)]


@pytest.mark.parametrize(("few_rows", "shuffles"), [(False, 3), (True, 1)])
def test_key_join_does_not_reshuffle_rendered_tables(spark, few_rows, shuffles):
    keys_df = spark.range(100, numPartitions=2)
    df = keys_df.withColumn("n", col("id") * 2)
    with settings(spark, NO_BROADCAST), observed(spark) as metrics:
        tables = collect_sorted_rows(
            html_table(df, ["id"], ["n"], ["N"], ["n"], keys_df, few_rows=few_rows)
        )
    assert len(tables) == 100
    # Allow one extra shuffle for the keys themselves.
    assert metrics.rows_shuffled <= 100 * (shuffles + 1)


def test_headers_are_applied_by_position(scores):
    assert label_columns(scores, ["A", "B c", "A"]).columns == ["A", "B c", "A"]


def test_header_count_must_match_column_count(scores):
    with pytest.raises(ValueError, match="2 headers for 3 columns"):
        label_columns(scores, ["A", "B"])
    with pytest.raises(ValueError, match="1 headers for 2 columns"):
        html_table(scores, ["key"], ["name", "points"], ["Name"], ["name"])


def test_renders_full_report(reviews, reviewers):
    documents_df = render_report_documents(reviews.repartition(5), reviewers, AS_OF)
    assert collect_sorted_rows(documents_df) == [(AS_OF, EXPECTED_REPORT)]


def test_date_without_reviews_keeps_titles_and_headers(reviews, reviewers):
    empty_date = date(2020, 1, 1)
    html_by_date = dict(
        collect_sorted_rows(
            render_report_documents(reviews, reviewers, [empty_date, AS_OF])
        )
    )
    assert html_by_date[AS_OF] == EXPECTED_REPORT
    assert html_by_date[empty_date].count("</th></tr>\n</table>\n") == 4
    assert "<h2>2019-12-25 &ndash; 2020-01-01</h2>" in html_by_date[empty_date]


def test_risks_are_rounded_from_exact_values(spark, reviewers):
    risks_by_reviewer = {
        1: ["1.00", "1.01"],
        2: ["-1.00", "-1.01"],
        3: ["-0.01", "0", "0"],
        4: [None],
        5: ["9999999999.99"] * 2,
    }
    rows = [
        make_review(reviewer_id, risk=risk, points=0)
        for reviewer_id, risks in risks_by_reviewer.items()
        for risk in risks
    ]
    options = ReportOptions(min_reviews=1)
    html = (
        render_report_documents(
            make_df(spark, "reviews", rows), reviewers, AS_OF, options
        )
        .first()
        .html
    )
    assert re.findall("(?:true|false)</td><td>(.*?)</td><td>(.*?)</td>", html) == [
        ("2.01", "1.01"),
        ("-2.01", "-1.01"),
        ("-0.01", "0.00"),
        ("", ""),
        ("19999999999.98", "9999999999.99"),
    ]


def test_title_and_css_are_configurable(reviews, reviewers):
    options = ReportOptions(title="Themes", css="td > b { color: red }")
    html = render_report_documents(reviews, reviewers, AS_OF, options).first().html
    assert html.startswith("<style>td > b { color: red }</style>\n<h1>Themes</h1>\n")


def test_mail_styles_only_add_style_attributes(reviews, reviewers):
    styled_df = render_report_documents(
        reviews, reviewers, AS_OF, ReportOptions(inline_styles=MAIL_STYLES)
    )
    html = styled_df.first().html
    assert re.sub(' style="[^"]*"', "", html) == EXPECTED_REPORT
    assert not re.search("<(h1|h2|h3|table|th|td)>", html)
    assert f'<tr><td style="{MAIL_STYLES["td"]} text-align: left;">Ada</td>' in html


def test_rejects_selectors_that_cannot_be_inlined(reviews, reviewers):
    with pytest.raises(ValueError, match="only tag names"):
        render_report_documents(
            reviews, reviewers, AS_OF, ReportOptions(inline_styles={"tr > td": ""})
        )

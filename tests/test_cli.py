import shutil
from pathlib import Path

import pytest

from review_ledger import cli
from review_ledger.plans.catalog import JOBS
from review_ledger.sources.documents import read_reports
from tests.small_week import AS_OF, EXPECTED_REPORT, REVIEWERS, REVIEWS
from tests.support import make_change, make_review, collect_sorted_rows, write_tables


@pytest.fixture
def source(tmp_path):
    """Write the `small_week` data, five reviews on a much earlier day, and a duplicated change."""
    reviews = REVIEWS + [make_review(5, "2023-08-01") for _ in range(5)]
    changes = [make_change(1, 1, "insert", reviewer_id=5)] * 2
    tables_dir = tmp_path / "tables"
    return write_tables(
        tables_dir, reviews=reviews, reviewers=REVIEWERS, review_changes=changes
    )


@pytest.mark.parametrize(
    "command",
    [
        "",
        "report --source in --output out",
        "report --source in --as-of 2024-04-03",
        "report --source= --as-of 2024-04-03 --output out",
        "report --source in --as-of 2024-02-30 --output out",
        "report --source in --as-of 20240403 --output out",
        "report --source in --as-of 2024-04-03 --output out --min-reviews 0",
        "report --source jdbc:derby:x --as-of 2024-04-03 --output out",
        "run no_such_job --source in",
        "run weekly_contributions --source in",
        "run review_validation --source in",
        "run double_submissions --source in --as-of 2024-04-03",
        "stream fifth_review --source in --output out",
        "run review_history_load --source in --output out --until yesterday",
        "run review_history_load --source in --output out --until 2024-04-03T00:00Z",
        "run scheduled_report_run --source in --as-of 2024-04-03 --output out",
        "run sql_script --source in --user someone --as-of 2024-04-03",
        "script --source jdbc:derby:x --sql-file a.sql --output out",
        "script --source in --output out",
        "script --source in --sql-file a.sql --output out --param as_of",
        "script --source in --sql-file a.sql --output out --param as_of=2024-02-30",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(monkeypatch, command):
    monkeypatch.setattr(cli, "get_session", lambda: pytest.fail("Spark was started"))
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split())
    assert exc_info.value.code == 2


def test_report_from_parquet(spark, source, path, capsys):
    cli.main(["report", "--source", source, "--as-of", "2024-04-03", "--output", path])
    assert capsys.readouterr().out == f"{path}/as_of=2024-04-03\n"
    assert collect_sorted_rows(read_reports(spark, path)) == [(AS_OF, EXPECTED_REPORT)]


@pytest.mark.usefixtures("spark")
def test_invalid_tables_exit_with_error_message(tmp_path, path, capsys):
    source = write_tables(tmp_path / "tables", reviewers=[(1, "Ada", True)] * 2)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["report", "--source", source, "--as-of", "2024-04-03", "--output", path]
        )
    assert exc_info.value.code == 1
    assert "reviewer_id 1 comes 2 times" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_run_command_writes_result(source, path):
    options = [
        "--source",
        source,
        "--as-of",
        "2024-04-03",
        "--result",
        path,
        "--format",
        "tsv",
    ]
    cli.main(["run", "volunteer_ratio", *options])
    text = "".join(file.read_text() for file in Path(path).glob("part-*"))
    assert "2024-04-03\tStaff\t200.0\t50.0\t5\n" in text


@pytest.mark.parametrize(
    ("stream", "feed", "row_count"),
    [
        ("weekly_contributions", "reviews", 13),
        ("risk_profile", "reviews", 17),
        ("fifth_review", "reviews", 1),
        ("quarterly_contributions", "review_changes", 10),
        ("change_archive", "review_changes", 1),
    ],
)
def test_stream_command_processes_available_files(
    spark, source, tmp_path, path, stream, feed, row_count
):
    inbox_dir = tmp_path / "inbox"
    result_path = str(tmp_path / "result")
    inbox_dir.mkdir()
    shutil.copy(f"{source}/{feed}.parquet", inbox_dir)
    options = [
        "--source",
        source,
        "--inbox",
        str(inbox_dir),
        "--output",
        path,
        "--result",
        result_path,
    ]
    cli.main(["stream", stream, *options])
    assert spark.read.parquet(result_path).count() == row_count


def test_jobs_command_lists_all_jobs(capsys):
    cli.main(["jobs"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(JOBS)


def run(command):
    cli.main(command.split())


def assert_fails_and_writes_nothing(command, path):
    with pytest.raises(BaseException, match="^1$|no luck"):
        run(f"{command} --output {path}")
    assert not Path(path).exists()


def test_report_from_history_prunes_month_partitions(spark, source, tmp_path, path):
    history_dir = tmp_path / "history"
    run(
        f"run review_history_load --source {source} --output {history_dir} --until 2024-07-01"
    )
    assert not list(history_dir.glob("**/review_month=2024-07"))
    # Corrupt both files so that the report fails if it reads either one.
    (old_partition_file,) = history_dir.glob("**/review_month=2023-08/part-*")
    for file in (old_partition_file, Path(source, "reviews.parquet")):
        file.write_bytes(b"spoilt")

    input_args = f"--source {source} --history {history_dir} --as-of 2024-04-03"
    run(f"report {input_args} --output {path}")
    assert collect_sorted_rows(read_reports(spark, path)) == [(AS_OF, EXPECTED_REPORT)]
    run(f"run weekly_contributions {input_args} --result {tmp_path}/listed")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/listed"), "reviewer_id"
    ) == [(1,), (2,)]


@pytest.mark.usefixtures("spark")
def test_rejects_missing_history(source, tmp_path, path):
    command = f"report --source {source} --history {tmp_path}/none --as-of 2024-04-03"
    assert_fails_and_writes_nothing(command, path)


INVALID_QUERIES = [
    None,
    "SELECT 1 FROM gone",
    "SELECT :unset",
    "SELECT int(raise_error('no luck'))",
]


def write_report_config(config_dir, sql):
    if sql:
        (config_dir / "q.sql").write_text(sql)
    section_toml = (
        'title = "More"\nheaders = ["N"]\nsql_file = "q.sql"\nparameters.parts = 3\n'
    )
    (config_dir / "more.toml").write_text(f"[[section]]\n{section_toml}decimals.n = 2")
    return f"--config {config_dir}/more.toml --as-of 2024-04-03"


def test_configured_sections_are_appended_to_default_report(
    spark, source, tmp_path, path
):
    sql = "SELECT count(*) / :parts AS n FROM reviews WHERE reviewed_at > :as_of"
    run(
        f"report --source {source} {write_report_config(tmp_path, sql)} --output {path}"
    )
    section_html = (
        "<h3>More</h3><table>\n<tr><th>N</th></tr>\n<tr><td>0.67</td></tr>\n</table>\n"
    )
    assert collect_sorted_rows(read_reports(spark, path)) == [
        (AS_OF, EXPECTED_REPORT + section_html)
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "sql",
    [*(sql and f"SELECT ({sql}) AS n" for sql in INVALID_QUERIES), "SELECT 1 AS n, 2"],
)
def test_invalid_section_fails_without_writing_output(source, tmp_path, path, sql):
    assert_fails_and_writes_nothing(
        f"report --source {source} {write_report_config(tmp_path, sql)}", path
    )


def test_scheduled_run_publishes_report_from_store(spark, source, tmp_path, path):
    path_args = f"--source {source} --store {tmp_path}/store --output {path}"
    run(f"run scheduled_report_run {path_args} --as-of 2024-04-03")
    ((as_of, html),) = collect_sorted_rows(read_reports(spark, path))
    # The quarterly section differs because the quarter's later reviews are not yet loaded.
    assert (as_of, html.split("<h3>Quarterly")[0]) == (
        AS_OF,
        EXPECTED_REPORT.split("<h3>Quarterly")[0],
    )
    assert "<tr><td>Ada</td><td>20</td><td>2</td></tr>" in html

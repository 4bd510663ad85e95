"""Command-line interface. All arguments are validated before Spark starts or any data is read."""

import argparse
import getpass
import inspect
import os
import re
import tomllib
from collections import ChainMap
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from review_ledger.functions.measures import MIN_REVIEWS
from review_ledger.maintenance.history import read_required_history
from review_ledger.maintenance.publishing import publish_reports
from review_ledger.operators.periods import quarter_periods, get_date_span, weeks
from review_ledger.plans.catalog import JOBS
from review_ledger.reports.documents import DEFAULT_OPTIONS, MAIL_STYLES, ReportOptions
from review_ledger.reports.scripted import read_sections
from review_ledger.session import get_session
from review_ledger.sources import files, jdbc
from review_ledger.sources.sql_files import run_sql_file
from review_ledger.sources.tables import Source, InputTables
from review_ledger.sources.tsv import write_tsv
from review_ledger.streaming import archive, contributions, milestones, risk
from review_ledger.streaming.feeds import FileFeed

PASSWORD_VARIABLE = "REVIEW_LEDGER_PASSWORD"

_DATE_FORM = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Stream name -> (function that starts the query, static table it requires, result reader).
_STREAMS = {
    "weekly_contributions": (
        contributions.follow_weekly_contributions,
        "reviewers",
        lambda tables, path: contributions.weekly_contributions(tables.spark, path),
    ),
    "quarterly_contributions": (
        contributions.follow_quarterly_contributions,
        "reviews",
        lambda tables, path: contributions.quarterly_contributions(
            tables["reviewers"], path
        ),
    ),
    "risk_profile": (
        risk.follow_risk_profile,
        "reviewers",
        lambda tables, path: risk.risk_profile(tables.spark, path),
    ),
    "fifth_review": (
        milestones.follow_milestones,
        "reviewers",
        lambda tables, path: milestones.read_milestones(tables.spark, path),
    ),
    "change_archive": (
        archive.follow_changes,
        None,
        lambda tables, path: archive.read_archived_changes(tables.spark, path),
    ),
}

# Options of `run` that are passed to a job if it has a parameter of the same name.
_REQUIRED_JOB_OPTIONS = ("as_of", "output", "store")
_JOB_OPTIONS = (*_REQUIRED_JOB_OPTIONS, "until", "min_reviews", "sql_file", "config")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if conflict := _find_argument_conflict(args):
        parser.error(conflict)
    try:
        args.action(args)
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        KeyError,
        ValueError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="review-ledger", description="Report on the work of add-on reviewers."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser(
        "report", help="publish the HTML report of one or more dates"
    )
    report.set_defaults(action=_run_report)
    report.add_argument(
        "--as-of", required=True, type=_parse_date, nargs="+", metavar="YYYY-MM-DD"
    )
    report.add_argument(
        "--output", required=True, type=_parse_location, help="folder of the reports"
    )
    report.add_argument("--title", default=DEFAULT_OPTIONS.title)
    report.add_argument(
        "--css", type=_parse_location, help="file with CSS for the style block"
    )
    report.add_argument(
        "--mail", action="store_true", help="style the tags for mail clients"
    )
    report.add_argument("--min-reviews", type=_parse_positive_int, default=MIN_REVIEWS)
    report.add_argument(
        "--to-date", action="store_true", help="leave out work after the date"
    )
    report.add_argument(
        "--only-missing", action="store_true", help="skip published dates"
    )
    report.add_argument(
        "--config", type=_parse_location, help="TOML file of further sections"
    )

    script = commands.add_parser(
        "script", help="run a SQL file, and write tab-separated files"
    )
    script.set_defaults(action=_run_script)
    script.add_argument("--sql-file", required=True, type=_parse_location)
    script.add_argument(
        "--param", type=_parse_parameter, action="append", metavar="NAME=VALUE"
    )
    script.add_argument(
        "--output", required=True, type=_parse_location, help="new folder for the files"
    )

    run = commands.add_parser("run", help="run a job, and write or show its result")
    run.set_defaults(action=_run_job)
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of those that `jobs` lists"
    )
    run.add_argument("--as-of", type=_parse_date, metavar="YYYY-MM-DD")
    run.add_argument(
        "--output", type=_parse_location, help="folder of what the job stores"
    )
    run.add_argument(
        "--store", type=_parse_location, help="folder of the scheduled run's tables"
    )
    run.add_argument(
        "--until", type=_parse_timestamp, help="load what was recorded before this time"
    )
    run.add_argument("--min-reviews", type=_parse_positive_int)
    run.add_argument("--sql-file", type=_parse_location)
    run.add_argument(
        "--config", type=_parse_location, help="TOML file of report sections"
    )

    stream = commands.add_parser("stream", help="keep a result current as files arrive")
    stream.set_defaults(action=_run_stream)
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, type=_parse_location, help="folder of arriving files"
    )
    stream.add_argument(
        "--output", required=True, type=_parse_location, help="folder of its state"
    )
    stream.add_argument("--interval", help="keep polling, such as every '5 minutes'")

    for command in (report, script, run, stream):
        add = command.add_argument
        add(
            "--source",
            required=True,
            type=_parse_location,
            help="folder of the tables, or a JDBC URL",
        )
        add(
            "--history",
            type=_parse_location,
            help="folder of a loaded history, to take reviews from",
        )
        add("--user", help=f"database user; the password is in ${PASSWORD_VARIABLE}")
        add(
            "--connections",
            type=_parse_positive_int,
            default=8,
            help="per database table",
        )
    for command in (run, stream):
        command.add_argument(
            "--result", type=_parse_location, help="new folder for the result's rows"
        )
        command.add_argument("--format", choices=("parquet", "tsv"), default="parquet")

    commands.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def _parse_date(text: str) -> date:
    try:
        if re.fullmatch(_DATE_FORM, text):
            return date.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"{text!r}: {error}") from error
    raise argparse.ArgumentTypeError(f"{text!r} is not of the form YYYY-MM-DD")


def _parse_timestamp(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"{text!r}: {error}") from error
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            f"{text!r} has a zone, and times here have none"
        )
    return timestamp


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`. The value is a TOML date, number, boolean or string, else plain text."""
    name, separator, value = text.partition("=")
    if not separator or not name.isidentifier():
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    if re.match(_DATE_FORM, value):
        return name, (
            _parse_date(value)
            if re.fullmatch(_DATE_FORM, value)
            else str(_parse_timestamp(value))
        )
    try:
        return name, tomllib.loads(f"value = {value}", parse_float=Decimal)["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _parse_location(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive number")
    return int(text)


def _find_argument_conflict(args: argparse.Namespace) -> str | None:
    """Return an error message if the combination of arguments is invalid, otherwise None."""
    if args.command != "jobs" and args.source.startswith("jdbc:") != bool(args.user):
        return "--user goes with a JDBC source, and only with one"
    if args.command == "run":
        job_params = inspect.signature(JOBS[args.job]).parameters
        if unknown := [
            name for name in _get_job_options(args) if name not in job_params
        ]:
            return f"{args.job} does not take --{unknown[0].replace('_', '-')}"
        if missing := [
            n for n in _REQUIRED_JOB_OPTIONS if n in job_params and not getattr(args, n)
        ]:
            return f"{args.job} needs --{missing[0].replace('_', '-')}"
    return None


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }


def _build_database(args: argparse.Namespace) -> jdbc.Database | None:
    if not args.user:
        return None
    password = os.environ.get(PASSWORD_VARIABLE) or getpass.getpass()
    return jdbc.Database(args.source, args.user, password)


def _build_source(args: argparse.Namespace, database: jdbc.Database | None) -> Source:
    """Return the directory or database source, with `reviews` read from `--history` if set."""
    spark = get_session()
    source = (
        jdbc.DatabaseTables(spark, database, args.connections)
        if database
        else args.source
    )
    if args.history:
        return ChainMap(
            {"reviews": read_required_history(spark, args.history)},
            InputTables(spark, source),
        )
    return source


def _run_report(args: argparse.Namespace) -> None:
    spark = get_session()
    database = _build_database(args)
    tables = InputTables(spark, _build_source(args, database), checked=True)
    options = ReportOptions(
        title=args.title,
        css=files.read_text(spark, args.css) if args.css else "",
        inline_styles=MAIL_STYLES if args.mail else {},
        min_reviews=args.min_reviews,
        to_date=args.to_date,
        added_sections=read_sections(spark, args.config) if args.config else (),
        tables=tables,
    )
    if database and not args.history:
        start, end = get_date_span(weeks(args.as_of) + quarter_periods(args.as_of))
        inputs = jdbc.extract_report_inputs(
            spark, database, start, end, args.connections
        )
    else:
        inputs = tables["reviews"], tables["reviewers"]
    for report_date in publish_reports(
        *inputs, args.as_of, args.output, options, only_missing=args.only_missing
    ):
        print(f"{args.output}/as_of={report_date}")


def _run_script(args: argparse.Namespace) -> None:
    tables = InputTables(get_session(), _build_source(args, _build_database(args)))
    result = run_sql_file(
        tables.spark, args.sql_file, dict(args.param or ()), tables=tables
    )
    write_tsv(result, args.output)


def _run_job(args: argparse.Namespace) -> None:
    source = _build_source(args, _build_database(args))
    _output_result(
        JOBS[args.job](get_session(), source, **_get_job_options(args)), args
    )


def _run_stream(args: argparse.Namespace) -> None:
    tables = InputTables(
        get_session(), _build_source(args, _build_database(args)), checked=True
    )
    start_query, table_name, read_result = _STREAMS[args.stream]
    static_dfs = [tables[table_name]] if table_name else []
    start_query(
        FileFeed(tables.spark, args.inbox, args.interval), *static_dfs, args.output
    ).awaitTermination()
    _output_result(read_result(tables, args.output), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if not args.result:
        result.show()
    elif args.format == "tsv":
        write_tsv(result, args.result)
    else:
        result.write.parquet(args.result)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")

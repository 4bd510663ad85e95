"""Test data builders and assertion helpers."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from review_ledger.sources.store import TableStore
from review_ledger.sources.tables import SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(12,2)": Decimal,
}
_review_ids = count(10_000)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts.

    Dates, timestamps and decimals may be given as strings. Missing fields are null.
    """
    column_types = dict(
        re.findall(r"(\w+) (\S+?)(?:, |$)", SCHEMAS.get(schema, schema))
    )

    def parse_value(name, value):
        parser = _STRING_PARSERS.get(column_types[name])
        return parser(str(value)) if parser and value is not None else value

    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        [
            {name: parse_value(name, value) for name, value in record.items()}
            for record in records
        ],
        pa.schema(
            [
                (name, _ARROW_TYPES[data_type])
                for name, data_type in column_types.items()
            ]
        ),
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder, **tables):
    """Write all input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_review(reviewer_id=1, reviewed_at="2024-04-01 12:00", **values):
    """Build a review record with a unique ID. `recorded_at` defaults to `reviewed_at`, if set."""
    return {
        "review_id": next(_review_ids),
        "reviewer_id": reviewer_id,
        "addon_id": 100,
        "reviewed_at": reviewed_at,
        "risk": 10,
        "points": 1,
        "recorded_at": reviewed_at or "2024-04-01",
        **values,
    }


def generate_reviews(spark, num_rows):
    """Generate reviews across 200 reviewers, one per minute starting on 2024-01-01."""
    timestamp_expr = "timestamp_ntz '2024-01-01' + make_dt_interval(0, 0, int(id))"
    return spark.range(num_rows).selectExpr(
        *("id AS review_id", "id % 200 AS reviewer_id", "id % 999 AS addon_id"),
        *(
            f"{timestamp_expr} AS reviewed_at",
            "CAST(10 AS DECIMAL(12, 2)) AS risk",
            "1L AS points",
        ),
        *(f"{timestamp_expr} AS recorded_at", "string(NULL) AS remark"),
    )


def make_change(change_id, review_id, change_type="update", **values):
    """Build a CDC record. Inserts and updates use the defaults from `make_review`."""
    row = {} if change_type == "delete" else make_review()
    row.pop("recorded_at", None)
    change_fields = {
        "change_id": change_id,
        "review_id": review_id,
        "change_type": change_type,
    }
    return row | change_fields | {"changed_at": "2024-07-15", **values}


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result.

    Row order is ignored, and doubles are compared to 12 significant digits.
    """
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stop_at_commit(*, after=False):
    """Inject a failure at `TableStore.commit` and assert that the block raises it.

    The failure occurs just before the commit, or just after it if `after` is true.
    """
    original_commit = TableStore.commit

    def failing_commit(store, **progress):
        if after:
            original_commit(store, **progress)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "commit", failing_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_row_multiset(table):
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in _to_tuples(table)
    )

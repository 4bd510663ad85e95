"""Ingest tab-separated dumps into a typed table and a quarantine table."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from review_ledger.operators.id_buckets import NUM_BUCKETS, IdBuckets
from review_ledger.reports.dumps import DUMP_SCHEMA, parse_dump_lines
from review_ledger.sources import tsv
from review_ledger.sources.store import TableStore, StoredTable

_TYPED, _QUARANTINE = "typed", "quarantine"
_FILE_ID_BUCKETS = IdBuckets("file_id", run_bits=10, range_bits=4)

# The `destination` partition combines the target table and the file ID bucket, e.g. `typed-3`.
_DUMP_LINES_TABLE = StoredTable(
    "dump_lines",
    f"file_id bigint, line_no int, line_status string, {DUMP_SCHEMA}, raw_line string, "
    "destination string",
    partition_by="destination",
    rebalance=True,
    sort_by="file_id",
)


def ingest_dumps(lines: DataFrame, path: str) -> None:
    """Append lines not yet stored at `path`, so files can be redelivered or ingested in parts.

    Deduplication scans only the stored lines whose file IDs are close to the incoming ones.
    """
    store = TableStore(lines.sparkSession, path)
    key_columns = ["file_id", "line_no"]
    new_lines = lines.select(*key_columns, "raw_line").distinct()
    if not store.is_new:
        buckets, id_range_filter = _FILE_ID_BUCKETS.locate(lines)
        stored = store.read(
            _DUMP_LINES_TABLE, _destination_names([_TYPED, _QUARANTINE], buckets)
        )
        new_lines = new_lines.join(stored.filter(id_range_filter), key_columns, "anti")
    is_valid = col("line_status") == tsv.OK
    target_table = when(is_valid, _TYPED).otherwise(_QUARANTINE)
    routed_lines = parse_dump_lines(new_lines).withColumns(
        {
            "raw_line": when(~is_valid, col("raw_line")),
            "destination": concat_ws("-", target_table, _FILE_ID_BUCKETS.bucket()),
        }
    )
    store.append(_DUMP_LINES_TABLE, routed_lines)
    store.compact(_DUMP_LINES_TABLE)
    store.commit()


def read_ingested_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all ingested lines with their status; parsed values are null for malformed lines."""
    return (
        TableStore(spark, path).read(_DUMP_LINES_TABLE).drop("raw_line", "destination")
    )


def read_typed_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the successfully parsed lines."""
    valid_lines = TableStore(spark, path).read(
        _DUMP_LINES_TABLE, _destination_names([_TYPED])
    )
    return valid_lines.drop("line_status", "raw_line", "destination")


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw malformed lines, each with its rejection `reason`."""
    malformed_lines = TableStore(spark, path).read(
        _DUMP_LINES_TABLE, _destination_names([_QUARANTINE])
    )
    return malformed_lines.select(
        "file_id", "line_no", "raw_line", col("line_status").alias("reason")
    )


def _destination_names(
    tables: list[str], buckets: Iterable[int | str] = range(NUM_BUCKETS)
) -> set[str]:
    return {f"{table}-{bucket}" for table, bucket in product(tables, buckets)}

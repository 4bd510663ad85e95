"""Read and write published reports, stored as one UTF-8 file per date in `PATH/as_of=DATE/`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, regexp_replace

from review_ledger.sources import files
from review_ledger.sources.tables import empty_table

_PARTITION_PREFIX = "as_of="
_DOCUMENT_GLOB = "part-*.txt"


def write_reports(documents: DataFrame, path: str) -> None:
    """Write reports, overwriting only the date partitions present in `documents`.

    `documents` has `as_of` and `html` columns, with either one row per date or fragments of whole
    lines ordered by `position`. Fragments go through a sort that can spill to disk, so no task
    holds a full document in memory. Spark writes to a staging directory and moves each partition
    into place once all tasks succeed, so a failed job publishes nothing and no partition is left
    partially written.
    """
    sort_columns = (
        ["as_of", "position"] if "position" in documents.columns else ["as_of"]
    )
    # Strip the trailing newline, since the text writer appends one to each row.
    line = regexp_replace("html", r"\n\z", "")
    (
        documents.repartition("as_of")
        .sortWithinPartitions(*sort_columns)
        .select("as_of", line.alias("line"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 0)
        .partitionBy("as_of")
        .text(path, compression="none", lineSep="\n")
    )


def list_published_dates(spark: SparkSession, path: str) -> list[date]:
    """Return the dates that have a published report, in ascending order."""
    report_paths = files.glob_paths(
        spark, path, f"{_PARTITION_PREFIX}*/{_DOCUMENT_GLOB}"
    )
    partition_dirs = {report_path.parent.name for report_path in report_paths}
    return sorted(
        date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
        for name in partition_dirs
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the published reports into `as_of` and `html` columns."""
    return _read_report_files(spark, path, wholetext=True).select("as_of", "html")


def read_report_chunks(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read the published reports in chunks delimited by `separator`, to avoid loading them whole.

    A large file is read by several tasks. `split` is the starting byte offset of a task's input
    split, and `piece_no` increases by one within that split.
    """
    chunks = _read_report_files(spark, path, lineSep=separator)
    return chunks.withColumn("piece_no", monotonically_increasing_id())


def _read_report_files(spark: SparkSession, path: str, **options: object) -> DataFrame:
    if not list_published_dates(spark, path):
        return empty_table(spark, "as_of date, html string, split bigint")
    reader = spark.read.schema("value string, as_of date").option("basePath", path)
    raw_reports = reader.text(path, pathGlobFilter=_DOCUMENT_GLOB, **options)
    return raw_reports.select("as_of", "value", "_metadata.file_block_start").toDF(
        "as_of", "html", "split"
    )

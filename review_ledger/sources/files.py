"""Helpers for directories and small files on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that the session names in `spark.checkpoint.dir`."""
    return f"{_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table in the checkpoint directory and read it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics,
    so a small table is broadcast before the other side of a join is shuffled. The table is deleted
    when the application exits.
    """
    return _read_with_same_schema(
        rows, write_scratch_parquet(rows.write, rows.sparkSession, purpose)
    )


@contextmanager
def scratch_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit so streaming jobs don't leak it."""
    folder = new_scratch_path(rows.sparkSession, purpose)
    try:
        rows.write.parquet(folder)
        yield _read_with_same_schema(rows, folder)
    finally:
        file_system, path = _resolve_hadoop_path(rows.sparkSession, folder)
        file_system.delete(path, True)


def write_scratch_file(
    spark: SparkSession, purpose: str, suffix: str, content: bytes
) -> str:
    """Write a uniquely named file in the checkpoint directory, deleted on application exit."""
    file_path = new_scratch_path(spark, purpose) + suffix
    _create_atomically(spark, file_path, content)
    _delete_on_exit(spark, file_path)
    return file_path


def write_scratch_parquet(
    writer: DataFrameWriter, spark: SparkSession, purpose: str
) -> str:
    """Use `writer` to write Parquet to a new scratch directory, deleted on application exit."""
    folder = new_scratch_path(spark, purpose)
    writer.parquet(folder)
    _delete_on_exit(spark, folder)
    return folder


@contextmanager
def drafted_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a temporary path that is renamed to the new `folder` only if the block succeeds."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(f"{folder} already exists")
    temp_path = _make_temp_path(path)
    try:
        yield temp_path.toString()
        _rename_no_overwrite(file_system, temp_path, path)
    finally:
        file_system.delete(temp_path, True)


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified, percent-encoded URI, for readers without the Hadoop config."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[PurePosixPath]:
    """Return the paths in `folder` matching a glob pattern, or an empty list if it is missing."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    matches = file_system.globStatus(path) or []
    return [PurePosixPath(status.getPath().toUri().getPath()) for status in matches]


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    if not file_system.exists(path):
        raise FileNotFoundError(f"no such file: {file_path}")
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, file_path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    _create_atomically(spark, file_path, text.encode("utf-8"))


def write_text_if_empty(spark: SparkSession, file_path: str, text: str) -> None:
    """Write UTF-8 text to an existing file only if it is empty."""
    if get_size_bytes(spark, file_path) == 0:
        _write(*_resolve_hadoop_path(spark, file_path), text.encode("utf-8"))


def _create_atomically(spark: SparkSession, file_path: str, content: bytes) -> None:
    file_system, path = _resolve_hadoop_path(spark, file_path)
    temp_path = _make_temp_path(path)
    _write(file_system, temp_path, content)
    _rename_no_overwrite(file_system, temp_path, path)


def _make_temp_path(path):
    return path.suffix(f".{uuid.uuid4().hex}.draft")


def _write(file_system, path, content: bytes) -> None:
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def _rename_no_overwrite(file_system, temp_path, path) -> None:
    """Rename `temp_path` to `path`, failing if the destination exists.

    Safe against concurrent writers only on file systems where rename never overwrites, like HDFS.
    """
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{path.toString()} already exists")


def _delete_on_exit(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.deleteOnExit(path)


def _read_with_same_schema(rows: DataFrame, folder: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="review-ledger-"))
    return sc.getCheckpointDir()

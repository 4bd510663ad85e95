"""Run Arrow and NumPy code in Spark tasks on slices of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path, PurePosixPath
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import review_ledger
from review_ledger.llm.common.arrays import lengths_to_offsets
from review_ledger.sources.files import write_scratch_file, resolve_uri

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 19

# Estimated per-row overhead, so that empty rows also count towards the slice size.
_ROW_BYTES = 64

# The JVM and the Python worker each hold several copies of a batch. Spark's default is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_contexts_with_library = WeakSet()


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Iterable],
    inputs: list[Column | str],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` to `df`, replacing existing columns with the same names.

    `compute` receives a slice of each input and returns one array per result column. Slices are
    sized by the first input. Only `inputs` are sent from the JVM to the Python worker.
    """
    _prepare_session(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _iter_slices(batch.flatten(), slice_bytes):
                yield _to_record_batch(
                    compute(*columns), arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Catalyst does not copy it into a filter and run it twice.
    udf = arrow_udf(compute_slices, result_type).asNondeterministic()
    input_columns = [col(c) if isinstance(c, str) else c for c in inputs]
    input_struct = struct(
        *(column.alias(f"_{i}") for i, column in enumerate(input_columns))
    )
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, udf(input_struct))
        .withColumns({name: col(result_col)[name] for name in result_type.names})
        .drop(result_col)
    )


def map_slices(
    df: DataFrame,
    compute: Callable[[Iterator[list[pa.Array]]], Iterator[Iterable]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each partition's slices (lists of columns) to any number of batches of `schema`."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            part
            for batch in batches
            for part in _iter_slices(batch.columns, slice_bytes)
        )
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in compute(slices)
        )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(compute_partition, schema)


def distribute_file(
    spark: SparkSession, purpose: str, suffix: str, content: bytes
) -> str:
    """Ship a file to all current and future executors; return its name for `SparkFiles.get`."""
    path = write_scratch_file(spark, purpose, suffix, content)
    spark.sparkContext.addFile(resolve_uri(spark, path))
    return PurePosixPath(path).name


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each string or numeric list. Primitive values count as 0."""
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64) * 8
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def _iter_slices(columns: list[pa.Array], slice_bytes: int) -> Iterator[list[pa.Array]]:
    offsets = lengths_to_offsets(byte_sizes(columns[0]) + _ROW_BYTES)
    start = 0
    while start < len(columns[0]):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1,
        )
        yield [column[start:end] for column in columns]
        start = end


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to executors."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package once per SparkContext, so executors do not need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_path = Path(review_ledger.__file__).parent
    # If it is not a directory, the package came from an archive already shipped by `--py-files`.
    if package_path.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_path.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_path.parent))
        archive_path = write_scratch_file(spark, "library", ".zip", buffer.getvalue())
        spark.sparkContext.addPyFile(resolve_uri(spark, archive_path))
    _contexts_with_library.add(spark.sparkContext)

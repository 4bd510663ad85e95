"""Schemas, Parquet readers and validation for the input tables."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from review_ledger.sources import files

# A review's value columns, excluding its key and metadata. A change overwrites all of these.
REVIEW_VALUE_COLUMNS = ("reviewer_id", "addon_id", "reviewed_at", "risk", "points")
REVIEW_VALUES_SCHEMA = (
    "reviewer_id bigint, addon_id bigint, reviewed_at timestamp_ntz, risk decimal(12,2), "
    "points bigint"
)

SCHEMAS = {
    "reviews": (
        f"review_id bigint, {REVIEW_VALUES_SCHEMA}, recorded_at timestamp_ntz, remark string"
    ),
    "reviewers": "reviewer_id bigint, name string, is_staff boolean",
    "addons": (
        "addon_id bigint, title string, kind string, daily_users bigint, permissions array<string>"
    ),
    "review_changes": (
        "change_id bigint, review_id bigint, change_type string, changed_at timestamp_ntz, "
        + REVIEW_VALUES_SCHEMA
    ),
    "reviewer_changes": (
        "change_id bigint, reviewer_id bigint, changed_at timestamp_ntz, name string, "
        "is_staff boolean"
    ),
    "export_lines": "file_id bigint, line_no int, raw_line string",
    "report_runs": "run_id bigint, as_of date, ran_at timestamp_ntz",
    "risk_bands": (
        "band_id bigint, scheme string, band_no int, risk_category string, "
        "min_risk decimal(12,2), max_risk decimal(12,2)"
    ),
}

# Either a folder with one Parquet file or folder `NAME.parquet` per table, or a mapping of table
# names to DataFrames, for example from a database or a stored history.
Source = str | Mapping[str, DataFrame]


class InvalidTableError(ValueError):
    """Raised when an input table fails validation."""


@dataclass(frozen=True)
class InputTables(Mapping[str, DataFrame]):
    """The input tables of a source, keyed by table name.

    Tables in a folder are read with their declared schemas. With `checked`, the schema is inferred
    from the files instead and validated against the declared one.
    """

    spark: SparkSession
    source: Source
    checked: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        if isinstance(self.source, Mapping):
            return self.source[name]
        schema = SCHEMAS[name]
        path = f"{self.source}/{name}.parquet"
        if self.checked:
            return validate_columns(self.spark.read.parquet(path), name)
        return self.spark.read.schema(schema).parquet(path)

    def __iter__(self) -> Iterator[str]:
        if isinstance(self.source, Mapping):
            return iter(self.source)
        existing_tables = {
            path.stem for path in files.glob_paths(self.spark, self.source, "*.parquet")
        }
        return (name for name in SCHEMAS if name in existing_tables)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        lit(None).cast(c.dataType).alias(c.name) for c in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def validate_columns(
    df: DataFrame, table_name: str, only: Collection[str] | None = None
) -> DataFrame:
    """Check that `df` has the declared columns and types, or `only` a subset, and return it."""
    actual_types = dict(df.dtypes)
    expected_fields = [
        c
        for c in StructType.fromDDL(SCHEMAS[table_name])
        if only is None or c.name in only
    ]
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}, "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_fields
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise InvalidTableError(f"{table_name}: {'; '.join(errors)}")
    return df


def validate_unique_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise if a non-null key is duplicated, which would fan out joins on that key."""
    counts_df = df.filter(isnotnull(key)).groupBy(key).count()
    if duplicate := counts_df.filter(col("count") > 1).first():
        raise InvalidTableError(
            f"{table_name}: {key} {duplicate[key]} comes {duplicate['count']} times"
        )

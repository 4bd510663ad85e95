"""Partitioned Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses rows if the job fails midway, and appending duplicates them on a
rerun. Instead, every write goes to a new folder, and a small versioned manifest then lists the
folders that make up each table:

    PATH/TABLE/write_id=.../PARTITION=VALUE/part-....parquet
    PATH/manifests/0000000007.json

Files are never deleted, so readers of an earlier manifest keep a consistent snapshot.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import chain
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from review_ledger.sources import files
from review_ledger.sources.tables import empty_table

_ROWS_PER_SORTED_PAGE = 1024


@dataclass(frozen=True)
class StoredTable:
    """The name, schema and physical layout of a table in a store.

    `partition_by` must be a low-cardinality column, such as a day, month or bucket. `rebalance`
    shuffles rows before a write, so that files are well sized even when partitions are skewed; the
    shuffle is not worthwhile for small writes. With `sort_by`, files are sorted by that column and
    written with small Parquet pages, so that a filter on it can skip most of the data.

    A table with `resolve` is merge-on-read: updates append rows for the affected keys only. The
    function reduces the rows of each key, which share a partition, to a single current record.
    """

    name: str
    schema: str
    partition_by: str | None = None
    rebalance: bool = False
    sort_by: str | None = None
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        partitions_df = df.select(col(self.partition_by).cast("string")).distinct()
        return [value for (value,) in partitions_df.collect()]


class TableStore:
    """The latest committed snapshot of the tables under `path`, plus this instance's staged writes.

    `progress` holds the job metadata saved with that commit, such as a high-water mark.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.version = max(map(_parse_version, self._manifests()), default=0)
        manifest = {"tables": {}, "progress": {}}
        if not self.is_new:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
        self._tables: dict[str, dict[str, list[str]]] = manifest["tables"]
        self.progress: dict[str, Any] = manifest["progress"]

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self.version == 0

    def read(
        self, table: StoredTable, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions, without applying `resolve`."""
        folders = [
            folder
            for partition, folders in self._tables.get(table.name, {}).items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        return self._read_folders(table, folders)

    def append(self, table: StoredTable, df: DataFrame) -> None:
        """Append rows to a table."""
        folders_by_partition = self._tables.setdefault(table.name, {})
        for partition, folder in self._write(table, df).items():
            folders_by_partition.setdefault(partition, []).append(folder)

    def replace(
        self,
        table: StoredTable,
        df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        self._tables[table.name] = {
            partition: folders
            for partition, folders in self._tables.get(table.name, {}).items()
            if partitions is not None and partition not in partitions
        }
        self.append(table, df)

    def merge(
        self,
        table: StoredTable,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[str]:
        """Overwrite the partitions present in `source_df` with `merge_fn(target_df, source_df)`.

        If the table is empty, `source_df` is written unchanged. Returns the partitions written.
        """
        if not self._tables.get(table.name):
            self.append(table, source_df)
            return list(self._tables[table.name])
        with files.scratch_table(source_df, "incoming") as staged_df:
            if affected_partitions := table.partitions_of(staged_df):
                self.replace(
                    table,
                    merge_fn(self.read(table, affected_partitions), staged_df),
                    affected_partitions,
                )
        return affected_partitions

    def compact(self, table: StoredTable, max_folders: int = 32) -> None:
        """Compact and resolve the newest folders of each partition that exceeds `max_folders`.

        Compaction is size-tiered: an older folder is included only once the newer ones total half
        its size. Small appends therefore do not rewrite a large folder, and each row is rewritten
        a logarithmic number of times.
        """
        folders_by_partition = self._tables.get(table.name, {})
        folders_to_compact = []
        for partition, folders in list(folders_by_partition.items()):
            if len(folders) > max_folders:
                start_index = self._first_to_gather(table, folders, max_folders // 2)
                folders_to_compact += folders[start_index:]
                folders_by_partition[partition] = folders[:start_index]
        if folders_to_compact:
            self.append(
                table, table.resolve(self._read_folders(table, folders_to_compact))
            )

    def commit(self, **progress: Any) -> None:
        """Commit all staged writes atomically. Fails if another job has committed in the meantime.

        Simultaneous commits are detected only on HDFS, so use a single writer per store.
        """
        self.progress |= progress
        manifest = json.dumps(
            {"tables": self._tables, "progress": self.progress}, indent=1
        )
        files.create_text_file(
            self.spark, self._manifest_path(self.version + 1), manifest
        )
        self.version += 1

    def superseded_paths(self) -> list[str]:
        """Return earlier manifests and the earlier write folders this version does not reference.

        A retention job may delete them once no reader is using an earlier version.
        """
        referenced_folders = {
            folder.partition("/")[0]
            for partitions in self._tables.values()
            for folder in chain(*partitions.values())
        }
        folders = [
            write_folder
            for write_folder in files.glob_paths(self.spark, self.path, "*/write_id=*")
            if write_folder.name not in referenced_folders
            and _parse_version(write_folder) <= self.version
        ]
        manifests = [
            file for file in self._manifests() if _parse_version(file) < self.version
        ]
        return [
            f"{self.path}/{path.parent.name}/{path.name}"
            for path in folders + manifests
        ]

    def _read_folders(self, table: StoredTable, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table.schema)
        root = f"{self.path}/{table.name}"
        reader = self.spark.read.schema(f"{table.schema}, write_id string").option(
            "basePath", root
        )
        return reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
            *table.columns
        )

    def _first_to_gather(
        self, table: StoredTable, folders: list[str], max_index: int
    ) -> int:
        sizes = [
            files.get_size_bytes(self.spark, f"{self.path}/{table.name}/{name}")
            for name in folders
        ]
        eligible_indices = (
            i for i in range(max_index) if sizes[i] <= 2 * sum(sizes[i + 1 :])
        )
        return next(eligible_indices, max_index)

    def _manifests(self) -> list[PurePosixPath]:
        return files.glob_paths(self.spark, self.path, "manifests/*.json")

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _write(self, table: StoredTable, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new folder and return a mapping of partition value to subfolder."""
        folder = f"write_id={self.version + 1}-{uuid.uuid4().hex[:12]}"
        output_path = f"{self.path}/{table.name}/{folder}"
        df = df.select(*table.columns).to(StructType.fromDDL(table.schema))
        if table.partition_by is None:
            df.write.parquet(output_path)
            return {"": folder}
        if table.rebalance:
            df = df.hint("rebalance", table.partition_by)
        options = {}
        if table.sort_by:
            df = df.sortWithinPartitions(table.partition_by, table.sort_by)
            options["parquet.page.row.count.limit"] = _ROWS_PER_SORTED_PAGE
        df.write.options(**options).partitionBy(table.partition_by).parquet(output_path)
        prefix = f"{table.partition_by}="
        return {
            partition_path.name.removeprefix(prefix): f"{folder}/{partition_path.name}"
            for partition_path in files.glob_paths(
                self.spark, output_path, f"{prefix}*"
            )
        }


def _parse_version(path: PurePosixPath) -> int:
    """Parse the version number from the name of a manifest or write folder."""
    return int(re.search("[0-9]+", path.name)[0])

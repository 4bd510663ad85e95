"""Cross-document line deduplication using a sharded minimal perfect hash.

The index is built by shuffling only 128-bit line hashes. Each shard of distinct hashes becomes a
minimal perfect hash over a fingerprint array and a count array, under six bytes per line in total.
Documents then probe those arrays. Executors write the shards to shared storage and read them back
with PyArrow, so the full index does not have to fit on one machine.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from review_ledger.llm.common.arrays import RankedBits
from review_ledger.llm.common.tasks import (
    map_slices,
    unique_column_name,
    with_computed_columns,
)
from review_ledger.llm.perfect_hash import JoinedHash, PerfectHash
from review_ledger.sources.files import (
    materialize,
    write_scratch_parquet,
    scratch_table,
    resolve_uri,
)

_STORED_ARRAYS = {
    "level_sizes": np.int64,
    "words": np.uint64,
    "set_before": np.int32,
    "fingerprints": np.uint32,
    "counts": np.uint8,
    "owners": np.int64,
}
_STORED_SCHEMA = "shard bigint, " + ", ".join(
    f"{name} binary" for name in _STORED_ARRAYS
)
_BYTES_PER_LINE, _BYTES_PER_OWNER = 6, 8

# Line processing needs little working memory, and larger slices mean fewer probes per shard.
_SLICE_BYTES = 4 << 20


def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int = 10,
    lines_per_shard: int = 1 << 19,
    resident_bytes: int = 256 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the document with the smallest id.

    Adds `n_lines`, `n_dropped` and `kept_text`, replacing existing columns with those names. Text
    is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing
    A-Z. Lines shorter than `min_chars` code points are always kept, as are repeats within the
    document with the smallest id.

    A null or empty text counts as one empty line. Rows with the same integer id are treated as one
    document. Rows with a null id are not indexed, but lines duplicated across other documents are
    still removed from them. Empty input gives empty output.

    If the index fits in `resident_bytes`, every worker loads it and documents are not shuffled.
    Otherwise the hashes are shuffled to their shards and the duplicates are joined back to the
    rows. Both strategies give the same result.
    """
    ids = col(id_column).cast("bigint")
    texts = col(text_column)
    # Hashing the text avoids skew on duplicate or null ids and keeps those rows' results separate.
    row_key = xxhash64(ids, texts)
    hashes = _line_hashes(
        docs.select(texts, ids, row_key).toDF("text", "id", "row"), min_chars
    )
    index = _LineIndex.build(hashes, lines_per_shard)
    schema = "n_lines bigint, n_dropped bigint, kept_text string"

    def dedup_in_memory(texts: pa.Array, ids: pa.Array) -> tuple:
        lines = _Lines(texts, min_chars)
        return lines.without(
            _merge_shards(index).drops(*lines.keys, ids.take(lines.rows))
        )

    def remove_duplicates(texts: pa.Array, duplicate_hashes: pa.ListArray) -> tuple:
        lines = _Lines(texts, min_chars)
        rows = pc.list_parent_indices(duplicate_hashes).to_numpy()
        duplicate_keys = set(
            zip(rows, *map(_as_uint64, duplicate_hashes.flatten().flatten()))
        )
        return lines.without(
            [key in duplicate_keys for key in zip(lines.rows, *lines.keys)]
        )

    if index.size_bytes <= resident_bytes:
        return with_computed_columns(
            docs, dedup_in_memory, [texts, ids], schema, _SLICE_BYTES
        )

    doc_id_col, row_key_col, dropped_col = (
        unique_column_name(docs, name) for name in ("holder", "row", "dropped")
    )
    duplicates = index.verdicts(hashes).toDF(doc_id_col, row_key_col, dropped_col)
    joined = docs.join(
        duplicates,
        ids.eqNullSafe(col(doc_id_col)) & (row_key == col(row_key_col)),
        "left",
    )
    deduped = with_computed_columns(
        joined, remove_duplicates, [texts, dropped_col], schema, _SLICE_BYTES
    )
    return deduped.drop(doc_id_col, row_key_col, dropped_col)


class _Lines:
    """A batch of texts split into lines.

    For each line of at least `min_chars`, `rows` holds its row index and `keys` holds the two
    halves of its 128-bit hash.
    """

    def __init__(self, texts: pa.Array, min_chars: int):
        self._lines = [
            (text or b"").split(b"\n") for text in texts.cast(pa.binary()).to_pylist()
        ]
        positions, digests = [], []
        for row, lines in enumerate(self._lines):
            for line_number, line in enumerate(lines):
                normalized = line.strip().lower()
                if (
                    len(normalized) >= 4 * min_chars
                    or len(normalized.decode(errors="replace")) >= min_chars
                ):
                    positions.append((row, line_number))
                    digests.append(xxh3_128_digest(normalized))
        self.rows, self._numbers = np.array(positions, np.int64).reshape(-1, 2).T
        self.keys = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T

    def without(self, drop_mask: Sequence[bool]) -> tuple:
        """Return each text's line count, dropped line count and remaining text."""
        drop_indices = np.flatnonzero(drop_mask)
        remaining = [list(lines) for lines in self._lines]
        for row, line_number in zip(
            self.rows[drop_indices].tolist(), self._numbers[drop_indices].tolist()
        ):
            remaining[row][line_number] = None
        kept_texts = [
            b"\n".join(line for line in lines if line is not None)
            for lines in remaining
        ]
        n_dropped = np.bincount(self.rows[drop_indices], minlength=len(kept_texts))
        return [len(lines) for lines in self._lines], n_dropped, kept_texts


@dataclass(frozen=True)
class _Shard:
    """One shard of the line index.

    `counts` holds each line's occurrence count, capped at 255, or 1 if it is in only one document.
    `owners` holds the smallest document id for each line with a count above 1, in slot order.
    """

    function: PerfectHash | JoinedHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @staticmethod
    def build(lines: pa.Table) -> pa.Table:
        """Build and serialize one shard from its distinct lines and its placeholder row."""
        shard_id = lines["shard"][:1]
        lines = lines.drop_null()
        high = _as_uint64(lines["high"])
        low = _as_uint64(lines["low"])
        perfect_hash = PerfectHash.build(high, low)
        slot_order = np.argsort(perfect_hash.slots(high, low))
        counts = lines["holders"].to_numpy()[slot_order].clip(max=255)
        owners = lines["owner"].to_numpy()[slot_order][counts > 1]
        bits = perfect_hash.bits
        arrays = (
            perfect_hash.level_sizes,
            bits.words,
            bits.set_before,
            low[slot_order],
            counts,
            owners,
        )
        serialized = {
            name: [array.astype(dtype).tobytes()]
            for (name, dtype), array in zip(_STORED_ARRAYS.items(), arrays)
        }
        return pa.table({"shard": shard_id, **serialized})

    @classmethod
    def from_stored(cls, table: pa.Table) -> "_Shard":
        level_sizes, words, set_before, *rest = (
            np.frombuffer(table[name][0].as_py(), dtype)
            for name, dtype in _STORED_ARRAYS.items()
        )
        return cls(PerfectHash(level_sizes, RankedBits(words, set_before)), *rest)

    @cached_property
    def _shared(self) -> RankedBits:
        return RankedBits.of(np.flatnonzero(self.counts > 1), len(self.counts))

    def drops(self, high: np.ndarray, low: np.ndarray, ids: pa.Array) -> np.ndarray:
        """Return a mask of the lines that are duplicated and owned by a different document."""
        slots = self.function.slots(high, low)
        matches = np.flatnonzero(slots >= 0)
        matches = matches[
            self.fingerprints[slots[matches]] == low[matches].astype(np.uint32)
        ]
        matches = matches[self.counts[slots[matches]] > 1]
        drop_mask = np.zeros(len(high), bool)
        owners = self.owners[self._shared.rank(slots[matches])]
        drop_mask[matches] = pc.not_equal(ids.take(matches), owners).fill_null(True)
        return drop_mask


@dataclass(frozen=True)
class _LineIndex:
    """The location, shard count and estimated total size of a stored line index."""

    uri: str
    shards: int
    size_bytes: int

    @classmethod
    def build(cls, hashes: DataFrame, lines_per_shard: int) -> "_LineIndex":
        spark = hashes.sparkSession
        occurrences = when(F.min("id") == F.max("id"), 1).otherwise(count("*"))
        lines = (
            hashes.filter(isnotnull("id"))
            .groupBy("high", "low")
            .agg(occurrences.alias("holders"), F.min("id").alias("owner"))
        )
        with scratch_table(lines, "distinct-lines") as lines:
            n_distinct, n_duplicated = lines.agg(
                count("*"), count_if(col("holders") > 1)
            ).first()
            n_shards = max(1, math.ceil(n_distinct / lines_per_shard))
            # Placeholder rows ensure every shard is written, so a missing file is always an error.
            placeholders = spark.range(n_shards, numPartitions=1).toDF("shard")
            serialized = (
                lines.withColumn("shard", pmod("high", n_shards))
                .unionByName(placeholders, allowMissingColumns=True)
                .groupBy("shard")
                .applyInArrow(_Shard.build, _STORED_SCHEMA)
            )
            index_dir = write_scratch_parquet(
                serialized.write.partitionBy("shard"), spark, "line-index"
            )
        size_bytes = n_distinct * _BYTES_PER_LINE + n_duplicated * _BYTES_PER_OWNER
        return cls(resolve_uri(spark, index_dir), n_shards, size_bytes)

    def read(self, shard_id: int) -> _Shard:
        file_system, index_dir = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", self.uri)
        )
        file_infos = file_system.get_file_info(
            fs.FileSelector(f"{index_dir}/shard={shard_id}")
        )
        (path,) = (file.path for file in file_infos if file.extension == "parquet")
        with file_system.open_input_file(path) as file:
            return _Shard.from_stored(pq.ParquetFile(file).read(use_threads=False))

    def probe(
        self,
        load_shard: Callable[[int], _Shard],
        high: np.ndarray,
        low: np.ndarray,
        ids: pa.Array,
    ) -> np.ndarray:
        """Look up each line in its shard and return a mask of the lines to drop."""
        drop_mask = np.zeros(len(high), bool)
        shard_ids = high.view(np.int64) % self.shards
        for shard_id in np.unique(shard_ids).tolist():
            rows = np.flatnonzero(shard_ids == shard_id)
            drop_mask[rows] = load_shard(shard_id).drops(
                high[rows], low[rows], ids.take(rows)
            )
        return drop_mask

    def verdicts(self, hashes: DataFrame) -> DataFrame:
        """Return the line hashes to drop from each row.

        Each task loads one shard at a time, and hot shards are split across partitions.
        """

        def probe_sorted_slices(
            slices: Iterator[list[pa.Array]],
        ) -> Iterator[list[pa.Array]]:
            load_shard = lru_cache(maxsize=1)(self.read)
            for ids, row_keys, high, low in slices:
                drop_mask = self.probe(
                    load_shard, _as_uint64(high), _as_uint64(low), ids
                )
                yield [
                    column.filter(drop_mask) for column in (ids, row_keys, high, low)
                ]

        shard_id = pmod("high", self.shards)
        partitioned = materialize(hashes, "line-hashes").repartitionByRange(
            shard_id, "row"
        )
        duplicates = map_slices(
            partitioned.sortWithinPartitions(shard_id),
            probe_sorted_slices,
            hashes.schema.toDDL(),
            _SLICE_BYTES,
        )
        return duplicates.groupBy("id", "row").agg(collect_set(struct("high", "low")))


@lru_cache(maxsize=1)
def _merge_shards(index: _LineIndex) -> _Shard:
    """Merge all shards into one so that probe time does not grow with the shard count."""
    perfect_hashes = []
    buffers = {name: bytearray() for name in ("fingerprints", "counts", "owners")}
    for shard in map(index.read, range(index.shards)):
        perfect_hashes.append(shard.function)
        for name, buffer in buffers.items():
            buffer.extend(getattr(shard, name).tobytes())
    arrays = {
        name: np.frombuffer(buffer, _STORED_ARRAYS[name])
        for name, buffer in buffers.items()
    }
    return _Shard(JoinedHash.of(perfect_hashes), **arrays)


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(slices: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        for texts, ids, row_keys in slices:
            lines = _Lines(texts, min_chars)
            yield ids.take(lines.rows), row_keys.take(lines.rows), *lines.keys.view(
                np.int64
            )

    schema = "id bigint, row bigint, high bigint, low bigint"
    return map_slices(docs, hash_lines, schema, _SLICE_BYTES)


def _as_uint64(halves: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return halves.to_numpy().view(np.uint64)

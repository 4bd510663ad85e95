"""Word bigram counts, partitioned into persisted blocks that each fit in one task's memory.

Words are hash-partitioned into blocks, and each word's bigrams are stored in its block. Hubs (the
text boundary and the most frequent words) would cause skew, so they have no block and their bigrams
are stored in their neighbours' blocks. Bigrams are never shuffled again: blocks only exchange class
assignments.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from review_ledger.llm.common import arrays
from review_ledger.llm.common.tasks import map_slices
from review_ledger.sources.files import write_scratch_parquet, resolve_uri

MESSAGE_SCHEMA = "data binary, sender int, receiver int"

# Sentinel sender or receiver id for data that a block keeps for itself.
SELF_SENDER = -1

_TOKENS_PER_FLUSH = 1 << 20


class Block(NamedTuple):
    """Sparse bigram counts for the words in one block.

    The bigrams of word `i` are at `offsets[2 * i]:offsets[2 * i + 2]`, outgoing before incoming.
    `neighbours` indexes the hubs first, then all other words adjacent to the block's words, in hash
    order. Bigrams of a word with itself are counted separately in `repeats`.
    """

    words: np.ndarray
    endings: np.ndarray
    totals: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class BlockStore:
    """Storage locations of the blocks and their routing tables.

    A routing table lists which of a block's words have their classes sent to which other blocks.
    """

    size: int
    blocks: str
    routes: str

    @classmethod
    def build(
        cls,
        texts_df: DataFrame,
        get_contexts: Callable[[pa.Array], tuple],
        num_hubs: int,
        num_blocks: int,
    ) -> tuple["BlockStore", DataFrame]:
        """Build the store and return it with a DataFrame of the non-empty block ids.

        `get_contexts` returns the hash, suffix bucket, next word and previous word of each non-hub
        token. A neighbour is identified by its unsigned hash, or by its index if it is a hub.
        """
        spark = texts_df.sparkSession

        def partition_contexts(buffer: list[tuple]) -> tuple:
            columns = [np.concatenate(column) for column in zip(*buffer)]
            order = np.argsort(columns[0])
            block_slices = _slices_by_block(columns[0][order], num_blocks)
            return _build_messages(
                SELF_SENDER,
                {
                    receiver: pack(*(c[order[span]] for c in columns))
                    for receiver, span in block_slices
                },
            )

        def emit_contexts(batches: Iterator[list[pa.Array]]) -> Iterator[tuple]:
            buffer, num_tokens = [], 0
            for (texts,) in batches:
                buffer.append(get_contexts(texts))
                num_tokens += len(buffer[-1][0])
                if num_tokens >= _TOKENS_PER_FLUSH:
                    yield partition_contexts(buffer)
                    buffer, num_tokens = [], 0
            if num_tokens:
                yield partition_contexts(buffer)

        def build_block(block_id: int, messages: list[tuple]) -> tuple:
            block, neighbour_hashes = _count_pairs(
                [data for _, data in messages], num_hubs
            )
            requests = {
                receiver: pack(neighbour_hashes[span])
                for receiver, span in _slices_by_block(neighbour_hashes, num_blocks)
            }
            # Send an empty self-request so that a block with no requests still gets a routing table.
            return _build_messages(
                block_id,
                {SELF_SENDER: pack(*block), block_id: pack(neighbour_hashes[:0])}
                | requests,
            )

        counts_df = dispatch_messages(
            map_slices(texts_df, emit_contexts, MESSAGE_SCHEMA),
            num_blocks,
            build_block,
            MESSAGE_SCHEMA,
        )
        counts_df = counts_df.withColumn(
            "own", (counts_df.receiver == SELF_SENDER).cast("int")
        )
        counts_path = write_scratch_parquet(
            counts_df.write.partitionBy("own", "sender"), spark, "word-pairs"
        )
        blocks_uri = resolve_uri(spark, f"{counts_path}/own=1")

        def build_routing_table(block_id: int, messages: list[tuple]) -> tuple:
            words = Block(*_read_block(blocks_uri, block_id)).words
            word_indices = [
                np.searchsorted(words, *unpack(data)).astype(np.int32)
                for _, data in messages
            ]
            return [
                pack(np.array([sender for sender, _ in messages]), *word_indices)
            ], [block_id]

        stored_df = spark.read.schema(counts_df.schema).parquet(counts_path)
        routes = dispatch_messages(
            stored_df.where("own = 0"),
            num_blocks,
            build_routing_table,
            "data binary, sender int",
        )
        routes = write_scratch_parquet(
            routes.write.partitionBy("sender"), spark, "word-routes"
        )
        return cls(num_blocks, blocks_uri, resolve_uri(spark, routes)), stored_df.where(
            "own = 1"
        ).select("sender")

    def read(self, block_id: int) -> Block:
        return Block(*_read_block(self.blocks, block_id))

    def announce(
        self, block_id: int, word_classes: np.ndarray, local_state: bytes
    ) -> tuple:
        """Build messages sending `word_classes` to neighbouring blocks and `local_state` to itself."""
        receivers, *word_indices = _read_block(self.routes, block_id)
        return (
            [
                local_state,
                *(word_classes[indices].tobytes() for indices in word_indices),
            ],
            [SELF_SENDER, *[block_id] * len(receivers)],
            [block_id, *receivers.tolist()],
        )


def dispatch_messages(
    messages_df: DataFrame,
    num_blocks: int,
    handler: Callable[[int, list[tuple]], tuple],
    schema: str,
) -> DataFrame:
    """Call `handler` once per receiving block, with `(sender, data)` messages sorted by sender."""

    def process_partition(batches: Iterator[list[pa.Array]]) -> Iterator[tuple]:
        rows = [
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch))
        ]
        if rows:
            yield handler(
                rows[0][2], sorted((sender, data) for data, sender, _ in rows)
            )

    partitioned_df = messages_df.select("data", "sender", "receiver").repartitionById(
        num_blocks, "receiver"
    )
    return map_slices(partitioned_df, process_partition, schema)


def pack(*values: np.ndarray) -> bytes:
    """Serialize arrays into a single compressed payload."""
    serialized = pickle.dumps(values, protocol=5)
    return len(serialized).to_bytes(8) + pa.compress(serialized, "zstd", asbytes=True)


def unpack(data: bytes) -> tuple[np.ndarray, ...]:
    serialized = pa.decompress(
        memoryview(data)[8:], int.from_bytes(data[:8]), "zstd", asbytes=True
    )
    return pickle.loads(serialized)


def _count_pairs(payloads: list[bytes], num_hubs: int) -> tuple[Block, np.ndarray]:
    """Aggregate token contexts into a block and return it with its non-hub neighbours' hashes."""
    hashes, token_suffixes, following, preceding = map(
        np.concatenate, zip(*map(unpack, payloads))
    )
    word_ids, words = pd.factorize(hashes, sort=True)
    word_suffixes = np.zeros(len(words), token_suffixes.dtype)
    word_suffixes[word_ids] = token_suffixes
    repeats = np.bincount(word_ids[following == hashes], minlength=len(words))

    neighbour_keys = np.concatenate(
        [np.arange(num_hubs, dtype=np.uint64), following, preceding]
    )
    cells, unique_keys = pd.factorize(neighbour_keys, sort=True, size_hint=len(words))
    cells = cells[num_hubs:] + np.r_[2 * word_ids, 2 * word_ids + 1] * len(unique_keys)
    cells = cells[np.r_[following != hashes, preceding != hashes]]
    cells, counts = np.unique(cells, return_counts=True)
    rows, neighbours = np.divmod(cells, len(unique_keys))
    offsets = arrays.lengths_to_offsets(np.bincount(rows, minlength=2 * len(words)))
    downcast_columns = (
        v.astype(np.min_scalar_type(v.max(initial=0))) for v in (neighbours, counts)
    )
    return (
        Block(
            words,
            word_suffixes,
            np.bincount(word_ids),
            repeats,
            offsets,
            *downcast_columns,
        ),
        unique_keys[num_hubs:],
    )


def _slices_by_block(hashes: np.ndarray, num_blocks: int) -> list[tuple[int, slice]]:
    """Partition sorted hashes by block, returning `(block_id, slice)` for each non-empty block."""
    sizes = np.bincount(((hashes >> 32) * num_blocks >> 32).astype(np.int64))
    offsets = arrays.lengths_to_offsets(sizes)
    return [
        (block_id, slice(offsets[block_id], offsets[block_id + 1]))
        for block_id in np.flatnonzero(sizes).tolist()
    ]


def _build_messages(sender: int, data: dict[int, bytes]) -> tuple:
    return list(data.values()), [sender] * len(data), list(data)


def _read_block(base_uri: str, block_id: int) -> tuple[np.ndarray, ...]:
    file_system, path = fs.FileSystem.from_uri(base_uri)
    table = pq.read_table(
        f"{path}/sender={block_id}", filesystem=file_system, use_threads=False
    )
    return unpack(table["data"][0].as_py())

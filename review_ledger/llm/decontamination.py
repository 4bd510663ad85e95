"""Benchmark contamination detection using an Aho-Corasick automaton.

Texts are tokenized into words: runs of ASCII alphanumeric and non-ASCII characters, with A-Z
lowercased. The automaton contains every sliding window of words (n-gram) from every benchmark
item, so a single pass over a document finds all matches. Its symbols are whole words, identified
by 64-bit hashes, which makes it about 20 times smaller than a character-level automaton.
"""

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)

from review_ledger.llm.aho_corasick import OTHER, Automaton
from review_ledger.llm.common import arrays
from review_ledger.llm.common.tasks import unique_column_name, with_computed_columns
from review_ledger.llm.common.words import WORD_BYTE_TABLE, Words
from review_ledger.sources.files import materialize

_SPAN_FIELDS = ("first_word", "n_words", "start", "end")
_SPANS_TYPE = (
    f"array<struct<{', '.join(f'{field}: bigint' for field in _SPAN_FIELDS)}>>"
)
_FINDINGS_TYPE = (
    f"struct<n_words: bigint, item_ids: array<string>, spans: {_SPANS_TYPE}>"
)

_WORD_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]+"

# Memory cost per automaton state, and per window (its vocabulary entry and item mapping).
_BYTES_PER_STATE, _BYTES_PER_WINDOW = 17, 24

# Larger slices let each vectorized automaton step process more lanes at once.
_SLICE_BYTES = 2 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 512 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark.

    Adds the following columns, replacing any existing columns with the same names:

    - `n_words`: the number of words in the document.
    - `n_hit`: the number of words covered by a matching window.
    - `item_ids`: the ids of the matching benchmark items, as sorted strings.
    - `spans`: the runs of matched words, with `start` and `end` as code point offsets into the
      original text.

    `item_text_columns` may list several columns, such as a question and an answer. An item text
    shorter than `window` words is treated as a single window. Null texts have no words. Items with
    a null id still match but are omitted from `item_ids`, and duplicate items count once. Each row
    is evaluated on its text alone, so the documents are not shuffled.

    The benchmark is broadcast if its automaton fits in `automaton_bytes`. Otherwise it is
    hash-partitioned into parts of about that size and the documents are scanned once per
    partition, with the same result.
    """
    items_df = _get_benchmark_items(benchmark, item_id_column, item_text_columns)
    scanned_df, findings_column = _scan_documents(
        docs, text_column, items_df, window, automaton_bytes
    )
    findings = col(findings_column)
    n_hit = aggregate(
        findings["spans"]["n_words"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return scanned_df.withColumns(
        {
            "n_words": findings["n_words"],
            "n_hit": n_hit,
            "item_ids": findings["item_ids"],
            "spans": findings["spans"],
        }
    ).drop(findings_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Drop rows with any `find_contamination` match and return the rest unchanged."""
    packed_df = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    annotated_df = find_contamination(packed_df, benchmark, **options)
    return annotated_df.where(col("n_hit") == 0).select("row.*")


def _get_benchmark_items(
    benchmark: DataFrame, id_column: str, text_columns: Sequence[str]
) -> DataFrame:
    texts = explode(array(*text_columns)).alias("text")
    items_df = benchmark.select(col(id_column).cast("string").alias("id"), texts)
    return items_df.where(isnotnull("text")).distinct()


def _scan_documents(
    docs: DataFrame,
    text_column: str,
    items_df: DataFrame,
    window: int,
    automaton_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the documents with an added findings column, and the name of that column."""
    (total_words,) = items_df.agg(
        zeroifnull(F.sum(regexp_count("text", lit(_WORD_PATTERN))))
    ).first()
    max_bytes = total_words * (window * _BYTES_PER_STATE + _BYTES_PER_WINDOW)
    num_partitions = max(1, math.ceil(max_bytes / automaton_bytes))
    findings_column = unique_column_name(docs, "findings")

    def scan_for_partition(
        df: DataFrame, partition_id: int, prior_findings: Column
    ) -> DataFrame:
        partition_df = items_df.where(
            pmod(xxhash64("id", "text"), num_partitions) == partition_id
        )
        scanner = docs.sparkSession.sparkContext.broadcast(
            _Scanner(partition_df.toArrow(), window)
        )
        return with_computed_columns(
            df,
            lambda texts, findings: [scanner.value.scan(texts, findings)],
            [text_column, prior_findings],
            f"{findings_column} {_FINDINGS_TYPE}",
            _SLICE_BYTES,
        )

    scanned_df = scan_for_partition(docs, 0, lit(None).cast(_FINDINGS_TYPE))
    for partition_id in range(1, num_partitions):
        # Materialize between passes so that only one automaton is in memory at a time.
        scanned_df = scan_for_partition(
            materialize(scanned_df, "scanned"), partition_id, col(findings_column)
        )
    return scanned_df, findings_column


class _Scanner:
    """Matches texts against benchmark windows and maps each match back to its source items."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"].combine_chunks(), WORD_BYTE_TABLE)
        self._vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
        window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
        lengths = np.minimum(words.counts, window)[item_indices]
        self._automaton, states = Automaton.build(OTHER + 1 + word_ids, starts, lengths)

        sort_order = np.argsort(states)
        self._window_states = states[sort_order]
        self._window_rows = item_indices[sort_order]
        self._item_ids = items["id"].to_pylist()

    @cached_property
    def _word_numbers(self) -> pd.Index:
        return pd.Index(self._vocabulary)

    def scan(self, texts: pa.Array, prior_findings: pa.StructArray) -> pa.StructArray:
        """Scan `texts` and merge the matches with findings from earlier benchmark partitions."""
        words = Words.of(texts, WORD_BYTE_TABLE)
        _, prior_ids, prior_spans = prior_findings.flatten()
        item_ids = [set(ids or ()) for ids in prior_ids.to_pylist()]
        first_word, n_words, *_ = (
            field.to_numpy() for field in prior_spans.flatten().flatten()
        )
        first_word = (
            first_word + words.offsets[pc.list_parent_indices(prior_spans).to_numpy()]
        )
        hit_mask = np.zeros(len(words.starts), bool)
        hit_mask[arrays.concat_ranges(first_word, n_words)] = True

        # Insert an out-of-vocabulary symbol after each text so that no match spans two texts.
        symbols = OTHER + 1 + self._word_numbers.get_indexer(words.hashes())
        sequence = np.insert(symbols, words.offsets[1:], OTHER)
        for positions, states in self._automaton.matches(sequence):
            text_indices = np.searchsorted(
                np.cumsum(words.counts + 1), positions, "right"
            )
            match_lengths = self._automaton.depth[states].astype(np.int64)
            hit_mask[
                arrays.concat_ranges(
                    positions - text_indices - match_lengths + 1, match_lengths
                )
            ] = True
            for text_index, item_index in self._items_of(text_indices, states):
                item_ids[text_index].add(self._item_ids[item_index])

        sorted_item_ids = pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        )
        return pa.StructArray.from_arrays(
            [
                words.counts,
                sorted_item_ids,
                _build_hit_spans(words, np.flatnonzero(hit_mask)),
            ],
            ["n_words", "item_ids", "spans"],
        )

    def _items_of(
        self, text_indices: np.ndarray, states: np.ndarray
    ) -> list[list[int]]:
        """Return the distinct (text index, item index) pairs for the matched states."""
        text_indices, states = _distinct_pairs(text_indices, states).T
        starts, ends = np.searchsorted(self._window_states, [states, states + 1])
        item_indices = self._window_rows[arrays.concat_ranges(starts, ends - starts)]
        return _distinct_pairs(
            np.repeat(text_indices, ends - starts), item_indices
        ).tolist()


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack(np.divmod(np.unique(left << 32 | right), 1 << 32))


def _build_hit_spans(words: Words, hit_indices: np.ndarray) -> pa.ListArray:
    """Merge the sorted word indices `hit_indices` into contiguous spans for each text."""
    text_indices = np.searchsorted(words.offsets, hit_indices, "right") - 1
    # Adding the text index creates a gap at each text boundary, so spans never cross texts.
    is_span_start = np.diff(hit_indices + text_indices, prepend=-2) > 1
    first_word = hit_indices[is_span_start]
    last_word = hit_indices[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    base_offsets = to_code_point_offsets(words.text_starts[text_indices])
    fields = [
        first_word - words.offsets[text_indices],
        last_word - first_word + 1,
        to_code_point_offsets(words.starts[first_word]) - base_offsets,
        to_code_point_offsets(words.ends[last_word]) - base_offsets,
    ]
    spans = pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    return arrays.to_list_array(
        spans, np.searchsorted(text_indices, np.arange(len(words.offsets)))
    )

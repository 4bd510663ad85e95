"""Exact token counts for texts of any length, by encoding and splicing overlapping chunks.

An encoding uses about 100 times the memory of its text, so long texts are encoded one chunk at a
time. Splitting a text can change the tokens near the split, so adjacent chunks overlap and are
spliced at a stable boundary:

- The model never merges across pre-tokens, and the pre-tokenizer pattern has no lookbehind. Two
  encodings that start a pre-token at the same offset therefore agree from that point on.
- A chunk edge affects only the pre-token it splits, the two preceding ones that may look ahead or
  compose with it, and any added token it truncates. A boundary separated from each edge by `_GUARD`
  whole pre-tokens plus the longest added token is therefore also a boundary in the full text.

Both chunks must also have the same ids and offsets for the pre-token after the boundary. If the
overlap has no such boundary, for example inside a very long word, it is doubled until it has one
or reaches the end of the text.
"""

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from review_ledger.llm.common.arrays import segment_sums
from review_ledger.llm.common.tasks import with_computed_columns
from review_ledger.llm.common.words import Words

_GUARD = 3

_MEMO_SLOTS = 1 << 22

# Tokenizer components under which no token contains whitespace or depends on text across it,
# so words can be counted independently.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPACE_DROPPING_SPLITS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def count_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_tokens`, the full text's token count, and `n_chunks`, the number of chunks spliced.

    `tokenizer_json` is a serialized tokenizer. No special tokens are added, those already in the
    text count as one token each, and truncation and padding are disabled. Null is treated as empty
    text: zero tokens, one chunk. Rows are counted independently, without a shuffle. Existing
    columns with the output names are replaced.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    counter = TokenCounter(tokenizer_json, chunk_chars, overlap_chars)
    counter_bc = docs.sparkSession.sparkContext.broadcast(counter)
    schema = "n_tokens bigint, n_chunks bigint"
    return with_computed_columns(
        docs, lambda texts: counter_bc.value.count(texts), [text_column], schema
    )


@dataclass(frozen=True)
class _Chunk:
    """The encoding of `text[start:end]`, with one (id, start, end) row per token in `tokens`.

    `boundaries` holds the offsets where a pre-token starts without splitting a token, and
    `first_tokens` holds the index of the token that starts at each boundary.
    """

    start: int
    end: int
    tokens: np.ndarray
    boundaries: np.ndarray
    first_tokens: np.ndarray

    def pre_token(self, boundary_idx: int) -> np.ndarray:
        return self.tokens[
            self.first_tokens[boundary_idx] : self.first_tokens[boundary_idx + 1]
        ]


class TokenCounter:
    """Counts tokens with a tokenizer that is serialized as JSON and loaded once per worker."""

    def __init__(self, tokenizer_json: str, chunk_chars: int, overlap_chars: int):
        self._definition = tokenizer_json
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        config = json.loads(tokenizer_json)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._margin = max(map(len, added_tokens), default=0)
        self._counts_by_word = (
            all(
                step in _LOCAL_NORMALIZERS
                for step in _flatten_steps(config["normalizer"])
            )
            and next(iter(_flatten_steps(config["pre_tokenizer"])), None)
            in _SPACE_DROPPING_SPLITS
            and all(
                step["type"] == "ByteLevel"
                for step in _flatten_steps(config["pre_tokenizer"])[1:]
            )
            and not any(character.isspace() for character in "".join(added_tokens))
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and chunk count of each text."""
        texts = texts.fill_null("")
        lengths = pc.utf8_length(texts).to_numpy()
        is_long = lengths > self._chunk_chars + self._overlap_chars
        n_tokens = np.zeros(len(texts), np.int64)
        n_chunks = np.ones(len(texts), np.int64)
        n_tokens[~is_long] = self._count_single_chunks(texts.filter(~is_long))
        for row in np.flatnonzero(is_long):
            n_tokens[row], n_chunks[row] = self._count_spliced(texts[row].as_py())
        return n_tokens, n_chunks

    def _count_spliced(self, text: str) -> tuple[int, int]:
        n_tokens, n_chunks, first_uncounted = 0, 1, 0
        overlap = self._overlap_chars
        split_offset = self._chunk_chars
        left = self._encode(text, 0, split_offset + overlap)
        while left.end < len(text):
            right = self._encode(text, split_offset, left.end + self._chunk_chars)
            if splice := self._splice(left, right):
                n_tokens = n_tokens + splice[0] - first_uncounted
                n_chunks = n_chunks + 1
                first_uncounted = splice[1]
                overlap = self._overlap_chars
                left, split_offset = right, right.end - overlap
            else:
                overlap *= 2
                left = self._encode(text, left.start, split_offset + overlap)
        return n_tokens + len(left.tokens) - first_uncounted, n_chunks

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2) + start
        is_boundary = np.diff(encoding.word_ids, prepend=-1) != 0
        # A character that normalizes to multiple characters can span two pre-tokens.
        is_boundary[1:] &= (offsets[1:, 0] >= offsets[:-1, 1]) & (
            offsets[1:, 0] > offsets[:-1, 0]
        )
        tokens = np.column_stack([np.array(encoding.ids, np.int64), offsets])
        return _Chunk(
            start,
            min(end, len(text)),
            tokens,
            offsets[is_boundary, 0],
            np.flatnonzero(is_boundary),
        )

    def _splice(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Return each chunk's token index at the first stable boundary, or None if there is none."""
        left_candidates = left.boundaries[left.boundaries < left.end - self._margin][
            :-_GUARD
        ]
        n_skipped = (
            np.searchsorted(right.boundaries, right.start + self._margin, "right")
            + _GUARD
        )
        _, *indices = np.intersect1d(
            left_candidates, right.boundaries[n_skipped:-1], return_indices=True
        )
        for left_idx, right_idx in zip(indices[0], indices[1] + n_skipped):
            if np.array_equal(left.pre_token(left_idx), right.pre_token(right_idx)):
                return left.first_tokens[left_idx], right.first_tokens[right_idx]
        return None

    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray | list[int]:
        """Count tokens in single-chunk texts, which need no offsets and can use cached word counts."""
        if not self._counts_by_word:
            encode = self._tokenizer.encode
            return [
                len(encode(text, add_special_tokens=False))
                for text in texts.to_pylist()
            ]

        words = Words.of(texts, lower=False)
        hashes = words.hashes()
        cached_hashes, cached_counts = self._memo
        slots = (hashes % _MEMO_SLOTS).view(np.int64)
        counts = cached_counts[slots]
        misses = np.flatnonzero(cached_hashes[slots] != hashes)
        _, unique_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        encoding = self._tokenizer.encode(
            words.strings(misses[unique_indices]),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        counts[misses] = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(unique_indices)
        )[inverse]

        cached_hashes[slots[misses]] = hashes[misses]
        inserted = misses[cached_hashes[slots[misses]] == hashes[misses]]
        cached_counts[slots[inserted]] = counts[inserted]
        return segment_sums(counts, words.offsets)

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        """Direct-mapped cache of the 64-bit hash and token count of the latest word in each slot."""
        return np.zeros(_MEMO_SLOTS, np.uint64), np.zeros(_MEMO_SLOTS, np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _flatten_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer, in order."""
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]

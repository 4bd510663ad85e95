"""Byte-level BPE vocabulary: tokens, merge rules and exact encoding of words."""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from review_ledger.llm.common import arrays

# Longer words are merged individually with a heap, as the vectorized merge is quadratic in length.
_MAX_VECTORIZED_LENGTH = 48

# With about 50,000 rules, roughly 90% have no hash collision.
_PAIR_HASH_BITS = 19


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    `tokens` maps each id to its bytes. `rules` holds (left, right, merged) ids in priority order.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    rules: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse a tokenizer's JSON, raising `ValueError` unless it is a plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        alphabet = _byte_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = [b""] * (max([*vocab.values(), *special_ids.values()]) + 1)
        for token, token_id in vocab.items():
            if token not in special_ids:
                tokens[token_id] = token.translate(char_to_byte).encode("latin-1")
        for token, token_id in special_ids.items():
            tokens[token_id] = token.encode()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            pa.array(tokens, pa.binary()),
            np.array([vocab[char] for char in alphabet], np.int32),
            np.array(rules, np.int32).reshape(-1, 3),
            special_ids,
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids.

        The highest-priority rule is applied, leftmost match first, until no rule applies.
        """
        data, offsets = arrays.to_bytes(words)
        symbols = self.byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        token_counts = self._merge_in_step(symbols, starts, lengths)
        for i in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            merged = self._merge_on_heap(symbols[offsets[i] : offsets[i + 1]].tolist())
            symbols[starts[i] : starts[i] + len(merged)], token_counts[i] = merged, len(
                merged
            )
        return arrays.to_list_array(
            symbols[arrays.concat_ranges(starts, token_counts)],
            arrays.lengths_to_offsets(token_counts),
        )

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge short words in place, writing ids at each word's start, and return token counts.

        Words with the same number of symbols form the rows of a matrix, padded on both sides with
        a sentinel that never merges. Each iteration shortens the rows by one merge, after which
        the words of that length are appended.
        """
        token_counts = np.zeros(len(starts), np.int64)
        max_len = min(lengths.max(initial=0), _MAX_VECTORIZED_LENGTH)
        active = np.zeros(0, np.int64)
        matrix = np.zeros((0, max_len + 2), np.int32)
        ranks = np.zeros((0, max_len + 1), np.int32)
        for width in range(max_len, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_rows = np.full((len(new_words), width + 2), len(self.tokens), np.int32)
            new_rows[:, 1:-1] = symbols[starts[new_words, None] + np.arange(width)]
            active = np.append(active, new_words)
            matrix = np.vstack([matrix, new_rows])
            ranks = np.vstack([ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])])

            pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(active)), pos]
            done = best_rank == len(self.rules)
            symbols[starts[active[done], None] + np.arange(width)] = matrix[done, 1:-1]
            token_counts[active[done]] = width

            keep_mask = (np.arange(width + 2) != pos[:, None]) & ~done[:, None]
            matrix = matrix[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            active = active[~done]
            pos = pos[~done]
            rows = np.arange(len(matrix))
            matrix[rows, pos] = merged = self.rules[best_rank[~done], 2]
            ranks[rows, pos - 1] = self._ranks(matrix[rows, pos - 1], merged)
            ranks[rows, pos] = self._ranks(merged, matrix[rows, pos + 1])
        return token_counts

    def _merge_on_heap(self, symbols: list[int | None]) -> list[int]:
        length = len(symbols)
        symbols.append(None)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 2))
        heap = []

        def rank_at(pos: int) -> int | None:
            return self._rank_of_pair.get((symbols[pos], symbols[next_pos[pos]]))

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (rank := rank_at(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(length):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                right = next_pos[pos]
                symbols[pos], symbols[right] = int(self.rules[rank, 2]), None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `len(self.rules)` if no rule matches."""
        keys, ranks = self._sorted_pairs
        lookup_keys = left.astype(np.int64) << 32 | right
        indices = self._places_by_hash.take(_pair_hash(lookup_keys))
        has_collision = indices < 0
        indices[has_collision] = np.searchsorted(keys[:-1], lookup_keys[has_collision])
        return np.where(
            keys[indices] == lookup_keys, ranks[indices], np.int32(len(self.rules))
        )

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank
            for rank, (left, right, _) in enumerate(self.rules.tolist())
        }

    @cached_property
    def _sorted_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted rule keys and their ranks, followed by a sentinel that matches no pair."""
        pairs = sorted(
            (a << 32 | b, rank) for (a, b), rank in self._rank_of_pair.items()
        )
        keys, ranks = np.array([*pairs, (-1, -1)]).T
        return keys.copy(), ranks.astype(np.int32)

    @cached_property
    def _places_by_hash(self) -> np.ndarray:
        """Lookup table from pair hash to index in `_sorted_pairs`, with -1 for collisions."""
        hashes = _pair_hash(self._sorted_pairs[0][:-1])
        table = np.full(1 << _PAIR_HASH_BITS, len(hashes), np.int32)
        buckets, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        table[buckets] = np.where(counts == 1, first_indices, -1)
        return table


def _pair_hash(keys: np.ndarray) -> np.ndarray:
    return (
        (keys.view(np.uint64) * arrays.GOLDEN_RATIO_64) >> (64 - _PAIR_HASH_BITS)
    ).view(np.int64)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = iter(range(0x100, 0x200))
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if is_visible else next(substitutes))
        for byte, is_visible in enumerate(visible)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only a byte-level BPE without normalizer or further options is supported"
        )

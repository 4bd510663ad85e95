"""A minimal perfect hash function over 128-bit keys, using about five bits per key.

Each level is a bit array marking the positions that exactly one key hashes to; colliding keys
move on to the next level. A key's slot is the rank of its bit (Limasset, Rizk, Chikhi and
Peterlongo, 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from review_ledger.llm.common.arrays import RankedBits, mix64, lengths_to_offsets

_POSITIONS_PER_KEY = 2
_MAX_LEVELS = 100


@dataclass(frozen=True)
class PerfectHash:
    """Maps the `n` keys it was built from to slots 0 to `n - 1`, without storing the keys."""

    level_sizes: np.ndarray
    bits: RankedBits

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash from distinct keys, given as unsigned 64-bit halves `high` and `low`."""
        sizes, set_bits = [], [np.zeros(0, np.int64)]
        while len(high):
            if len(sizes) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            size = max(64, len(high) * _POSITIONS_PER_KEY)
            positions = _positions(high, low, len(sizes), size)
            is_unique = np.bincount(positions)[positions] == 1
            set_bits.append(positions[is_unique] + sum(sizes))
            sizes.append(size)
            high, low = high[~is_unique], low[~is_unique]
        return cls(
            np.array(sizes, np.int64),
            RankedBits.of(np.concatenate(set_bits), sum(sizes)),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (size, offset) in enumerate(
            zip(self.level_sizes, lengths_to_offsets(self.level_sizes))
        ):
            if not len(pending):
                break
            positions = _positions(high[pending], low[pending], level, int(size))
            slots[pending] = self.bits.rank(offset + positions)
            pending = pending[slots[pending] < 0]
        return slots


@dataclass(frozen=True)
class JoinedHash:
    """A concatenation of per-shard perfect hashes, with consecutive slot ranges.

    A key's shard is its signed high half modulo the number of shards. `level_sizes` and
    `level_starts` have one row per level and one column per shard.
    """

    level_sizes: np.ndarray
    level_starts: np.ndarray
    bits: RankedBits

    @classmethod
    def of(cls, shards: Sequence[PerfectHash]) -> "JoinedHash":
        sizes = np.zeros(
            (max(len(shard.level_sizes) for shard in shards), len(shards)), np.int64
        )
        for shard_id, shard in enumerate(shards):
            sizes[: len(shard.level_sizes), shard_id] = shard.level_sizes
        shard_starts = (
            64 * lengths_to_offsets([len(shard.bits.words) for shard in shards])[:-1]
        )
        words = np.concatenate([shard.bits.words for shard in shards])
        bits = RankedBits(words, lengths_to_offsets(np.bitwise_count(words))[:-1])
        return cls(
            sizes.view(np.uint64), shard_starts + sizes.cumsum(axis=0) - sizes, bits
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Like `PerfectHash.slots`, with one pass per level regardless of the shard count."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        shard_ids = high.view(np.int64) % self.level_sizes.shape[1]
        for level, (sizes, starts) in enumerate(
            zip(self.level_sizes, self.level_starts)
        ):
            pending = pending[sizes[shard_ids[pending]] > 0]
            positions = _positions(
                high[pending], low[pending], level, sizes[shard_ids[pending]]
            )
            slots[pending] = self.bits.rank(starts[shard_ids[pending]] + positions)
            pending = pending[slots[pending] < 0]
        return slots


def _positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int | np.ndarray
) -> np.ndarray:
    return (mix64(high + mix64(low + level)) % size).view(np.int64)

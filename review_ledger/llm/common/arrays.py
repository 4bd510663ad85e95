"""NumPy utilities for hashing, ragged arrays and bitsets, with conversions to and from Arrow."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_COLUMNS_PER_PRODUCT = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts, lengths and step into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1] * step, lengths) + np.arange(
        0, offsets[-1] * step, step
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `data` at `offsets`, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def intersection_sizes(values: np.ndarray, owners: np.ndarray, sets: int) -> np.ndarray:
    """Count the distinct values shared by each pair of sets; the diagonal holds the set sizes.

    `values[i]` belongs to set `owners[i]`. Values that occur in multiple sets become the columns of
    an incidence matrix, which is multiplied by its transpose one chunk of columns at a time.
    """
    _, column = np.unique(values, return_inverse=True)
    cells, _ = np.unique(column * sets + owners, return_counts=True)
    column, owners = np.divmod(cells, sets)
    set_sizes = np.bincount(owners, minlength=sets)

    is_shared_column = np.bincount(column) > 1
    is_shared_cell = is_shared_column[column]
    column = (np.cumsum(is_shared_column) - 1)[column[is_shared_cell]]
    owners = owners[is_shared_cell]
    num_columns = int(is_shared_column.sum())

    counts = np.zeros((sets, sets))
    for start in range(0, num_columns, _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, num_columns - start)
        chunk = slice(*np.searchsorted(column, [start, start + width]))
        incidence = np.zeros((sets, width), np.float32)
        incidence[owners[chunk], column[chunk] - start] = 1
        counts += incidence @ incidence.T
    np.fill_diagonal(counts, set_sizes)
    return counts


@dataclass(frozen=True)
class RankedBits:
    """A bitset with constant-time, 0-based rank queries, using 1.5 bits per position."""

    words: np.ndarray
    set_before: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray, size: int) -> "RankedBits":
        words = np.zeros(-(-size // 64), np.uint64)
        np.bitwise_or.at(words, positions >> 6, _bit_mask(positions))
        return cls(
            words, lengths_to_offsets(np.bitwise_count(words))[:-1].astype(np.int32)
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position, or -1 if its own bit is unset."""
        index, bit = positions >> 6, _bit_mask(positions)
        word = self.words[index]
        return np.where(
            word & bit, self.set_before[index] + np.bitwise_count(word & (bit - 1)), -1
        )


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)

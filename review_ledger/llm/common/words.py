"""Vectorized word tokenization, with words represented as offsets into a UTF-8 buffer."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from review_ledger.llm.common.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
)

# Word byte lookup tables. Both exclude ASCII whitespace; the second also excludes ASCII
# punctuation and control characters.
NON_WHITESPACE_TABLE = bytes(chr(byte) not in string.whitespace for byte in range(256))
WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts stored in one byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `offsets[t]:offsets[t + 1]`.
    In `data`, text `t` begins at `text_starts[t]` and has a newline on either side.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        byte_table: bytes = NON_WHITESPACE_TABLE,
        lower: bool = True,
    ) -> "Words":
        """Split texts into runs of the bytes marked in `byte_table`.

        A-Z is lowercased if `lower` is set. Null texts produce no words.
        """
        content, byte_offsets = to_bytes(texts)
        # Pad with eight bytes so that `hashes` can read a 64-bit chunk from anywhere in a word.
        data = np.insert(content, byte_offsets[:-1], ord("\n")).tobytes() + b"\n" * 8
        is_word_byte = np.frombuffer(data.translate(byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = byte_offsets + np.arange(1, len(byte_offsets) + 1)
        word_offsets = np.searchsorted(starts, text_starts)
        return cls(
            data.lower() if lower else data, starts, ends, word_offsets, text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = concat_ranges(self.starts, chunk_counts, step=8)
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - chunk_starts).view(
            np.uint64
        )
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[
            chunk_starts
        ]
        chunks <<= (8 - np.minimum(remaining_bytes, 8)) << 3
        prefix_sums = np.cumsum(mix64(chunks + remaining_bytes * GOLDEN_RATIO_64))[
            lengths_to_offsets(chunk_counts)[1:] - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def strings(self, indices: np.ndarray) -> list[str]:
        bounds = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end].decode() for start, end in bounds]

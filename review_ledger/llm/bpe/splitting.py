r"""Vectorized pre-tokenization: split texts into the words within which byte-level BPE merges.

The words are the special tokens and, between them, the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a word starts at a character depends only on the neighbouring character classes, so the
pattern is implemented with array operations.
"""

import re
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from review_ledger.llm.common import arrays

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    """Splits texts into words, lazily caching character classes from the tokenizers library.

    The classes come from that library because its Unicode tables may differ from Python's.
    """

    def __init__(self, special_tokens: Sequence[str]):
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of words and each text's offset into it. Null texts have no words."""
        data, _ = arrays.to_bytes(texts)
        joined = data.tobytes().decode()
        text_starts = arrays.lengths_to_offsets(
            pc.utf8_length(texts).fill_null(0).to_numpy()
        )
        special_spans = [
            match.span()
            for bounds in zip(text_starts.tolist(), text_starts[1:].tolist())
            for match in self._special.finditer(joined, *bounds)
        ]
        # Words never cross a text or special-token boundary. The padding keeps the lookahead for
        # contractions in bounds.
        code_points = np.frombuffer((joined + "\0\0\0").encode("utf-32-le"), "<i4")
        boundaries = np.zeros(len(code_points), bool)
        boundaries[text_starts] = boundaries[np.array(special_spans, int)] = True

        starts = self._word_starts(code_points, boundaries)
        for start, end in special_spans:
            starts[start + 1 : end] = False
        start_indices = np.flatnonzero(starts[: len(joined) + 1])
        byte_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
        words = arrays.from_bytes(data, byte_offsets[start_indices])
        return words, np.searchsorted(start_indices, text_starts)

    def _word_starts(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds_of(code_points)
        starts = boundaries.copy()
        starts[1:] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word; an ASCII space joins that word.
        is_space = char_classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~boundaries[1:]
        starts[:-1] |= is_last_space
        starts[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~boundaries[matches + offset]
                ]
            starts[matches + 1], starts[matches + len(suffix) + 1] = False, True
        return starts

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
        for code_point in np.unique(code_points[char_classes == _UNSEEN]).tolist():
            matches = (
                char_class
                for char_class, text in samples.items()
                if len(split(text + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds.take(code_points)

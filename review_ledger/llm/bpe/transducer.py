"""A minimal acyclic finite-state transducer that maps the bytes of words to their token ids.

Words share states for common prefixes and suffixes. Each id is emitted on the earliest arc that
determines it, so identical suffixes have identical outputs and can be merged (Mihov and Maurel,
2000). The transducer is serialized as an Arrow file and read zero-copy through a memory map.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from review_ledger.llm.common import arrays
from review_ledger.llm.common.arrays import RankedBits

MAX_WORD_BYTES = 128

# Label of the arc that terminates every word. This byte never occurs in valid UTF-8.
_END_LABEL = 0xFF
_NUM_LABELS = 256


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile words of at most `MAX_WORD_BYTES` and their ids into a serialized transducer."""
    # A state is a tuple of (label, output, target) arcs. State 0 is the final state of all words.
    states: dict[tuple, int] = {(): 0}

    def build_arcs(words: list[bytes], depth: int) -> list[tuple]:
        by_label = groupby(words, lambda word: word[depth])
        return [
            (label, *build_state(list(group), depth + 1)) for label, group in by_label
        ]

    def build_state(words: list[bytes], depth: int) -> tuple[tuple, int]:
        """Return the common leading ids of words sharing a prefix, and that prefix's state."""
        if depth == len(words[0]):
            return tuple(entries[words[0][:-1]]), 0
        arcs = build_arcs(words, depth)
        common_output = commonprefix([output for _, output, _ in arcs])
        state = tuple(
            (label, output[len(common_output) :], target)
            for label, output, target in arcs
        )
        return common_output, states.setdefault(state, len(states))

    root = build_arcs(sorted(word + bytes([_END_LABEL]) for word in entries), 0)
    arcs = [
        (state_id, *arc)
        for state_id, state in enumerate([*states, root])
        for arc in state
    ]
    positions = np.array(
        [state_id * _NUM_LABELS + label for state_id, label, _, _ in arcs], np.int64
    )
    arc_bitmap = RankedBits.of(positions, (len(states) + 1) * _NUM_LABELS)
    columns = {
        "words": arc_bitmap.words,
        "set_before": arc_bitmap.set_before,
        "targets": np.array([target for *_, target in arcs], np.int32),
        "output_offsets": arrays.lengths_to_offsets(
            [len(arc[2]) for arc in arcs]
        ).astype(np.int32),
        "outputs": np.array([token for arc in arcs for token in arc[2]], np.int32),
    }
    batch = pa.record_batch(
        {k: arrays.to_list_array(v, [0, len(v)]) for k, v in columns.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class Lexicon:
    """A compiled transducer. `arcs` has one bit per (state, label); its rank is the arc index."""

    arcs: RankedBits
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a serialized transducer, so all workers on a host share its pages."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        words, set_before, *rest = (
            column.values.to_numpy() for column in batch.columns
        )
        return cls(RankedBits(words, set_before), *rest)

    @property
    def states(self) -> int:
        return len(self.arcs.words) * 64 // _NUM_LABELS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon, and the token ids of those words.

        The traversal is vectorized, advancing all words by one byte per step.
        """
        data, offsets = arrays.to_bytes(words)
        labels = np.insert(data, offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        traversed_arcs = np.full(len(labels), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(words), self.states - 1)
        while len(positions):
            label = labels[positions]
            traversed_arcs[positions] = arcs = self.arcs.rank(
                states * np.int64(_NUM_LABELS) + label
            )
            active = np.flatnonzero((arcs >= 0) & (label != _END_LABEL))
            positions = positions[active] + 1
            states = self.targets[arcs[active]]

        found = traversed_arcs[offsets[1:] - 1] >= 0
        path_lengths = np.diff(offsets)
        path = traversed_arcs[np.repeat(found, path_lengths)]
        output_starts = self.output_offsets[path]
        output_lengths = self.output_offsets[path + 1] - output_starts
        id_offsets = arrays.lengths_to_offsets(output_lengths)[
            arrays.lengths_to_offsets(path_lengths[found])
        ]
        return found, arrays.to_list_array(
            self.outputs[arrays.concat_ranges(output_starts, output_lengths)],
            id_offsets,
        )

"""An Aho-Corasick automaton over integer symbols, stored in flat arrays at 17 bytes per state."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from review_ledger.llm.common.arrays import lengths_to_offsets, offsets_to_segment_ids

# Reserved symbol that appears in no pattern, so it always transitions to the root.
OTHER = 0

_ROOT = 0

# Sequences are split into lanes of this length, which advance together in vectorized steps.
_LANE = 64


@dataclass(frozen=True)
class Automaton:
    """Aho-Corasick automaton with states numbered by depth, parent and symbol.

    `arcs[s]` is the key of the transition into state `s`; the numbering keeps `arcs` sorted.
    `failure` links to the state of the longest proper suffix that is a prefix of some pattern.
    `output` links to the state of the longest suffix that is a complete pattern, or to the root
    if there is none.
    """

    arcs: np.ndarray
    failure: np.ndarray
    output: np.ndarray
    depth: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Build an automaton from the patterns `symbols[start : start + length]`.

        Returns the automaton and the final state of each pattern.
        """
        levels = [np.array([-1])]
        states = np.full(len(starts), _ROOT)
        for depth in range(lengths.max(initial=0)):
            active = lengths > depth
            arcs = _pack_transition_keys(
                states[active], symbols[starts[active] + depth]
            )
            arcs, arc_indices = np.unique(arcs, return_inverse=True)
            states[active] = sum(map(len, levels)) + arc_indices
            levels.append(arcs)

        level_offsets = lengths_to_offsets([len(level) for level in levels])
        failure, output = np.full((2, level_offsets[-1]), _ROOT, np.int32)
        output[states] = states
        depths = offsets_to_segment_ids(level_offsets).astype(
            np.min_scalar_type(len(levels))
        )
        automaton = cls(np.concatenate(levels), failure, output, depths)
        for level in map(slice, level_offsets[2:], level_offsets[3:]):
            parents, labels = np.divmod(automaton.arcs[level], 1 << 32)
            failure[level] = automaton._step(failure[parents], labels)
            output[level] = np.where(
                output[level], output[level], output[failure[level]]
            )
        return automaton, states

    def matches(self, sequence: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as arrays of inclusive end positions and pattern states."""
        states = self.output[self._states_along(sequence)]
        positions = np.arange(len(sequence))
        while (is_match := states != _ROOT).any():
            positions = positions[is_match]
            states = states[is_match]
            yield positions, states
            states = self.output[self.failure[states]]

    def _states_along(self, sequence: np.ndarray) -> np.ndarray:
        """Return the state reached after each symbol of the sequence.

        A state depends on at most as many symbols as the longest pattern has, so lanes overlap
        by that length.
        """
        overlap = int(self.depth[-1])
        padded = np.pad(
            sequence, (overlap, _LANE - len(sequence) % _LANE), constant_values=OTHER
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + _LANE)[
            ::_LANE
        ]
        state_history = [np.full(len(lanes), _ROOT)]
        for symbols in lanes.T:
            state_history.append(self._step(state_history[-1], symbols))
        return np.column_stack(state_history[-_LANE:]).ravel()[: len(sequence)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state, following failure links until an arc matches or the root is hit."""
        targets = self._from_root.take(symbols, mode="clip")
        pending = np.flatnonzero((symbols != OTHER) & (states != _ROOT))
        states = states[pending]
        while len(pending):
            # Search in ascending order for better CPU cache locality.
            order = np.argsort(states)
            pending, states = pending[order], states[order]
            keys = _pack_transition_keys(states, symbols[pending])
            candidates = np.searchsorted(self.arcs[:-1], keys)
            has_arc = self.arcs[candidates] == keys
            targets[pending[has_arc]] = candidates[has_arc]
            states = self.failure[states]
            unresolved = ~has_arc & (states != _ROOT)
            pending = pending[unresolved]
            states = states[unresolved]
        return targets

    @cached_property
    def _from_root(self) -> np.ndarray:
        """Root transition table indexed by symbol. The last entry covers all higher symbols."""
        children = np.flatnonzero(self.depth == 1)
        table = np.full(self.arcs[children].max(initial=0) + 2, _ROOT, np.int32)
        table[self.arcs[children]] = children
        return table


def _pack_transition_keys(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | symbols

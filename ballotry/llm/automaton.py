"""A word-level Aho-Corasick automaton.

The automaton is stored in flat arrays at about 17 bytes per state. A character-level trie would need six
times as many states, each several times larger, which would not scale to real benchmark suites.
"""

from __future__ import annotations

import numpy as np

_ROOT = 0
# A state depends only on the last few tokens, so the input is split into lanes for a vectorized scan.
_LANE_LETTERS = 64


class AhoCorasickAutomaton:
    """Matches the patterns ``tokens[start:start + length]``. Token ids start at 1; 0 never occurs in a pattern.

    ``pattern_states`` holds the terminal state of each pattern, which identical patterns share. ``depth``
    holds the number of tokens on the path from the root to each state.
    """

    def __init__(self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._radix = int(tokens.max(initial=0)) + 1
        self._longest = int(lengths.max(initial=1))
        self.pattern_states = np.zeros(len(starts), np.int64)
        # _edges[s] encodes the edge into state s as parent * radix + token. Breadth-first numbering keeps it sorted.
        levels, num_states = [np.array([-1])], 1
        for depth in range(self._longest):
            active_patterns = np.flatnonzero(lengths > depth)
            edge_keys = (
                self.pattern_states[active_patterns] * self._radix
                + tokens[starts[active_patterns] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.pattern_states[active_patterns] = num_states + edge_indices
            levels.append(edges)
            num_states += len(edges)
        self._edges = np.concatenate([*levels, [np.iinfo(np.int64).max]])
        depths = np.arange(len(levels), dtype=np.min_scalar_type(self._longest))
        self.depth = np.repeat(depths, [len(level) for level in levels])
        self._from_root = np.zeros(self._radix, np.int64)
        self._from_root[levels[1]] = 1 + np.arange(len(levels[1]))

        self._fail = np.zeros(num_states, np.int32)
        self._match = np.zeros(num_states, np.int32)
        self._match[self.pattern_states] = self.pattern_states
        for depth in range(2, self._longest + 1):
            states = np.flatnonzero(self.depth == depth)
            parents, last_tokens = np.divmod(self._edges[states], self._radix)
            self._fail[states] = self._step(self._fail[parents], last_tokens)
            non_terminal = states[self._match[states] == _ROOT]
            self._match[non_terminal] = self._match[self._fail[non_terminal]]

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the last token and the terminal state of every pattern match."""
        states = self._match[self._scan(np.where(tokens < self._radix, tokens, 0))]
        ends = np.flatnonzero(states)
        matches = [(ends, states[ends])]
        while len(matches[-1][0]):
            ends, states = matches[-1]
            suffix_states = self._match[self._fail[states]]
            matches.append(
                (ends[suffix_states != _ROOT], suffix_states[suffix_states != _ROOT])
            )
        ends, states = zip(*matches)
        return np.concatenate(ends), np.concatenate(states)

    def _scan(self, tokens: np.ndarray) -> np.ndarray:
        """Return the automaton state after each token."""
        overlap = self._longest - 1
        padded = np.pad(tokens, (overlap, _LANE_LETTERS - len(tokens) % _LANE_LETTERS))
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_LETTERS
        )[::_LANE_LETTERS]
        states = [np.zeros(len(lanes), np.int64)]
        for column in np.ascontiguousarray(lanes.T):
            states.append(self._step(states[-1], column))
        return np.array(states[overlap + 1 :]).T.ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token, following failure links until an edge matches or the root is reached."""
        next_states = self._from_root[tokens]
        active_lanes = np.flatnonzero((states != _ROOT) & (tokens > 0))
        states = states[active_lanes]
        while len(active_lanes):
            edge_keys = states.astype(np.int64) * self._radix + tokens[active_lanes]
            edge_indices = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges[edge_indices] == edge_keys
            next_states[active_lanes[has_edge]] = edge_indices[has_edge]
            states = self._fail[states]
            needs_retry = ~has_edge & (states != _ROOT)
            active_lanes = active_lanes[needs_retry]
            states = states[needs_retry]
        return next_states

"""Recompression (Jeż, 2016): parse texts so identical passages get identical symbols, except at their boundaries.

Each step collapses every run of a repeated symbol into one symbol, then merges every adjacent pair of a *left*
and a *right* symbol into a new one. The left/right partition is global to the corpus, so a passage is compressed
the same way wherever it occurs; only its first and last symbols can merge with the surrounding text.

A symbol's id is a hash of its children, so all tasks assign the same ids without a dictionary join. A run keeps
its symbol's id regardless of length, so a passage that starts or ends inside a run still matches. Both choices
can give different passages the same id, so matches must still be verified.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ballotry.llm.common.arrays import change_mask, expand_ranges, mix64
from ballotry.llm.common.words import TokenizedTexts

# Sides are assigned per symbol class to bound the size of the statistics. Frequent symbols dominate their class.
NUM_SYMBOL_CLASSES = 256


class RecompressionLevel(NamedTuple):
    """Symbols for a batch of texts. ``reach[i]`` is the number of words before symbol ``i``, counting each run once."""

    names: np.ndarray
    opens_text: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> RecompressionLevel:
        return cls(
            words.hashes(),
            change_mask(words.owners),
            np.arange(len(words) + 1, dtype=np.int32),
        )

    @property
    def classes(self) -> np.ndarray:
        return self.names.astype(np.uint8)

    def name_runs(self) -> tuple[RecompressionLevel, np.ndarray]:
        """Collapse runs, returning the new level and a mask of the current symbols that start a new symbol."""
        is_start = change_mask(self.names) | self.opens_text
        word_offsets = np.zeros(np.count_nonzero(is_start) + 1, np.int32)
        np.cumsum(np.diff(self.reach)[is_start], out=word_offsets[1:])
        return (
            RecompressionLevel(
                self.names[is_start], self.opens_text[is_start], word_offsets
            ),
            is_start,
        )

    def name_pairs(
        self, is_left_class: np.ndarray
    ) -> tuple[RecompressionLevel, np.ndarray]:
        """Merge pairs, returning the new level and a mask of the current symbols that start a new symbol."""
        is_left = is_left_class[self.classes]
        right_indices = 1 + np.flatnonzero(
            is_left[:-1] & ~is_left[1:] & ~self.opens_text[1:]
        )
        symbol_ids = self.names.copy()
        symbol_ids[right_indices - 1] = mix64(
            mix64(symbol_ids[right_indices - 1]) + symbol_ids[right_indices]
        )
        is_start = np.ones(len(symbol_ids) + 1, bool)
        is_start[right_indices] = False
        starts = np.flatnonzero(is_start)
        return (
            RecompressionLevel(
                symbol_ids[starts[:-1]],
                self.opens_text[starts[:-1]],
                self.reach[starts],
            ),
            is_start[:-1],
        )


def count_adjacent_classes(
    words: TokenizedTexts, sides: Sequence[np.ndarray]
) -> np.ndarray:
    """Count ordered pairs of adjacent symbol classes after applying the recompression steps in ``sides``."""
    level, _ = RecompressionLevel.of(words).name_runs()
    for is_left_class in sides:
        level, _ = level.name_pairs(is_left_class)[0].name_runs()
    classes = level.classes.astype(np.int64)
    return np.bincount(
        (classes[:-1] * NUM_SYMBOL_CLASSES + classes[1:])[~level.opens_text[1:]],
        minlength=NUM_SYMBOL_CLASSES**2,
    )


def partition_symbol_classes(counts: np.ndarray) -> np.ndarray:
    """Return a mask of left classes, chosen greedily so at least a quarter of adjacent cross-class pairs merge."""
    counts = counts.reshape(NUM_SYMBOL_CLASSES, NUM_SYMBOL_CLASSES)
    adjacency = counts + counts.T
    side = np.zeros(NUM_SYMBOL_CLASSES, np.int64)
    for class_id in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        side[class_id] = -1 if adjacency[class_id] @ side > 0 else 1
    is_left = side > 0
    return (
        is_left
        if counts[is_left][:, ~is_left].sum() >= counts[~is_left][:, is_left].sum()
        else ~is_left
    )


def compute_window_anchors(
    words: TokenizedTexts, sides: Sequence[np.ndarray], window: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's starting word index and an anchor hash that depends only on the window's words.

    A window's interior is what remains after each step trims the boundary symbols that could merge with a
    neighbour. A phrase is the shortest symbol sequence from a given position that covers ``span`` words.
    The anchor is the minimum phrase hash in the interior, at the highest level that contains a phrase.
    Overlapping windows usually share an anchor, so there are several times fewer anchors than windows.
    """
    window_starts = expand_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    level = RecompressionLevel.of(words)
    low = window_starts
    high = window_starts + window - 1
    interiors = []
    for is_left_class in [None, *sides]:
        if is_left_class is not None:
            is_left = is_left_class[level.classes]
            low = low + ~is_left[low]
            high = high - is_left[high]
            level, low, high = _carried(*level.name_pairs(is_left_class), low, high)
        level, low, high = _carried(*level.name_runs(), low, high)
        interiors.append((level, low, high))

    anchors = np.zeros(len(window_starts), np.uint64)
    pending = np.arange(len(window_starts))
    for level, low, high in reversed(interiors):
        low, high = low[pending], high[pending]
        has_phrase = level.reach[high + 1] - level.reach[low] >= span
        anchors[pending[has_phrase]] = _find_min_phrases(
            level, low[has_phrase], high[has_phrase], span
        )
        pending = pending[~has_phrase]
    # The remaining windows consist of a few long runs, so hash all of their runs to get the anchor.
    level, low, high = interiors[0]
    anchors[pending] = _hash_phrases(level, low[pending], high[pending] + 1)
    return window_starts, anchors


def _carried(
    level: RecompressionLevel, is_start: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple:
    """Return the next level and the inclusive ranges ``[low, high]`` mapped onto it. Empty ranges become [0, -1]."""
    parent = np.append(np.cumsum(is_start) - 1, [0, -1])
    is_empty = low > high
    return (
        level,
        parent[np.where(is_empty, -2, low)],
        parent[np.where(is_empty, -1, high)],
    )


def _hash_phrases(
    level: RecompressionLevel, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each phrase from its first symbol and its adjacent symbol pairs."""
    prefix_sums = np.zeros(len(level.names) + 1, np.uint64)
    np.cumsum((level.names[:-1] >> 7) * (level.names[1:] | 1), out=prefix_sums[1:-1])
    return mix64(level.names[starts] + prefix_sums[stops - 1] - prefix_sums[starts])


def _find_min_phrases(
    level: RecompressionLevel, low: np.ndarray, high: np.ndarray, span: int
) -> np.ndarray:
    num_symbols = len(level.names)
    # Map each word count to the number of symbols needed to cover it, or num_symbols + 1 if out of range.
    symbols_needed = np.repeat(
        np.arange(num_symbols + 2),
        np.diff(level.reach, prepend=-1, append=level.reach[-1] + span),
    )
    stops = symbols_needed[level.reach[:-1] + span]
    hashes = _hash_phrases(
        level, np.arange(num_symbols), np.minimum(stops, num_symbols)
    )
    phrase_counts = symbols_needed[level.reach[high + 1] - span + 1] - low
    # Sparse-table range minimum query: two blocks of the current width cover any range up to twice that width.
    min_hashes, width = hashes[low], 1
    while len(pending := np.flatnonzero(phrase_counts > width)):
        current = pending[phrase_counts[pending] <= 2 * width]
        min_hashes[current] = np.minimum(
            hashes[low[current]], hashes[low[current] + phrase_counts[current] - width]
        )
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width = 2 * width
    return min_hashes

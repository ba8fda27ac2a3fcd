"""Per-task kernel of the SimHash join: traverse pairs of trie nodes within a maximum Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_STEP = 1 << 16
_POWERS = np.uint64(1) << np.arange(64, dtype=np.uint64)


class HammingTries:
    """One path-compressed binary trie per group in ``group_ids``, built over the group's distinct 64-bit ``keys``.

    Leaf nodes come first, in the order of ``self.keys``. The keys under a node share all but
    their lowest ``_height`` bits, and ``_sample`` holds one representative key.
    """

    def __init__(self, group_ids: np.ndarray, keys: np.ndarray):
        order = np.lexsort((keys, group_ids))
        group_ids = group_ids[order]
        self.keys = keys[order]
        num_leaves = len(keys)
        # Adjacent keys in a trie diverge at exactly one internal node.
        splits = np.flatnonzero(group_ids[1:] == group_ids[:-1])
        heights = np.searchsorted(
            _POWERS, self.keys[splits] ^ self.keys[splits + 1], side="right"
        )
        self._height = np.concatenate(
            [np.zeros(num_leaves, np.uint8), heights.astype(np.uint8)]
        )
        self._sample = np.concatenate([self.keys, self.keys[splits]])
        self._children = np.zeros((2, num_leaves + len(splits)), np.int64)

        # Merge subtries bottom-up. The first and last leaves of a subtrie point to its root and to each other.
        roots = np.arange(num_leaves)
        opposite_leaf = np.arange(num_leaves)
        for height in np.unique(heights):
            split_indices = np.flatnonzero(heights == height)
            level_splits = splits[split_indices]
            parents = num_leaves + split_indices
            self._children[:, parents] = roots[level_splits], roots[level_splits + 1]
            first = opposite_leaf[level_splits]
            last = opposite_leaf[level_splits + 1]
            roots[first], roots[last], opposite_leaf[first], opposite_leaf[last] = (
                parents,
                parents,
                last,
                first,
            )

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each trie's unique leaf pairs with Hamming distance <= ``max_distance``, in size-bounded batches."""
        stack = [self._children[:, len(self.keys) :]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_STEP:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            left, right = pairs
            suffix_bits = np.maximum(self._height[left], self._height[right])
            is_candidate = (
                np.bitwise_count(
                    (self._sample[left] ^ self._sample[right]) >> suffix_bits
                )
                <= max_distance
            )
            is_match = is_candidate & (suffix_bits == 0)
            if is_match.any():
                yield left[is_match], right[is_match]
            left, right = pairs[:, is_candidate & ~is_match]
            if len(left):
                left_is_higher = self._height[left] >= self._height[right]
                higher = np.where(left_is_higher, left, right)
                lower = np.where(left_is_higher, right, left)
                stack.append(
                    np.array([self._children[:, higher].ravel(), np.tile(lower, 2)])
                )

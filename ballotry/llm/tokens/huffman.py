"""Canonical, length-limited Huffman codes over token ids, with independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from ballotry.llm.common.arrays import change_mask, lengths_to_offsets, expand_ranges

# A codeword at any bit offset must fit into the four bytes that the decoder loads.
MAX_CODE_BITS = 25


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Ids that never occur get length 0. If only one id occurs, it gets length 1.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_weights = counts[used_ids].astype(np.int64)
    levels, packages = [], leaf_weights[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaf_weights, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaf_weights))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given ``lengths``. Codewords are ordered by length, then by token id.

    Each document is byte-aligned. Its checkpoints are the bit offsets of every ``block_tokens``-th token.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = lengths
        self.block_tokens = block_tokens
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ranked = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Number of maximum-length bit patterns that have each codeword as a prefix.
        self._patterns = 1 << (self._longest - lengths[self._ranked].astype(np.int64))

    def blocks(self, token_counts: np.ndarray) -> np.ndarray:
        """Return the number of blocks, and therefore checkpoints, in each document."""
        return -(-token_counts // self.block_tokens)

    def encode(
        self, ids: np.ndarray, token_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the ids of consecutive documents. Returns the bytes, per-document byte counts and all checkpoints."""
        token_offsets = lengths_to_offsets(token_counts)
        unpadded_offsets = lengths_to_offsets(self.lengths[ids])
        byte_counts = (np.diff(unpadded_offsets[token_offsets]) + 7) // 8
        byte_starts = lengths_to_offsets(byte_counts)
        unpadded_starts = unpadded_offsets[token_offsets[:-1]]
        positions = unpadded_offsets[:-1] + np.repeat(
            8 * byte_starts[:-1] - unpadded_starts, token_counts
        )

        # A codeword spans at most two adjacent 32-bit words.
        word_indices = positions >> 5
        shifted_codes = self._top_aligned[ids] >> (positions & 31).view(np.uint64)
        group_starts = np.flatnonzero(change_mask(word_indices))
        merged = np.bitwise_or.reduceat(shifted_codes, group_starts)
        word_indices = word_indices[group_starts]
        stream = np.zeros(byte_starts[-1] // 4 + 2, np.uint32)
        stream[word_indices] = merged >> 32
        stream[word_indices + 1] |= merged.astype(np.uint32)

        doc_indices, block_offsets = self._block_places(token_counts)
        checkpoints = (
            unpadded_offsets[token_offsets[doc_indices] + block_offsets]
            - unpadded_starts[doc_indices]
        )
        return (
            stream.astype(">u4").view(np.uint8)[: byte_starts[-1]],
            byte_counts,
            checkpoints,
        )

    def decode(
        self,
        data: np.ndarray,
        byte_counts: np.ndarray,
        checkpoints: np.ndarray,
        token_counts: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of :meth:`encode` back into token ids."""
        doc_indices, block_offsets = self._block_places(token_counts)
        sizes = np.minimum(token_counts[doc_indices] - block_offsets, self.block_tokens)
        return self.decode_blocks(
            data, 8 * lengths_to_offsets(byte_counts)[doc_indices] + checkpoints, sizes
        )

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode ``sizes`` ids from arbitrary checkpoints, vectorized across blocks with one table lookup per id."""
        num_steps = int(sizes.max(initial=0))
        # Shorter blocks are decoded past their end, and the extra ids are discarded.
        padded = np.concatenate([data, np.zeros(4 * num_steps + 4, np.uint8)])
        windows = np.ndarray((len(padded) - 3,), ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        positions = bit_offsets.astype(np.int64)
        entries = np.empty((num_steps, len(sizes)), np.uint32)
        for row in entries:
            lookahead = ((windows[positions >> 3] << (positions & 7)) & 0xFFFFFFFF) >> (
                32 - self._longest
            )
            row[:] = self._table[lookahead]
            positions += row & 31
        return entries.T[np.arange(num_steps) < sizes[:, None]] >> 5

    def _block_places(self, token_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's document index and its token offset within that document."""
        num_blocks = self.blocks(token_counts)
        return (
            np.repeat(np.arange(len(num_blocks)), num_blocks),
            expand_ranges(np.zeros_like(num_blocks), num_blocks) * self.block_tokens,
        )

    @cached_property
    def _top_aligned(self) -> np.ndarray:
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._ranked] = lengths_to_offsets(self._patterns)[:-1].view(
            np.uint64
        ) << (64 - self._longest)
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit pattern to ``id * 32 + code length`` of its leading codeword."""
        entries = np.repeat(
            (self._ranked << 5 | self.lengths[self._ranked]).astype(np.uint32),
            self._patterns,
        )
        return np.pad(entries, (0, (1 << self._longest) - len(entries)))

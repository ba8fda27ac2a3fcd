"""Vectorized word tokenization that stores a batch of texts as flat arrays of byte offsets."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from ballotry.llm.common.arrays import binary_array, lengths_to_offsets, mix64

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split into words on ``separators``, which must be ASCII and include all whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]``, is followed by a
    line feed, and contains words ``bounds[t]:bounds[t + 1]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        # Pad the buffer so that an 8-byte read from any offset in a text stays in bounds.
        joined = b"\n".join([*encoded, b" " * 8])
        self.bytes = joined.lower() if lower else joined
        self.data = np.frombuffer(self.bytes, np.uint8)
        self._inside = self.translated(
            bytes(byte not in separators for byte in range(256))
        ).view(bool)
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """A byte buffer of all words, each with one trailing space, and the word offsets into it."""
        offsets = lengths_to_offsets(self.lengths + 1)
        keep_mask = self._inside.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        data[offsets[1:] - 1] = ord(" ")
        return data, offsets

    def translated(self, table: bytes) -> np.ndarray:
        """Return ``data`` with every byte mapped through the translation ``table``."""
        return np.frombuffer(self.bytes.translate(table), np.uint8)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow array, each with a trailing space."""
        return binary_array(*self.spaced)

    def phrases(self, start_words: np.ndarray, end_words: np.ndarray) -> list[bytes]:
        """Return the space-joined words in each range from ``start_words`` to ``end_words`` (exclusive)."""
        data, offsets = self.spaced
        text = data.tobytes()
        return [
            text[start:end]
            for start, end in zip(
                offsets[start_words].tolist(), (offsets[end_words] - 1).tolist()
            )
        ]

    def load(self, byte_offsets: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        uint64_view = np.ndarray(
            (len(self.bytes) - 7,), "<u8", self.bytes, strides=(1,)
        )
        return uint64_view[byte_offsets] & _LOW_BYTES[byte_counts]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        byte_counts = np.minimum(self.lengths, 8)
        prefixes = self.load(self.starts, byte_counts)
        suffixes = self.load(self.ends - byte_counts, byte_counts)
        hashes = mix64((mix64(prefixes) + self.lengths.view(np.uint64)) ^ suffixes)
        long_word_indices = np.flatnonzero(self.lengths > 16)
        spans = zip(
            self.starts[long_word_indices].tolist(),
            self.ends[long_word_indices].tolist(),
        )
        hashes[long_word_indices] = np.array(
            [xxhash.xxh64_intdigest(self.bytes[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes

    def code_points(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets to code point offsets relative to the start of each text in ``text_indices``."""
        continuation_offsets = (
            np.flatnonzero((self.data & 0xC0) == 0x80)
            if byte_offsets.size
            else np.zeros(0, np.int64)
        )
        text_starts = self.text_starts[text_indices]
        continuation_counts = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return byte_offsets - text_starts - continuation_counts

"""Document-level quality signals that separate prose from junk in any language with space-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from ballotry.llm.common.arrays import change_mask, mix64
from ballotry.llm.common.tasks import Columns
from ballotry.llm.common.words import TokenizedTexts

_SENTENCE_MARKS = ".,;:'\"()-?"
# ASCII character classes, each measured as a fraction of a text's bytes.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _SENTENCE_MARKS,
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_MARKS
    ),
}
_CHARACTER_CLASS_TABLES = {
    name: bytes(chr(byte) in chars for byte in range(256))
    for name, chars in _CHARACTER_CLASSES.items()
}

SIGNALS = (
    *_CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "symbol_endings",
    "line_endings",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "brevity",
    "log_length",
)


def signal_columns(batch: pa.RecordBatch) -> Columns:
    """Return whether each ``text`` contains a word, followed by its ``SIGNALS``, each roughly between 0 and 1."""
    words = TokenizedTexts(batch["text"])
    num_texts = len(batch)
    word_counts = np.maximum(words.counts, 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[mask], minlength=num_texts) / word_counts

    byte_counts = np.diff(words.text_starts)
    class_masks = {
        name: words.translated(table) for name, table in _CHARACTER_CLASS_TABLES.items()
    }
    signals = {
        name: np.diff(
            np.searchsorted(np.flatnonzero(mask.view(bool)), words.text_starts)
        )
        / byte_counts
        for name, mask in class_masks.items()
    }
    hashes = words.hashes()
    repeated_words, max_repeats = _count_repeats(hashes, words.owners, num_texts)
    in_same_text = words.owners[2:] == words.owners[:-2]
    trigram_hashes = mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    repeated_trigrams, _ = _count_repeats(
        trigram_hashes[in_same_text], words.owners[2:][in_same_text], num_texts
    )
    signals |= {
        "short_words": word_fraction((words.lengths >= 2) & (words.lengths <= 3)),
        "long_words": word_fraction(words.lengths > 20),
        "symbol_endings": word_fraction(class_masks["symbols"][words.ends - 1] > 0),
        "line_endings": word_fraction(words.data[words.ends] == ord("\n")),
        "commonest_word": max_repeats / word_counts,
        "doubled_words": word_fraction(~change_mask(hashes, words.owners)),
        "repeated_words": repeated_words / word_counts,
        "repeated_triples": repeated_trigrams / word_counts,
        "brevity": 1 / np.sqrt(word_counts),
        "log_length": np.minimum(np.log(word_counts) / 7, 1),
    }
    return [words.counts > 0, *(signals[name].astype(np.float32) for name in SIGNALS)]


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of hashes that repeat an earlier one and the most frequent hash's repeat count."""
    index_bits = num_texts.bit_length()
    keys = np.sort(
        (text_indices.astype(np.uint64) << (64 - index_bits)) | (hashes >> index_bits)
    )
    group_starts = np.flatnonzero(change_mask(keys))
    repeats = np.diff(group_starts, append=len(keys)) - 1
    group_text_indices = (keys[group_starts] >> (64 - index_bits)).astype(np.int64)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, group_text_indices, repeats)
    return np.bincount(group_text_indices, repeats, num_texts), max_repeats

"""Sequence tagger that detects secrets from token shape, neighbouring tokens and file type."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ballotry.llm.common.arrays import change_mask
from ballotry.llm.common.words import WHITE_SPACE, TokenizedTexts
from ballotry.llm.sensitive.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF
from ballotry.llm.sensitive.spans import Example, Span

_SEPARATORS = WHITE_SPACE + b"\"'`=:,;()[]{}<>@./?|\\"
# One bit per character class, plus one for non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-+",
    "!#$%&*^~",
)
_CHAR_CLASS_BITS = bytes(
    sum(1 << n for n, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars)
    | (b > 127) << 5
    for b in range(256)
)
_LENGTH_CLASS = np.searchsorted(
    [3, 6, 8, 12, 16, 20, 26, 36, 48], np.arange(49), side="right"
).astype(np.uint64)
_CODE_PUNCTUATION = bytes(chr(byte) in '=:"{}_' for byte in range(256))
_CASE_FOLD_MASK = np.uint64(0x2020202020202020)
# File extensions for config files, source code and checksum lists.
FILE_KINDS = (
    (
        ".env",
        ".ini",
        ".cfg",
        ".conf",
        ".properties",
        ".toml",
        ".yaml",
        ".yml",
        ".json",
        ".pem",
    ),
    (".py", ".js", ".ts", ".java", ".go", ".rb", ".php", ".sh", ".c", ".cs"),
    (".lock", ".sum", ".sha256"),
)
# Each template is (attribute name, offset from the current token).
_FEATURE_TEMPLATES = (
    *(
        (name, 0)
        for name in (
            "shape",
            "churn",
            "prefix",
            "ending",
            "gap_and_kinds",
            "gap_after",
            "file_and_kinds",
        )
    ),
    ("ending", -1),
    ("ending", -2),
    ("ending", 1),
    ("short_ending", -1),
    ("churn", -1),
    ("churn", 1),
)


@dataclass(frozen=True)
class SecretTagger:
    """A linear-chain CRF with a vocabulary per attribute (``values``). Out-of-vocabulary values share one index."""

    values: dict[str, np.ndarray]
    field: LinearChainCRF

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        paths: Sequence[str | None],
        min_count: int = 8,
    ) -> SecretTagger:
        """Train a tagger in memory on ``examples`` and their source file ``paths``."""
        tokens = TokenizedTexts(
            pa.array([example.text for example in examples]), _SEPARATORS
        )
        attributes = _extract_attributes(tokens, paths)
        value_counts = {
            name: np.unique(column, return_counts=True)
            for name, column in attributes.items()
        }
        vocabularies = {
            name: distinct[counts >= min_count]
            for name, (distinct, counts) in value_counts.items()
        }
        num_features = sum(
            len(vocabularies[name]) + 1 for name, _ in _FEATURE_TEMPLATES
        )
        features = _encode_features(tokens, attributes, vocabularies)
        return cls(
            vocabularies,
            LinearChainCRF.fit(
                features,
                tokens.owners,
                _build_gold_tags(tokens, examples),
                num_features,
            ),
        )

    def spans(self, texts: pa.Array, paths: Sequence[str | None]) -> list[list[Span]]:
        """Return the secret spans in each text, based on the most likely tag sequence."""
        tokens = TokenizedTexts(texts, _SEPARATORS)
        features = _encode_features(
            tokens, _extract_attributes(tokens, paths), self.values
        )
        tags = self.field.decode(self.field.emissions(features), tokens.owners)
        secret_indices = np.flatnonzero(tags != OUTSIDE)
        is_span_start = change_mask(
            secret_indices - np.arange(len(secret_indices)),
            tokens.owners[secret_indices],
        ) | (tags[secret_indices] == BEGIN)
        first_tokens = secret_indices[is_span_start]
        last_tokens = secret_indices[np.roll(is_span_start, -1)]
        text_indices = tokens.owners[first_tokens]
        starts, ends = tokens.code_points(
            np.array([tokens.starts[first_tokens], tokens.ends[last_tokens]]),
            text_indices,
        ).tolist()
        spans_by_text = [[] for _ in range(len(texts))]
        for text_index, start, end in zip(text_indices.tolist(), starts, ends):
            spans_by_text[text_index].append(Span("secret", start, end))
        return spans_by_text


def _extract_attributes(
    tokens: TokenizedTexts, paths: Sequence[str | None]
) -> dict[str, np.ndarray]:
    starts = tokens.starts
    ends = tokens.ends
    lengths = tokens.lengths
    bits = tokens.translated(_CHAR_CLASS_BITS)
    # Separators have no class bits set, so each reduction can safely extend to the start of the next token.
    char_classes = np.bitwise_or.reduceat(bits, starts).astype(np.uint64)
    class_transitions = np.add.reduceat(
        (bits[1:] != bits[:-1]) & (bits[1:] > 0) & (bits[:-1] > 0),
        starts,
        dtype=np.int32,
    )
    length_class = _LENGTH_CLASS[np.minimum(lengths, len(_LENGTH_CLASS) - 1)]

    text_starts = tokens.text_starts[tokens.owners]
    gap_before = np.minimum(
        starts - np.maximum(np.append(0, ends[:-1]), text_starts), 4
    )
    text_ends = tokens.text_starts[tokens.owners + 1] - 1
    gap_after = np.minimum(
        np.minimum(np.append(starts[1:], len(bits)), text_ends) - ends, 2
    )
    long_suffix_len = np.minimum(lengths, 6)
    short_suffix_len = np.minimum(lengths, 3)
    return {
        "shape": char_classes << 4 | length_class,
        "churn": np.minimum(class_transitions, 8).astype(np.uint64) << 4 | length_class,
        "prefix": tokens.load(starts, np.where(lengths >= 16, 3, 0)),
        "ending": tokens.load(ends - long_suffix_len, long_suffix_len)
        | _CASE_FOLD_MASK,
        "short_ending": tokens.load(ends - short_suffix_len, short_suffix_len)
        | _CASE_FOLD_MASK,
        "gap_and_kinds": tokens.load(starts - gap_before, gap_before) << 1
        | (char_classes >> 2 & 1),
        "gap_after": tokens.load(ends, gap_after),
        "file_and_kinds": _extract_file_attributes(tokens, paths)[tokens.owners] << 3
        | (char_classes & 7),
    }


def _extract_file_attributes(
    tokens: TokenizedTexts, paths: Sequence[str | None]
) -> np.ndarray:
    """Encode each text's file type (by extension) and whether its punctuation density suggests code."""
    normalized_paths = [(path or "").lower() for path in paths]
    file_kinds = [
        sum(
            1 + n
            for n, extensions in enumerate(FILE_KINDS)
            if path.endswith(extensions)
        )
        for path in normalized_paths
    ]
    punctuation_counts = np.diff(
        np.searchsorted(
            np.flatnonzero(tokens.translated(_CODE_PUNCTUATION).view(bool)),
            tokens.text_starts,
        )
    )
    return np.array(file_kinds, np.uint64) << 1 | (
        punctuation_counts > 0.04 * np.diff(tokens.text_starts)
    )


def _encode_features(
    tokens: TokenizedTexts,
    attributes: dict[str, np.ndarray],
    vocabularies: dict[str, np.ndarray],
) -> np.ndarray:
    codes = {
        name: pc.index_in(pa.array(column), pa.array(vocabularies[name]))
        .fill_null(-1)
        .to_numpy()
        + 1
        for name, column in attributes.items()
    }
    features = np.empty((len(_FEATURE_TEMPLATES), len(tokens)), np.intp)
    base_index = 0
    for row, (name, offset) in zip(features, _FEATURE_TEMPLATES):
        row[:] = np.roll(codes[name], -offset)
        # Tokens near a text boundary have no neighbour at this offset.
        for step in range(abs(offset)):
            boundary_tokens = (
                tokens.bounds[:-1] + step
                if offset < 0
                else tokens.bounds[1:] - 1 - step
            )
            row[boundary_tokens[tokens.counts > step]] = 0
        row += base_index
        base_index += len(vocabularies[name]) + 1
    return features


def _build_gold_tags(tokens: TokenizedTexts, examples: Sequence[Example]) -> np.ndarray:
    starts, ends = tokens.code_points(
        np.array([tokens.starts, tokens.ends]), tokens.owners
    )
    tags = np.full(len(tokens), OUTSIDE)
    for low, high, example in zip(tokens.bounds, tokens.bounds[1:], examples):
        for span in example.spans:
            span_tokens = low + np.flatnonzero(
                (starts[low:high] < span.end) & (ends[low:high] > span.start)
            )
            tags[span_tokens] = INSIDE
            tags[span_tokens[:1]] = BEGIN
    return tags

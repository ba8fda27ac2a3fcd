"""Text spans, rule-based span detection, and redaction."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ballotry.llm.common.tasks import Columns, select_id_and_text, map_texts

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
)


class Span(NamedTuple):
    """A code point range ``[start, end)`` detected by either a rule or a model."""

    kind: str
    start: int
    end: int
    by_rule: bool = False


class Example(NamedTuple):
    """A training text labelled with all of its sensitive spans."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class Rule:
    """A regex rule that yields the leftmost non-overlapping matches of ``pattern`` that pass ``accepts``.

    ``hint`` is an RE2 prefilter that must match every text the rule matches. RE2 is much faster than
    Python's ``re``, which then only has to scan the texts that pass the prefilter.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[re.Match], object] = bool

    def matches(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if self.accepts(match):
                yield Span(self.kind, *match.span(), by_rule=True)


def apply_rules(rules: Sequence[Rule], texts: pa.Array) -> list[list[Span]]:
    """Return the spans matched by ``rules`` in each text."""
    spans_by_text = [[] for _ in range(len(texts))]
    text_indices = _find_matching_indices(
        texts, "|".join(f"(?:{rule.hint})" for rule in rules)
    )
    candidates = texts.take(text_indices)
    decoded = candidates.to_pylist()
    for rule in rules:
        for candidate_index in _find_matching_indices(candidates, rule.hint):
            spans_by_text[text_indices[candidate_index]] += rule.matches(
                decoded[candidate_index]
            )
    return spans_by_text


def find_spans(
    documents: DataFrame,
    detect_spans: Callable[[pa.RecordBatch], list[list[Span]]],
    *extra_columns,
) -> DataFrame:
    """Return ``doc_id``, ``extra_columns``, the detected ``spans`` sorted by start, and the ``redacted`` text."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        spans_by_text = [
            sorted(spans, key=lambda span: span.start) for spans in detect_spans(batch)
        ]
        texts = batch["text"]
        redacted = [
            redact(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(spans_by_text)
        ]
        return spans_by_text, pc.coalesce(pa.array(redacted, texts.type), texts)

    return map_texts(
        select_id_and_text(documents, *extra_columns),
        process_batch,
        f"{_SPANS_SCHEMA}, redacted string",
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span in ``text`` with ``[KIND]``, merging overlaps. ``spans`` must be sorted by start."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


class SpanCoverage:
    """Tracks which code points of a text are covered by the spans added so far."""

    def __init__(self, size: int, spans: Sequence[Span] = ()):
        self._flags = bytearray(size)
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        self._flags[span.start : span.end] = b"\1" * (span.end - span.start)

    def holds(self, span: Span) -> bool:
        return self._flags.find(0, span.start, span.end) < 0


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )

"""Detect personally identifiable information (PII) in a corpus."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ballotry.llm.common.logistic import fit_logistic, sigmoid
from ballotry.llm.sensitive.boosting import BoostedTrees
from ballotry.llm.sensitive.personal_candidates import (
    CANDIDATE_RULES,
    KINDS,
    extract_candidate_features,
    passes_luhn,
)
from ballotry.llm.sensitive.personal_examples import generate_pii_examples
from ballotry.llm.sensitive.spans import (
    SpanCoverage,
    Example,
    Rule,
    Span,
    apply_rules,
    find_spans,
)

_CANDIDATES_PER_STEP = 4096


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return match[1] is not None and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    return 14 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: re.Match) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# The email and IP patterns also consume incomplete matches, since retrying inside them would take quadratic time.
RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        "@",
        _is_email,
    ),
    Rule("ip", r"[0-9]+((?:\.[0-9]+){3})?", r"\d\.\d+\.\d+\.\d", _is_ip_address),
    Rule("card", r"[0-9](?:[ -]?[0-9])+", r"\d(?:[ -]?\d){13}", _is_card),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+\d", _is_phone),
)


@dataclass(frozen=True)
class CandidateClassifier:
    """Boosted trees with a linear calibration from scores to log-odds and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[Example], min_precision: float = 0.97
    ) -> CandidateClassifier:
        """Train the trees on two thirds of ``examples`` and calibrate on the rest with Platt scaling.

        Each kind gets the lowest threshold, starting at 0.3, that reaches ``min_precision`` on the calibration set.
        """
        train_size = 2 * len(examples) // 3
        trees = BoostedTrees.fit(*_label_candidates(examples[:train_size])[:2])
        features, labels, kinds = _label_candidates(examples[train_size:])
        scores = trees.scores(features)
        (slope,), intercept = fit_logistic(scores[:, None], labels, penalty=1.0)
        probs = sigmoid(slope * scores + intercept)
        thresholds = {
            kind: _select_threshold(
                probs[kinds == kind], labels[kinds == kind], min_precision
            )
            for kind in KINDS
        }
        return cls(trees, float(slope), intercept, thresholds)

    def probabilities(self, candidates: Sequence[tuple[str, Span]]) -> list[float]:
        """Return the probability that each ``(text, span)`` candidate is PII."""
        probs = []
        for start in range(0, len(candidates), _CANDIDATES_PER_STEP):
            features = [
                extract_candidate_features(*candidate)
                for candidate in candidates[start : start + _CANDIDATES_PER_STEP]
            ]
            probs += sigmoid(
                self.slope * self.trees.scores(np.array(features)) + self.intercept
            ).tolist()
        return probs


@cache
def default_judge(examples: int = 4500) -> CandidateClassifier:
    """Train a classifier on ``examples`` synthetic texts. Labelled data from the target corpus gives better results."""
    return CandidateClassifier.fit(generate_pii_examples(examples, seed=0))


def find_personal_data(
    documents: DataFrame, judge: CandidateClassifier | None = None
) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` and ``redacted`` text for each row of ``documents`` (``doc_id``, ``text``).

    Spans include all ``RULES`` matches and the candidates accepted by the ``judge`` classifier. Candidates are
    added in descending order of probability, skipping any that are already fully covered. Offsets are in code
    points. Spans are sorted by start, with rule matches first and in rule order. No shuffle is needed, and
    runtime is linear in text length.

    Null text is treated as empty and has no spans. Duplicate rows each get a result; empty input returns no rows.
    """
    return find_spans(
        documents, partial(personal_spans, judge=judge or default_judge())
    )


def personal_spans(
    batch: pa.RecordBatch, judge: CandidateClassifier
) -> list[list[Span]]:
    """Return the PII spans for each ``text`` in a batch."""
    texts = batch["text"]
    detected_spans = apply_rules(RULES, texts)
    candidate_spans = apply_rules(CANDIDATE_RULES, texts)
    text_by_row = {
        row: texts[row].as_py() for row, spans in enumerate(candidate_spans) if spans
    }
    coverage = {
        row: SpanCoverage(len(text), detected_spans[row])
        for row, text in text_by_row.items()
    }
    candidates = [
        (row, span)
        for row in text_by_row
        for span in candidate_spans[row]
        if not coverage[row].holds(span)
    ]
    probs = judge.probabilities([(text_by_row[row], span) for row, span in candidates])
    for prob, (row, span) in sorted(zip(probs, candidates), reverse=True):
        if prob >= judge.thresholds[span.kind] and not coverage[row].holds(span):
            coverage[row].add(span)
            detected_spans[row].append(span._replace(by_rule=False))
    return detected_spans


def _label_candidates(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate features, labels and kinds. Positives exactly match a labelled span's kind and offsets."""
    candidate_spans = apply_rules(
        CANDIDATE_RULES, pa.array([example.text for example in examples])
    )
    rows = [
        (
            extract_candidate_features(example.text, span),
            any(span[:3] == true_span[:3] for true_span in example.spans),
            span.kind,
        )
        for example, spans in zip(examples, candidate_spans)
        for span in spans
    ]
    features, labels, kinds = map(np.array, zip(*rows))
    return features, labels, kinds


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(0.3, 0.95, 0.05):
        accepted_labels = labels[probs >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return float(threshold)
    return 0.95

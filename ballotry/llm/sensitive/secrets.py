"""Detect and redact credentials in a corpus."""

from __future__ import annotations

from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ballotry.llm.sensitive.secret_examples import generate_secret_examples
from ballotry.llm.sensitive.secret_tagger import SecretTagger
from ballotry.llm.sensitive.spans import (
    SpanCoverage,
    Rule,
    Span,
    apply_rules,
    find_spans,
)

_KEYWORD = "(?i:password|passwd|secret|token|api_?key)"
# Match long values assigned to a credential keyword, AWS access key IDs, and long hex strings.
RULES = (
    Rule(
        "assign",
        rf"""{_KEYWORD}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        _KEYWORD,
        lambda match: len(match[1]) >= 12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", "AKIA"),
    Rule("hex", "[0-9a-f]{16,}", "[0-9a-f]{16}"),
)


@cache
def default_tagger(examples: int = 3000) -> SecretTagger:
    """Train a tagger on ``examples`` synthetic texts. Labelled data from the target corpus gives better results."""
    return SecretTagger.fit(*generate_secret_examples(examples, seed=0))


def find_secrets(
    documents: DataFrame, path: Column | None = None, tagger: SecretTagger | None = None
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and the ``redacted`` text for each row of ``documents`` (``doc_id``, ``text``).

    The spans include all matches of ``RULES``, plus any ``secret`` spans from ``tagger`` that the rules do not
    fully cover. Offsets are in code points. Spans are sorted by start, then by rule order with tagger spans last.
    ``path`` is an optional column with each document's file path. Requires no shuffle and runs in time linear in
    the text length.

    Null text is treated as empty and has no spans. Duplicate rows are preserved; empty input gives empty output.
    """
    path = lit(None) if path is None else path
    detect_spans = partial(secret_spans, tagger=tagger or default_tagger())
    return find_spans(documents, detect_spans, path.cast("string").alias("path")).drop(
        "path"
    )


def secret_spans(batch: pa.RecordBatch, tagger: SecretTagger) -> list[list[Span]]:
    """Return the secret spans for each row of a batch with ``text`` and ``path`` columns."""
    spans_by_text = apply_rules(RULES, batch["text"])
    for spans, predicted_spans in zip(
        spans_by_text, tagger.spans(batch["text"], batch["path"].to_pylist())
    ):
        if predicted_spans:
            rule_coverage = SpanCoverage(
                max(span.end for span in spans + predicted_spans), spans
            )
            spans += [span for span in predicted_spans if not rule_coverage.holds(span)]
    return spans_by_text

"""All credentials and personal data in these tests are synthetic."""

import re
import time
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotry.llm.plans import personal_data_findings, secret_findings
from ballotry.llm.sensitive import personal, secrets
from ballotry.llm.sensitive.boosting import BoostedTrees
from ballotry.llm.sensitive.crf import LinearChainCRF
from ballotry.llm.sensitive.personal_examples import generate_pii_examples
from ballotry.llm.sensitive.secret_examples import generate_secret_examples
from ballotry.llm.sensitive.spans import apply_rules
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    read_rows,
    sha256,
)


def extract_digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
}
PERSONAL_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        lambda m: max(map(int, m[0].split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}
FRAGMENTS = [
    *' .-@+(_=:"é😀٣',
    *"a@b.c 1.2 255 256 0000 4242 ToKen toKen apikey AKIA abcdef12".split(),
]


def find_reference_spans(rules, text):
    spans = [
        (kind, *m.span())
        for kind, (regex, is_valid) in rules.items()
        for m in re.finditer(regex, text)
        if is_valid(m)
    ]
    return sorted(spans, key=lambda span: span[1])


def secret_spans(texts, paths=None):
    batch = pa.record_batch(
        {"text": texts, "path": pa.array(paths or [None] * len(texts), pa.string())}
    )
    return secrets.secret_spans(batch, secrets.default_tagger())


def personal_spans(texts):
    return personal.personal_spans(
        pa.record_batch({"text": texts}), personal.default_judge()
    )


def precision_and_recall(examples, predictions):
    expected = {
        (n, *span[1:3]) for n, example in enumerate(examples) for span in example.spans
    }
    predicted = {
        (n, *span[1:3]) for n, spans in enumerate(predictions) for span in spans
    }
    return len(expected & predicted) / len(predicted), len(expected & predicted) / len(
        expected
    )


@pytest.mark.parametrize(
    ("plan", "rules"),
    [(secret_findings, SECRET_RULES), (personal_data_findings, PERSONAL_RULES)],
)
def test_plans_report_all_rule_spans_without_false_positives_on_plain_prose(
    spark, sample_dir, plan, rules
):
    rows = {row.doc_id: row for row in plan(spark, sample_dir).collect()}
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(rules, text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        assert rows[doc_id][:-1] == (doc_id, *counts, sha256(",".join(formatted_spans)))
        assert set(formatted_spans) <= set(rows[doc_id].spans.split(","))
        assert re.search(r"\d\d|@", text) or rows[doc_id].spans == ",".join(
            formatted_spans
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_linear_time_rules_match_reference_regexes(texts):
    for rules, reference_rules in (
        (secrets.RULES, SECRET_RULES),
        (personal.RULES, PERSONAL_RULES),
    ):
        actual = [
            sorted(span[:3] for span in spans)
            for spans in apply_rules(rules, pa.array(texts))
        ]
        assert actual == [
            sorted(find_reference_spans(reference_rules, text)) for text in texts
        ]


@pytest.mark.parametrize(
    ("find", "text", "redacted"),
    [
        (
            secrets.find_secrets,
            "😀 postgres://app:Tr0ub4dor9@db.test now",
            "😀 postgres://app:[SECRET]@db.test now",
        ),
        (
            personal.find_personal_data,
            "😀 ann@example.org, call 415-555-0142",
            "😀 [EMAIL], call [PHONE]",
        ),
    ],
)
def test_redacts_findings_and_preserves_edge_case_rows(spark, find, text, redacted):
    rows = [row for row in make_edge_case_documents() if "w1" not in (row[1] or "")] + [
        (None, "word " * 200_000)
    ] * 2
    redacted_df = find(make_df(spark, [*rows, (1, text)])).select("doc_id", "redacted")
    assert to_multiset(redacted_df) == to_multiset(
        [*((doc_id, text or "") for doc_id, text in rows), (1, redacted)]
    )
    assert find(make_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a.", "a@", "+1(", "token ", "A", "f:", "a at "]
)
def test_scans_long_adversarial_texts_in_linear_time(unit):
    secret_spans([""]), personal_spans([""])
    start = time.process_time()
    secret_spans([unit * 100_000]), personal_spans([unit * 100_000 + " @ 1.1.1.1"])
    assert time.process_time() - start < 20


def test_tagger_detects_held_out_secrets():
    examples, paths = generate_secret_examples(1000, seed=1)
    predictions = secrets.default_tagger().spans(
        pa.array([example.text for example in examples]), paths
    )
    assert min(precision_and_recall(examples, predictions)) > 0.93


def test_classifier_detects_held_out_pii():
    examples = generate_pii_examples(1000, seed=1)
    precision, recall = precision_and_recall(
        examples, personal_spans([example.text for example in examples])
    )
    assert precision > 0.9 and recall > 0.96


@pytest.mark.parametrize(
    ("spans_of", "text", "added"),
    [
        (
            secret_spans,
            "Log in as usual; my password is Hunter42! for now",
            ["Hunter42!"],
        ),
        (
            secret_spans,
            "paste ghp_" + "aB3dE6gH9" * 4 + " into the box",
            ["ghp_" + "aB3dE6gH9" * 4],
        ),
        (secret_spans, "DB_PWD=Winter2031\nDB_PORT=5432", ["Winter2031"]),
        (
            secret_spans,
            "The secret of a good password is length, and the token gesture is gone.",
            [],
        ),
        pytest.param(
            secret_spans, "With. " * 500 + "And, " * 500, [], id="repeated words"
        ),
        (secret_spans, "request_id: 3f2b8c1e-77aa-4c0d-8e21-5d9f0b6a4c33", []),
        (
            personal_spans,
            "write to jo.doe [at] example [dot] org today",
            ["jo.doe [at] example [dot] org"],
        ),
        (
            personal_spans,
            "They were born on 12/03/1984 and their SSN is 078-05-1120.",
            ["078-05-1120", "12/03/1984"],
        ),
        (personal_spans, "phone: 4155550142", ["4155550142"]),
        (
            personal_spans,
            "order number 4155550142 was posted on 12/03/2024; look at example.org",
            [],
        ),
    ],
)
def test_model_detected_spans_depend_on_context(spans_of, text, added):
    assert (
        sorted(
            text[span.start : span.end]
            for span in spans_of([text])[0]
            if not span.by_rule
        )
        == added
    )


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6))
def test_crf_decodes_highest_scoring_tag_sequence(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(-2, 3, (10, 2))
    transitions = rng.normal(0, 1.5, (3, 3))

    def find_best_tags(scores):
        def score(tags):
            transition_score = sum(
                transitions[pair] for pair in pairwise((0, *tags, 0))
            )
            return transition_score + sum(
                row[tag - 1] for row, tag in zip(scores, tags) if tag
            )

        return max(product(range(3), repeat=len(scores)), key=score)

    decoded = LinearChainCRF(np.zeros((0, 2)), transitions).decode(
        emissions, np.repeat([0, 1, 3], [5, 1, 4])
    )
    assert tuple(decoded) == find_best_tags(emissions[:5]) + find_best_tags(
        emissions[5:6]
    ) + find_best_tags(emissions[6:])


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(6).integers(10, size=(2000, 4))
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    model = BoostedTrees.fit(features[:1500], labels[:1500], trees=20, depth=3)
    assert ((model.scores(features[1500:]) > 0) == labels[1500:]).all()

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotry.llm.automaton import AhoCorasickAutomaton
from ballotry.llm.decontamination import find_contamination, remove_contaminated
from ballotry.llm.plans import benchmark_contamination
from tests.llm.corpus import (
    to_multiset,
    make_df,
    lower_ascii,
    make_edge_case_documents,
    prose,
    read_rows,
    sha256,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM_SCHEMA = "item_id long, text string"


def brute_force(documents, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tuple(WORD.findall(lower_ascii(text)))
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in documents:
        words = tuple(WORD.findall(lower_ascii(text)))
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def test_benchmark_contamination_matches_brute_force(spark, sample_dir):
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    reference_rows = brute_force(
        read_rows(sample_dir, "documents", "doc_id", "text"), items
    )
    expected = [
        (doc_id, n_words, n_hit, len(ids), sha256(",".join(ids)), n_hit > 0)
        for doc_id, n_words, n_hit, ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        benchmark_contamination(spark, sample_dir).drop("spans")
    ) == to_multiset(expected)


@pytest.mark.parametrize("max_bytes", [1 << 20, 150], ids=["one automaton", "several"])
def test_handles_short_nested_and_edge_case_inputs(spark, max_bytes):
    items = [(n, prose(n, 1 + 2 * n, 3)) for n in range(2, 11)]
    items += [
        (2, "ONE"),
        (None, "a a"),
        (20, None),
        (21, "?!"),
        (100, prose("shared", 40)),
        (100, prose("shared", 40)),
    ]
    documents = [
        (n, prose(n, 5 * n, 3)) for n in range(30)
    ] + make_edge_case_documents()
    contamination_df = find_contamination(
        make_df(spark, documents),
        make_df(spark, items, ITEM_SCHEMA),
        max_automaton_bytes=max_bytes,
    )
    counts = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in contamination_df.collect()
    ]
    assert to_multiset(counts) == to_multiset(brute_force(documents, items))
    clean_df = remove_contaminated(
        make_df(spark, documents),
        make_df(spark, items, ITEM_SCHEMA),
        max_automaton_bytes=max_bytes,
    )
    expected = [
        row
        for row, (_, _, n_hit, _) in zip(documents, brute_force(documents, items))
        if not n_hit
    ]
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(expected)


def test_span_offsets_refer_to_original_text(spark):
    texts = ["ünrelated 😀", "😀 é: WHAT   is,\nthe café? No. Forty-two!"]
    items_df = make_df(
        spark,
        [(7, "What is the café", "forty two")],
        "item_id long, question string, answer string",
    )
    contamination_df = find_contamination(
        make_df(spark, enumerate(texts), partitions=1), items_df, ["question", "answer"]
    )
    spans = contamination_df.where("doc_id = 1").first().spans
    assert [texts[1][span.start : span.end] for span in spans] == [
        "WHAT   is,\nthe café",
        "Forty-two",
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert find_contamination(
        make_df(spark, [(1, "a b")]), make_df(spark, [], ITEM_SCHEMA)
    ).first()[2:] == (2, 0, [], [])


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), min_size=1),
    st.randoms(),
)
def test_automaton_finds_all_matches(patterns, rng):
    text = [rng.randrange(4) for _ in range(200)]
    lengths = np.array([len(pattern) for pattern in patterns])
    automaton = AhoCorasickAutomaton(
        np.concatenate(patterns), np.cumsum(lengths) - lengths, lengths
    )
    ends, states = automaton.find(np.array(text))
    expected = {
        (i + len(p) - 1, len(p))
        for p in patterns
        for i in range(len(text))
        if text[i : i + len(p)] == p
    }
    assert sorted(zip(ends.tolist(), automaton.depth[states].tolist())) == sorted(
        expected
    )

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, spark_partition_id

from ballotry.llm.common.words import TokenizedTexts
from ballotry.llm.plans import repeated_passages
from ballotry.llm.substrings.recompression import (
    NUM_SYMBOL_CLASSES,
    partition_symbol_classes,
    count_adjacent_classes,
    compute_window_anchors,
)
from ballotry.llm.substrings.removal import remove_repeated_passages
from ballotry.session import session_options
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    prose,
    read_rows,
    sha256,
    split_words,
)
from tests.support import explain_plan


def brute_force(rows, window_size):
    documents = [
        (doc_id, math.inf if doc_id is None else doc_id, tuple(split_words(text)))
        for doc_id, text in rows
    ]
    min_ranks = {}
    for _, rank, words in sorted(documents, key=lambda document: document[1]):
        for start in range(len(words) - window_size + 1):
            min_ranks.setdefault(words[start : start + window_size], rank)
    for doc_id, rank, words in documents:
        starts = [
            i
            for i in range(len(words) - window_size + 1)
            if min_ranks[words[i : i + window_size]] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        yield doc_id, len(words), len(removed), " ".join(
            word for n, word in enumerate(words) if n not in removed
        )


def test_plan_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [(*row[:3], sha256(row[3])) for row in brute_force(rows, 13)]
    assert any(0 < num_removed < num_words for _, num_words, num_removed, _ in expected)
    assert to_multiset(repeated_passages(spark, sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("window", "levels"), [(13, None), (1, None), (13, 5), (50, None)]
)
def test_handles_word_runs_periodic_text_shared_passages_and_edge_cases(
    spark, window, levels
):
    rows = [
        (n - 20, prose(n, 150, 2 + n % 2)) for n in range(60)
    ] + make_edge_case_documents()
    rows += [
        (100 + n, f"{prose(n, n)} {prose('passage', 10 + 2 * n)}\n{prose(-n, 5)}")
        for n in range(40)
    ]
    rows += [
        (200 + n, "x " * n + "a b " * (40 - n) + "a " * (9 * n)) for n in range(20)
    ]
    assert to_multiset(
        remove_repeated_passages(make_df(spark, rows), window, levels)
    ) == to_multiset(brute_force(rows, window))


def test_keep_layout_preserves_whitespace_around_removed_passages(spark):
    passage = prose("passage", 14)
    rows = [
        (1, f" {passage}\n"),
        (2, f"Tïtle\n\n{passage}\n\tcode  here {passage}"),
        (3, passage),
        *make_edge_case_documents(),
    ]
    actual = remove_repeated_passages(make_df(spark, rows), keep_layout=True).collect()
    assert to_multiset(
        (*row[:3], " ".join(split_words(row.text))) for row in actual
    ) == to_multiset(brute_force(rows, 13))
    assert {(row.doc_id, row.text) for row in actual if not row.n_removed} <= {
        (n, text or "") for n, text in rows
    }
    assert {row.doc_id: row.text for row in actual if row.doc_id in (2, 3)} == {
        2: "Tïtle\n\n\n\tcode  here ",
        3: "",
    }


def test_distinguishes_texts_with_same_id_and_colliding_hashes(spark):
    def make_hashed_texts_df(prefix):
        text = concat(lit(f"{prefix} "), md5(col("id").cast("string")))
        return spark.range(200_000).select(F.hash(text).alias("hash"), text)

    passage = prose("passage", 13)
    _, duplicate_text, unique_text = (
        make_hashed_texts_df(passage)
        .join(make_hashed_texts_df(prose("original", 13)), "hash")
        .first()
    )
    rows = [(1, passage), (None, duplicate_text), (None, unique_text)]
    assert to_multiset(remove_repeated_passages(make_df(spark, rows))) == to_multiset(
        brute_force(rows, 13)
    )


@pytest.mark.parametrize("texts", [1, 200], ids=["equal rows", "different texts"])
def test_skewed_id_rows_are_distributed_across_partitions(strained, texts):
    rows = [(1, prose("passage", 20))] + [
        (7, f"{prose('passage', 15)} {prose(n % texts, 20)}") for n in range(202)
    ]
    with session_options(
        strained, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = (
            remove_repeated_passages(make_df(strained, rows))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:-1] for row in actual) == to_multiset(brute_force(rows, 13))
    assert max(to_multiset([row.task] for row in actual).values()) < len(rows) / 3


def test_texts_are_shuffled_once_and_sorted_within_partitions(spark, sample_dir):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = explain_plan(repeated_passages(spark, sample_dir), "simple")
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text", plan)) == 1
    # Four shuffles: one for the texts, one for the later duplicates, and one for the spans of each comparison.
    assert len(re.findall(r"- Exchange hashpartitioning\S*owner#", plan)) == 4
    assert len(re.findall(r"Sort \[owner#\w+ ASC NULLS FIRST", plan)) == 2


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert to_multiset(remove_repeated_passages(make_df(spark, rows))) == to_multiset(
        brute_force(rows, 13)
    )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 4), st.integers(1, 20), st.integers(0, 5))
def test_identical_windows_get_same_anchor_regardless_of_context(
    seed, vocab_size, window_size, num_levels
):
    rng = np.random.default_rng(seed)
    passage = prose(seed, 60, vocab_size).split()
    texts = [
        " ".join(
            [prose(n, n, vocab_size), *passage[n : 60 - n], prose(-n, 3, vocab_size)]
        )
        for n in range(20)
    ]
    left_masks = [rng.random(NUM_SYMBOL_CLASSES) < 0.5 for _ in range(num_levels)]
    starts, anchors = compute_window_anchors(
        TokenizedTexts(pa.array(texts)),
        left_masks,
        window_size,
        max(window_size // 2, 1),
    )
    words = tuple(" ".join(texts).split())
    anchor_by_window = {}
    for start, anchor in zip(starts, anchors):
        assert (
            anchor_by_window.setdefault(words[start : start + window_size], anchor)
            == anchor
        )


def test_one_level_merges_a_quarter_of_adjacent_pairs_and_yields_sparse_anchors():
    words = TokenizedTexts(pa.array([prose(1, 20_000)]))
    counts = count_adjacent_classes(words, [])
    is_left = partition_symbol_classes(counts)
    assert (
        counts.reshape(NUM_SYMBOL_CLASSES, NUM_SYMBOL_CLASSES)[is_left][
            :, ~is_left
        ].sum()
        >= counts.sum() / 4
    )
    assert len(
        set(compute_window_anchors(words, [is_left], 13, 6)[1].tolist())
    ) < 0.4 * len(words)

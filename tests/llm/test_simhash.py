import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotry.llm.hamming_trie import HammingTries
from ballotry.llm.plans import simhash_duplicates
from ballotry.llm.simhash import remove_near_duplicates, cluster_by_simhash
from tests.llm.corpus import (
    to_multiset,
    make_df,
    min_reachable_ids,
    lower_ascii,
    make_edge_case_documents,
    prose,
    read_rows,
    split_words,
)


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    component_ids = min_reachable_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    return to_multiset(
        zip(ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )


def test_plan_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(simhash_duplicates(spark, sample_dir)) == brute_force(rows)


def test_handles_chains_large_clusters_and_edge_cases_with_split_tries_and_graphs(
    strained,
):
    rng = random.Random(2)
    words = prose(1, 400).split()
    rows = make_edge_case_documents()
    for n in range(60):
        words[rng.randrange(len(words))] = f"edit{n}"
        rows.append((500 - n, " ".join(words)))
    rows += [(1000 + n, f"{prose(2, 300)} tail{n}") for n in range(150)]
    actual = cluster_by_simhash(make_df(strained, rows), max_trie_size=16).collect()
    assert to_multiset(
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in actual
    ) == brute_force(rows)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    first, second, third = (prose(seed, 50) for seed in range(3))
    rows = [
        (1, first),
        (1, first.upper()),
        (2, first),
        (None, first),
        (1, second),
        (1, second),
    ]
    rows += [(None, third), (None, third.upper()), (7, None), (7, "")]
    documents_df = make_df(spark, rows)
    deduplicated_df = remove_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(1, first), (1, second), (None, third), (7, "")]
    assert to_multiset(
        (row.doc_id, lower_ascii(row.text)) for row in deduplicated_df.collect()
    ) == to_multiset(expected)


def test_deduplication_is_independent_of_input_order(spark):
    rows = [(1, prose(0, 50), source) for source in ("a", None, "b")]
    schema = "doc_id long, text string, source string"
    forward_df, reversed_df = (
        remove_near_duplicates(make_df(spark, rows[::step], schema).coalesce(1))
        for step in (1, -1)
    )
    assert (
        len(retained_rows := forward_df.collect()) == 1
        and reversed_df.collect() == retained_rows
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(make_df(spark, [])).collect() == []


@settings(deadline=None, max_examples=60)
@given(
    st.sets(
        st.tuples(
            st.integers(0, 2),
            st.frozensets(st.sampled_from([0, 1, 2, 17, 31, 32, 62, 63])),
        ),
        min_size=1,
    )
)
@pytest.mark.parametrize("budget", [1, 3])
def test_trie_search_finds_each_pair_within_hamming_distance_once(budget, entries):
    entries = sorted(
        (trie_id, sum(1 << bit for bit in bits)) for trie_id, bits in entries
    )
    trie_ids, keys = zip(*entries)
    tries = HammingTries(np.array(trie_ids), np.array(keys, np.uint64))
    actual = [
        tuple(sorted(pair))
        for left, right in tries.close_pairs(budget)
        for pair in zip(left, right)
    ]
    pairs = combinations(range(len(keys)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if trie_ids[a] == trie_ids[b] and (keys[a] ^ keys[b]).bit_count() <= budget
    ]
    assert sorted(actual) == expected

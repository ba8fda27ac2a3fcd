import math

import numpy as np
import pytest

from ballotry.llm.common.linking import UnionFind
from ballotry.llm.cosine_bounds import PrincipalAxes, find_similar_blocks
from ballotry.llm.embeddings import cluster_embeddings
from ballotry.llm.plans import embedding_duplicates
from tests.llm.corpus import to_multiset, make_df, min_reachable_ids, read_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, threshold=0.9):
    def normalize(vector):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)
        return np.zeros(0)

    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = [normalize(vector) for _, vector in rows]
    adjacency = [
        [a is not b and len(a) == len(b) and a @ b >= threshold for b in unit_vectors]
        for a in unit_vectors
    ]
    component_ids = min_reachable_ids(ids, lambda i, j: adjacency[i][j])
    return to_multiset(
        (i, sum(row), component_id, i is not None and i == component_id)
        for i, row, component_id in zip(ids, adjacency, component_ids)
    )


def close_pairs(*args):
    for rows, columns, adjacency in find_similar_blocks(*args):
        row_indices, column_indices = np.nonzero(adjacency)
        yield rows[row_indices], columns[column_indices]


def test_embedding_duplicates_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert to_multiset(embedding_duplicates(spark, sample_dir)) == brute_force(rows)


def test_handles_clusters_duplicates_and_edge_case_vectors_across_tiles(strained):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 24)) / np.arange(1, 25) ** 0.7
    vectors = (
        centroids[rng.integers(40, size=300)] + rng.normal(size=(300, 24)) * 0.08
    ).tolist()
    vectors += [vectors[0]] * 100 + [
        [math.cos(n / 3), math.sin(n / 3)] for n in range(12)
    ]
    vectors += [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors += [[1e300, 1e299], [1e-320, 0.0]]
    rows = [*enumerate(vectors), (5, vectors[5]), (None, vectors[6]), (None, None)]
    assert to_multiset(
        cluster_embeddings(make_df(strained, rows, SCHEMA), tile_rows=16)
    ) == brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert to_multiset(cluster_embeddings(make_df(spark, rows, SCHEMA))) == brute_force(
        rows
    )


@pytest.mark.parametrize("threshold", [0.3, 0.9, 0.99])
def test_suffix_norm_pruning_has_no_false_negatives(threshold):
    rng = np.random.default_rng(4)
    left = rng.normal(size=(400, 32))
    right = left[::-1] + rng.normal(size=(400, 32)) * rng.random((400, 1))
    axes = PrincipalAxes(
        np.linalg.qr(rng.normal(size=(32, 32)))[0], np.full(32, 1 / 32)
    )
    pairs = [
        pair
        for rows, columns in close_pairs(left, right, axes, threshold)
        for pair in zip(rows, columns)
    ]
    cosines = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    assert pairs and sorted(pairs) == list(zip(*np.nonzero(cosines >= threshold)))


@pytest.mark.parametrize("width", [2, 64, 768])
def test_classifies_pairs_within_float32_error_of_threshold(width):
    rng = np.random.default_rng(5)
    bases = np.linalg.qr(rng.normal(size=(900, width, 2)))[0]
    cosines = 0.9 + rng.choice([-1, 1], (900, 1)) * 10 ** rng.uniform(-12, -4, (900, 1))
    vectors = np.vstack(
        [
            bases[..., 0],
            cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1],
        ]
    )
    axes = PrincipalAxes(
        np.linalg.qr(rng.normal(size=(width, width)))[0], np.full(width, 1 / width)
    )
    pairs = [
        pair
        for rows, columns in close_pairs(vectors, vectors, axes, 0.9)
        for pair in zip(rows, columns)
    ]
    assert sorted(pairs) == list(
        zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.9, 1)))
    )


def test_cosine_threshold_is_inclusive():
    axes = PrincipalAxes(np.array([[0.6, 0.8], [-0.8, 0.6]]), np.array([0.5, 0.5]))
    ((_, columns),) = close_pairs(
        np.array([[1.0, 0.0]]), np.array([[4.0, 3.0 + 1e-12], [4.0, 3.0]]), axes, 0.8
    )
    assert columns.tolist() == [1]


@pytest.mark.parametrize("density", [0, 0.004, 0.02, 0.9])
def test_block_union_matches_pairwise_union(density):
    rng = np.random.default_rng(6)
    blockwise = UnionFind(400)
    pairwise = UnionFind(400)
    for _ in range(4):
        left = rng.permutation(400)[:90]
        right = rng.permutation(400)[:110]
        adjacency = rng.random((90, 110)) < density
        blockwise.link_block(left, right, adjacency)
        pairwise.link(left[adjacency.nonzero()[0]], right[adjacency.nonzero()[1]])
        assert np.array_equal(blockwise.roots, pairwise.roots)


def test_link_counts_are_exact_for_dense_cluster_across_panels(spark):
    rng = np.random.default_rng(7)
    vectors = np.repeat(
        1 + 0.3 * rng.normal(size=(2500, 16)), rng.integers(1, 3, 2500), axis=0
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    clusters_df = cluster_embeddings(
        make_df(spark, list(enumerate(vectors.tolist())), SCHEMA), tile_rows=1300
    )
    assert [row.n_links for row in clusters_df.orderBy("vec_id").collect()] == (
        (unit_vectors @ unit_vectors.T >= 0.9).sum(1) - 1
    ).tolist()

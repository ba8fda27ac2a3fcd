"""Clustering of near-duplicate pairs into labelled connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotry.llm.common.tasks import Batches, Columns, map_partitions
from ballotry.operators.components import connected_components
from ballotry.operators.lookup import skew_aware_join
from ballotry.session import get_hot_key_threshold

# Edges are only 16 bytes each, so a task can handle many more edges than ordinary rows.
_EDGES_PER_ROW = 20


class UnionFind:
    """Union-find over ``range(size)``. Retains fewer than ``size`` edges regardless of how many are added."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def link_block(
        self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Union the pairs marked in an adjacency matrix.

        The first edge of each row and column is merged up front, which leaves few to merge in a dense matrix.
        """
        rows = adjacency.any(axis=1)
        columns = adjacency.any(axis=0)
        roots = self.roots[np.concatenate([left[rows], right[columns]])]
        if (roots == roots[:1]).all():
            return
        self.link(left[rows], right[adjacency.argmax(axis=1)[rows]])
        self.link(left[adjacency.argmax(axis=0)[columns]], right[columns])
        rows, columns = np.nonzero(
            adjacency & (self.roots[left][:, None] != self.roots[right])
        )
        self.link(left[rows], right[columns])

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return every non-root node and its root, which is the smallest node in its set."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return non_roots, self.roots[non_roots]


def label_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``edges`` a ``component_id``: the minimum ``label`` of the ``nodes`` in its component.

    The graph is contracted with joins until it is small enough to finish in a single task.
    """
    max_local_edges = _EDGES_PER_ROW * get_hot_key_threshold(nodes.sparkSession)
    components = connected_components(
        edges, _resolve_in_single_partition, max_local_edges
    )
    labelled = nodes.select("node", "label").join(components, "node")
    min_labels = labelled.groupBy("component").agg(F.min("label").alias("component_id"))
    return skew_aware_join(components, min_labels, ["component"]).select(
        "node", "component_id"
    )


def _resolve_in_single_partition(edges: DataFrame) -> DataFrame:
    return map_partitions(edges.coalesce(1), _find_roots, "node long, target long")


def _find_roots(batches: Batches) -> Iterator[Columns]:
    edges = pa.Table.from_batches(list(batches))
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    union_find = UnionFind(len(nodes))
    union_find.link(*endpoints.reshape(2, -1))
    yield nodes, nodes[union_find.roots]

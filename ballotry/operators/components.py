"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ballotry.operators.lookup import find_hot_key_hashes, lookup_join
from ballotry.session import get_hot_key_threshold
from ballotry.storage.scratch import materialize, materialize_and_count


def connected_components(
    edge_list: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    finalize_threshold: int = 0,
) -> DataFrame:
    """Label each connected ``node`` in a two-column ``edge_list`` with a representative node as its ``component``.

    Each iteration merges every node into the lowest-ranked node of its neighbourhood, using a new pseudo-random
    ranking. Only a fraction of the nodes remain regardless of their ids, so a chain of n nodes takes about log n
    iterations, each on less data than the last. No component is ever collected into a single task.

    Once at most ``finalize_threshold`` edges remain, ``finalize`` replaces the remaining iterations. It takes
    those edges and returns a ``node`` and ``target`` for each endpoint, with one target per component.
    """
    edges, edge_count = materialize_and_count(
        _normalize_edges(edge_list.toDF("a", "b")), "edges"
    )
    if not edge_count:
        return edges.toDF("node", "component")
    steps = []
    while edge_count > finalize_threshold:
        may_have_hot_keys = 2 * edge_count >= get_hot_key_threshold(
            edge_list.sparkSession
        )
        targets = _find_merge_targets(edges, seed=len(steps))
        # Small target mappings are cheaper to recompute in the backward pass than to materialize.
        steps.append(
            (
                materialize(targets, "targets") if may_have_hot_keys else targets,
                may_have_hot_keys,
            )
        )
        edges, edge_count = materialize_and_count(
            _contract_edges(edges, *steps[-1]), "edges"
        )
    if edge_count:
        steps.append((materialize(finalize(edges), "targets"), False))

    components, _ = steps.pop()
    for targets, may_have_hot_keys in reversed(steps):
        resolved = lookup_join(
            targets,
            components.toDF("target", "final"),
            ["target"],
            None if may_have_hot_keys else [],
        )
        components = resolved.select("node", coalesce("final", "target"))
    return components.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(lit(seed), side).alias("rank"), col(side).alias("node"))
        for side in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("first")
    )
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("target"))


def _contract_edges(
    edges: DataFrame, targets: DataFrame, may_have_hot_keys: bool
) -> DataFrame:
    endpoints = edges.select(explode(array("a", "b")).alias("node"))
    hot_hashes = find_hot_key_hashes(endpoints, ["node"]) if may_have_hot_keys else []
    for side in ("a", "b"):
        edges = lookup_join(
            edges, targets.toDF(side, f"new_{side}"), [side], hot_hashes
        )
    return _normalize_edges(edges.select("new_a", "new_b").toDF("a", "b"))

"""Detect near-duplicate embeddings with an exact, tiled similarity join along the principal axes.

Unit vectors are rotated so that their leading dimensions carry most of the variance, then partitioned into tiles of
nearby vectors. Two tiles are compared only if their bounding boxes are close enough. Each tile is written once to
scratch storage and read by the comparison tasks, so shuffle and disk usage stay linear for any number of tile pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ballotry.llm.common.files import FileSet
from ballotry.llm.common.linking import UnionFind, label_connected_components
from ballotry.llm.common.tasks import Batches, Columns, map_groups, map_partitions
from ballotry.llm.cosine_bounds import (
    PrincipalAxes,
    find_similar_blocks,
    normalize_vectors,
)
from ballotry.operators.lookup import skew_aware_join
from ballotry.operators.numbering import number_rows
from ballotry.session import cores
from ballotry.storage.scratch import materialize, materialize_and_count, scratch_folder

# The number of leading dimensions in a tile's bounding box, and the coordinates used as sort keys.
_BOX_AXES = 8
_SORT_COLUMNS = [f"c{axis}" for axis in range(4)]
# Well above the rounding error introduced by a rotation.
_TOLERANCE = 1e-9
_MAX_TILE_VALUES = 1 << 21
_TILE_PAIRS_PER_TASK = 64


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, tile_rows: int | None = None
) -> DataFrame:
    """Cluster ``embeddings`` (``vec_id``, ``embedding``), linking pairs with float64 cosine similarity >= ``threshold``.

    Each output row has ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (the minimum
    ID in its connected component) and ``kept`` (whether that ID is its own). The result is exact. A task holds two
    tiles of ``tile_rows`` distinct vectors, at most 16 MB each by default, and returns counts and a spanning forest
    instead of pairs. If the vectors have no dominant axes, all tile pairs are compared and the runtime is quadratic.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are
    vectors of different lengths. Identical valid vectors, including duplicate rows, are always linked. ``kept`` is
    false for a null ID.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_vector = when(
        is_finite & exists("embedding", lambda x: x != 0), col("embedding")
    )
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), valid_vector.alias("vector")
    )
    # Join rows back to their deduplicated vector on a 128-bit hash to avoid shuffling the vectors again.
    digest = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )
    distinct_vectors = vectors_df.groupBy("vector").agg(
        F.min("vec_id").alias("label"), count("vector").alias("copies")
    )
    node_cols = {
        "node": monotonically_increasing_id(),
        "width": size("vector"),
        "digest": digest,
    }
    nodes = materialize(
        distinct_vectors.where("copies > 0").withColumns(node_cols), "vectors"
    )

    edges = _find_similarity_edges(nodes, threshold, tile_rows)
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = label_connected_components(nodes, edges.select("node", "root"))
    labeled_nodes = nodes.join(degrees, "node", "left").join(components, "node", "left")
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    labeled_nodes = labeled_nodes.select(
        "digest",
        n_links.alias("n_links"),
        coalesce("component_id", "label").alias("least"),
    )
    component_id = coalesce("least", "vec_id")
    return skew_aware_join(
        vectors_df.select("vec_id", digest.alias("digest")), labeled_nodes, ["digest"]
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _find_similarity_edges(
    nodes: DataFrame, threshold: float, tile_rows: int | None
) -> DataFrame:
    """Return each linked ``node`` per tile pair, with its union-find ``root`` and degree (``links``) in that pair."""
    spark = nodes.sparkSession
    axes = _compute_principal_axes(nodes)
    tiles = FileSet.create(spark, scratch_folder(spark, "tiles").path)
    members = nodes.select("node", "copies", "vector").join(
        _assign_tiles(nodes, axes, threshold, tile_rows), "node"
    )
    schema = "file string, width int, low array<double>, high array<double>"
    bounding_boxes = tiles.commit(
        map_groups(
            members,
            ["width", "tile"],
            partial(_write_tile, tiles=tiles, axes=axes),
            schema,
        )
    )
    tile_pairs, num_pairs = materialize_and_count(
        _find_candidate_tile_pairs(bounding_boxes, threshold), "meetings"
    )
    repartitioned = tile_pairs.repartition(
        max(cores(spark), num_pairs // _TILE_PAIRS_PER_TASK)
    )
    compare = partial(_compare_tiles, tiles=tiles, axes=axes, threshold=threshold)
    return materialize(
        map_partitions(repartitioned, compare, "node long, root long, links long"),
        "links",
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_principal_axes(nodes: DataFrame) -> PrincipalAxes:
    """Compute the principal axes from the second moments of all vectors with the most common dimensionality."""
    dim = nodes.agg(mode("width", deterministic=True)).first()[0]
    if dim is None:
        return PrincipalAxes(np.eye(1), np.ones(1))

    def compute_gram_matrix(batches: Batches) -> Iterator[Columns]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = normalize_vectors(_to_matrix(batch["vector"]))
            gram += unit_vectors.T @ unit_vectors
        yield np.arange(gram.size), gram.ravel()

    vectors_df = nodes.where(col("width") == dim).select("vector")
    gram_entries = (
        map_partitions(vectors_df, compute_gram_matrix, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    variances, rotation = np.linalg.eigh(
        gram_entries.sort_by("cell")[1].to_numpy().reshape(dim, dim)
    )
    return PrincipalAxes(rotation[:, ::-1].copy(), variances[::-1] / variances.sum())


def _max_link_distance(threshold: float) -> float:
    """Return the maximum Euclidean distance between linked unit vectors."""
    return math.sqrt(2 - 2 * (threshold - _TOLERANCE))


def _rows_per_tile(num_vectors: int, task_slots: int) -> Column:
    """Return the largest tile size that leaves a few tile pairs per core, since tiles are re-read for every pair."""
    target_rows = math.ceil(num_vectors / math.ceil(math.sqrt(8 * task_slots)))
    return greatest(
        least(lit(target_rows), floor(_MAX_TILE_VALUES / col("width"))), lit(1)
    )


def _assign_tiles(
    nodes: DataFrame, axes: PrincipalAxes, threshold: float, tile_rows: int | None
) -> DataFrame:
    """Range-partition the nodes into tiles by their leading coordinates, returning ``node``, ``width`` and ``tile``."""

    def project(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            dims = batch["width"].to_numpy()
            for dim in np.unique(dims):
                group = batch.filter(dims == dim)
                leading_coords = axes.rotate(_to_matrix(group["vector"]))[
                    :, : len(_SORT_COLUMNS)
                ].T.astype(np.float32)
                yield group["node"], group["width"], *np.pad(
                    leading_coords,
                    ((0, len(_SORT_COLUMNS) - len(leading_coords)), (0, 0)),
                )

    schema = ", ".join(
        ["node long, width int", *(f"{name} float" for name in _SORT_COLUMNS)]
    )
    projected = materialize(
        map_partitions(nodes.select("node", "width", "vector"), project, schema),
        "projected",
    )
    grid_cells = [
        floor(col(name) / _max_link_distance(threshold)) for name in _SORT_COLUMNS[:-1]
    ]
    numbered, num_vectors = number_rows(
        projected.orderBy("width", *grid_cells, _SORT_COLUMNS[-1]).select(
            "node", "width"
        ),
        "place",
    )
    tile_size = tile_rows or _rows_per_tile(num_vectors, cores(nodes.sparkSession))
    return numbered.select(
        "node", "width", floor(col("place") / tile_size).alias("tile")
    )


def _write_tile(members: pa.Table, tiles: FileSet, axes: PrincipalAxes) -> Columns:
    """Write one tile and return its file name, dimensionality and bounding box corners."""
    tile = members.select(["node", "copies", "vector"])
    file_name, stream = tiles.new_file(tile["node"][0].as_py(), ".arrow")
    with stream, pa.ipc.new_file(stream, tile.schema) as writer:
        writer.write_table(tile)
    unit_vectors = axes.rotate(_to_matrix(tile["vector"].combine_chunks()))
    leading_coords = np.pad(
        unit_vectors[:, :_BOX_AXES],
        ((0, 0), (0, max(_BOX_AXES - unit_vectors.shape[1], 0))),
    )
    return (
        [file_name],
        [unit_vectors.shape[1]],
        [leading_coords.min(axis=0)],
        [leading_coords.max(axis=0)],
    )


def _read_tile(
    tiles: FileSet, file_name: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Read a tile's node IDs, input row count per node, and vectors."""
    with tiles.open(file_name) as stream:
        nodes, row_counts, vectors = pa.ipc.open_file(stream).read_all().columns
    return nodes.to_numpy(), row_counts.to_numpy(), _to_matrix(vectors.combine_chunks())


def _find_candidate_tile_pairs(
    bounding_boxes: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``files`` to compare: each tile alone (a self-join), and each pair that may hold similar vectors."""
    max_distance = _max_link_distance(threshold)
    num_salts = cores(bounding_boxes.sparkSession)

    def to_bucket(coordinate):
        return floor(coordinate / max(max_distance, 0.01))

    def explode_buckets(alias: str, margin: float) -> DataFrame:
        first_bucket = to_bucket(col("low")[0] - margin)
        last_bucket = to_bucket(col("high")[0] + margin)
        box = struct("file", "low", "high", first_bucket.alias("first")).alias(alias)
        return bounding_boxes.select(
            box, "width", explode(sequence(first_bucket, last_bucket)).alias("slab")
        )

    a, b = col("a"), col("b")
    gaps = [
        greatest(a["low"][k] - b["high"][k], b["low"][k] - a["high"][k], lit(0.0))
        for k in range(_BOX_AXES)
    ]
    # Salt the join key because there are only a few buckets.
    left = explode_buckets("a", max_distance).withColumn(
        "lane", pmod(F.hash(a["file"]), lit(num_salts))
    )
    right = explode_buckets("b", 0.0).withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return (
        left.join(right, ["width", "slab", "lane"])
        .where(
            (col("slab") == greatest(a["first"], b["first"])) & (a["file"] <= b["file"])
        )
        .where(sum(gap * gap for gap in gaps) <= max_distance**2)
        .select(array_distinct(array(a["file"], b["file"])).alias("files"))
    )


def _compare_tiles(
    meetings: Batches, tiles: FileSet, axes: PrincipalAxes, threshold: float
) -> Iterator[Columns]:
    for files in (files for batch in meetings for files in batch["files"].to_pylist()):
        nodes, row_counts, vectors = zip(
            *(_read_tile(tiles, file_name) for file_name in files)
        )
        nodes = np.concatenate(nodes)
        row_counts = np.concatenate(row_counts)
        union_find = UnionFind(len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        for left_indices, columns, is_similar in find_similar_blocks(
            vectors[0], vectors[-1], axes, threshold
        ):
            right_indices = columns + len(nodes) - len(vectors[-1])
            degrees[left_indices] += np.einsum(
                "ij,j", is_similar, row_counts[right_indices]
            )
            degrees[right_indices] += np.einsum(
                "ij,i", is_similar, row_counts[left_indices]
            )
            union_find.link_block(left_indices, right_indices, is_similar)
        linked_indices = np.flatnonzero(degrees)
        yield nodes[linked_indices], nodes[union_find.roots[linked_indices]], degrees[
            linked_indices
        ]

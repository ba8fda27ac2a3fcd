"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a self-join on binary tries.

Two fingerprints within Hamming distance d match on at least one of d + 1 disjoint blocks of bits. The join is
therefore partitioned into independent tries, one per block and block value, which Spark distributes across tasks.
A trie that is too large for one task is split recursively on its remaining bits, without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from ballotry.llm.common.arrays import change_mask, expand_ranges
from ballotry.llm.common.linking import UnionFind, label_connected_components
from ballotry.llm.common.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_partitions,
    map_texts,
)
from ballotry.llm.common.words import TokenizedTexts
from ballotry.llm.hamming_trie import HammingTries
from ballotry.llm.selection import deduplicate_documents, exclude_documents
from ballotry.operators.lookup import skew_aware_join, dimension_join
from ballotry.storage.scratch import materialize

_TRIE_KEY_COLUMNS = ["mask", "prefix"]
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` (``xxhash64`` of the text) and the 64-bit SimHash ``fingerprint`` as a long.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A fingerprint bit is set if it is set in
    the XXH64 hash of more than half of the shingles, counting duplicates. Text shorter than a shingle is treated
    as a single shingle. Null text and text with no words have fingerprint 0.
    """
    texts_df = select_id_and_text(documents, xxhash64("text").alias("text_hash"))
    return map_texts(
        texts_df,
        partial(_fingerprint_batch, shingle_words=shingle_words, seed=seed),
        "fingerprint long",
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_trie_size: int = 1 << 14,
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within Hamming distance ``max_distance``.

    Returns the columns of :func:`compute_fingerprints` plus ``component_id``, the cluster's smallest ``doc_id``,
    and ``kept``, which flags its canonical id and text: the smallest id, with ties broken by the smallest hash.

    Each input row produces one output row, including duplicates. Texts with no words form one cluster. A row with
    a null ``doc_id`` is clustered normally, but is kept only if every id in its cluster is null. ``max_trie_size``
    limits memory per task and does not affect the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15 bits")
    fingerprints_df = materialize(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    nodes_df = fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
        F.min(sort_key).alias("label")
    )
    nodes_df = materialize(nodes_df, "distinct-fingerprints")
    # A trie above this size has more free bits than there are blocks, so each split fixes at least one more bit.
    members_df = _partition_into_tries(
        nodes_df.select("node"), max_distance + 1, max(max_trie_size, 2 << max_distance)
    )
    partitioned_df = members_df.repartition(*_TRIE_KEY_COLUMNS).sortWithinPartitions(
        *_TRIE_KEY_COLUMNS
    )
    edges_df = map_partitions(
        partitioned_df,
        partial(_find_spanning_edges, max_distance=max_distance),
        "a long, b long",
    )
    components_df = nodes_df.join(
        label_connected_components(nodes_df, edges_df), "node", "left"
    )
    clusters_df = components_df.select("node", coalesce("component_id", "label")).toDF(
        "fingerprint", "eldest"
    )
    cluster_columns = col("eldest.doc_id").alias("component_id"), sort_key.eqNullSafe(
        col("eldest")
    ).alias("kept")
    return skew_aware_join(fingerprints_df, clusters_df, ["fingerprint"]).select(
        "doc_id", "text_hash", "fingerprint", *cluster_columns
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return exactly one unchanged input row per :func:`cluster_by_simhash` cluster, even with duplicate ids."""
    clusters_df = materialize(
        cluster_by_simhash(documents, shingle_words, max_distance), "groups"
    )
    return deduplicate_documents(
        exclude_documents(documents, clusters_df.where(~col("kept"))),
        clusters_df.where("kept"),
    )


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int, seed: int) -> Columns:
    words = TokenizedTexts(batch["text"], lower=True)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    starts = expand_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(
        starts,
        starts + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(shingles)
    )
    bin_offsets = np.repeat(np.arange(len(batch)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(batch)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _partition_into_tries(
    nodes_df: DataFrame, num_blocks: int, max_size: int
) -> DataFrame:
    """Return (``mask``, ``prefix``, ``node``) rows where each close pair shares a trie of at most ``max_size`` nodes."""
    completed_dfs = []
    pending_df = nodes_df.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    while masks:
        members_df = _split_tries(pending_df, masks, num_blocks)
        oversized_df = materialize(
            members_df.groupBy(*_TRIE_KEY_COLUMNS)
            .count()
            .where(col("count") > max_size),
            "large-tries",
        )
        # Masks depend only on the split depth, so there are few enough to collect to the driver.
        masks = oversized_df.agg(collect_set("mask")).first()[0]
        if masks:
            with_counts_df = materialize(
                dimension_join(members_df, oversized_df, _TRIE_KEY_COLUMNS), "tries"
            )
            pending_df = with_counts_df.where(col("count").isNotNull())
            members_df = with_counts_df.where(col("count").isNull())
        completed_dfs.append(members_df.select(*_TRIE_KEY_COLUMNS, "node"))
    return reduce(DataFrame.unionByName, completed_dfs)


def _split_tries(members_df: DataFrame, masks: list[int], num_blocks: int) -> DataFrame:
    entries = ", ".join(
        f"{mask}L, array({', '.join(f'{m}L' for m in _extend_mask(mask, num_blocks))})"
        for mask in masks
    )
    exploded_df = members_df.select(
        "node", explode(expr(f"map({entries})[mask]")).alias("mask")
    )
    return exploded_df.withColumn("prefix", col("node").bitwiseAND(col("mask")))


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Return ``mask`` extended by each of ``num_blocks`` disjoint blocks of its unset bits, as signed 64-bit integers."""
    free_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(1 << 63)]
        if not mask & bit
    ]
    return [mask + sum(free_bits[block::num_blocks]) for block in range(num_blocks)]


def _find_spanning_edges(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Yield a spanning forest of the matches in each trie, so a dense cluster emits no more edges than nodes."""
    for columns in _rebatch_by_trie(batches):
        tries = HammingTries(
            np.cumsum(change_mask(columns[0], columns[1])), columns[2].view(np.uint64)
        )
        forest = UnionFind(len(tries.keys))
        for left, right in tries.close_pairs(max_distance):
            forest.link(left, right)
        yield [tries.keys[endpoints].view(np.int64) for endpoints in forest.edges()]


def _rebatch_by_trie(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch sorted input into 3 x N arrays of masks, prefixes and nodes, never splitting a trie across arrays."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.array([column.to_numpy() for column in batch.columns])]
        )
        last_trie_start = np.flatnonzero(change_mask(buffer[0], buffer[1]))[-1]
        if last_trie_start:
            yield buffer[:, :last_trie_start]
            buffer = buffer[:, last_trie_start:]
    if buffer.size:
        yield buffer

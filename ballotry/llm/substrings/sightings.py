"""Find the documents that share a key, across a very large number of small keys.

An occurrence is a key and the consecutive windows of one document that have it. Each task first deduplicates
map-side, forwarding only the occurrences in each key's earliest document for global comparison. A passage that
fills a third of the corpus therefore costs one occurrence per input chunk. Occurrences are shuffled as packed
binary blobs to avoid Spark's per-row overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from ballotry.llm.common.arrays import change_mask
from ballotry.llm.common.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    slice_batches,
)

_OCCURRENCES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class OccurrenceMatcher:
    """Matches occurrences with fields ``key``, ``doc``, ``variant``, ``first``, ``count`` and optionally ``check``.

    ``check`` extends the key, and ``variant`` distinguishes rows that share a ``doc``. An occurrence is
    a match if an earlier document has its key or, with ``both_ways``, if any other document does.
    """

    dtype: np.dtype
    both_ways: bool

    def run(
        self,
        df: DataFrame,
        extract_fn: Callable[[pa.RecordBatch], np.ndarray],
        num_buckets: int,
    ) -> DataFrame:
        """Return the matched ``stretches`` (``first``, ``count``) for each ``owner`` (``doc``, ``variant``)."""

        def pack_partition(batches: Batches) -> Iterator[Columns]:
            for chunk in _coalesce_chunks(map(extract_fn, slice_batches(batches))):
                yield from self._pack(chunk, num_buckets)

        # An occurrence's bucket depends on its chunk, so chunking must be deterministic. Otherwise, after a task
        # retry, buckets that read the first attempt's output would be inconsistent with those that read the second's.
        sorted_df = df.sortWithinPartitions("owner")
        packed_df = map_partitions(
            sorted_df, pack_partition, "bucket int, settled boolean, pack binary"
        )
        matches_df = map_groups(
            packed_df,
            ["bucket"],
            self._decide,
            "doc long, variant long, first int, count int",
        )
        by_owner_df = matches_df.select(
            struct("doc", "variant").alias("owner"), "first", "count"
        ).repartition("owner")
        return by_owner_df.groupBy("owner").agg(
            collect_list(struct("first", "count")).alias("stretches")
        )

    def _pack(self, occurrences: np.ndarray, num_buckets: int) -> Iterator[Columns]:
        is_duplicate, is_match = self._compare(occurrences)
        for is_resolved, subset in (
            (True, occurrences[is_match]),
            (False, occurrences[~is_duplicate]),
        ):
            if is_resolved:
                # Resolved occurrences no longer need their keys, and zeros compress well in the shuffle.
                subset[self._key] = 0
            bucket_ids = (subset["doc" if is_resolved else "key"] % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            bucket_starts = np.flatnonzero(change_mask(bucket_ids[order]))
            record_bytes = (
                subset.view(np.uint8)
                .reshape(-1, self.dtype.itemsize)
                .take(order, axis=0)
            )
            blobs = [
                rows.T.tobytes() for rows in np.split(record_bytes, bucket_starts)[1:]
            ]
            yield bucket_ids[order[bucket_starts]], [is_resolved] * len(blobs), blobs

    def _decide(self, bucket: pa.Table) -> Columns:
        is_resolved = bucket["settled"].to_numpy()
        occurrences = self._unpack(bucket["pack"].filter(~is_resolved))
        _, is_match = self._compare(occurrences)
        matches = np.concatenate(
            [occurrences[is_match], self._unpack(bucket["pack"].filter(is_resolved))]
        )
        return [
            np.ascontiguousarray(matches[name])
            for name in ("doc", "variant", "first", "count")
        ]

    def _unpack(self, blobs: pa.ChunkedArray) -> np.ndarray:
        record_size = self.dtype.itemsize
        byte_planes = [
            np.frombuffer(blob, np.uint8).reshape(record_size, -1)
            for blob in [b"", *blobs.to_pylist()]
        ]
        return (
            np.ascontiguousarray(np.hstack(byte_planes).T).reshape(-1).view(self.dtype)
        )

    def _compare(self, occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: occurrences whose key appears in an earlier document, and occurrences that are matches."""
        key_columns = [occurrences[name] for name in self._key]
        order = np.argsort(key_columns[0])
        is_start = change_mask(*(column[order] for column in key_columns))
        if len(key_columns) > 1 and not np.array_equal(
            is_start, change_mask(key_columns[0][order])
        ):
            order = np.lexsort(key_columns)
            is_start = change_mask(*(column[order] for column in key_columns))
        # Most keys occur only once and can be skipped.
        repeated_indices = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        order, is_start = order[repeated_indices], is_start[repeated_indices]
        docs = occurrences["doc"][order]
        starts = np.flatnonzero(is_start)
        group_ids = np.cumsum(is_start) - 1
        min_doc = np.minimum.reduceat(docs, starts)[group_ids]
        max_doc = np.maximum.reduceat(docs, starts)[group_ids]
        is_duplicate, is_shared = np.zeros((2, len(occurrences)), bool)
        is_duplicate[order], is_shared[order] = docs > min_doc, max_doc > min_doc
        return is_duplicate, is_shared if self.both_ways else is_duplicate

    @property
    def _key(self) -> list[str]:
        return [name for name in ("key", "check") if name in self.dtype.names]


def _coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= _OCCURRENCES_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)

"""Topic interfaces used by the jobs, and Parquet-backed implementations. All messages use ``schemas.MESSAGE_SCHEMA``."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_trunc,
    expr,
    lit,
    percentile_approx,
)

from ballotry.functions.times import to_utc_ntz
from ballotry.operators.numbering import number_in_passing, number_rows
from ballotry.schemas import LONG, MESSAGE_SCHEMA, TEXT, build_schema
from ballotry.sources.files import default_batch_bytes, stream_files
from ballotry.sources.replay import write_batch_manifests, stream_batch_manifests
from ballotry.storage.folders import Folder, VersionedFolder

ACKNOWLEDGEMENT_SCHEMA = build_schema(
    source_id=TEXT, topic=TEXT, partition_id=LONG, msg_offset=LONG
)

_CREATION_TIME = 0


class OrderedFeed(NamedTuple):
    """A ``stream`` paired with a function that returns the ``messages`` for each of its micro-batches."""

    stream: DataFrame
    messages: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


class MessageSource(Protocol):
    """A source of messages that can be consumed as a stream."""

    def stream(self, starts: Mapping[int, int] | None = None) -> DataFrame:
        """Stream messages from each partition's offset in ``starts``, defaulting to its earliest offset."""

    def in_offset_order(self, checkpoint_dir: str) -> OrderedFeed:
        """Stream messages in size-bounded batches, each resuming every partition where the previous batch ended."""


class Topic(MessageSource, Protocol):
    """A message source that can also be published to."""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""

    def send(self, rows: DataFrame, value: Column, label: str) -> DataFrame:
        """Publish ``value`` as one keyless message per row, and return the acknowledgements.

        Each row's ``source_id`` is returned with its message's partition and offset. ``label`` identifies the batch.
        """


class MessageArchive:
    """Messages stored in Parquet files. A backlog is streamed in batches of about ``batch_bytes``."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._batch_bytes = batch_bytes or default_batch_bytes(spark)

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def stream(self, starts: Mapping[int, int] | None = None) -> DataFrame:
        messages_df = stream_files(
            self.spark, self.folder.path, MESSAGE_SCHEMA, self._batch_bytes
        )
        # Plain comparisons are pushed down to the scan, which skips row groups before the starting offsets.
        predicates = [
            f"(partition_id != {partition_id:d} OR msg_offset >= {offset:d})"
            for partition_id, offset in (starts or {}).items()
        ]
        return (
            messages_df.where(" AND ".join(predicates)) if predicates else messages_df
        )

    def in_offset_order(self, checkpoint_dir: str) -> OrderedFeed:
        """Batch by offset range, since a file may contain any offsets. The archive must not change between runs."""
        manifest_dir = Folder(self.spark, checkpoint_dir) / "ranges"
        archive_bytes = self.folder.usage()[1]
        schema = build_schema(first=LONG, last=LONG, archive_bytes=LONG)
        if not manifest_dir.exists():
            write_batch_manifests(
                manifest_dir,
                [
                    dict(zip(schema.names, (*bounds, archive_bytes)))
                    for bounds in self._offset_ranges(archive_bytes)
                ],
            )
        if manifest_dir.read_note("1")["archive_bytes"] != archive_bytes:
            raise ValueError(
                f"{self.folder.path} has changed; stream a growing topic as a FolderTopic"
            )

        def read_messages(batch_df: DataFrame) -> DataFrame:
            first_offset, last_offset, _ = batch_df.first()
            return self.read().where(
                col("msg_offset").between(first_offset, last_offset)
            )

        return OrderedFeed(stream_batch_manifests(manifest_dir, schema), read_messages)

    def _offset_ranges(self, size: int) -> list[tuple[int, int]]:
        num_batches = min(math.ceil(size / self._batch_bytes), self.read().count())
        if not num_batches:
            return [(0, 0)]
        quantiles = percentile_approx(
            "msg_offset",
            [i / num_batches for i in range(num_batches + 1)],
            100 * num_batches,
        )
        min_offset, *end_offsets = self.read().agg(quantiles).first()[0]
        return [
            (previous_end + 1, end)
            for previous_end, end in pairwise(
                [min_offset - 1, *sorted(set(end_offsets))]
            )
        ]


class _NondeterministicPartitioningError(Exception):
    """A batch's rows were partitioned differently when written than when counted."""


class FolderTopic(MessageArchive):
    """A topic backed by a directory, which is created if it does not exist.

    Messages are assigned to partitions round-robin, so each partition's offsets are contiguous from 0.
    Sends are atomic and idempotent: a batch whose label is already committed is not written again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        partitions: int = 2,
        batch_bytes: int | None = None,
    ):
        if partitions < 1:
            raise ValueError("A topic has at least one partition")
        super().__init__(spark, path, batch_bytes)
        self.name = name
        self.partitions = partitions
        self._deliveries = VersionedFolder(self.folder.create())

    def in_offset_order(self, checkpoint_dir: str) -> OrderedFeed:
        return OrderedFeed(self.stream())

    def send(self, rows: DataFrame, value: Column, label: str) -> DataFrame:
        latest_version, state = self._deliveries.latest()
        state = state or {"partitions": self.partitions, "messages": 0, "file_time": 0}
        if state["partitions"] != self.partitions:
            raise ValueError(
                f"Topic {self.name} has {state['partitions']} partitions, not {self.partitions}"
            )
        version = self._deliveries.labelled(label)
        if version is None:
            version = latest_version + 1
            try:
                self._deliver(
                    *number_in_passing(rows, "_number"), value, label, version, state
                )
            except _NondeterministicPartitioningError:
                self._deliver(
                    *number_rows(rows, "_number"), value, label, version, state
                )
        return self.spark.read.schema(ACKNOWLEDGEMENT_SCHEMA).parquet(
            (self.folder / version).path
        )

    def _deliver(
        self,
        rows: DataFrame,
        count: int,
        value: Column,
        label: str,
        number: int,
        before: dict,
    ) -> None:
        state = before | {"messages": before["messages"] + count}
        with self._deliveries.adding(number, state, label) as temp_dir:
            self._envelopes(
                rows, value, col("_number") + before["messages"]
            ).write.parquet(temp_dir.path)
            written_df = self.spark.read.schema(ACKNOWLEDGEMENT_SCHEMA).parquet(
                temp_dir.path
            )
            if written_df.agg(F.count("*"), F.count("msg_offset")).first() != (
                count,
                count,
            ):
                raise _NondeterministicPartitioningError
            # Offsets increase with each file's task number. Setting modification times in that order keeps
            # micro-batches in offset order, however the stream splits the files between them.
            for name in sorted(
                temp_dir.names(),
                key=lambda name: (int(name.split("-")[1]), len(name), name),
            ):
                state["file_time"] = max(
                    state["file_time"] + 1, time.time_ns() // 1_000_000
                )
                (temp_dir / name).set_time(state["file_time"])

    def _envelopes(
        self, rows: DataFrame, value: Column, sequence_number: Column
    ) -> DataFrame:
        return rows.withColumn("_turn", sequence_number).select(
            expr(f"_turn % {self.partitions:d} AS partition_id"),
            expr(f"_turn div {self.partitions:d} AS msg_offset"),
            lit(self.name).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            value.cast("binary").alias("msg_value"),
            to_utc_ntz(date_trunc("millisecond", current_timestamp())).alias(
                "msg_time"
            ),
            lit(_CREATION_TIME).alias("time_type"),
            col("source_id").cast("string"),
        )

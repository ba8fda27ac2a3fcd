"""Route messages that exceed a lateness threshold to a separate table.

A watermark would drop them silently, and it only advances between batches. Instead, each message is compared
with the preceding messages in its partition, so the result is independent of batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from ballotry.functions.redaction import scrub
from ballotry.functions.times import HOUR, millis_between, time_bucket_start
from ballotry.ingest.signups import MESSAGE_METADATA_COLUMNS, message_text
from ballotry.operators.ordered import ordered_groups, position, running_max
from ballotry.schemas import LONG, MESSAGE_SCHEMA, MESSAGE_KEY, TIME, build_schema
from ballotry.session import cached
from ballotry.sources.topics import MessageSource
from ballotry.storage.tables import Batch, BatchTable, VersionedTable
from ballotry.streaming.runner import (
    ADAPTIVE_CACHE_OPTIONS,
    DEFAULT_INTERVAL,
    start_stream,
)

LATENESS_SCHEMA = build_schema(
    partition_id=LONG, hour_start=TIME, on_time=LONG, late=LONG, worst_delay_ms=LONG
)
LATE_MESSAGE_SCHEMA = build_schema(MESSAGE_SCHEMA, delay_ms=LONG)


def lateness_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ``LATENESS_SCHEMA`` table. Its max offsets and timestamps are the job's only cross-batch state."""
    return VersionedTable(
        spark, path, build_schema(LATENESS_SCHEMA, last_offset=LONG, latest_time=TIME)
    )


def start_lateness_cutoff(
    source: MessageSource,
    punctuality: VersionedTable,
    late_path: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    limit: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Count on-time and late messages per partition and hour, and write redacted late messages to ``late_path``.

    A message is late if one at a lower offset in the same partition is newer by more than ``limit``.
    The source delivers batches in offset order; the job fails if a batch arrives out of order.
    """
    feed = source.in_offset_order(checkpoint)
    late_table = BatchTable(feed.stream.sparkSession, late_path, LATE_MESSAGE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = punctuality.current()
        if snapshot.version >= batch_id:
            return
        messages = feed.messages(batch_df)
        previous_stats = snapshot.read()
        with cached(messages), cached(
            _compute_delays(messages, previous_stats, limit)
        ) as delays:
            late_df = delays.where("is_late").select(*MESSAGE_KEY, "delay_ms")
            # count() also gives Spark size statistics for the delays, which avoids shuffling a small batch's payloads.
            if late_df.count():
                redacted = messages.join(late_df, MESSAGE_KEY).withColumn(
                    "msg_value", scrub(message_text()).cast("binary")
                )
                late_table.append(redacted, Batch("late", batch_id))
            punctuality.write(
                _merge_lateness_stats(delays, previous_stats), based_on=snapshot
            )

    last_batch_id = punctuality.current().version
    return start_stream(
        feed.stream,
        write_batch,
        checkpoint,
        interval,
        last_batch_id,
        options=ADAPTIVE_CACHE_OPTIONS,
    )


def _compute_delays(
    messages: DataFrame, previous_stats: DataFrame, limit: timedelta
) -> DataFrame:
    # One sentinel row per partition carries the max offset and timestamp of all previous batches.
    sentinels = previous_stats.groupBy("partition_id").agg(
        F.max("last_offset"), F.max("latest_time"), lit(True)
    )
    combined = messages.select(
        *MESSAGE_METADATA_COLUMNS, lit(False).alias("stand_in")
    ).union(sentinels)
    msg_time = col("msg_time")
    max_time = col("newest")
    partitions = ordered_groups(combined, ["partition_id"], ["msg_offset", "stand_in"])
    scanned = partitions.scan(newest=running_max(msg_time), place=position()).rows()
    is_message = (
        when(~col("stand_in"), True)
        .when(
            col("place") > 1,
            raise_error("A batch holds offsets that earlier batches had passed"),
        )
        .otherwise(False)
    )
    return scanned.where(is_message).select(
        *MESSAGE_METADATA_COLUMNS,
        millis_between(msg_time, max_time).alias("delay_ms"),
        (max_time - msg_time > limit).alias("is_late"),
    )


def _merge_lateness_stats(delays: DataFrame, previous_stats: DataFrame) -> DataFrame:
    new_stats = delays.select(
        "partition_id",
        time_bucket_start(col("msg_time"), HOUR).alias("hour_start"),
        (~col("is_late")).cast("long").alias("on_time"),
        col("is_late").cast("long").alias("late"),
        col("delay_ms").alias("worst_delay_ms"),
        col("msg_offset").alias("last_offset"),
        col("msg_time").alias("latest_time"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("on_time", "late")]
    max_exprs = [
        F.max(name).alias(name)
        for name in ("worst_delay_ms", "last_offset", "latest_time")
    ]
    return (
        new_stats.unionByName(previous_stats)
        .groupBy("partition_id", "hour_start")
        .agg(*sum_exprs, *max_exprs)
    )

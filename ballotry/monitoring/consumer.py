"""Consumer lag metrics: offset lag per batch and end-to-end latency per message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit, when

from ballotry.functions.times import HOUR, millis_between, time_bucket_start
from ballotry.operators.ordered import (
    ordered_groups,
    lag_value,
    running_max,
    running_min,
)
from ballotry.storage.scratch import materialize


def compute_lag_per_batch(
    consumer_offsets: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the producer's head offset at batch start, the lag and the progress for each batch and partition.

    Batches and receipts are unioned into one timeline per partition, so a running maximum can replace
    a range join that would pair each batch with every earlier receipt.
    """
    batch_events = consumer_offsets.selectExpr(
        "partition_id", "planned_at AS at", "true AS is_batch"
    )
    receipt_events = receipts.selectExpr(
        "partition_id", "logged_at AS at", "false AS is_batch", "msg_offset"
    )
    events = (
        batch_events.unionByName(receipt_events.dropna(), allowMissingColumns=True)
        .groupBy("partition_id", "at")
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            bool_or("is_batch").alias("is_batch"),
        )
    )
    timelines = ordered_groups(
        materialize(events, "instants"), ["partition_id"], ["at"]
    )
    head_offsets = (
        timelines.scan(highest=running_max(col("msg_offset")))
        .rows()
        .where("is_batch")
        .select(
            "partition_id",
            col("at").alias("planned_at"),
            (col("highest") + 1).alias("head_offset"),
        )
    )
    next_offset = col("next_offset")
    offset_lag = col("head_offset") - col("next_offset")
    batches = (
        ordered_groups(consumer_offsets, ["partition_id"], ["batch_id"])
        .scan(before=lag_value(next_offset))
        .rows()
    )
    return batches.join(head_offsets, ["partition_id", "planned_at"]).select(
        "batch_id",
        "partition_id",
        next_offset,
        "head_offset",
        when(offset_lag < 0, 0).otherwise(offset_lag).alias("lag_offsets"),
        (next_offset - col("before")).alias("advanced"),
        millis_between(col("planned_at"), col("committed_at")).alias("duration_ms"),
    )


def compute_latency_per_hour(
    consumer_offsets: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the commit latency and ``pending`` message count per partition and hour of ``msg_time``.

    A message is stored by the earliest commit of a batch that reads past its offset. In descending offset
    order this is a running minimum, which avoids joining each message to every later batch.
    """
    commits = (
        consumer_offsets.dropna(subset="committed_at")
        .groupBy(
            "partition_id",
            (1 - col("next_offset")).alias("from_end"),
            lit(False).alias("is_message"),
        )
        .agg(F.min("committed_at").alias("committed_at"))
    )
    message_events = messages.select(
        "partition_id",
        (-col("msg_offset")).alias("from_end"),
        lit(True).alias("is_message"),
        "msg_time",
    )
    events = message_events.unionByName(commits, allowMissingColumns=True)
    partitions = ordered_groups(events, ["partition_id"], ["from_end", "is_message"])
    with_stored_at = (
        partitions.scan(stored_at=running_min(col("committed_at")))
        .rows()
        .where("is_message")
    )
    latency = millis_between(col("msg_time"), col("stored_at"))
    return with_stored_at.groupBy(
        "partition_id", time_bucket_start(col("msg_time"), HOUR).alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        count_if(col("stored_at").isNull()).alias("pending"),
        avg(latency).alias("mean_ms"),
        F.max(latency).alias("worst_ms"),
    )

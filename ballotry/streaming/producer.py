"""Streaming views of producer activity: message sessions and delivery confirmations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lag, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from ballotry.functions.times import time_bucket_index
from ballotry.ingest.signups import value_bytes
from ballotry.schemas import BOOLEAN, LONG, MESSAGE_KEY, TIME, build_schema
from ballotry.storage.tables import KeyedTable
from ballotry.streaming.runner import (
    DEFAULT_INTERVAL,
    large_state_options,
    small_state_options,
    start_stateful,
)

SESSION_SCHEMA = build_schema(
    partition_id=LONG, first_time=TIME, last_time=TIME, messages=LONG, value_bytes=LONG
)
CONFIRMATION_SCHEMA = build_schema(
    partition_id=LONG,
    msg_offset=LONG,
    msg_time=TIME,
    confirmed=BOOLEAN,
    confirmed_at=TIME,
)

# By default, a stream-stream join uses four state stores per partition.
_JOIN_STATE_OPTIONS = {"spark.sql.streaming.join.stateFormatVersion": "3"}


class SessionsTable(KeyedTable):
    """One ``SESSION_SCHEMA`` row per sequence of a partition's messages at most ``gap_seconds`` apart in event time.

    A late message can merge any two adjacent sessions. The table therefore stores time buckets of ``gap_seconds``,
    which are too short to contain a session boundary, and merges adjacent buckets on read.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 300):
        super().__init__(
            spark,
            path,
            build_schema(SESSION_SCHEMA, span=LONG),
            key=["partition_id", "span"],
        )
        self.gap_seconds = gap_seconds

    def read(self) -> DataFrame:
        # The number of buckets per partition is bounded by the time range, not the data volume.
        window_spec = Window.partitionBy("partition_id").orderBy("span")
        gap = col("first_time") - lag("last_time").over(window_spec)
        buckets = (
            super()
            .read()
            .withColumn("breaks", gap > timedelta(seconds=self.gap_seconds))
        )
        sessionized = buckets.withColumn(
            "session", count_if("breaks").over(window_spec)
        )
        return _aggregate_sessions(sessionized, "session").drop("session")


class ConfirmationsTable(KeyedTable):
    """One ``CONFIRMATION_SCHEMA`` row per message, with its earliest matching receipt across all batches."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CONFIRMATION_SCHEMA, key=MESSAGE_KEY)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        super().upsert(self._merge(df), batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        earliest = df.groupBy(*MESSAGE_KEY).agg(
            *(F.min(name).alias(name) for name in ("msg_time", "confirmed_at"))
        )
        return earliest.withColumn("confirmed", col("confirmed_at").isNotNull()).select(
            *CONFIRMATION_SCHEMA.names
        )


def start_sessions(
    messages: DataFrame,
    sessions: SessionsTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Incrementally sessionize messages by partition. Each batch upserts only the time buckets it affects."""
    msg_time = col("msg_time")
    size_bytes = coalesce(value_bytes(), lit(0))
    per_message = messages.select(
        "partition_id", msg_time, msg_time, lit(1), size_bytes
    ).toDF(*SESSION_SCHEMA.names)
    buckets = _aggregate_sessions(
        per_message.withColumn(
            "span", time_bucket_index(col("first_time"), sessions.gap_seconds)
        ),
        "span",
    )
    options = small_state_options(messages.sparkSession)
    return start_stateful(
        buckets, sessions.upsert, checkpoint, interval, sessions.last_batch(), options
    )


def _aggregate_sessions(sessions: DataFrame, key: str) -> DataFrame:
    return sessions.groupBy("partition_id", key).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def start_confirmations(
    messages: DataFrame,
    receipts: DataFrame,
    confirmations: ConfirmationsTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    within_seconds: int = 60,
) -> StreamingQuery:
    """Upsert one row per message, with the earliest receipt logged 0 to ``within_seconds`` after its timestamp.

    A stream-stream outer join requires a watermark, which drops late rows and withholds the most recent ones.
    Instead, each message is written immediately as unconfirmed, and an inner join adds its receipts regardless of
    arrival order. The join state holds one small row per message and receipt. The join key includes a time
    bucket to limit skew from an offset that is acknowledged repeatedly.
    """
    bucket_seconds = max(5 * within_seconds, 1)
    max_delay = timedelta(seconds=within_seconds)
    msg_time = col("msg_time")
    logged_at = col("logged_at")
    sent = messages.select(*MESSAGE_KEY, msg_time)
    bucket_range = sequence(
        time_bucket_index(msg_time, bucket_seconds),
        time_bucket_index(msg_time + max_delay, bucket_seconds),
    )
    bucketed_receipts = receipts.select(
        *MESSAGE_KEY,
        time_bucket_index(logged_at, bucket_seconds).alias("span"),
        logged_at,
    )
    matches = (
        sent.withColumn("span", explode(bucket_range))
        .join(bucketed_receipts, [*MESSAGE_KEY, "span"])
        .where(logged_at.between(msg_time, msg_time + max_delay))
        .select(*sent.columns, logged_at.alias("confirmed_at"))
    )
    stream_df = sent.unionByName(matches, allowMissingColumns=True)
    options = large_state_options(messages.sparkSession) | _JOIN_STATE_OPTIONS
    last_batch_id = confirmations.last_batch()
    return start_stateful(
        stream_df,
        confirmations.upsert,
        checkpoint,
        interval,
        last_batch_id,
        options,
        "append",
    )

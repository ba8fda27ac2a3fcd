"""Streaming producer that publishes replies to the topic as they arrive, rather than in a daily batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ballotry.ingest.publishing import Publisher
from ballotry.storage.tables import Batch
from ballotry.streaming.runner import DEFAULT_INTERVAL, start_stream


def start_relay(
    replies: DataFrame,
    publisher: Publisher,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    run_id: str = "relay",
) -> StreamingQuery:
    """Publish successful replies from a stream and record their receipts. Replayed batches are not republished.

    The daily job tracks published replies separately, so the two jobs must be given disjoint inputs.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        publisher.publish_replies(batch_df, Batch(run_id, batch_id))

    stream_df = replies.select("reply_id", "status", "body")
    return start_stream(
        stream_df,
        write_batch,
        checkpoint,
        interval,
        publisher.receipts.last_batch(run_id),
    )

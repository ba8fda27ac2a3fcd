"""Streaming job that archives the topic to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ballotry.ingest.archive import get_archive_table, flat_archive
from ballotry.storage.store import ParquetStore
from ballotry.storage.tables import Batch
from ballotry.streaming.runner import DEFAULT_INTERVAL, start_stream


def start_archiving(
    messages: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    run_id: str = "topic",
) -> StreamingQuery:
    """Append every person record in the stream to the ``archive`` table, with no age filter and no credentials."""
    store.create()
    archive = get_archive_table(store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.append(batch_df, Batch(run_id, batch_id))

    return start_stream(
        flat_archive(messages),
        write_batch,
        checkpoint,
        interval,
        archive.last_batch(run_id),
    )

"""Streaming vote counts over event-time windows.

The state holds one count per window and candidate, and each batch writes only the updated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from ballotry.functions.shares import percent_of_total
from ballotry.functions.times import MINUTE, epoch_seconds, to_utc_ntz, millis_between
from ballotry.operators.lookup import anti_join
from ballotry.schemas import LONG, TEXT, TIME, VOTE_SCHEMA, build_schema
from ballotry.session import cached
from ballotry.storage.tables import Batch, BatchTable, KeyedTable
from ballotry.streaming.runner import (
    DEFAULT_INTERVAL,
    small_state_options,
    start_stateful,
)

WINDOW_COUNT = build_schema(
    window_start=TIME, window_end=TIME, candidate_id=TEXT, vote_count=LONG
)
# A vote and the start of a window that had already closed when it arrived.
LATE_VOTE = build_schema(VOTE_SCHEMA, window_start=TIME)


def window_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table with one ``WINDOW_COUNT`` row per time window and candidate."""
    return KeyedTable(spark, path, WINDOW_COUNT, key=["window_start", "candidate_id"])


def start_span_counts(
    votes: DataFrame,
    counts: KeyedTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    *,
    length: str = "1 hour",
    slide: str | None = None,
    close_after: str | None = None,
    late_path: str | None = None,
) -> StreamingQuery:
    """Count votes per candidate in tumbling windows of ``length``, or sliding windows if ``slide`` is set.

    By default, a vote updates its window however late it arrives. ``close_after`` sets a watermark delay, such as
    ``"3 days"``: a window is finalized and evicted from state once the watermark passes its end. Votes that arrive
    after that are written as ``LATE_VOTE`` rows to the batch table at ``late_path``.
    """
    if close_after and not late_path:
        raise ValueError(
            "Closing spans needs a late_path for the votes that come too late"
        )
    # Watermarks require a timezone-aware timestamp.
    events = votes.withColumn(
        "instant", timestamp_seconds(epoch_seconds(col("voting_time")))
    )
    window = F.window("instant", length, slide)
    window_start = to_utc_ntz(col("window.start")).alias("window_start")
    input_df = events.withWatermark("instant", close_after) if close_after else events
    window_counts = input_df.groupBy(window, "candidate_id").count()
    stream_df = window_counts.select(
        window_start, to_utc_ntz(col("window.end")), "candidate_id", "count"
    ).toDF(*WINDOW_COUNT.names)
    options = small_state_options(votes.sparkSession)
    if not close_after:
        return start_stateful(
            stream_df, counts.upsert, checkpoint, interval, counts.last_batch(), options
        )

    late_table = BatchTable(votes.sparkSession, late_path, LATE_VOTE)
    stream_df = stream_df.unionByName(
        events.select(*VOTE_SCHEMA.names, window).select(
            *VOTE_SCHEMA.names, window_start
        ),
        allowMissingColumns=True,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # A vote was counted if and only if its window has an updated count in this batch.
            updated_counts = batch_df.where("vote_count IS NOT NULL")
            batch_votes = batch_df.where("vote_count IS NULL")
            late_df = anti_join(
                batch_votes.select(*LATE_VOTE.names),
                updated_counts.select("window_start", "candidate_id"),
            )
            late_table.append(late_df, Batch("late", batch_id))
            counts.upsert(updated_counts, batch_id)

    return start_stateful(
        stream_df, write_batch, checkpoint, interval, counts.last_batch(), options
    )


def compute_vote_rates(window_counts: DataFrame) -> DataFrame:
    """Add votes per minute and each candidate's percentage of the votes in the window."""
    minutes = millis_between(col("window_start"), col("window_end")) / (MINUTE * 1000)
    return window_counts.withColumns(
        {
            "votes_per_minute": col("vote_count") / minutes,
            "window_pct": percent_of_total("vote_count", "window_start"),
        }
    )

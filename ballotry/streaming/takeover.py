"""Resume consumption from a stopped consumer's offsets table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from ballotry.ingest.signups import eligible_voters
from ballotry.operators.lookup import broadcast_if_small
from ballotry.schemas import BOOLEAN, ORIGIN_SCHEMA, VOTER_SCHEMA, VOTERS, build_schema
from ballotry.sources.topics import MessageSource
from ballotry.storage.folders import Folder
from ballotry.storage.scratch import write_if_absent
from ballotry.storage.store import Store
from ballotry.storage.tables import Batch
from ballotry.streaming.runner import DEFAULT_INTERVAL, start_stream

# Metadata written with each voter: its origin, and whether the stopped consumer may have already written it.
TAKEOVER_DETAILS_SCHEMA = build_schema(ORIGIN_SCHEMA, replayed=BOOLEAN)


def resolve_takeover_positions(
    consumer_offsets: DataFrame, checkpoint: str
) -> DataFrame:
    """Return each partition's highest committed (``start_offset``) and planned (``planned``) end offsets.

    The first call persists the result under the new ``checkpoint``, so later calls do not reread the offsets table.
    """
    committed_offset = when(col("committed_at").isNotNull(), col("next_offset"))
    positions = consumer_offsets.groupBy("partition_id").agg(
        F.max(committed_offset).alias("start_offset"),
        F.max("next_offset").alias("planned"),
    )
    return write_if_absent(
        positions, Folder(positions.sparkSession, checkpoint) / "handover"
    )


def get_start_offsets(positions: DataFrame) -> dict[int, int]:
    """Convert :func:`resolve_takeover_positions` output to a partition-to-offset map for a source's ``stream``."""
    return dict(positions.select("partition_id", "start_offset").dropna().collect())


def start_takeover(
    source: MessageSource,
    consumer_offsets: DataFrame,
    store: Store,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    run_id: str = "takeover",
) -> StreamingQuery:
    """Append voters from the remaining messages, flagging those in the consumer's uncommitted batches as replayed."""
    positions = resolve_takeover_positions(consumer_offsets, checkpoint)
    voters = (
        eligible_voters(source.stream(get_start_offsets(positions)))
        .join(broadcast_if_small(positions), "partition_id", "left")
        .withColumn(
            "replayed", coalesce(col("msg_offset") < col("planned"), lit(False))
        )
        .select(*VOTER_SCHEMA.names, *TAKEOVER_DETAILS_SCHEMA.names)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(VOTERS, batch_df, Batch(run_id, batch_id))

    return start_stream(
        voters, write_batch, checkpoint, interval, store.last_batch(VOTERS, run_id)
    )

"""Deduplicating streams that process each voter once, however often or late duplicates arrive.

Previously seen ids are kept in Spark's state store, so batch cost does not depend on the size of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ballotry.functions.draws import DEFAULT_SEED, draw_number
from ballotry.functions.times import whole_second
from ballotry.ingest.assignment import get_eligible_ids
from ballotry.ingest.signups import eligible_voters
from ballotry.schemas import INT, ORIGIN_SCHEMA, TEXT, TIME, VOTES, build_schema
from ballotry.session import cached
from ballotry.sources.files import UNLIMITED_BATCH_BYTES
from ballotry.storage.store import ParquetStore
from ballotry.storage.tables import Batch, BatchTable
from ballotry.streaming.journal import Journal
from ballotry.streaming.runner import (
    DEFAULT_INTERVAL,
    large_state_options,
    start_stateful,
    with_batch_time,
)

FIRST_SIGNUP_SCHEMA = build_schema(
    build_schema(voter_id=TEXT),
    ORIGIN_SCHEMA,
    msg_time=TIME,
    full_name=TEXT,
    age=INT,
    state=TEXT,
)


def deduplicate_stream(
    stream_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with ``aggregates`` over its rows in that batch.

    Requires update output mode. Unlike ``dropDuplicates``, which sends every row of a hot key to one task,
    this partially aggregates the rows before the shuffle.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        with_batch_time(stream_df)
        .groupBy(key)
        .agg(is_new, *aggregates)
        .where("is_new")
        .drop("is_new")
    )


def start_first_signups(
    messages: DataFrame, path: str, checkpoint: str, interval: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append one ``FIRST_SIGNUP_SCHEMA`` row to the batch table at ``path`` for each new eligible voter id."""
    spark = messages.sparkSession
    table = BatchTable(spark, path, FIRST_SIGNUP_SCHEMA)
    run_id = "first-signups"
    voters = eligible_voters(
        messages, ["id", "full_name", "age", "state"]
    ).withColumnRenamed("id", "voter_id")
    earliest_signup = F.min(
        struct("msg_time", *ORIGIN_SCHEMA.names, "full_name", "age", "state")
    ).alias("signup")
    first_signups = deduplicate_stream(voters, "voter_id", earliest_signup).select(
        "voter_id", "signup.*"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, Batch(run_id, batch_id))

    return start_stateful(
        first_signups,
        write_batch,
        checkpoint,
        interval,
        table.last_batch(run_id),
        large_state_options(spark),
    )


def start_single_votes(
    messages: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    *,
    seed: int = DEFAULT_SEED,
    run_id: str = "single-votes",
) -> StreamingQuery:
    """Append one vote for each eligible voter id that has no vote in the store or from earlier in the stream.

    The votes table is a second input stream, so existing votes and those added later by other jobs are read once.
    """
    spark = messages.sparkSession
    journal = Journal(spark, checkpoint)
    stored_votes = store.table(VOTES).stream(checkpoint, UNLIMITED_BATCH_BYTES)
    voter_events = stored_votes.select(
        "voter_id", lit(True).alias("voted")
    ).unionByName(
        get_eligible_ids(messages).select(
            "voter_id", "msg_time", lit(False).alias("voted")
        ),
        allowMissingColumns=True,
    )
    voting_time = whole_second(F.min("msg_time")).alias("voting_time")
    new_voters = deduplicate_stream(
        voter_events, "voter_id", bool_or("voted").alias("voted"), voting_time
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Skip empty batches: an empty file would be read back as input and trigger new batches indefinitely.
            if batch_df.count():
                assignment_config = journal.terms(batch_id, store, seed)
                votes = assignment_config.roster.pick(
                    batch_df, draw_number(col("voter_id"), assignment_config.seed)
                )
                store.append(VOTES, votes, Batch(run_id, batch_id))

    stream_df = new_voters.where(~col("voted")).drop("voted")
    return start_stateful(
        stream_df,
        write_batch,
        checkpoint,
        interval,
        store.last_batch(VOTES, run_id),
        large_state_options(spark),
    )

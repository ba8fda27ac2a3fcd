"""Deterministic vote assignment, so votes can be rebuilt from the topic at any time with the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ballotry.functions.draws import DEFAULT_SEED, draw_number
from ballotry.functions.times import from_epoch_seconds, time_bucket_index, whole_second
from ballotry.ingest.roster import Roster
from ballotry.ingest.signups import eligible_voters
from ballotry.schemas import ORIGIN_SCHEMA

BATCH_SECONDS = 30


def get_eligible_ids(messages: DataFrame) -> DataFrame:
    """Return the origin columns, ``msg_time`` and ``voter_id`` of every eligible person."""
    return eligible_voters(messages, ["id"]).withColumnRenamed("id", "voter_id")


def votes_per_batch(
    messages: DataFrame,
    candidates: DataFrame,
    seed: int = DEFAULT_SEED,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Assign one vote per eligible person, batched by tumbling windows of message time.

    All votes in a batch go to the same candidate and are timestamped at the end of the window.
    """
    batch_id = col("batch_id")
    voters = get_eligible_ids(messages).withColumn(
        "batch_id", time_bucket_index(col("msg_time"), batch_seconds)
    )
    votes = Roster.of(candidates).pick(voters, draw_number(batch_id, seed))
    batch_end = from_epoch_seconds((batch_id + 1) * batch_seconds)
    return votes.select(
        *ORIGIN_SCHEMA.names,
        "voter_id",
        "batch_id",
        "candidate_id",
        batch_end.alias("voting_time"),
    )


def votes_per_voter(
    messages: DataFrame, candidates: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign one vote per eligible person, deriving the candidate from the voter id and ``seed``.

    The voting time is the message time truncated to the second.
    """
    votes = Roster.of(candidates).pick(
        get_eligible_ids(messages), draw_number(col("voter_id"), seed)
    )
    return votes.select(
        *ORIGIN_SCHEMA.names,
        "voter_id",
        "candidate_id",
        whole_second(col("msg_time")).alias("voting_time"),
    )

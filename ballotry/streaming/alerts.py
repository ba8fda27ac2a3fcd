"""Alerts for voters who cast more than one distinct vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from ballotry.operators.ranking import top_n_per_group
from ballotry.reports.electorate import join_by_voter
from ballotry.schemas import LONG, TEXT, TIME, build_schema
from ballotry.session import cached
from ballotry.storage.tables import KeyedTable
from ballotry.streaming.runner import (
    DEFAULT_INTERVAL,
    large_state_options,
    start_stateful,
    with_batch_time,
)

ALERT_SCHEMA = build_schema(
    voter_id=TEXT,
    distinct_votes=LONG,
    distinct_candidates=LONG,
    first_time=TIME,
    second_time=TIME,
    last_time=TIME,
)

# Partial aggregates for a repeat voter over one or more batches: counts, the two earliest vote times and the latest.
# ``opening_time`` is the time of the first vote received; ``has_opening`` flags whether these batches include it.
_INCREMENT_SCHEMA = build_schema(
    voter_id=TEXT,
    votes=LONG,
    candidates=LONG,
    earliest=ArrayType(TIME),
    last=TIME,
    opening_time=TIME,
    has_opening=LONG,
)


class AlertsTable(KeyedTable):
    """One ``ALERT_SCHEMA`` row per voter with multiple distinct votes, stored as increments and merged on read."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _INCREMENT_SCHEMA, key=["voter_id"])

    def read(self) -> DataFrame:
        missing_count = 1 - col("has_opening")
        times = array_sort(
            concat("earliest", array_repeat("opening_time", missing_count.cast("int")))
        )
        counts = col("votes") + missing_count, col("candidates") + missing_count
        alerts = (
            super()
            .read()
            .select(
                "voter_id",
                *counts,
                times[0],
                times[1],
                greatest("last", "opening_time"),
            )
        )
        return alerts.toDF(*ALERT_SCHEMA.names)

    def _merge(self, df: DataFrame) -> DataFrame:
        # collect_list is bounded because a voter has at most one row per uncompacted batch.
        earliest_times = F.slice(array_sort(flatten(collect_list("earliest"))), 1, 2)
        max_exprs = map(F.max, ("last", "opening_time", "has_opening"))
        merged = df.groupBy("voter_id").agg(
            F.sum("votes"), F.sum("candidates"), earliest_times, *max_exprs
        )
        return merged.toDF(*_INCREMENT_SCHEMA.names)


def start_repeat_vote_alerts(
    votes: DataFrame,
    alerts: AlertsTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Raise an alert in the batch containing a voter's second distinct vote, and update it on later votes.

    The state store has a separate key for each voter, voter-candidate pair and vote. This identifies the new
    records in each batch, so alerts are updated incrementally without rereading earlier votes.
    """
    vote = struct("voting_time", "candidate_id")
    candidate_id = col("candidate_id")
    voting_time = col("voting_time")
    facts = with_batch_time(votes).withColumn(
        "fact", explode(lit(["voter", "choice", "vote"]))
    )
    fact = col("fact")
    keys = when(fact != "voter", candidate_id).alias("candidate"), when(
        fact == "vote", voting_time
    ).alias("time")
    state_updates = facts.groupBy("voter_id", "fact", *keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        (F.min(xxhash64(vote)) != F.max(xxhash64(vote))).alias("repeats"),
        min_by(voting_time, "batch_time").alias("opening_time"),
    )
    stream_df = state_updates.where(
        when(fact == "voter", col("repeats")).otherwise(col("is_new"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            alerts.upsert(_compute_increments(batch_df), batch_id)

    options = large_state_options(votes.sparkSession)
    return start_stateful(
        stream_df.drop("candidate"),
        write_batch,
        checkpoint,
        interval,
        alerts.last_batch(),
        options,
    )


def _compute_increments(facts: DataFrame) -> DataFrame:
    is_voter = col("fact") == "voter"
    is_vote = col("fact") == "vote"
    totals = facts.groupBy("voter_id").agg(
        bool_or(is_voter).alias("repeats"),
        count_if(is_vote).alias("votes"),
        count_if(col("fact") == "choice").alias("candidates"),
        F.max("time").alias("last"),
        F.max(when(is_voter, col("opening_time"))).alias("opening_time"),
        count_if(is_voter & col("is_new")).alias("has_opening"),
    )
    first_two_votes = top_n_per_group(
        facts.where(is_vote).select("voter_id", "time"), ["voter_id"], ["time"], count=2
    )
    earliest_times = first_two_votes.groupBy("voter_id").agg(
        collect_list("time").alias("earliest")
    )
    return join_by_voter(totals.where("repeats"), earliest_times)

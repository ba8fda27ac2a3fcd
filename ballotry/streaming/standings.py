"""A live leaderboard, overall and per state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, stack, struct, when
from pyspark.sql.streaming import StreamingQuery

from ballotry.functions.shares import place
from ballotry.operators.grains import aggregate_at_grains
from ballotry.reports.electorate import get_candidate_ids, sum_vote_counts
from ballotry.schemas import LONG, TEXT, build_schema
from ballotry.session import cached
from ballotry.storage.tables import VersionedTable
from ballotry.streaming.runner import (
    DEFAULT_INTERVAL,
    large_state_options,
    start_stateful,
    with_batch_time,
)

STANDING_SCHEMA = build_schema(
    grain=TEXT, state=TEXT, candidate_id=TEXT, vote_count=LONG, place=LONG
)

# Limits the number of candidate ids collected to the driver and pivoted into count columns.
_MAX_COUNT_COLUMNS = 16


def leaderboard_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of ``STANDING_SCHEMA`` rows at the ``total`` and ``state`` grains."""
    return VersionedTable(spark, path, STANDING_SCHEMA)


def start_standings(
    votes: DataFrame,
    voters: DataFrame,
    candidates: Callable[[], DataFrame],
    leaderboard: VersionedTable,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Add each batch of votes for known candidates to the leaderboard. Unknown voters get a null ``state``.

    ``voters`` is also a stream and must deliver its entire backlog in one batch. Each voter's ``state`` is kept in
    the state store, so a batch looks up only its own voters, including those who registered after the query started.
    ``candidates`` is called for every batch. Version n of the leaderboard covers batches 0 to n.
    """
    sort_key = struct(isnull("age"), -col("age").cast("long"), isnull("state"), "state")
    # Spark polls the sources in this order, so a voter stored before their vote is always visible with that vote.
    voter_events = with_batch_time(
        votes.select("voter_id").unionByName(
            voters.select(col("id").alias("voter_id"), sort_key.alias("rank")),
            allowMissingColumns=True,
        )
    )
    voted_in_batch = F.max(when(col("rank").isNull(), col("batch_time"))) == F.max(
        "batch_time"
    )
    voter_states = voter_events.groupBy("voter_id").agg(
        F.min("rank")["state"].alias("state"), voted_in_batch.alias("votes_now")
    )
    stream_df = voter_states.where("votes_now").select("voter_id", "state")
    stream_df = stream_df.unionByName(
        votes.select("voter_id", "candidate_id"), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        snapshot = leaderboard.current()
        known_candidates = get_candidate_ids(candidates())
        per_voter = _count_votes_with_voter_state(batch_df, known_candidates)
        # Force evaluation so the state store commits; with no candidates, Spark would optimize the batch away.
        with cached(sum_vote_counts(per_voter, "state", "candidate_id")) as new_counts:
            new_counts.count()
            counts = new_counts.unionByName(
                snapshot.read().where(col("grain") == "state"), allowMissingColumns=True
            )
            leaderboard.write(
                _compute_standings(counts, known_candidates), based_on=snapshot
            )

    options = large_state_options(votes.sparkSession)
    return start_stateful(
        stream_df,
        write_batch,
        checkpoint,
        interval,
        leaderboard.current().version,
        options,
    )


def _count_votes_with_voter_state(
    batch_df: DataFrame, known_candidates: DataFrame
) -> DataFrame:
    """Count votes per voter and candidate, adding the voter's ``state`` from its separate row in the batch.

    Pivoting to one count column per known candidate needs a single shuffle; the fallback for too many candidates
    needs two. Both partially aggregate before the shuffle, which limits skew from voters with many votes.
    """
    ids = [
        row.candidate_id
        for row in known_candidates.dropna()
        .orderBy("candidate_id")
        .head(_MAX_COUNT_COLUMNS + 1)
    ]
    if not 0 < len(ids) <= _MAX_COUNT_COLUMNS:
        per_voter = batch_df.groupBy("voter_id", "candidate_id", "state").agg(
            count("*").alias("vote_count")
        )
        return per_voter.withColumn(
            "state", F.max("state").over(Window.partitionBy("voter_id"))
        )
    pivot_columns = {
        f"votes_{index}": lit(candidate) for index, candidate in enumerate(ids)
    }
    count_exprs = [
        count_if(col("candidate_id") == candidate).alias(name)
        for name, candidate in pivot_columns.items()
    ]
    per_voter = batch_df.groupBy("voter_id").agg(
        F.max("state").alias("state"), *count_exprs
    )
    stack_args = [
        value
        for name, candidate in pivot_columns.items()
        for value in (candidate, name)
    ]
    return per_voter.select(
        "state", stack(lit(len(ids)), *stack_args).alias("candidate_id", "vote_count")
    )


def _compute_standings(counts: DataFrame, known_candidates: DataFrame) -> DataFrame:
    zero_counts = known_candidates.withColumn("vote_count", lit(0))
    grains = {"state": ["state", "candidate_id"], "total": ["candidate_id"]}
    all_counts = counts.unionByName(zero_counts, allowMissingColumns=True)
    totals = (
        aggregate_at_grains(all_counts, grains, F.sum("vote_count").alias("vote_count"))
        .where((col("grain") == "total") | (col("vote_count") > 0))
        .join(known_candidates, "candidate_id", "left_semi")
    )
    return totals.withColumn("place", place("vote_count", "grain", "state"))

"""Bloc voting and draw uniformity checks for stored batches, which are identified by voting time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    sqrt,
    struct,
    try_divide,
)

from ballotry.functions.shares import percent
from ballotry.reports.electorate import get_candidate_ids, count_votes

# A batch with fewer voters than this can be unanimous by chance.
MIN_BLOC_VOTERS = 5


def detect_bloc_batches(
    votes: DataFrame, min_voters: int = MIN_BLOC_VOTERS
) -> DataFrame:
    """Return each batch's size and top candidate; ``bloc`` flags unanimous batches of at least ``min_voters``."""
    top_candidate = F.min(struct((-col("vote_count")).alias("rank"), "candidate_id"))[
        "candidate_id"
    ]
    batch_stats = (
        count_votes(votes, "voting_time", "candidate_id")
        .groupBy("voting_time")
        .agg(
            count("*").alias("distinct_candidates"),
            top_candidate.alias("top_candidate_id"),
            F.max("vote_count").alias("top_votes"),
            F.sum("vote_count").alias("vote_count"),
        )
    )
    voter_counts = votes.groupBy("voting_time").agg(
        count_distinct("voter_id").alias("distinct_voters")
    )
    return batch_stats.join(voter_counts, "voting_time").select(
        "voting_time",
        "vote_count",
        "distinct_voters",
        "distinct_candidates",
        "top_candidate_id",
        percent(col("top_votes"), col("vote_count")).alias("top_pct"),
        (
            (col("distinct_candidates") == 1) & (col("distinct_voters") >= min_voters)
        ).alias("bloc"),
    )


def check_bloc_uniformity(
    votes: DataFrame, candidates: DataFrame, min_voters: int = MIN_BLOC_VOTERS
) -> DataFrame:
    """Compute Pearson's chi-square statistic for a uniform distribution of bloc batches over known candidates."""
    blocs = detect_bloc_batches(votes, min_voters).where("bloc")
    draw_counts = blocs.groupBy(col("top_candidate_id").alias("candidate_id")).agg(
        count("*").alias("draws")
    )
    global_window = Window.partitionBy()
    return (
        get_candidate_ids(candidates)
        .join(draw_counts, "candidate_id", "left")
        .fillna(0)
        .withColumn("expected", avg("draws").over(global_window))
        .withColumn(
            "residual", try_divide(col("draws") - col("expected"), sqrt("expected"))
        )
        .withColumn("chi_square", F.sum(col("residual") ** 2).over(global_window))
    )

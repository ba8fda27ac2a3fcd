"""Estimate uncertainty in the result with a Bayesian bootstrap (Rubin, 1981) over the stored batches.

Ballots within a batch may be correlated, which makes the standard margin of error far too narrow.
Random weights are therefore assigned to whole batches, and the spread across replicates is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    log,
    min_by,
    percentile,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ballotry.functions.draws import DEFAULT_SEED
from ballotry.functions.shares import place, percent_of_total
from ballotry.reports.electorate import get_counted_ballots, count_votes
from ballotry.session import cores


def bootstrap_share_intervals(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    replicates: int = 400,
    coverage: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the vote share, its interval and the probability of leading for each candidate with counted ballots.

    ``low_pct`` to ``high_pct`` spans the central ``coverage`` fraction of replicates. Only the counts per batch
    and candidate are replicated, and their number grows with elapsed time rather than with the number of voters.
    """
    batch_counts = count_votes(
        get_counted_ballots(votes, voters, candidates), "voting_time", "candidate_id"
    )
    replicate = col("replicate")
    # Replicate 0 is the observed, unweighted result.
    weight = when(replicate == 0, 1.0).otherwise(
        _exponential_weight(lit(seed), replicate, col("voting_time"))
    )
    replicate_results = (
        batch_counts.repartition(cores(votes.sparkSession), "voting_time")
        .withColumn("replicate", explode(sequence(lit(0), lit(replicates))))
        .groupBy(replicate, "candidate_id")
        .agg(
            F.sum("vote_count").alias("ballots"),
            F.sum(col("vote_count") * weight).alias("weighted"),
        )
        .withColumns(
            {
                "pct": percent_of_total("weighted", "replicate"),
                "leads": place("weighted", "replicate") == 1,
            }
        )
    )
    bootstrap_pct = when(replicate > 0, col("pct"))
    return replicate_results.groupBy("candidate_id").agg(
        F.max("ballots").alias("ballots"),
        min_by("pct", replicate).alias("share_pct"),
        percentile(bootstrap_pct, (1 - coverage) / 2).alias("low_pct"),
        percentile(bootstrap_pct, (1 + coverage) / 2).alias("high_pct"),
        (count_if((replicate > 0) & col("leads")) / replicates).alias("lead_chance"),
    )


def _exponential_weight(*key_columns: Column) -> Column:
    """Derive a deterministic Exp(1) weight from ``key_columns``, so all candidates in a batch share one weight."""
    num_buckets = 1 << 40
    return -log((pmod(xxhash64(*key_columns), lit(num_buckets)) + 0.5) / num_buckets)

"""Vote classification and ballot sampling for manual recounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from ballotry.functions.draws import lot
from ballotry.functions.persons import is_of_voting_age
from ballotry.operators.lookup import dimension_join, lookup_join
from ballotry.operators.ranking import top_n_per_group
from ballotry.reports.electorate import (
    get_candidate_ids,
    get_first_ballots,
    filter_known_candidates,
    join_by_voter,
    get_voter_profiles,
)
from ballotry.schemas import VOTE_SCHEMA
from ballotry.storage.scratch import materialize


def classify_votes(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each distinct vote with its row count (``copies``) and a ``verdict``.

    A registered adult's earliest vote for a known candidate is ``counted``. Their later votes for known
    candidates are a ``repeat`` if the candidate is the same, otherwise a ``conflict``.
    """
    ballots = get_first_ballots(filter_known_candidates(votes, candidates))
    counted = ballots.select(
        "voter_id", struct("candidate_id", "voting_time").alias("counted")
    )
    is_adult = coalesce(is_of_voting_age(col("age")), lit(False)).alias("adult")
    voter_status = join_by_voter(
        get_voter_profiles(voters, "age").select("voter_id", is_adult), counted, "left"
    )
    known_candidates = get_candidate_ids(candidates).withColumn("known", lit(True))
    verdict = (
        when(col("adult").isNull(), "unknown_voter")
        .when(~col("adult"), "ineligible")
        .when(col("known").isNull(), "unknown_candidate")
        .when(col("candidate_id") != col("counted.candidate_id"), "conflict")
        .when(col("voting_time") != col("counted.voting_time"), "repeat")
        .otherwise("counted")
    )
    return (
        dimension_join(
            lookup_join(votes, voter_status, ["voter_id"]),
            known_candidates,
            ["candidate_id"],
        )
        .groupBy(*VOTE_SCHEMA.names, verdict.alias("verdict"))
        .agg(count("*").alias("copies"))
        .select(*VOTE_SCHEMA.names, "copies", "verdict")
    )


def write_classified_votes(classified_votes: DataFrame, path: str) -> DataFrame:
    """Write the votes to a new ``path``, partitioned into ``outcome=counted`` and ``outcome=rejected``.

    A single job writes both partitions, so they are committed together. Returns all rows read back from ``path``.
    """
    outcome = when(col("verdict") == "counted", "counted").otherwise("rejected")
    classified_votes.withColumn("outcome", outcome).write.partitionBy(
        "outcome"
    ).parquet(path)
    return (
        classified_votes.sparkSession.read.schema(classified_votes.schema)
        .parquet(path)
        .select(*classified_votes.columns)
    )


def sample_for_recount(
    votes: DataFrame, voters: DataFrame, per_state: int = 50, seed: str = "recount"
) -> DataFrame:
    """Return a deterministic sample of registered voters' ballots, stratified by state, with sampling weights."""
    ballots = materialize(
        join_by_voter(get_first_ballots(votes), get_voter_profiles(voters, "state")),
        "ballots",
    )
    sample = top_n_per_group(
        ballots,
        ["state"],
        [lot(col("voter_id"), seed), "voter_id"],
        per_state,
        place="draw_no",
    )
    state_counts = ballots.groupBy(col("state").alias("of_state")).agg(
        count("*").alias("ballots")
    )
    weight = col("ballots") / least("ballots", lit(per_state))
    sample_with_counts = sample.join(
        state_counts, col("state").eqNullSafe(col("of_state"))
    )
    return sample_with_counts.select(
        "state", "draw_no", *VOTE_SCHEMA.names, weight.alias("weight")
    )

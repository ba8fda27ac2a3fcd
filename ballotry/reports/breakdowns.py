"""Vote breakdowns by voter location, gender and age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from ballotry.functions.shares import percent_of_total
from ballotry.operators.grains import aggregate_at_grains
from ballotry.operators.ranking import top_n_per_group
from ballotry.reports.electorate import (
    age_band,
    filter_known_candidates,
    join_by_voter,
    sum_vote_counts,
    count_votes_with_profiles,
    get_voter_profiles,
)


def shares_by_state(votes: DataFrame, voters: DataFrame) -> DataFrame:
    """Compute each candidate's per-state and overall vote share, counting only registered voters."""
    counts = sum_vote_counts(
        count_votes_with_profiles(votes, voters, "state").where("registered"),
        "state",
        "candidate_id",
    )
    overall = sum_vote_counts(counts, "candidate_id").select(
        "candidate_id", percent_of_total("vote_count").alias("overall_pct")
    )
    shares = counts.withColumn(
        "state_pct", percent_of_total("vote_count", "state")
    ).join(overall, "candidate_id", "left")
    return shares.select(
        "state", "candidate_id", "vote_count", "state_pct", "overall_pct"
    )


def tally_by_state_and_gender(votes: DataFrame, voters: DataFrame) -> DataFrame:
    """Count each candidate's votes by state and gender, with subtotals. Unregistered voters have null attributes."""
    counts = sum_vote_counts(
        count_votes_with_profiles(votes, voters, "state", "gender"),
        "candidate_id",
        "state",
        "gender",
    )
    grains = {
        "state_gender": ["candidate_id", "state", "gender"],
        "state": ["candidate_id", "state"],
        "gender": ["candidate_id", "gender"],
        "total": ["candidate_id"],
    }
    return aggregate_at_grains(counts, grains, F.sum("vote_count").alias("vote_count"))


def tally_by_age_band(votes: DataFrame, voters: DataFrame) -> DataFrame:
    """Count each candidate's votes per age band, with their share of the band and the vote-weighted mean age."""
    age = col("age")
    vote_count = col("vote_count")
    mean_age = F.sum(age.cast("double") * vote_count) / F.sum(
        when(age.isNotNull(), vote_count)
    )
    counts = (
        count_votes_with_profiles(votes, voters, "age")
        .groupBy(age_band(age).alias("age_band"), "candidate_id")
        .agg(F.sum(vote_count).alias("vote_count"), mean_age.alias("mean_age"))
    )
    band_pct = percent_of_total("vote_count", "age_band").alias("band_pct")
    return counts.select("age_band", "candidate_id", "vote_count", band_pct, "mean_age")


def top_cities(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame, n: int = 10
) -> DataFrame:
    """Return each known candidate's top ``n`` cities by supporters (distinct voters who chose them at least once)."""
    supporters = (
        filter_known_candidates(votes, candidates)
        .select("voter_id", "candidate_id")
        .distinct()
    )
    city_counts = (
        join_by_voter(supporters, get_voter_profiles(voters, "state", "city").dropna())
        .groupBy("candidate_id", "state", "city")
        .agg(count("*").alias("supporters"))
    )
    ranked = top_n_per_group(
        city_counts,
        ["candidate_id"],
        [desc("supporters"), "state", "city"],
        n,
        place="place",
    )
    return ranked.select("candidate_id", "place", "state", "city", "supporters")

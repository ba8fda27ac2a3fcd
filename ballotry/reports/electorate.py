"""Helpers that deduplicate the store's tables to one row per voter or candidate.

The store keeps duplicates and multiple versions per ID, so joining the raw tables would fan out votes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    when,
)

from ballotry.functions.persons import MIN_VOTER_AGE, is_of_voting_age
from ballotry.operators.lookup import lookup_join
from ballotry.operators.ranking import top_n_per_group

# Listed in sort priority order for deduplicating a voter's rows.
PROFILE_COLUMNS = ("age", "state", "city", "gender")

# Minimum age of each band.
AGE_BANDS = {"60+": 60, "45-59": 45, "30-44": 30, "19-29": MIN_VOTER_AGE}


def profile_order(columns: tuple[str, ...] = PROFILE_COLUMNS) -> list[Column]:
    """Return sort expressions with age descending, other columns ascending, and nulls last."""
    return [
        desc_nulls_last(name) if name == "age" else asc_nulls_last(name)
        for name in columns
    ]


def get_voter_profiles(voters: DataFrame, *attributes: str) -> DataFrame:
    """Return each ``voter_id`` with the given ``attributes`` from its first row in :func:`profile_order`."""
    sort_columns = PROFILE_COLUMNS[: 1 + max(map(PROFILE_COLUMNS.index, attributes))]
    profiles = voters.select(col("id").alias("voter_id"), *sort_columns)
    if sort_columns == ("age",):
        return profiles.groupBy("voter_id").agg(F.max("age").alias("age"))
    return top_n_per_group(profiles, ["voter_id"], profile_order(sort_columns)).select(
        "voter_id", *attributes
    )


def join_by_voter(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join two DataFrames that have been reduced to a few rows per ``voter_id``.

    Both sides grow with the electorate, so neither is broadcast, even if its compressed file size is small.
    """
    return left.join(right.hint("merge"), "voter_id", how)


def count_votes_with_profiles(
    votes: DataFrame, voters: DataFrame, *attributes: str, per: Sequence[Column] = ()
) -> DataFrame:
    """Count votes by voter, candidate and ``per``, adding the same columns as :func:`enrich_votes_with_profiles`.

    Aggregating before the join avoids skew by reducing a hot voter ID to a few rows.
    """
    counts = count_votes(votes, "voter_id", "candidate_id", *per)
    return join_by_voter(
        counts, _get_registered_profiles(voters, attributes), "left"
    ).fillna({"registered": False})


def enrich_votes_with_profiles(
    votes: DataFrame, voters: DataFrame, *attributes: str
) -> DataFrame:
    """Add a ``registered`` flag and the voter's profile ``attributes`` to each vote, preserving the row count."""
    return lookup_join(
        votes, _get_registered_profiles(voters, attributes), ["voter_id"]
    ).fillna({"registered": False})


def _get_registered_profiles(voters: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return get_voter_profiles(voters, *attributes).withColumn("registered", lit(True))


def get_candidate_ids(candidates: DataFrame) -> DataFrame:
    """Return the distinct ``candidate_id`` values."""
    return candidates.select(col("id").alias("candidate_id")).distinct()


def get_candidate_profiles(candidates: DataFrame) -> DataFrame:
    """Return one row per ``candidate_id`` with its minimum ``full_name`` and ``picture_url``."""
    min_exprs = [F.min(name).alias(name) for name in ("full_name", "picture_url")]
    return candidates.groupBy(col("id").alias("candidate_id")).agg(*min_exprs)


def filter_known_candidates(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep rows whose ``candidate_id`` exists in ``candidates``.

    Spark broadcasts the IDs, or uses a shuffle join if they exceed the broadcast threshold.
    """
    return df.join(
        candidates.select(col("id").alias("candidate_id")), "candidate_id", "left_semi"
    )


def count_votes(votes: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``vote_count`` grouped by ``keys``."""
    return votes.groupBy(*keys).agg(count("*").alias("vote_count"))


def sum_vote_counts(counts: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum ``vote_count`` by ``keys``, the equivalent of :func:`count_votes` for pre-aggregated rows."""
    return counts.groupBy(*keys).agg(F.sum("vote_count").alias("vote_count"))


def get_first_ballots(votes: DataFrame) -> DataFrame:
    """Return each voter's earliest vote, breaking ties by lowest candidate ID."""
    return top_n_per_group(votes, ["voter_id"], ["voting_time", "candidate_id"])


def get_counted_ballots(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the votes that count toward the result: the earliest for a known candidate per registered voter over 18."""
    adults = (
        voters.where(is_of_voting_age(col("age")))
        .select(col("id").alias("voter_id"))
        .distinct()
    )
    return join_by_voter(
        get_first_ballots(filter_known_candidates(votes, candidates)), adults
    )


def vote_date() -> Column:
    """Return the UTC date of a vote."""
    return col("voting_time").cast("date").alias("vote_date")


def age_band(age: Column) -> Column:
    """Bucket ``age`` into one of ``AGE_BANDS``, or ``other`` for minors and null ages."""
    return coalesce(
        *[when(age >= min_age, band) for band, min_age in AGE_BANDS.items()],
        lit("other"),
    )

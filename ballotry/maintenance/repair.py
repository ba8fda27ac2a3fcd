"""Backfill votes for partially written batches in which only the voters were stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, current_timestamp, lit

from ballotry.functions.draws import DEFAULT_SEED, draw_number
from ballotry.functions.persons import is_of_voting_age
from ballotry.functions.times import to_utc_ntz, whole_second
from ballotry.ingest.roster import Roster
from ballotry.schemas import VOTES
from ballotry.storage.store import Store
from ballotry.storage.tables import Batch


def cast_missing_votes(
    voters: DataFrame, candidates: DataFrame, store: Store, seed: int = DEFAULT_SEED
) -> Batch:
    """Append one vote for each adult in ``voters`` with no stored vote, and return the appended batch.

    Backfilled votes use the latest stored voting time, or the current time if the store has no votes.
    """
    roster = Roster.of(candidates)
    votes = store.read(VOTES)
    latest_time = coalesce(
        F.max("voting_time"), whole_second(to_utc_ntz(current_timestamp()))
    )
    voting_time = lit(votes.agg(latest_time.cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )

    adults = voters.where(is_of_voting_age(col("age")))
    voted_flags = votes.select("voter_id", lit(True).alias("voted")).union(
        adults.select("id", lit(False))
    )
    non_voters = (
        voted_flags.groupBy("voter_id")
        .agg(bool_or("voted").alias("voted"))
        .where("NOT voted")
    )
    ballots = non_voters.select("voter_id", voting_time.alias("voting_time"))
    backfilled_votes = roster.pick(ballots, draw_number(col("voter_id"), seed))
    batch = Batch.one_off("repair")
    store.append(VOTES, backfilled_votes, batch)
    return batch

"""Election result reports: tallies, margins, lead changes and vote switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from ballotry.functions.shares import percent, place, percent_of_total, total
from ballotry.operators.ordered import (
    ordered_groups,
    lag_value,
    running_min,
    running_sum,
)
from ballotry.operators.ranking import top_n_per_group
from ballotry.reports.electorate import (
    get_candidate_profiles,
    get_candidate_ids,
    get_counted_ballots,
    filter_known_candidates,
    sum_vote_counts,
    count_votes,
    count_votes_with_profiles,
)
from ballotry.storage.scratch import materialize


def tally_votes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each known candidate's vote count (including duplicates), share, rank and gap to the leader."""
    counts = get_candidate_profiles(candidates).join(
        count_votes(votes, "candidate_id"), "candidate_id", "left"
    )
    return counts.fillna({"vote_count": 0}).select(
        "candidate_id",
        "full_name",
        "vote_count",
        percent_of_total("vote_count").alias("share_pct"),
        place("vote_count").alias("place"),
        (F.max("vote_count").over(Window.partitionBy()) - col("vote_count")).alias(
            "behind_leader"
        ),
    )


def compute_certified_result(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute the final result, counting the earliest vote for a known candidate per registered voter over 18."""
    ballots = get_counted_ballots(votes, voters, candidates)
    counts = (
        get_candidate_ids(candidates)
        .join(
            ballots.groupBy("candidate_id").agg(count("*").alias("ballots")),
            "candidate_id",
            "left",
        )
        .join(count_votes(votes, "candidate_id"), "candidate_id", "left")
        .fillna(0)
    )
    has_no_tie = count("*").over(Window.partitionBy("ballots")) == 1
    return counts.select(
        "candidate_id",
        "ballots",
        (col("vote_count") - col("ballots")).alias("discarded"),
        percent_of_total("ballots").alias("share_pct"),
        place("ballots").alias("place"),
        ((place("ballots") == 1) & has_no_tie & (col("ballots") > 0)).alias("winner"),
    )


def find_state_leaders(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each state's leader and runner-up, counting only registered voters' votes for known candidates."""
    registered_counts = count_votes_with_profiles(votes, voters, "state").where(
        "registered"
    )
    counts = filter_known_candidates(
        sum_vote_counts(registered_counts, "state", "candidate_id"), candidates
    )
    rank_window = Window.partitionBy("state").orderBy(
        desc("vote_count"), "candidate_id"
    )
    ranked = counts.select(
        "state",
        col("candidate_id").alias("leader_id"),
        col("vote_count").alias("leader_votes"),
        lead("candidate_id").over(rank_window).alias("runner_up_id"),
        lead("vote_count", default=0).over(rank_window).alias("runner_up_votes"),
        total("vote_count", "state").alias("state_votes"),
        row_number().over(rank_window).alias("place"),
    )
    margin = percent(col("leader_votes") - col("runner_up_votes"), col("state_votes"))
    return (
        ranked.where(col("place") == 1).drop("place").withColumn("margin_pct", margin)
    )


def find_lead_changes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the leader among known candidates at the first voting time and at every lead change.

    Running totals never decrease, so the leader always holds the highest total seen so far, and a candidate
    can only take the lead when receiving votes. This avoids a cross join of timestamps and candidates.
    """
    counts = filter_known_candidates(
        count_votes(votes, "candidate_id", "voting_time"), candidates
    )
    ordered_counts = ordered_groups(
        materialize(counts, "counts"), ["candidate_id"], ["voting_time"]
    )
    running_totals = ordered_counts.scan(total=running_sum(col("vote_count"))).rows()

    # The smallest sort key ranks first: highest total, with ties broken by lowest id.
    sort_key = struct((-col("total")).alias("rank"), "candidate_id", "total").alias(
        "standing"
    )
    top_two = top_n_per_group(
        running_totals.select("voting_time", sort_key),
        ["voting_time"],
        ["standing"],
        count=2,
        place="place",
    )
    best_per_timestamp = top_two.groupBy("voting_time").agg(
        F.min("standing").alias("best"),
        F.max(when(col("place") == 2, col("standing.total"))).alias("second_total"),
    )
    leaders = (
        ordered_groups(materialize(best_per_timestamp, "moments"), [], ["voting_time"])
        .scan(record=running_min(col("best")))
        .where(col("record") == col("best"))
        .scan(before=lag_value(col("best")))
        .rows()
    )
    return leaders.where(
        ~col("best.candidate_id").eqNullSafe(col("before.candidate_id"))
    ).select(
        "voting_time",
        col("best.candidate_id").alias("leader_id"),
        col("before.candidate_id").alias("previous_leader_id"),
        col("best.total").alias("leader_votes"),
        (col("best.total") - greatest("before.total", "second_total", lit(0))).alias(
            "margin"
        ),
    )


def summarize_vote_switches(votes: DataFrame) -> DataFrame:
    """Count voters with multiple distinct votes by their first and last candidate.

    This shows what would change if the last vote counted. Votes are ordered by time, then by candidate id.
    ``first_pct`` is the share among those with the same first candidate.
    """
    time_ranges = votes.groupBy("voter_id", "candidate_id").agg(
        F.min("voting_time").alias("earliest"), F.max("voting_time").alias("latest")
    )
    first_last_votes = time_ranges.groupBy("voter_id").agg(
        F.min(struct(col("earliest").alias("time"), "candidate_id")).alias("first"),
        F.max(struct(col("latest").alias("time"), "candidate_id")).alias("last"),
    )
    transitions = (
        first_last_votes.where(col("first") != col("last"))
        .groupBy(
            col("first.candidate_id").alias("first_id"),
            col("last.candidate_id").alias("last_id"),
        )
        .agg(count("*").alias("voters"))
    )
    return transitions.withColumn("first_pct", percent_of_total("voters", "first_id"))

"""Entity resolution: find voter ids that probably belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    row_number,
    substring,
    trim,
)

from ballotry.audits.integrity import rows_per_voter
from ballotry.functions.shares import place, percent_of_total
from ballotry.operators.components import connected_components
from ballotry.operators.lookup import lookup_join
from ballotry.operators.ranking import top_n_per_group
from ballotry.operators.similarity import find_similar_pairs
from ballotry.reports.electorate import get_candidate_ids, get_counted_ballots
from ballotry.storage.scratch import materialize

# An email or phone shared by more ids than this is treated as a placeholder (e.g. all zeros) and is not matched on.
MAX_VOTERS_PER_CONTACT = 20


def normalised_contacts() -> dict[str, Column]:
    """Return expressions for a voter's trimmed, lowercase email and digits-only phone number; null if empty."""
    email = lower(trim("email"))
    phone = regexp_replace("phone_number", "[^0-9]+", "")
    return {"email": nullif(email, lit("")), "phone": nullif(phone, lit(""))}


def find_similar_voters(voters: DataFrame) -> DataFrame:
    """Return pairs of ids with the same state and birth date whose names are within an edit distance of two."""
    name = lower(concat(trim("first_name"), lit(" "), trim("last_name")))
    birth_date = substring("date_of_birth", 1, 10)
    blocking_key = concat_ws(":", length(birth_date), birth_date, "state")
    comparable = voters.where((col("state") != "") & (col("date_of_birth") != ""))
    return find_similar_pairs(
        comparable.select("id", blocking_key.alias("block"), name.alias("text"))
    )


def cluster_voters_by_contact(
    voters: DataFrame, votes: DataFrame, max_voters: int = MAX_VOTERS_PER_CONTACT
) -> DataFrame:
    """Assign each voter id to a cluster of ids transitively linked by shared emails or phone numbers.

    The cluster id is its minimum voter id. ``voting_ids`` above 1 means that one person voted under multiple ids.
    """
    voted = (col("vote_rows") > 0).cast("int").alias("voted")
    registered = (
        rows_per_voter(voters, votes)
        .where(col("voter_rows") > 0)
        .select("voter_id", voted)
    )
    ids = materialize(
        registered.join(
            _find_contact_components(voters, max_voters), "voter_id", "left"
        ),
        "ids",
    )

    linked = ids.where(col("component").isNotNull())
    clusters = linked.groupBy("component").agg(
        F.min("voter_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("voted").alias("voting_ids"),
    )
    singletons = ids.where(col("component").isNull()).select(
        "voter_id", "voter_id", lit(1), "voted"
    )
    clustered = lookup_join(linked, clusters, ["component"])
    return clustered.select(
        "voter_id", "cluster_id", "cluster_size", "voting_ids"
    ).union(singletons)


def tally_by_person(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    max_voters: int = MAX_VOTERS_PER_CONTACT,
) -> DataFrame:
    """Compare the certified tally with one deduplicated to the earliest ballot per person.

    A person is a cluster from :func:`cluster_voters_by_contact`. ``surplus`` counts a candidate's extra ballots
    from people who voted under multiple ids. ``share_pct`` and ``place`` are based on ``persons``.
    """
    ballots = get_counted_ballots(votes, voters, candidates).join(
        _find_contact_components(voters, max_voters), "voter_id", "left"
    )
    person_ballots = ballots.groupBy(
        coalesce("component", "voter_id").alias("person"), "candidate_id"
    ).agg(count("*").alias("ballots"), F.min("voting_time").alias("earliest"))
    # Each cluster now has at most one row per candidate, so large clusters cannot skew the window.
    is_earliest = (
        row_number().over(
            Window.partitionBy("person").orderBy("earliest", "candidate_id")
        )
        == 1
    )
    counts = (
        person_ballots.withColumn("comes_first", is_earliest)
        .groupBy("candidate_id")
        .agg(
            F.sum("ballots").alias("ballots"), count_if("comes_first").alias("persons")
        )
    )
    result = (
        get_candidate_ids(candidates).join(counts, "candidate_id", "left").fillna(0)
    )
    return result.withColumns(
        {
            "surplus": col("ballots") - col("persons"),
            "share_pct": percent_of_total("persons"),
            "place": place("persons"),
        }
    )


def _find_contact_components(voters: DataFrame, max_voters: int) -> DataFrame:
    """Map each ``voter_id`` that shares a contact to the id of its connected ``component``."""
    return connected_components(_build_contact_edges(voters, max_voters)).toDF(
        "voter_id", "component"
    )


def _build_contact_edges(voters: DataFrame, max_voters: int) -> DataFrame:
    """Link each voter to the minimum id with the same contact, connecting them without generating all pairs."""
    contacts = array(
        *[
            concat(lit(f"{contact_type}:"), value)
            for contact_type, value in normalised_contacts().items()
        ]
    )
    voter_contacts = (
        voters.select("id", explode(contacts).alias("contact")).dropna().distinct()
    )
    # One row over the limit is enough to detect a placeholder, so its remaining rows need not be shuffled.
    capped_contacts = top_n_per_group(
        voter_contacts, ["contact"], ["id"], count=max_voters + 1
    )
    contact_window = Window.partitionBy("contact")
    edges = capped_contacts.withColumns(
        {
            "lowest": F.min("id").over(contact_window),
            "holders": count("*").over(contact_window),
        }
    )
    return edges.where(col("holders") <= max_voters).select("id", "lowest")

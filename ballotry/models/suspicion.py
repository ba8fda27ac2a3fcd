"""Rank voters by how anomalous their sign-ups and votes are, to prioritise fraud review.

The histogram-based outlier score (Goldstein and Dengel, 2012) is unsupervised and explainable. Each behavioural
signal contributes its tail surprisal in bits, based on the fraction of voters with at least that value. A histogram
tail cannot distinguish a hundred votes from ten thousand, so the vote count also adds bits for each doubling.
Data quality issues mostly come from input errors and are scored separately.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    greatest,
    isnull,
    length,
    lit,
    log2,
    struct,
    when,
    xxhash64,
    year,
)

from ballotry.audits.duplicates import normalised_contacts
from ballotry.functions.times import epoch_seconds, leading_date
from ballotry.operators.lookup import dimension_join, lookup_join
from ballotry.operators.ordered import ordered_groups, running_sum
from ballotry.reports.electorate import join_by_voter
from ballotry.schemas import VOTER_SCHEMA
from ballotry.storage.scratch import materialize


def compute_anomaly_scores(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each registered id's behavioural ``score``, rank (``place``, most anomalous first) and
    ``main_signal``, along with a ``data_score`` and ``data_signal`` for data quality issues in its records.
    """
    vote_features = votes.groupBy("voter_id").agg(
        F.count("*").alias("vote_count"),
        (F.min(xxhash64("candidate_id")) != F.max(xxhash64("candidate_id"))).alias(
            "switched"
        ),
        (
            epoch_seconds(F.max("voting_time")) - epoch_seconds(F.min("voting_time"))
        ).alias("voting_seconds"),
    )
    features = join_by_voter(
        join_by_voter(
            _build_signup_features(voters),
            _build_shared_contact_features(voters),
            "left",
        ),
        vote_features,
        "left",
    )
    features = features.fillna(
        {"vote_count": 0, "switched": False, "voting_seconds": 0, "sharing_ids": 1}
    )
    behaviour_signals = {
        "signups": _log2_bin("signups"),
        "changed_details": col("changed"),
        "shared_contact": _log2_bin("sharing_ids"),
        "vote_count": greatest(_log2_bin("vote_count"), lit(1)),
        "switched_candidate": col("switched"),
        "voting_span": ceil(_log2_bin("voting_seconds") / 6),
    }
    quality_signals = {
        "missing_fields": col("missing_fields"),
        "age_against_birth_date": coalesce("implied_year", lit(0)),
        "street_length": floor(_log2_bin("street_length") / 3),
    }
    bins = struct(
        *[
            value.cast("int").alias(name)
            for name, value in (behaviour_signals | quality_signals).items()
        ]
    ).alias("bins")
    binned = materialize(
        features.select("voter_id", "signups", "vote_count", "sharing_ids", bins),
        "signals",
    )
    histograms = _compute_histograms(binned)
    behaviour_surprisal = {
        name: _tail_surprisal(histograms[name]) for name in behaviour_signals
    }
    behaviour_surprisal["vote_count"] = _extrapolate_repeat_vote_surprisal(
        behaviour_surprisal["vote_count"]
    )
    scored = binned.select(
        "*",
        *_total_score_and_top_signal(behaviour_surprisal, "score", "main_signal"),
        *_total_score_and_top_signal(
            {name: _bin_surprisal(histograms[name]) for name in quality_signals},
            "data_score",
            "data_signal",
        ),
    )
    return dimension_join(scored, _rank_scores(scored), ["score"]).select(
        "voter_id",
        "score",
        "place",
        "main_signal",
        "signups",
        "vote_count",
        "sharing_ids",
        "data_score",
        "data_signal",
    )


def _log2_bin(count_column: str) -> Column:
    """Bin a count by its bit length, giving the bins 0, 1, 2-3, 4-7 and so on."""
    return coalesce(floor(log2(count_column)) + 1, lit(0))


def _build_signup_features(voters: DataFrame) -> DataFrame:
    row_hash = xxhash64(*VOTER_SCHEMA.names)
    # Birth year plus age approximates the sign-up year, so the histogram captures which values are typical.
    implied_year = year(leading_date(col("date_of_birth"))) + col("age").cast("long")
    return voters.groupBy(col("id").alias("voter_id")).agg(
        F.count("*").alias("signups"),
        (F.min(row_hash) != F.max(row_hash)).alias("changed"),
        F.max(sum(isnull(name).cast("int") for name in VOTER_SCHEMA.names)).alias(
            "missing_fields"
        ),
        F.max(when(implied_year.between(1, 9999), implied_year)).alias("implied_year"),
        F.max(length("street")).alias("street_length"),
    )


def _build_shared_contact_features(voters: DataFrame) -> DataFrame:
    """For each id with a shared email or phone, return the maximum number of ids sharing any one of its contacts."""
    contacts = voters.select(
        "id", explode(array(*normalised_contacts().values())).alias("contact")
    ).dropna()
    contacts = materialize(
        contacts.select("id", xxhash64("contact").alias("contact")).distinct(),
        "contacts",
    )
    id_counts = (
        contacts.groupBy("contact")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    shared_contacts = lookup_join(contacts, id_counts, ["contact"]).dropna()
    return shared_contacts.groupBy(col("id").alias("voter_id")).agg(
        F.max("holders").alias("sharing_ids")
    )


def _compute_histograms(binned: DataFrame) -> dict[str, dict[int, int]]:
    """Count voters per signal and bin. The result is safe to collect, as no signal has more than 10,000 bins."""
    histograms = defaultdict(dict)
    counts = (
        binned.select("bins.*")
        .unpivot([], None, "signal", "bin")
        .groupBy("signal", "bin")
        .count()
    )
    for signal, bin_id, count in counts.collect():
        histograms[signal][bin_id] = count
    return histograms


def _bin_surprisal(histogram: dict[int, int]) -> dict[int, float]:
    total = sum(histogram.values())
    return {bin_id: math.log2(total / count) for bin_id, count in histogram.items()}


def _tail_surprisal(histogram: dict[int, int]) -> dict[int, float]:
    total = sum(histogram.values())
    tail_counts = {
        bin_id: sum(count for other, count in histogram.items() if other >= bin_id)
        for bin_id in histogram
    }
    return {bin_id: math.log2(total / count) for bin_id, count in tail_counts.items()}


def _extrapolate_repeat_vote_surprisal(surprisal: dict[int, float]) -> dict[int, float]:
    """Add the surprisal of voting more than once for each doubling of the vote count after the first."""
    repeat_surprisal = min(
        (value for bin_id, value in surprisal.items() if bin_id >= 2), default=0.0
    )
    return {
        bin_id: value + repeat_surprisal * max(bin_id - 2, 0)
        for bin_id, value in surprisal.items()
    }


def _total_score_and_top_signal(
    surprisal: dict[str, dict[int, float]], score_alias: str, signal_alias: str
) -> list[Column]:
    scores = {
        name: from_json(lit(json.dumps(lookup)), "map<string,double>")
        for name, lookup in surprisal.items()
    }
    scores = {
        name: lookup[col("bins")[name].cast("string")]
        for name, lookup in scores.items()
    }
    top_signal = greatest(
        *[
            struct(value.alias("bits"), lit(name).alias("name"))
            for name, value in scores.items()
        ]
    )
    return [
        sum(scores.values()).alias(score_alias),
        when(top_signal["bits"] > 0, top_signal["name"]).alias(signal_alias),
    ]


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Rank each distinct ``score`` as 1 plus the number of voters with a higher score."""
    score_counts = materialize(
        scored.groupBy("score").count().withColumn("lower", -col("score")), "scores"
    )
    ranked = (
        ordered_groups(score_counts, [], ["lower"])
        .scan(so_far=running_sum(col("count")))
        .rows()
    )
    return ranked.select("score", (col("so_far") - col("count") + 1).alias("place"))

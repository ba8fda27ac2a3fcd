"""Predict a voter's candidate from their location, gender and age.

The model is a table of counts, so it scales to any number of locations and candidate ids. City vote shares are
shrunk toward state shares, and state shares toward the overall shares. Gender and age then each multiply a
candidate's share by the candidate's lift in that group, as in naive Bayes.
"""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    lower,
    md5,
    min_by,
    posexplode,
    struct,
    substring,
    trim,
    when,
)

from ballotry.operators.lookup import dimension_join
from ballotry.operators.ranking import top_n_per_group
from ballotry.reports.electorate import (
    PROFILE_COLUMNS,
    get_first_ballots,
    join_by_voter,
    get_voter_profiles,
)
from ballotry.storage.scratch import materialize

log = logging.getLogger(__name__)

# A voter is held out of training if the MD5 of their id starts with one of these digits (3 in 16 voters).
_HOLDOUT_DIGITS = ("0", "1", "2")
# Feature groups and their smoothing strength: the weight of the parent group's prior, as a ballot pseudo-count.
_PRIOR_BALLOTS = {"all": 0, "state": 20, "city": 100, "gender": 20, "age": 20}


@dataclass(frozen=True)
class Accuracy:
    """Model and baseline accuracy on labelled holdout voters. Both are None if there are no such voters."""

    voters: int
    model: float | None
    baseline: float | None


def predict_choices(votes: DataFrame, voters: DataFrame, top_n: int = 10) -> DataFrame:
    """Train on all ballots outside the holdout set and predict a candidate for every voter id.

    Returns ``voter_id``, ``state``, ``held_out``, ``actual_id``, ``predicted_id`` and its ``confidence``.
    Only the ``top_n`` candidates in each of the voter's groups are scored; the others' shares lower the confidence.
    """
    labels = get_first_ballots(votes).select(
        "voter_id", col("candidate_id").alias("actual_id")
    )
    held_out = substring(md5("voter_id"), 1, 1).isin(*_HOLDOUT_DIGITS)
    profiles = join_by_voter(
        get_voter_profiles(voters, *PROFILE_COLUMNS), labels, "left"
    ).withColumn("held_out", held_out)
    profiles = materialize(
        profiles.withColumn("groups", _feature_group_keys()), "people"
    )
    training_label = when(~col("held_out"), col("actual_id")).alias("choice")
    cells = materialize(profiles.groupBy("groups", training_label).count(), "cells")
    scored = dimension_join(
        profiles, materialize(_predict_by_group(cells, top_n), "guesses"), ["groups"]
    )
    return scored.select(
        "voter_id", "state", "held_out", "actual_id", "predicted_id", "confidence"
    )


def evaluate_holdout_accuracy(predictions: DataFrame) -> Accuracy:
    """Compute and log holdout accuracy for the model and for a per-state majority-class baseline."""
    is_correct = col("predicted_id") == col("actual_id")
    labelled = predictions.where(col("actual_id").isNotNull())
    counts = labelled.groupBy("state", "actual_id").agg(
        count_if(~col("held_out")).alias("trained"),
        count_if("held_out").alias("tested"),
        count_if(col("held_out") & is_correct).alias("hits"),
    )
    counts = materialize(counts, "outcomes")
    frequency_order = struct(-col("trained"), "actual_id")
    totals = counts.groupBy("actual_id").agg(F.sum("trained").alias("trained"))
    majority_label = totals.agg(min_by("actual_id", frequency_order)).first()[0]
    # States with no training data fall back to the overall majority class.
    fallback_hits = F.sum(
        when(col("actual_id") == majority_label, col("tested")).otherwise(0)
    )
    baseline = when(F.max("trained") > 0, min_by("tested", frequency_order)).otherwise(
        fallback_hits
    )
    per_state = counts.groupBy("state").agg(
        F.sum("tested").alias("n"), F.sum("hits").alias("hits"), baseline.alias("base")
    )
    n_test, model_hits, baseline_hits = per_state.agg(
        F.sum("n"), F.sum("hits"), F.sum("base")
    ).first()
    accuracy = (
        Accuracy(n_test, model_hits / n_test, baseline_hits / n_test)
        if n_test
        else Accuracy(0, None, None)
    )
    log.info(
        "Held-out accuracy on %d voters: model %s, baseline %s", *astuple(accuracy)
    )
    return accuracy


def _feature_group_keys() -> Column:
    """Build the array of a profile's feature group keys, normalising case and surrounding spaces."""
    state, city, gender = (lower(trim(name)) for name in ("state", "city", "gender"))
    features = {
        "state": [state],
        "city": [state, city],
        "gender": [gender],
        "age": [floor(col("age") / 15)],
    }
    return array(
        *[concat_ws("|", lit(kind), *features.get(kind, [])) for kind in _PRIOR_BALLOTS]
    )


def _predict_by_group(cells: DataFrame, top_n: int) -> DataFrame:
    """Return the ``predicted_id`` and its ``confidence`` for each combination of ``groups``."""
    ballots = cells.where(col("choice").isNotNull()).select(
        explode("groups").alias("group"), "choice", "count"
    )
    counts = materialize(
        ballots.groupBy("group", "choice").agg(F.sum("count").alias("chosen")),
        "choices",
    )
    top_choices = top_n_per_group(counts, ["group"], [desc("chosen"), "choice"], top_n)
    group_sizes = counts.groupBy("group").agg(F.sum("chosen").alias("size"))
    top_choice_lists = top_choices.groupBy("group").agg(
        collect_list("choice").alias("top")
    )
    group_stats = materialize(group_sizes.join(top_choice_lists, "group"), "groups")

    memberships = (
        cells.select("groups")
        .distinct()
        .select("groups", posexplode("groups").alias("kind", "group"))
    )
    candidate_sets = (
        dimension_join(memberships, group_stats, ["group"])
        .groupBy("groups")
        .agg(
            array_distinct(flatten(collect_list("top"))).alias("choices"),
            collect_list(struct("kind", "group", "size")).alias("parts"),
        )
    )
    terms = candidate_sets.withColumn("choice", explode("choices")).select(
        "groups", "choice", inline("parts")
    )

    def estimate_share(kind: str, prior: Column) -> Column:
        is_kind = col("kind") == list(_PRIOR_BALLOTS).index(kind)
        prior_weight = _PRIOR_BALLOTS[kind]
        count, size = (
            coalesce(F.max(when(is_kind, col(name))), lit(0))
            for name in ("chosen", "size")
        )
        return (count + prior_weight * prior) / (size + prior_weight)

    base_rate = estimate_share("all", lit(0.0))
    local_share = estimate_share("city", estimate_share("state", base_rate))
    score = (
        local_share
        * estimate_share("gender", base_rate)
        / base_rate
        * estimate_share("age", base_rate)
        / base_rate
    )
    per_choice = dimension_join(terms, counts, ["group", "choice"]).groupBy(
        "groups", "choice"
    )
    remaining_share = greatest(1 - F.sum("local"), lit(0.0))
    return (
        per_choice.agg(local_share.alias("local"), score.alias("score"))
        .groupBy("groups")
        .agg(
            min_by("choice", struct(-col("score"), "choice")).alias("predicted_id"),
            (F.max("score") / (F.sum("score") + remaining_share)).alias("confidence"),
        )
    )

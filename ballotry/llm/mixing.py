"""Mix data sources using weights that change over the course of training.

A source's weight is a piecewise linear function of training progress, which runs from 0 to 1. Its integral
determines how many words the source contributes, and its shape determines when. Each source's documents are
shuffled with a seed, and each document is scheduled where the cumulative demand for words reaches its midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ballotry.operators.lookup import anti_join, broadcast_if_small, semi_join
from ballotry.operators.numbering import number_rows
from ballotry.operators.ordered import ordered_groups, position
from ballotry.session import get_shuffle_partitions
from ballotry.storage.scratch import materialize

# Takes one row per ``source`` and adds ``weights``: an array with its weight at each knot.
ScheduleFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Curriculum:
    """Configuration for sampling ``budget`` times the corpus size, with at most ``max_epochs`` passes per source.

    ``knots`` are the training progress values at which the schedules define their weights.
    """

    schedules: ScheduleFn
    knots: Sequence[float] = (0.0, 1.0)
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if (
            self.knots[0] != 0
            or self.knots[-1] != 1
            or any(a >= b for a, b in pairwise(self.knots))
        ):
            raise ValueError("The knots must rise from 0 to 1")


@dataclass(frozen=True)
class MixResult:
    """The output of :func:`mix_sources`. ``targets`` has ``source``, ``source_size`` and ``target``.

    ``draws`` has one row per sampled document and epoch, sorted by position: the input row as the struct
    ``document``, its ``size``, its zero-based ``epoch``, the training ``progress``, and the ``position``,
    which is the cumulative demand for words across all sources at that point.
    """

    targets: DataFrame
    draws: DataFrame


def named_schedules(
    weights: Mapping[str | None, Sequence[float]], default_weights: Sequence[float]
) -> ScheduleFn:
    """Return a function that assigns ``weights`` by source name, falling back to ``default_weights``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_exprs = [
            when(col("source").eqNullSafe(name), _double_array(schedule))
            for name, schedule in weights.items()
        ]
        return sources.withColumn(
            "weights", coalesce(*weight_exprs, _double_array(default_weights))
        )

    return assign_weights


def cycled_schedules(*schedules: Sequence[float]) -> ScheduleFn:
    """Return a function that assigns ``schedules`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = number_rows(sources.orderBy(asc_nulls_last("source")), "rank")
        schedule_index = (col("rank") % len(schedules)).cast("int")
        return ranked.withColumn(
            "weights", get(array(*map(_double_array, schedules)), schedule_index)
        ).drop("rank")

    return assign_weights


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def mix_sources(
    documents: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> MixResult:
    """Sample whole ``documents`` (``doc_id``, ``source``, any other columns) and sort them into training order.

    ``size`` defaults to the word count of ``text``. A source's shortfall is redistributed to the others by weight.
    Each source's sample is within half a document of its target and does not depend on partitioning.

    A null source is treated as its own source. Documents with a zero or null size, or from a zero-weight source,
    are never sampled. Rows with a duplicate or null ID are shuffled independently. Empty input produces an
    empty result.
    """
    keyed_docs = documents.select(
        struct("*").alias("document"),
        struct(col("source").cast("string").alias("source")).alias("origin"),
        greatest(word_count() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        xxhash64(lit(curriculum.seed), "doc_id").alias("lot"),
    )
    # Bucket each source by shuffle key range so that no single task holds all of a large source.
    bucket_bits = (8 * get_shuffle_partitions(documents.sparkSession)).bit_length()
    keyed_docs = _resolve_shuffle_key_collisions(keyed_docs).withColumn(
        "stretch", shiftright("lot", 64 - bucket_bits)
    )
    bucket_totals = materialize(
        keyed_docs.groupBy("origin", "stretch").agg(F.sum("size").alias("words")),
        "stretches",
    )
    sources = bucket_totals.groupBy("origin.source").agg(
        F.sum("words").alias("source_size")
    )
    targets = _compute_targets(sources, curriculum)
    sampled = _sample_documents(
        _with_word_offsets(keyed_docs, bucket_totals), targets, curriculum
    )
    ordered = sampled.orderBy("position", "lot", "epoch").select(
        "document", "size", "epoch", "progress", "position"
    )
    return MixResult(targets.select("source", "source_size", "target"), ordered)


def _resolve_shuffle_key_collisions(keyed_docs: DataFrame) -> DataFrame:
    """Rehash duplicate shuffle keys (``lot``) with each row's content-based rank among the colliding rows."""
    duplicate_keys = materialize(
        keyed_docs.groupBy("lot").count().where("count > 1").select("lot"),
        "shared-lots",
    )
    if duplicate_keys.isEmpty():
        return keyed_docs
    tiebreakers = {
        "source_hash": xxhash64("origin"),
        "size": col("size"),
        "content_hash": xxhash64(col("document").cast("string")),
        "row": monotonically_increasing_id(),
    }
    colliding_docs = materialize(
        semi_join(keyed_docs, duplicate_keys).withColumns(tiebreakers), "tied"
    )
    numbered = (
        ordered_groups(colliding_docs, ["lot"], list(tiebreakers))
        .scan(number=position())
        .rows()
    )
    rehashed = numbered.withColumn("lot", xxhash64("lot", col("number").cast("long")))
    return anti_join(keyed_docs, duplicate_keys).unionByName(
        rehashed.select(*keyed_docs.columns)
    )


def _compute_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute each source's ``target`` size and ``rates``, its weights scaled to integrate to that target."""
    weights = col("weights")
    is_valid = (F.size(weights) == len(curriculum.knots)) & (array_min(weights) >= 0)
    validated_weights = when(is_valid, weights).otherwise(
        raise_error("A schedule needs a weight of 0 or more per knot")
    )
    source_schedules = curriculum.schedules(sources).select(
        "source", "source_size", validated_weights.alias("weights")
    )
    allocation_cols = {
        "weight": element_at(_cumulative_integrals(weights, curriculum.knots), -1),
        "supply": col("source_size") * float(curriculum.max_epochs),
    }
    weighted_sources = materialize(source_schedules, "sources").withColumns(
        allocation_cols
    )
    allocation = least(
        col("weight") * _solve_words_per_weight(weighted_sources, curriculum.budget),
        "supply",
    )
    targets = weighted_sources.withColumn(
        "target", when(col("weight") > 0, allocation).otherwise(0.0)
    )
    return targets.withColumn(
        "rates", transform(weights, lambda w: w * try_divide("target", "weight"))
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit weight by water-filling: raise it until the unexhausted sources fill the budget."""
    words_per_weight = 0.0
    while True:
        is_exhausted = col("weight") * words_per_weight > col("supply")
        total_words, exhausted_supply, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_exhausted, col("supply")).otherwise(0.0)),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        if not active_weight:
            return math.inf
        next_estimate = (budget * total_words - exhausted_supply) / active_weight
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _with_word_offsets(keyed_docs: DataFrame, bucket_totals: DataFrame) -> DataFrame:
    """Add ``ahead``: the number of words before each document in its source's shuffled order."""
    source_window = Window.partitionBy("origin").orderBy("stretch")
    bucket_offsets = bucket_totals.select(
        "origin",
        "stretch",
        (F.sum("words").over(source_window) - col("words")).alias("start"),
    )
    bucket_window = Window.partitionBy("origin", "stretch").orderBy(
        "lot", "document.doc_id", "size"
    )
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return keyed_docs.join(bucket_offsets, ["origin", "stretch"]).withColumn(
        "ahead", col("start") + running_total - col("size")
    )


def _sample_documents(
    keyed_docs: DataFrame, targets: DataFrame, curriculum: Curriculum
) -> DataFrame:
    knots = curriculum.knots
    rates = col("rates")
    total_rates = _double_array(
        targets.agg(
            *(coalesce(F.sum(rates[k]), lit(0.0)) for k in range(len(knots)))
        ).first()
    )
    source_targets = targets.select(
        struct("source").alias("origin"), "source_size", "target", "rates"
    )
    epochs = sequence(lit(0), lit(max(math.ceil(curriculum.max_epochs) - 1, 0)))
    return (
        keyed_docs.join(broadcast_if_small(source_targets), "origin")
        .withColumn("epoch", explode(epochs))
        .withColumn(
            "middle", col("epoch") * col("source_size") + col("ahead") + col("size") / 2
        )
        .where((col("size") > 0) & (col("middle") < col("target")))
        .withColumn("progress", _progress_at(col("middle"), rates, knots))
        .withColumn("position", _demand_at(col("progress"), total_rates, knots))
    )


def _double_array(values: Sequence[float]) -> Column:
    return array(*(lit(float(value)) for value in values))


def _cumulative_integrals(rates: Column, knots: Sequence[float]) -> Column:
    """Integrate the rate from 0 to each knot using the trapezoidal rule."""
    segment_areas = (
        (rates[k] + rates[k + 1]) * ((end - start) / 2)
        for k, (start, end) in enumerate(pairwise(knots))
    )
    return array(*accumulate(segment_areas, initial=lit(0.0)))


def _find_segment(
    boundaries: Column, value: Column, rates: Column, knots: Sequence[float]
) -> tuple[Column, ...]:
    """Locate ``value`` in ``boundaries`` and return that segment's starting progress, demand, rate and slope."""
    k = F.size(
        F.filter(
            F.slice(boundaries, 2, len(knots) - 2), lambda boundary: boundary < value
        )
    )
    knot_array = _double_array(knots)
    slope = (get(rates, k + 1) - get(rates, k)) / (
        get(knot_array, k + 1) - get(knot_array, k)
    )
    return (
        get(knot_array, k),
        get(_cumulative_integrals(rates, knots), k),
        get(rates, k),
        slope,
    )


def _demand_at(progress: Column, rates: Column, knots: Sequence[float]) -> Column:
    start, demand, rate, slope = _find_segment(
        _double_array(knots), progress, rates, knots
    )
    return demand + (progress - start) * (rate + slope * (progress - start) / 2)


def _progress_at(word_offset: Column, rates: Column, knots: Sequence[float]) -> Column:
    """Invert :func:`_demand_at` using the form of the quadratic formula that handles a zero slope."""
    start, demand, rate, slope = _find_segment(
        _cumulative_integrals(rates, knots), word_offset, rates, knots
    )
    sqrt_discriminant = sqrt(
        greatest(rate * rate + 2 * slope * (word_offset - demand), lit(0.0))
    )
    return start + coalesce(
        try_divide(2 * (word_offset - demand), rate + sqrt_discriminant), lit(0.0)
    )

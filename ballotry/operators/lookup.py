"""Skew-aware joins that avoid sending all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from ballotry.session import get_hot_key_threshold, get_shuffle_partitions
from ballotry.storage.scratch import materialize

MAX_BROADCAST_ROWS = 200_000

# Limits the broadcast size. Any key beyond this limit holds less than 1/2000 of the rows.
_MAX_HOT_KEYS = 2000
_SAMPLE_ROWS_PER_HOT_KEY = 25


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the broadcast row limit, counting only up to it. Assumes narrow rows."""
    return rows.offset(MAX_BROADCAST_ROWS).isEmpty()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if :func:`is_small`; otherwise let Spark choose the join strategy."""
    return broadcast(rows) if is_small(rows) else rows


def dimension_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    small: bool | None = None,
) -> DataFrame:
    """Left-join a dimension table, broadcasting it if it is small and falling back to :func:`lookup_join`.

    When joining the same table several times, call :func:`is_small` once and pass the result as ``small``.
    """
    if small is None:
        small = is_small(dimension)
    if small:
        return facts.join(broadcast(dimension), list(keys), "left")
    return lookup_join(facts, dimension, keys)


def semi_join(
    facts: DataFrame, wanted: DataFrame, small: bool | None = None
) -> DataFrame:
    """Return the ``facts`` that match a row of ``wanted`` on all of its columns. ``wanted`` must be deduplicated."""
    flagged = dimension_join(
        facts, wanted.withColumn("_wanted", lit(True)), wanted.columns, small
    )
    return flagged.where("_wanted").select(*facts.columns)


def anti_join(
    facts: DataFrame, unwanted: DataFrame, small: bool | None = None
) -> DataFrame:
    """Return the ``facts`` with no match in ``unwanted``; the complement of :func:`semi_join`."""
    flagged = dimension_join(
        facts, unwanted.withColumn("_unwanted", lit(True)), unwanted.columns, small
    )
    return flagged.where(col("_unwanted").isNull()).select(*facts.columns)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_hashes: list[int] | None = None,
) -> DataFrame:
    """Left-join ``facts`` to ``lookup``, which must have at most one row per join key.

    Lookup rows for hot keys are broadcast, so facts with those keys are never shuffled. Adaptive query
    execution cannot handle this skew because it does not split a join whose other side is an aggregate.
    Unless ``hot_hashes`` from :func:`find_hot_key_hashes` is given, ``facts`` is sampled to detect hot keys
    and should be cheap to read. Missing a hot key affects performance but not correctness.
    """
    if hot_hashes is None:
        hot_hashes = find_hot_key_hashes(facts, keys)
        # Materialize the lookup table because both joins below read it.
        lookup = materialize(lookup, "lookup") if hot_hashes else lookup
    if not hot_hashes:
        return facts.join(lookup, list(keys), "left")
    is_hot = has_key_hash(keys, hot_hashes)
    hot_joined = facts.where(is_hot).join(
        broadcast(lookup.where(is_hot)), list(keys), "left"
    )
    return facts.where(~is_hot).join(lookup, list(keys), "left").unionByName(hot_joined)


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run :func:`lookup_join`, also treating keys that would fill an average shuffle partition as hot.

    ``facts`` should be cheap to count.
    """
    spark = facts.sparkSession
    rows_per_partition = max(
        facts.count() // get_shuffle_partitions(spark), 4 * _SAMPLE_ROWS_PER_HOT_KEY
    )
    hot_hashes = find_hot_key_hashes(
        facts, keys, min(rows_per_partition, get_hot_key_threshold(spark))
    )
    return lookup_join(
        facts, materialize(lookup, "lookup") if hot_hashes else lookup, keys, hot_hashes
    )


def find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> list[int]:
    """Return the ``xxhash64`` of the hot keys: those estimated from a sample to have at least ``threshold`` rows."""
    threshold = threshold or get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
    )
    hot_keys = (
        counts.where(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return [row.key_hash for row in hot_keys.collect()]


def has_key_hash(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate that checks whether the ``xxhash64`` of the key columns is in ``hashes``."""
    columns = ", ".join(f"`{key}`" for key in keys)
    literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
    # A SQL expression needs a single JVM call, whereas isin() makes several per value.
    return expr(f"xxhash64({columns}) IN ({literals})")

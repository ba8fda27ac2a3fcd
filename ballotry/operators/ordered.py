"""Running aggregates and lag/lead over ordered groups of any size.

A window function processes each group in a single task. This module range-partitions large groups into slices.
Each slice gets its own window, and one summary row per slice carries state over from the preceding or
following slices. Small groups, and all groups of a small table, use a plain window.

For example, to get the time of the previous message in each partition::

    partitions = ordered_groups(messages, ["partition_id"], ["msg_offset"])
    partitions.scan(time_before=lag_value(F.col("msg_time"))).rows()
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ballotry.operators.lookup import has_key_hash
from ballotry.session import get_hot_key_threshold, get_shuffle_partitions

# Limits the size of both the collected sample and the broadcast slice summaries.
_MAX_SLICES = 10_000
_SAMPLED_ROWS_PER_SLICE = 20
_FULL_PRECISION = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's rows up to and including the current row.

    ``combine`` merges the aggregate within the current slice with the aggregate of all preceding slices.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def within_slice(self, window: WindowSpec) -> Column:
        return self.over(window)

    def slice_summary(self, sort_key: Column) -> Column:
        return self.aggregate(self.value)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return self.aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True)
class OffsetValue:
    """A lag or lead value. Within slices it is wrapped in a struct to distinguish a null value from a missing row."""

    value: Column
    rows_back: int

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value, self.rows_back).over(window)

    def within_slice(self, window: WindowSpec) -> Column:
        return lag(struct(self.value.alias("boxed")), self.rows_back).over(window)

    def slice_summary(self, sort_key: Column) -> Column:
        boundary_agg = max_by if self.rows_back > 0 else min_by
        return boundary_agg(struct(self.value.alias("boxed")), sort_key)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return lag(summary, self.rows_back).over(window)

    @staticmethod
    def combine(local: Column, carry: Column) -> Column:
        return coalesce(local, carry)["boxed"]


def running_sum(value: Column) -> RunningAggregate:
    """Return a scan for the cumulative sum of ``value`` within a group."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: coalesce(local + carry, local, carry)
    )


def running_min(value: Column) -> RunningAggregate:
    """Return a scan for the cumulative minimum of ``value`` within a group."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Return a scan for the cumulative maximum of ``value`` within a group."""
    return RunningAggregate(value, F.max, greatest)


def position() -> RunningAggregate:
    """Return a scan for the 1-based row number within a group."""
    return running_sum(lit(1))


def lag_value(value: Column) -> OffsetValue:
    """Return a scan for the previous row's ``value``, which is null for a group's first row."""
    return OffsetValue(value, 1)


def lead_value(value: Column) -> OffsetValue:
    """Return a scan for the next row's ``value``, which is null for a group's last row."""
    return OffsetValue(value, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned into ordered groups. Created by :func:`ordered_groups`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _sliced: bool

    def scan(self, **scans: RunningAggregate | OffsetValue) -> OrderedGroups:
        """Add one column per named scan."""
        partition_keys = [*self._keys, "_slice"] if self._sliced else self._keys
        window = Window.partitionBy(*partition_keys).orderBy(*self._order)
        if not self._sliced:
            columns = {name: scan.over(window) for name, scan in scans.items()}
            return replace(self, _rows=self._rows.withColumns(columns))
        combined = (
            self._rows.withColumns(
                {name: scan.within_slice(window) for name, scan in scans.items()}
            )
            .join(
                broadcast(self._carried(scans)),
                struct(*partition_keys) == col("_group"),
                "left",
            )
            .withColumns(
                {
                    name: scan.combine(col(name), col("_carried")[name])
                    for name, scan in scans.items()
                }
            )
        )
        return replace(self, _rows=combined.drop("_group", "_carried"))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. A subsequent scan over the result needs no additional shuffle."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        return self._rows.drop("_slice", "_all")

    def _carried(self, scans: dict[str, RunningAggregate | OffsetValue]) -> DataFrame:
        """Return each slice's carry-over state from the rest of its group (fewer than 2 * _MAX_SLICES rows)."""
        summaries = (
            self._rows.where(col("_slice").isNotNull())
            .groupBy(*self._keys, "_slice")
            .agg(
                *[
                    scan.slice_summary(struct(*self._order)).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_columns = [
            scan.from_other_slices(col(name), window).alias(name)
            for name, scan in scans.items()
        ]
        return summaries.select(
            struct(*self._keys, "_slice").alias("_group"),
            struct(*carry_columns).alias("_carried"),
        )


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Group ``df`` by ``keys`` (empty for one group), ascending by ``order_by``, which must be unique per group.

    ``df`` is counted and sampled here and read again by each scan, so it should be cheap to read.
    The sample only determines the slice boundaries, which do not affect the result.
    """
    if not keys:
        df = df.withColumn("_all", lit(0))
        keys = ["_all"]
    boundaries = _sample_slice_boundaries(df, keys, order_by)
    if not boundaries:
        return OrderedGroups(df, keys, order_by, _sliced=False)
    boundary_schema = df.select(*keys, *order_by).schema
    boundary_array = from_json(
        lit(f"[{','.join(boundary for boundary, _ in boundaries)}]"),
        ArrayType(boundary_schema),
        _FULL_PRECISION,
    )
    is_large = has_key_hash(keys, sorted({key_hash for _, key_hash in boundaries}))
    slice_index = _count_at_or_below(
        boundary_array, len(boundaries), struct(*keys, *order_by)
    )
    return OrderedGroups(
        df.withColumn("_slice", when(is_large, slice_index)),
        keys,
        order_by,
        _sliced=True,
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[tuple[str, int]]:
    """Return evenly spaced range boundaries as (JSON, key hash) pairs, for groups containing more than one."""
    spark = df.sparkSession
    row_count = df.count()
    num_slices = min(
        row_count // get_hot_key_threshold(spark),
        8 * get_shuffle_partitions(spark),
        _MAX_SLICES,
    )
    if num_slices < 3:
        return []
    sample_size = num_slices * _SAMPLED_ROWS_PER_SLICE
    sample = (
        df.select(*keys, *order_by)
        .sample(min(1.0, sample_size / row_count), seed=0)
        .orderBy(*keys, *order_by)
        .limit(2 * sample_size)
        .select(to_json(struct(*keys, *order_by), _FULL_PRECISION), xxhash64(*keys))
        .collect()
    )
    step = max(1, len(sample) // num_slices)
    boundaries = sample[step::step]
    boundaries_per_key = Counter(key_hash for _, key_hash in boundaries)
    return [
        (boundary, key_hash)
        for boundary, key_hash in boundaries
        if boundaries_per_key[key_hash] > 1
    ]


def _count_at_or_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    steps = array(*[lit(1 << bit) for bit in reversed(range(length.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, lit(0), advance)

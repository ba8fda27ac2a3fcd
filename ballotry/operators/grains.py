"""Grouping-set aggregation with each row labelled by its grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping_id, when


def aggregate_at_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by named grouping sets. A leading ``grain`` column distinguishes subtotal nulls from null values."""
    columns = list(dict.fromkeys(name for keys in grains.values() for name in keys))

    def compute_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    grain = coalesce(
        *[
            when(grouping_id() == compute_grouping_id(keys), name)
            for name, keys in grains.items()
        ]
    )
    grouping_sets = [list(keys) for keys in grains.values()]
    grouped = df.groupingSets(grouping_sets, *columns).agg(
        *aggregates, grain.alias("grain")
    )
    return grouped.select("grain", *grouped.columns[:-1])

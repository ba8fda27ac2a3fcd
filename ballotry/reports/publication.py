"""Local results with disclosure control, so they can be published without breaking ballot secrecy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when

from ballotry.functions.shares import percent_of_total
from ballotry.reports.electorate import (
    get_counted_ballots,
    join_by_voter,
    get_voter_profiles,
)
from ballotry.storage.scratch import materialize

MIN_PUBLISHED_BALLOTS = 10

_AREA_COLUMNS = ("area", "state", "city")


def pool_city_results(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    min_ballots: int = MIN_PUBLISHED_BALLOTS,
) -> DataFrame:
    """Count ballots per area and candidate, pooling areas that would disclose individual votes.

    An area is unsafe if it has fewer than ``min_ballots`` ballots or is unanimous. Unsafe cities roll up into
    ``rest_of_state``, and unsafe state pools into ``rest_of_country``. Suppressing that pool would not protect
    it, since it equals the overall result minus the published areas, so if it is still unsafe it is merged
    with the smallest safe area. Candidate ids are withheld only if the whole electorate is unsafe. Every
    ballot is counted in exactly one row.
    """
    ballots = join_by_voter(
        get_counted_ballots(votes, voters, candidates),
        get_voter_profiles(voters, "state", "city"),
    )
    cells = (
        ballots.withColumn("area", lit("city"))
        .groupBy(*_AREA_COLUMNS, "candidate_id")
        .agg(count("*").alias("ballots"))
    )
    area_window = Window.partitionBy(*_AREA_COLUMNS)
    area_total = F.sum("ballots").over(area_window)
    is_unsafe = (area_total < min_ballots) | (count("*").over(area_window) == 1)
    cells = _pool_cells(cells, is_unsafe, "rest_of_state", "city")
    cells = materialize(
        _pool_cells(cells, is_unsafe, "rest_of_country", "state"), "areas"
    )

    areas = cells.select(
        is_unsafe.alias("reveals"), area_total.alias("size"), *_AREA_COLUMNS
    ).distinct()
    riskiest_areas = areas.orderBy(desc("reveals"), "size", *_AREA_COLUMNS).take(2)
    if riskiest_areas and riskiest_areas[0].reveals and len(riskiest_areas) == 1:
        cells = _pool_cells(cells, is_unsafe, "withheld", "candidate_id")
    elif riskiest_areas and riskiest_areas[0].reveals:
        smallest_safe_area = struct(
            *(
                lit(riskiest_areas[1][name]).cast("string").alias(name)
                for name in _AREA_COLUMNS
            )
        )
        cells = _pool_cells(
            cells,
            struct(*_AREA_COLUMNS) == smallest_safe_area,
            "rest_of_country",
            "state",
            "city",
        )
    return cells.withColumn("area_pct", percent_of_total("ballots", *_AREA_COLUMNS))


def _pool_cells(
    cells: DataFrame, condition: Column, target_area: str, *masked_columns: str
) -> DataFrame:
    """Aggregate the cells matching ``condition`` into ``target_area``, setting their ``masked_columns`` to null."""
    is_unpooled = ~col("moves")
    replacements = {name: when(is_unpooled, col(name)) for name in masked_columns}
    replacements["area"] = when(is_unpooled, col("area")).otherwise(target_area)
    pooled = cells.withColumn("moves", condition).withColumns(replacements)
    return pooled.groupBy(*_AREA_COLUMNS, "candidate_id").agg(
        F.sum("ballots").alias("ballots")
    )

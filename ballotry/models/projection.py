"""Project the result at full turnout by raking (iterative proportional fitting)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from ballotry.functions.shares import percent_of_total, total
from ballotry.operators.lookup import dimension_join
from ballotry.reports.electorate import (
    get_first_ballots,
    join_by_voter,
    get_voter_profiles,
)
from ballotry.storage.scratch import materialize, materialize_and_count

# Maximum cell count for raking in a single partition, without a shuffle per step. Clean data yields a few thousand.
SMALL_CELL_COUNT = 50_000

_MARGINS = ("state", "gender", "band")
_AGE_BAND_BOUNDARIES = (30, 45, 60)


def project_weighted_result(
    votes: DataFrame,
    voters: DataFrame,
    sweeps: int = 10,
    few_cells: int = SMALL_CELL_COUNT,
) -> DataFrame:
    """Weight each candidate's ballots to match the register's state, gender and age band margins.

    Each sweep rescales the weights to each margin in turn. Voters with the same attributes share a weight, so
    raking runs on one cell per combination of attributes and candidate, regardless of the register's size.
    """
    age_band = sum(
        (col("age") >= boundary).cast("int") for boundary in _AGE_BAND_BOUNDARIES
    ).alias("band")
    profiles = join_by_voter(
        get_voter_profiles(voters, "age", "state", "gender"),
        get_first_ballots(votes),
        "left",
    )
    counts = profiles.groupBy("state", "gender", age_band, "candidate_id").agg(
        count("*").alias("profiles")
    )
    has_voted = col("candidate_id").isNotNull()
    weighted = counts.withColumn(
        "weight", when(has_voted, col("profiles").cast("double"))
    )
    cells, cell_count = materialize_and_count(weighted, "cells")
    rake = _rake_by_windows if cell_count <= few_cells else _rake_by_joins
    result = (
        rake(cells, _MARGINS * sweeps)
        .where(has_voted)
        .groupBy("candidate_id")
        .agg(
            F.sum("profiles").alias("ballots"), F.sum("weight").alias("projected_votes")
        )
    )
    return result.withColumn("projected_pct", percent_of_total("projected_votes"))


def _rake_by_windows(cells: DataFrame, steps: Sequence[str]) -> DataFrame:
    cells = cells.coalesce(1).withColumns(
        {f"{margin}_size": total("profiles", margin) for margin in _MARGINS}
    )
    for margin in steps:
        cells = cells.withColumn(
            "weight",
            expr(f"weight * {margin}_size / sum(weight) OVER (PARTITION BY {margin})"),
        )
    return cells


def _rake_by_joins(cells: DataFrame, steps: Sequence[str]) -> DataFrame:
    for margin in steps:
        # Wrap the join key in a struct to make the join null-safe.
        keyed = cells.withColumn("margin", struct(margin))
        factors = keyed.groupBy("margin").agg(
            (F.sum("profiles") / F.sum("weight")).alias("factor")
        )
        scaled = dimension_join(keyed, factors, ["margin"]).withColumn(
            "weight", col("weight") * col("factor")
        )
        cells = materialize(scaled.select(*cells.columns), "cells")
    return cells

"""Dashboard datasets: a denormalized extract and chart data for the two pages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from ballotry.functions.shares import percent_of_total
from ballotry.operators.lookup import dimension_join
from ballotry.reports.electorate import (
    PROFILE_COLUMNS,
    age_band,
    get_candidate_profiles,
    join_by_voter,
    count_votes_with_profiles,
    vote_date,
    get_voter_profiles,
    enrich_votes_with_profiles,
)
from ballotry.schemas import BOOLEAN, INT, TEXT, VOTE_SCHEMA, VOTES, build_schema
from ballotry.storage.catalog import CatalogTable
from ballotry.storage.store import ParquetStore

EXTRACT_SCHEMA = build_schema(
    VOTE_SCHEMA,
    candidate_name=TEXT,
    picture_url=TEXT,
    registered=BOOLEAN,
    gender=TEXT,
    age=INT,
    state=TEXT,
    city=TEXT,
)


def extract_table(store: ParquetStore) -> CatalogTable:
    """Return the store's ``extract`` table, partitioned by ``vote_date``."""
    return store.derived_table("extract", EXTRACT_SCHEMA, VOTES.by_date)


def refresh_extract(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    extract: CatalogTable,
    dates: Iterable[str] = (),
) -> None:
    """Enrich votes with candidate and voter attributes and overwrite the date partitions present in ``votes``.

    Partitions in ``dates`` that have no votes are cleared. Voter names and contact details are excluded.
    """
    candidate_profiles = get_candidate_profiles(candidates).withColumnRenamed(
        "full_name", "candidate_name"
    )
    enriched = dimension_join(
        enrich_votes_with_profiles(votes, voters, *PROFILE_COLUMNS),
        candidate_profiles,
        ["candidate_id"],
    )
    # Rebalance to write few files per date while still splitting dates that are too large for one task.
    extract.replace(
        enriched.withColumn("vote_date", vote_date()).hint("rebalance", "vote_date"),
        dates,
    )


def build_chart_data(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one row per chart bar, with its ``amount`` and percentage of the chart total.

    The ``results`` page counts stored votes per known candidate, overall and by day, state, gender and age
    band. The ``electorate`` page counts registered IDs, overall and by state, gender, age band and turnout.
    """
    demographics = {
        "state": col("state"),
        "gender": col("gender"),
        "age_band": age_band(col("age")),
    }
    counts = count_votes_with_profiles(
        votes, voters, "age", "state", "gender", per=[vote_date()]
    )
    bars = _aggregate_by_axes(
        counts,
        F.sum("vote_count"),
        "votes",
        {"day": col("vote_date"), **demographics},
        "candidate_id",
    )
    candidate_names = get_candidate_profiles(candidates).select(
        "candidate_id", col("full_name").alias("candidate_name")
    )
    results = candidate_names.join(bars, "candidate_id", "left").fillna(
        {"figure": "votes", "amount": 0}
    )

    voted = votes.select("voter_id").distinct().withColumn("turnout", lit("voted"))
    registered_voters = join_by_voter(
        get_voter_profiles(voters, "age", "state", "gender"), voted, "left"
    )
    turnout = coalesce("turnout", lit("did not vote"))
    electorate = _aggregate_by_axes(
        registered_voters, count("*"), "voters", {"turnout": turnout, **demographics}
    )

    pages = results.withColumn("page", lit("results")).unionByName(
        electorate.withColumn("page", lit("electorate")), allowMissingColumns=True
    )
    figure_pct = percent_of_total("amount", "figure").alias("figure_pct")
    return pages.select(
        "page",
        "figure",
        "label",
        "candidate_id",
        "candidate_name",
        "amount",
        figure_pct,
    )


def _aggregate_by_axes(
    df: DataFrame,
    metric: Column,
    metric_name: str,
    axes: Mapping[str, Column],
    *series_columns: str,
) -> DataFrame:
    """Aggregate ``metric`` overall and along each axis. Only the small pre-aggregated result is exploded."""
    axis_columns = [column.cast("string").alias(axis) for axis, column in axes.items()]
    aggregated = df.groupBy(*series_columns, *axis_columns).agg(metric.alias("amount"))
    labels = {
        metric_name: lit(None),
        **{f"{metric_name}_by_{axis}": col(axis) for axis in axes},
    }
    bars = array(
        *[
            struct(lit(name).alias("figure"), label.alias("label"))
            for name, label in labels.items()
        ]
    )
    return (
        aggregated.select("*", inline(bars))
        .groupBy("figure", "label", *series_columns)
        .agg(F.sum("amount").alias("amount"))
    )

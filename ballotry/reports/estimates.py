"""Approximate aggregations using bounded-size sketches. None of them shuffles voter ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    xxhash64,
)

from ballotry.functions.shares import total
from ballotry.reports.electorate import vote_date
from ballotry.schemas import BYTES, DATE, LONG, TEXT, build_schema
from ballotry.session import cores
from ballotry.storage.tables import VersionedTable

DAILY_SKETCH_SCHEMA = build_schema(
    candidate_id=TEXT, vote_date=DATE, vote_count=LONG, voters=BYTES
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG2_REGISTERS = 14


def estimate_registered_by_state(voters: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct id counts per state, plus a total row that is always present."""
    state_sketches = voters.groupBy("state").agg(
        count("*").alias("row_count"), _hll_sketch("id").alias("voters")
    )
    per_state = state_sketches.select(
        lit("state").alias("grain"), "state", "row_count", hll_sketch_estimate("voters")
    )
    estimate = hll_sketch_estimate(hll_union_agg("voters"))
    overall = state_sketches.agg(
        lit("total"), lit(None), coalesce(F.sum("row_count"), lit(0)), estimate
    )
    return per_state.union(overall).toDF("grain", "state", "row_count", "approx_voters")


def daily_sketches_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table that :func:`store_daily_sketches` writes to."""
    return VersionedTable(spark, path, DAILY_SKETCH_SCHEMA)


def store_daily_sketches(votes: DataFrame, table: VersionedTable) -> None:
    """Write an HLL sketch of voter ids per date and candidate, overwriting only the dates present in ``votes``."""
    snapshot = table.current()
    sketches = votes.groupBy("candidate_id", vote_date()).agg(
        count("*").alias("vote_count"),
        _hll_sketch("voter_id").alias("voters"),
        lit(True).alias("fresh"),
    )
    combined = sketches.unionByName(snapshot.read().withColumn("fresh", lit(False)))
    flagged = combined.withColumn(
        "day_is_fresh", F.max("fresh").over(Window.partitionBy("vote_date"))
    )
    table.write(flagged.where("fresh = day_is_fresh"), based_on=snapshot)


def estimate_cumulative_voters(sketches: DataFrame) -> DataFrame:
    """Estimate each candidate's daily, rolling 7-day and cumulative distinct voters from the daily sketches."""
    date_window = Window.partitionBy("candidate_id").orderBy(unix_date("vote_date"))

    def estimate_voters_since(frame_start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("voters").over(
                date_window.rangeBetween(frame_start, Window.currentRow)
            )
        )

    return sketches.select(
        "candidate_id",
        "vote_date",
        "vote_count",
        hll_sketch_estimate("voters").alias("day_voters"),
        estimate_voters_since(-6).alias("week_voters"),
        estimate_voters_since(Window.unboundedPreceding).alias("total_voters"),
    )


def find_heavy_hitters(votes: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return the voter ids that account for at least ``1 / inverse_support`` of all votes.

    A frequent-items sketch yields at most ``2 * inverse_support`` ids, with no false negatives regardless of
    row order. A second scan counts the votes for each of these ids, and for all other ids as a single group.
    """
    # Build one sketch per core rather than per file, since a single task merges them.
    voter_ids = votes.select("voter_id").coalesce(cores(votes.sparkSession))
    sketch = voter_ids.freqItems(["voter_id"], support=1 / (2 * inverse_support))
    frequent_ids = broadcast(
        sketch.select(explode("voter_id_freqItems").alias("suspect"))
    )
    counts = (
        votes.join(frequent_ids, col("voter_id") == col("suspect"), "left")
        .groupBy(col("suspect").alias("voter_id"))
        .agg(count("*").alias("approx_votes"))
        .withColumn("total_votes", total("approx_votes"))
    )
    return counts.where(
        col("voter_id").isNotNull()
        & (col("approx_votes") * inverse_support >= col("total_votes"))
    )


def _hll_sketch(column: str) -> Column:
    # Hash first: the sketch skips empty strings, which are valid ids.
    return hll_sketch_agg(xxhash64(column), _LOG2_REGISTERS)

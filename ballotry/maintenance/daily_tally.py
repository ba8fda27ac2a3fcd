"""Vote counts per day and candidate, updated incrementally with each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ballotry.reports.electorate import vote_date
from ballotry.schemas import DATE, LONG, TEXT, TIME, build_schema
from ballotry.storage.tables import VersionedTable

DAILY_TALLY_SCHEMA = build_schema(
    vote_date=DATE, candidate_id=TEXT, vote_count=LONG, first_time=TIME, last_time=TIME
)


def daily_tally_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the tally table maintained by :func:`apply_load`."""
    return VersionedTable(spark, path, DAILY_TALLY_SCHEMA)


def apply_load(tally: VersionedTable, load_id: str, votes: DataFrame) -> bool:
    """Idempotently merge a load of votes into the tally. Return False if ``load_id`` was already applied.

    A load may span any dates. Only the load and the tally are read, and the new rows are committed atomically
    with the load id.
    """
    base_version = tally.current()
    if tally.has_label(load_id):
        return False
    increments = votes.select(
        vote_date(), "candidate_id", lit(1), "voting_time", "voting_time"
    )
    merged = (
        base_version.read()
        .union(increments)
        .groupBy("vote_date", "candidate_id")
        .agg(
            F.sum("vote_count").alias("vote_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )
    tally.write(merged, based_on=base_version, label=load_id)
    return True

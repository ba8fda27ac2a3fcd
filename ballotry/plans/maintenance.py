"""Maintenance jobs that run on copies of the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ballotry.ingest.archive import get_archive_table, flat_archive
from ballotry.maintenance import register
from ballotry.maintenance.erasure import UnderageErasureJob
from ballotry.maintenance.repair import cast_missing_votes
from ballotry.maintenance.sorting import build_key_index, write_sorted
from ballotry.plans.workspace import Workspace
from ballotry.schemas import STORE_TABLES, VOTES
from ballotry.sources.tables import (
    read_messages,
    read_repartitioned,
    read_table,
    read_tables,
)
from ballotry.storage.tables import Batch


def dedup_stored_voters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the voters table by ID, write the result, and read it back."""
    voters = register.deduplicate(read_table(spark, data_dir, "voters"))
    return Workspace(spark, "deduplicated", work_dir).write(voters, "voters")


def upsert_voters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's latest records into a copy of the voters table and return each row with its merge action."""
    table = register.register_table(
        spark, Workspace(spark, "upsert", work_dir).path("register")
    )
    register.copy_into_register(read_repartitioned(spark, data_dir, "voters"), table)
    register.merge_signups(read_messages(spark, data_dir), table)
    return table.read()


def voter_address_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the voter address history from the topic, write it, and read it back."""
    history = register.build_address_history(read_messages(spark, data_dir))
    return Workspace(spark, "history", work_dir).write(history, "addresses")


def append_missing_votes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append a vote for each adult without one to a copy of the votes table and return the new rows."""
    voters, candidates = read_tables(spark, data_dir, "voters", "candidates")
    store = Workspace(spark, "repair", work_dir).store(
        votes=read_repartitioned(spark, data_dir, "votes")
    )
    return store.table(VOTES).read_batch(cast_missing_votes(voters, candidates, store))


def sort_store_by_key(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the three tables sorted by key and return an index of the files containing each key."""
    workspace = Workspace(spark, "sorted", work_dir)
    indexes = [
        build_key_index(
            write_sorted(
                read_table(spark, data_dir, table.name),
                table,
                workspace.path(table.name),
            ),
            table,
        )
        for table in STORE_TABLES
    ]
    return reduce(DataFrame.union, indexes)


def erase_underage_people(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete minors from copies of the voters, votes and person archive, and report deleted and remaining rows per ID."""
    dfs_by_table = {
        name: read_repartitioned(spark, data_dir, name) for name in ("voters", "votes")
    }
    store = Workspace(spark, "erasure", work_dir).store(**dfs_by_table)
    erasure_job = UnderageErasureJob(store)
    get_archive_table(store).append(
        flat_archive(read_messages(spark, data_dir)), Batch("load", 0)
    )
    erasure_job.run()
    return erasure_job.account()

"""Dashboard tables, refreshed incrementally in the store's database so SQL clients can query them by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from ballotry.functions.shares import place
from ballotry.functions.times import HOUR, time_bucket_start
from ballotry.operators.lookup import dimension_join, semi_join
from ballotry.reports.dashboard import extract_table, refresh_extract
from ballotry.reports.electorate import (
    PROFILE_COLUMNS,
    get_candidate_profiles,
    sum_vote_counts,
    count_votes,
    get_voter_profiles,
)
from ballotry.schemas import CANDIDATES, LONG, TEXT, TIME, VOTERS, VOTES, build_schema
from ballotry.storage.catalog import CatalogTable
from ballotry.storage.scratch import materialize
from ballotry.storage.store import ParquetStore
from ballotry.storage.tables import VersionedTable

LEADERBOARD_SCHEMA = build_schema(
    candidate_id=TEXT, full_name=TEXT, vote_count=LONG, place=LONG
)
TURNOUT_SCHEMA = build_schema(hour_start=TIME, candidate_id=TEXT, vote_count=LONG)

_SOURCE_FILE_SCHEMA = build_schema(table_name=TEXT, part=TEXT, file=TEXT)


def refresh_dashboard(store: ParquetStore) -> list[str]:
    """Refresh the ``extract``, ``turnout`` and ``leaderboard`` tables and return the rewritten dates.

    A date partition is rewritten if its votes have changed, or if a new voter record changes the profile joined
    to one of them. Readers see the old version of a partition until the new one is complete. Source files are
    marked as processed only at the end, so the next refresh recovers from a failed one.
    """
    store.create()
    extract = extract_table(store)
    leaderboard = store.derived_table("leaderboard", LEADERBOARD_SCHEMA)
    turnout = store.derived_table(
        "turnout", TURNOUT_SCHEMA, by_date=("vote_date", "hour_start")
    )
    processed_files = VersionedTable(
        store.spark, (store.folder / "_dashboard").path, _SOURCE_FILE_SCHEMA
    )
    # List files before reading any rows, so a file that arrives mid-refresh is picked up by the next one.
    files = materialize(_list_source_files(store), "store-files")
    sources = {
        table.name: store.table(table).read_with_files()
        for table in (VOTERS, CANDIDATES)
    }

    stale_dates = _find_stale_dates(
        files, processed_files.read(), sources["voters"], extract
    )
    if stale_dates:
        votes = store.table(VOTES).read_parts(stale_dates)
        voters = semi_join(
            sources["voters"], votes.select(col("voter_id").alias("id")).distinct()
        )
        refresh_extract(votes, voters, sources["candidates"], extract, stale_dates)
        hour_start = time_bucket_start(col("voting_time"), HOUR).alias("hour_start")
        turnout.replace(count_votes(votes, hour_start, "candidate_id"), stale_dates)
    totals = sum_vote_counts(turnout.read(), "candidate_id")
    counts = (
        get_candidate_profiles(sources["candidates"])
        .join(totals, "candidate_id", "left")
        .fillna({"vote_count": 0})
    )
    leaderboard.replace(counts.withColumn("place", place("vote_count")))
    processed_files.write(files)
    return stale_dates


def _list_source_files(store: ParquetStore) -> DataFrame:
    files = {table.name: store.table(table).files() for table in (VOTES, VOTERS)}
    # A new candidates file invalidates every date, so ignore empty ones.
    files[CANDIDATES.name] = store.table(CANDIDATES).read_with_files()
    listings = [
        df.select(lit(name).alias("table_name"), "part", "file")
        for name, df in files.items()
    ]
    return reduce(DataFrame.union, listings).distinct()


def _find_stale_dates(
    files: DataFrame,
    processed_files: DataFrame,
    voters: DataFrame,
    extract: CatalogTable,
) -> list[str]:
    all_files = files.withColumn("is_new", lit(True)).union(
        processed_files.withColumn("is_new", lit(False))
    )
    changed_files = all_files.groupBy(*_SOURCE_FILE_SCHEMA.names).agg(
        F.max("is_new").alias("is_new"), count("*").alias("sides")
    )
    changed_files = changed_files.where("sides = 1")
    # Safe to collect: at most two rows per date.
    changes = changed_files.select("table_name", "is_new", "part").distinct().collect()
    stale_dates = {change.part for change in changes if change.table_name == "votes"}
    dimension_changes = {
        change[:2] for change in changes if change.table_name != "votes"
    }
    remaining_dates = set(extract.parts()) - stale_dates
    if remaining_dates and dimension_changes == {("voters", True)}:
        new_files = changed_files.where("table_name = 'voters'").select("file")
        ids = materialize(
            semi_join(voters.select("id", "file"), new_files).select("id").distinct(),
            "new-voters",
        )
        stale_dates |= _find_dates_with_changed_profiles(
            extract,
            remaining_dates,
            get_voter_profiles(semi_join(voters, ids), *PROFILE_COLUMNS),
        )
    elif dimension_changes:
        stale_dates |= remaining_dates
    return sorted(stale_dates)


def _find_dates_with_changed_profiles(
    extract: CatalogTable, dates: set[str], profiles: DataFrame
) -> set[str]:
    current_profiles = materialize(
        profiles.select("voter_id", struct(*PROFILE_COLUMNS).alias("current")),
        "profiles",
    )
    joined = dimension_join(
        extract.read_parts(dates), current_profiles, ["voter_id"]
    ).where(col("current").isNotNull())
    stale_rows = joined.where(
        ~col("registered") | (struct(*PROFILE_COLUMNS) != col("current"))
    )
    return {
        date
        for (date,) in stale_rows.select(extract.part_of_row()).distinct().collect()
    }

"""Erase underage voters from the store and its topic archive."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    when,
)

from ballotry.functions.persons import MIN_VOTER_AGE
from ballotry.ingest.archive import get_archive_table
from ballotry.operators.lookup import anti_join, is_small, semi_join
from ballotry.schemas import LONG, TEXT, VOTERS, VOTES, build_schema
from ballotry.session import create_local_df
from ballotry.storage.folders import Folder
from ballotry.storage.scratch import materialize
from ballotry.storage.store import ParquetStore
from ballotry.storage.tables import Batch, read_folders

ERASURE_LOG_SCHEMA = build_schema(
    voter_id=TEXT, table_name=TEXT, part=TEXT, removed_rows=LONG
)
RESIDUAL_FILE_SCHEMA = build_schema(table_name=TEXT, file_path=TEXT, erased_rows=LONG)

_FOLDER_SCHEMA = build_schema(table_name=TEXT, part=TEXT, uri=TEXT)
_AGE_COLUMNS = {"voters": "age", "archive": "dob_age"}
_RUN_ID = "underage"


class UnderageErasureJob:
    """Delete all rows for ids whose maximum known age across voters and the archive is 18 or under.

    Deletions are first recorded in the store's ``erasure_log`` table, which acts as a write-ahead log. An interrupted
    run resumes from the log, because the rows that identified an id as underage may already have been deleted.
    """

    def __init__(self, store: ParquetStore):
        store.create()
        self._log = store.derived_table("erasure_log", ERASURE_LOG_SCHEMA)
        self._residue = store.derived_table("erasure_residue", RESIDUAL_FILE_SCHEMA)
        self._finished = self._log.folder / "_finished"
        self._tables = {
            "voters": (store.table(VOTERS), "id"),
            "votes": (store.table(VOTES), "voter_id"),
            "archive": (get_archive_table(store), "login_uuid"),
        }

    def run(self) -> None:
        """Resume any interrupted run, then erase the remaining underage ids. Only affected partitions are rewritten."""
        last_batch_number = self._log.last_batch(_RUN_ID)
        if last_batch_number > self._finished.highest_number():
            self._carry_out(Batch(_RUN_ID, last_batch_number))
        batch = Batch(_RUN_ID, last_batch_number + 1)
        folders_by_table = {
            name: table.current_folders(table.parts())
            for name, (table, _) in self._tables.items()
        }
        # Snapshot usage before the scan so that folders with concurrent appends are detected as changed.
        usage_snapshot = {
            folder.path: folder.usage()
            for folders in folders_by_table.values()
            for folder in folders
        }
        matches = self._search(folders_by_table)
        self._log.append(self._removals(matches), batch)
        self._carry_out(batch)
        self._residue.replace(self._superseded_files(matches, usage_snapshot))

    def log(self) -> DataFrame:
        """Return deleted row counts per id, table and partition (``ERASURE_LOG_SCHEMA``). Nothing else is logged."""
        return self._log.read()

    def residue(self) -> DataFrame:
        """Return the superseded files that still contain erased rows (``RESIDUAL_FILE_SCHEMA``).

        No table references these files, and the caller should delete them.
        """
        return self._residue.read()

    def account(self) -> DataFrame:
        """Return the ``erased`` flag, deleted row count and per-table row counts for every id ever stored."""
        count_columns = {
            "voters": "voter_rows",
            "votes": "vote_rows",
            "archive": "archive_rows",
        }
        counts = [
            self.log()
            .select("voter_id", lit("removed_rows"), "removed_rows")
            .toDF("voter_id", "column", "n")
        ]
        for name, (table, key) in self._tables.items():
            counts.append(table.read().select(key, lit(count_columns[name]), lit(1)))
        metrics = ["removed_rows", *count_columns.values()]
        sums = [
            F.sum(when(col("column") == name, col("n")).otherwise(0)).alias(name)
            for name in metrics
        ]
        totals = (
            reduce(DataFrame.union, counts)
            .where(col("voter_id").isNotNull())
            .groupBy("voter_id")
            .agg(*sums)
        )
        return totals.select(
            "voter_id", (col("removed_rows") > 0).alias("erased"), *metrics
        )

    def _search(self, folders_by_table: dict[str, list[Folder]]) -> DataFrame:
        """Return the per-file ``row_count`` and maximum ``age`` of ids with an underage record or a prior erasure."""
        table_dfs = []
        for name, (table, key) in self._tables.items():
            if folders_by_table[name]:
                df = read_folders(table.spark, folders_by_table[name], table.schema)
                age = _AGE_COLUMNS.get(name, lit(None).cast("int"))
                df = df.select(
                    key, lit(name), table.part_of_row(), "_metadata.file_name", age
                )
                table_dfs.append(
                    df.toDF("voter_id", "table_name", "part", "file_name", "age")
                )
        underage_ids = (
            reduce(DataFrame.union, table_dfs)
            .where(col("age") < MIN_VOTER_AGE)
            .select("voter_id")
        )
        ids = materialize(
            underage_ids.union(self.log().select("voter_id")).distinct(),
            "possible-minors",
        )
        can_broadcast = is_small(ids)
        matches = reduce(
            DataFrame.union, [semi_join(df, ids, can_broadcast) for df in table_dfs]
        )
        per_file = matches.groupBy("voter_id", "table_name", "part", "file_name")
        return materialize(
            per_file.agg(count("*").alias("row_count"), F.max("age").alias("age")),
            "found",
        )

    def _removals(self, matches: DataFrame) -> DataFrame:
        aggregations = F.sum("row_count").alias("removed_rows"), F.max("age").alias(
            "age"
        )
        per_partition = matches.groupBy("voter_id", "table_name", "part").agg(
            *aggregations
        )
        with_max_age = per_partition.withColumn(
            "age", F.max("age").over(Window.partitionBy("voter_id"))
        )
        return with_max_age.where(col("age") < MIN_VOTER_AGE).select(
            *ERASURE_LOG_SCHEMA.names
        )

    def _carry_out(self, batch: Batch) -> None:
        deletions = self._log.read_batch(batch)
        # Safe to collect: each table has at most one partition name per date.
        partitions = dict(
            deletions.groupBy("table_name").agg(collect_set("part")).collect()
        )
        ids = materialize(deletions.select("voter_id").distinct(), "minors")
        can_broadcast = is_small(ids)
        for name, (table, key) in self._tables.items():
            table.finish_rewrites()
            table.rewrite(
                sorted(partitions.get(name, [])),
                partial(anti_join, unwanted=ids.toDF(key), small=can_broadcast),
            )
        (self._finished / batch.batch_id).create()

    def _superseded_files(
        self, matches: DataFrame, usage_snapshot: dict[str, tuple[int, int]]
    ) -> DataFrame:
        """Count the erased rows in each superseded file (``RESIDUAL_FILE_SCHEMA``).

        Folders unchanged since ``usage_snapshot`` reuse the counts in ``matches`` instead of being rescanned.
        """
        erased_ids = self.log().select("voter_id").distinct()
        can_broadcast = is_small(erased_ids)
        unchanged_folders, counts = [], []
        for name, (table, key) in self._tables.items():
            folders_to_scan = []
            for folder in table.superseded():
                if usage_snapshot.get(folder.path) == folder.usage():
                    unchanged_folders.append(
                        {
                            "table_name": name,
                            "part": folder.path.split("/")[-2],
                            "uri": folder.uri(),
                        }
                    )
                else:
                    folders_to_scan.append(folder)
            if folders_to_scan:
                df = read_folders(table.spark, folders_to_scan, table.schema)
                files = semi_join(
                    df.select(col(key).alias("voter_id"), "_metadata.file_path"),
                    erased_ids,
                    can_broadcast,
                )
                counts.append(files.groupBy(lit(name), "file_path").count())
        # Safe to broadcast: at most one row per table and date.
        folders = broadcast(
            create_local_df(self._log.spark, unchanged_folders, _FOLDER_SCHEMA)
        )
        files = semi_join(matches, erased_ids, can_broadcast).join(
            folders, ["table_name", "part"]
        )
        counts.append(
            files.groupBy("table_name", concat_ws("/", "uri", "file_name")).sum(
                "row_count"
            )
        )
        return reduce(DataFrame.union, counts).toDF(*RESIDUAL_FILE_SCHEMA.names)

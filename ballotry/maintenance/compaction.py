"""Small-file compaction for the votes table. The stream writes 2,880 batches a day at the default interval."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from ballotry.session import session_options
from ballotry.storage.catalog import APPEND_PREFIX, UNDATED, CatalogTable
from ballotry.storage.folders import Folder

DEFAULT_FILE_BYTES = 128 << 20


def compact_closed_days(
    votes: CatalogTable, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> list[date]:
    """Compact small files in every date partition except the latest, and return the rewritten dates.

    A compacted partition is skipped until late-arriving votes add enough files to it. Concurrent appends are safe,
    and each partition is rewritten atomically. Partitions are selected without reading any rows. Replaced files
    remain on disk, in the folders listed by ``votes.superseded()``.
    """
    votes.finish_rewrites()
    closed_days = [partition for partition in votes.parts() if partition != UNDATED][
        :-1
    ]
    days_to_compact = [
        day
        for day in closed_days
        if _needs_compaction(votes.current(day), target_file_bytes)
    ]
    # Spark bin-packs a day's files into tasks of the target size and each task writes one file, avoiding a shuffle.
    bin_packing_options = {
        "spark.sql.files.maxPartitionBytes": str(target_file_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_options(votes.spark, bin_packing_options):
        votes.rewrite(days_to_compact, lambda df: df)
    return [date.fromisoformat(day) for day in days_to_compact]


def describe_date_partitions(votes: CatalogTable) -> DataFrame:
    """Return each date's ``closed`` flag, time range, and row, voter and file counts, read through the SQL catalog."""
    stats = (
        votes.spark.table(votes.name)
        .groupBy("vote_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("voter_id").alias("distinct_voters"),
            F.min("voting_time").alias("first_time"),
            F.max("voting_time").alias("last_time"),
            count_distinct("_metadata.file_path").alias("files"),
        )
    )
    return stats.select(
        "vote_date",
        expr("vote_date < max(vote_date) OVER () AS closed"),
        *stats.columns[1:],
    )


def _needs_compaction(partition_folder: Folder, target_file_bytes: int) -> bool:
    """Return whether the partition has appended files and compaction would at least halve its file count."""
    if not partition_folder.count(f"{APPEND_PREFIX}*"):
        return False
    return partition_folder.count("*.parquet") >= 2 * math.ceil(
        partition_folder.usage()[1] / target_file_bytes
    )

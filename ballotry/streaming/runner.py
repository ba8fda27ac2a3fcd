"""Helpers for starting streaming queries: triggers, state store options and checkpoint validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from ballotry.session import cores, is_local, session_options, get_shuffle_partitions
from ballotry.storage.folders import Folder

DEFAULT_INTERVAL = "30 seconds"
ZERO_INTERVAL = "0 seconds"
# Pass as the interval to use the availableNow trigger: process all available data in one or more batches, then stop.
UNTIL_CAUGHT_UP = "until caught up"

# For jobs that cache a shuffled batch: lets AQE coalesce the shuffle partitions of a small batch.
ADAPTIVE_CACHE_OPTIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Set to true to apply the options below to checkpoints on a mounted path, where Hadoop already writes a checksum
# for every file and the default checkpoint file manager spawns several processes per rename.
PLAIN_CHECKPOINTS = "spark.ballotry.plainCheckpoints"
_MOUNTED_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class CheckpointMismatchError(RuntimeError):
    """Raised when the sink contains batches that are not recorded in the checkpoint."""


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str,
    last_batch_id: int,
    output_mode: str = "append",
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch. ``options`` apply to this query only.

    ``last_batch_id`` is the last batch id written to the sink, or -1. If the checkpoint is behind it, the query
    fails to start, because new batches would reuse existing ids and be mistaken for replays.
    """
    spark = stream_df.sparkSession
    folder = Folder(spark, checkpoint)
    if last_batch_id > (folder / "offsets").highest_number():
        raise CheckpointMismatchError(
            f"Batches up to {last_batch_id} are stored, but the checkpoint {checkpoint} does not know them. "
            "Restore the checkpoint, or start under a new run id or with a new output."
        )
    trigger = (
        {"availableNow": True}
        if interval == UNTIL_CAUGHT_UP
        else {"processingTime": interval}
    )
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    defaults = (
        _MOUNTED_CHECKPOINT_OPTIONS
        if spark.conf.get(PLAIN_CHECKPOINTS, "") == "true" and folder.is_mounted()
        else {}
    )
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with session_options(spark, {**unset_defaults, **(options or {})}):
        return writer.option("checkpointLocation", checkpoint).start()


def start_stateful(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str,
    last_batch_id: int,
    options: Mapping[str, str],
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a stateful query with :func:`start_stream`, skipping ``write_batch`` for batches already written."""

    def write_batch_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > last_batch_id:
            write_batch(batch_df, batch_id)
        else:
            # The state store only commits once the batch is fully evaluated, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()

    return start_stream(
        stream_df,
        write_batch_if_new,
        checkpoint,
        interval,
        last_batch_id,
        output_mode,
        options,
    )


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch start time as ``batch_time``. It is checkpointed, so it is stable across replays."""
    return stream_df.withColumn("batch_time", current_timestamp())


def small_state_options(spark: SparkSession) -> dict[str, str]:
    """Return options for state that grows only with the time range. Each state partition writes a file per batch."""
    return {
        "spark.sql.shuffle.partitions": str(max(2, get_shuffle_partitions(spark) // 50))
    }


def large_state_options(spark: SparkSession) -> dict[str, str]:
    """Return options for state that grows with data volume: off-heap RocksDB with changelog checkpointing."""
    num_partitions = get_shuffle_partitions(spark)
    if is_local(spark):
        num_partitions = min(num_partitions, cores(spark))
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

"""Helpers for streaming Parquet files and repartitioning scans to use all cores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ballotry.session import cores
from ballotry.storage.folders import Folder

# Typical size of a Parquet row group and of a Spark input split.
SPLIT_BYTES = 128 << 20
# Spark's default minimum split size.
_MIN_SPLIT_BYTES = 4 << 20
# Below this compressed size, parsing the documents is faster than launching another task.
_MIN_TASK_BYTES = 512 << 10
# Disables the batch size limit, for an input that must be fully read before another is processed.
UNLIMITED_BATCH_BYTES = 1 << 62


def file_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their age."""
    # By default Spark skips a file that is a week older than the newest one it has seen.
    return spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size limit in bytes: one input split per core."""
    return cores(spark) * SPLIT_BYTES


def stream_files(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet file at ``path``, or all existing and new files under it.

    Each micro-batch reads whole files, oldest first, up to ``batch_bytes``. Spark partitions each batch separately.
    """
    reader = file_stream_reader(spark, schema).option(
        "maxBytesPerTrigger", batch_bytes or default_batch_bytes(spark)
    )
    # A file stream only accepts a single-file path if it is written as a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def repartition_for_parallelism(
    rows: DataFrame, source: Folder, key: Sequence[str] = ()
) -> DataFrame:
    """Repartition ``rows`` if scanning ``source`` would reach at most half the target parallelism.

    Spark splits Parquet by compressed size and never within a row group, which is too coarse for CPU-heavy
    work such as parsing. Rows are hash partitioned by their unique ``key``, or round-robin if none is given.
    A source with a file or a full split per core is left unchanged, so at most one split per core is shuffled.
    """
    num_files, size_bytes = source.usage()
    target_partitions = min(cores(source.spark), size_bytes // _MIN_TASK_BYTES)
    threshold = target_partitions // 2
    if max(num_files, size_bytes // SPLIT_BYTES, 1) > threshold:
        return rows
    if (
        num_files + size_bytes // _MIN_SPLIT_BYTES > threshold
        and _count_nonempty_splits(source, rows.schema) > threshold
    ):
        return rows
    return rows.repartition(target_partitions, *key)


def repartition_batch(batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a micro-batch like :func:`repartition_for_parallelism`, using its own size and partition count."""
    execution = batch._jdf.queryExecution()
    size_bytes = int(str(execution.optimizedPlan().stats().sizeInBytes()))
    target_partitions = min(cores(batch.sparkSession), size_bytes // _MIN_TASK_BYTES)
    return (
        batch.repartition(target_partitions, *key)
        if 0 < execution.toRdd().getNumPartitions() <= target_partitions // 2
        else batch
    )


def _count_nonempty_splits(source: Folder, schema: StructType) -> int:
    """Count the input splits that contain rows, reading only the Parquet footers."""
    scan = source.spark.read.schema(schema).parquet(
        source.path, recursiveFileLookup=True
    )
    return scan.select(spark_partition_id()).distinct().count()

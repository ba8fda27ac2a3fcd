"""Replay a static table in place as a stream of micro-batches.

A file stream reads whole files in modification time order. When that is too coarse or the wrong order,
a stream of small manifests selects the rows for each batch. The data is never copied.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor
from pyspark.sql.types import StructType

from ballotry.schemas import LONG, build_schema
from ballotry.sources.files import default_batch_bytes, file_stream_reader, stream_files
from ballotry.storage.folders import Folder


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    checkpoint: str,
    target_batches: int = 3,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the table at ``path`` in about ``target_batches`` batches, or more to keep each within ``batch_bytes``."""
    num_files, size_bytes = Folder(spark, path).usage()
    num_batches = max(
        target_batches,
        math.ceil(size_bytes / (batch_bytes or default_batch_bytes(spark))),
    )
    if num_files > target_batches:
        return stream_files(spark, path, schema, size_bytes // num_batches)
    manifest_dir = Folder(spark, checkpoint) / "slices"
    if not manifest_dir.exists():
        write_batch_manifests(
            manifest_dir, [{"_slice": index} for index in range(num_batches)]
        )
    df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    row_index = col("_metadata.row_index")
    max_file_rows = (df.agg(F.max(row_index)).first()[0] or 0) + 1
    sliced = df.withColumn(
        "_slice", floor(row_index * manifest_dir.count("[0-9]*") / max_file_rows)
    )
    return sliced.join(
        broadcast(stream_batch_manifests(manifest_dir, build_schema(_slice=LONG))),
        "_slice",
    ).select(*schema.names)


def write_batch_manifests(
    folder: Folder, manifests: Sequence[Mapping[str, object]]
) -> None:
    """Atomically create ``folder`` with one file per batch manifest."""
    with folder.written_atomically() as staging_dir:
        staging_dir.create()
        for batch_number, manifest in enumerate(manifests, 1):
            staging_dir.write_note(str(batch_number), manifest)
            (staging_dir / batch_number).set_time(1000 * batch_number)


def stream_batch_manifests(folder: Folder, schema: StructType) -> DataFrame:
    """Stream the manifests in order, one per micro-batch."""
    return (
        file_stream_reader(folder.spark, schema)
        .option("maxFilesPerTrigger", 1)
        .json(folder.path)
    )

"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ballotry.session import is_local
from ballotry.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path under ``spark.checkpoint.dir`` that is cleaned up when the application exits."""
    checkpoint_root = _get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_root)
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = (
            Folder(spark, checkpoint_root)
            .absolute()
            .create_temporary_child("ballotry")
            .path
        )
    return Folder(spark, _scratch_roots[cache_key]) / f"{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_if_absent(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet unless it already exists, then read the stored table."""
    if not folder.exists():
        with folder.written_atomically() as temp_dir:
            df.write.parquet(temp_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to scratch storage."""
    return write_table(df, scratch_folder(df.sparkSession, label).path, compression)


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and its row count."""
    materialized_df = materialize(df, label)
    return materialized_df, materialized_df.count()


def _get_checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"

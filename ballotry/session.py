"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HOT_GROUP_ROWS = "spark.ballotry.hotGroupRows"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Every micro-batch rebuilds the same plans. To keep that cheap, skip per-column call site capture,
    # and cache generated classes and share them across streaming sessions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. Every job can also run on a caller-provided session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(options or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the whole application runs on one machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM and therefore share its memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a skewed key is split across tasks. This never affects results."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "25000"))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set runtime options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )

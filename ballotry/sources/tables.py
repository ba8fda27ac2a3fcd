"""Readers for a data directory with one Parquet file or directory per table, named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ballotry import schemas
from ballotry.sources.files import repartition_for_parallelism
from ballotry.storage.folders import Folder
from ballotry.storage.store import Store

TABLE_SCHEMAS = {
    "api_replies": schemas.REPLY_SCHEMA,
    "voter_messages": schemas.MESSAGE_SCHEMA,
    "send_receipts": schemas.RECEIPT_SCHEMA,
    "checkpoint_offsets": schemas.CONSUMER_OFFSET_SCHEMA,
    "voters": schemas.VOTER_SCHEMA,
    "votes": schemas.VOTE_SCHEMA,
    "candidates": schemas.CANDIDATE_SCHEMA,
    "partial_candidates": schemas.CANDIDATE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    if isinstance(data_dir, Store):
        raise ValueError(f"This plan needs the files of {name} in a data folder")
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | Store, name: str) -> DataFrame:
    """Read a table with its declared schema. ``data_dir`` may also be a store, whose three tables are read in place."""
    if isinstance(data_dir, Store):
        tables = {table.name: table for table in schemas.STORE_TABLES}
        if name not in tables:
            raise ValueError(f"A store has no table {name}")
        return data_dir.read(tables[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: Sequence[str] = ()
) -> DataFrame:
    """Read a table with enough partitions for expensive per-row work; see :func:`repartition_for_parallelism`."""
    df = read_table(spark, data_dir, name)
    if isinstance(data_dir, Store):
        return df
    return repartition_for_parallelism(
        df, Folder(spark, table_path(data_dir, name)), key
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``voter_messages``, repartitioned as needed for jobs that process every document."""
    return read_repartitioned(spark, data_dir, "voter_messages", schemas.MESSAGE_KEY)


def read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``api_replies``, repartitioned as needed for jobs that process every document."""
    return read_repartitioned(spark, data_dir, "api_replies", ["reply_id"])

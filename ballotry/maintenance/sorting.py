"""Write copies of the store's tables ordered by sort key, so that a lookup by id reads a single file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, split_part, xxhash64

from ballotry.schemas import StoreTable


def write_sorted(
    df: DataFrame, table: StoreTable, path: str, files: int | None = None
) -> DataFrame:
    """Write a Parquet-backed DataFrame to a new ``path``, in ascending key order within and across numbered files.

    ``files`` sets the output file count; if omitted, Spark chooses it. Returns the output read back from ``path``.
    """
    # Salt by source file and row index, which differ even for exact duplicates, so a skewed key can span files.
    # Unlike a random salt, this is deterministic across task retries.
    metadata = df.metadataColumn("_metadata")
    salted = df.withColumn(
        "_tie", xxhash64(metadata["file_path"], metadata["row_index"])
    )
    partitioned = salted.repartitionByRange(
        *([files] if files else []), *table.sort_key, "_tie"
    )
    partitioned.drop("_tie").sortWithinPartitions(*table.sort_key).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_key_index(sorted_df: DataFrame, table: StoreTable) -> DataFrame:
    """Return the row count and first and last file number for each key in the output of :func:`write_sorted`."""
    first_key, second_key = [*map(col, table.sort_key), lit("")][:2]
    file_number = split_part(
        sorted_df.metadataColumn("_metadata")["file_name"], lit("-"), lit(2)
    ).cast("int")
    keys = sorted_df.select(
        first_key.alias("first_key"),
        second_key.alias("second_key"),
        file_number.alias("file"),
    )
    return (
        keys.groupBy("first_key", "second_key")
        .agg(
            count("*").alias("row_count"),
            F.min("file").alias("first_file"),
            F.max("file").alias("last_file"),
        )
        .select(lit(table.name).alias("table_name"), "*")
    )

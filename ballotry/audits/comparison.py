"""Checking a copy of a table, such as a refilled or migrated store, against its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when


def row_differences(
    source: DataFrame, copy: DataFrame, key: Sequence[str]
) -> DataFrame:
    """One row per ``key`` whose rows are not the same in both tables; repeats count and nulls are equal.

    ``missing_rows`` are in the source only and ``extra_rows`` in the copy only. The ``finding`` is ``absent``
    or ``unexpected`` for a key that one side lacks, else ``fewer_rows``, ``more_rows`` or ``altered``.
    The tables meet in one aggregation, where a join on a repeated key would multiply their rows.
    """
    both = source.withColumn("_copied", lit(False)).unionByName(
        copy.withColumn("_copied", lit(True))
    )
    different_rows = both.groupBy(*source.columns).agg(
        count_if(~col("_copied")).alias("source_rows"),
        count_if("_copied").alias("copy_rows"),
    )
    shortfall = col("source_rows") - col("copy_rows")
    keys = different_rows.groupBy(*key).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("copy_rows").alias("copy_rows"),
        F.sum(greatest(shortfall, lit(0))).alias("missing_rows"),
        F.sum(greatest(-shortfall, lit(0))).alias("extra_rows"),
    )
    finding = (
        when(col("copy_rows") == 0, "absent")
        .when(col("source_rows") == 0, "unexpected")
        .when(col("extra_rows") == 0, "fewer_rows")
        .when(col("missing_rows") == 0, "more_rows")
        .otherwise("altered")
    )
    return keys.where(col("missing_rows") + col("extra_rows") > 0).withColumn(
        "finding", finding
    )

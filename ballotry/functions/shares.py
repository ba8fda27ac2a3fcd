"""Percentages and ranks within the groups of an aggregated report."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, try_divide


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return try_divide(numerator * 100.0, denominator)


def total(count_col: str, *partition_cols: str) -> Column:
    """Sum ``count_col`` over a window partitioned by ``partition_cols``."""
    return F.sum(count_col).over(Window.partitionBy(*partition_cols))


def percent_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return ``count_col`` as a percentage of its group's :func:`total`."""
    return percent(col(count_col), total(count_col, *partition_cols))


def place(count_col: str, *partition_cols: str) -> Column:
    """Rank the rows of each group by ``count_col`` descending. Ties share a rank and leave a gap after it."""
    return (
        rank()
        .over(Window.partitionBy(*partition_cols).orderBy(desc(count_col)))
        .cast("long")
    )

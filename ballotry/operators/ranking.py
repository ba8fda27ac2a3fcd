"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order_by``, with a 1-based rank in column ``place`` if given.

    Spark optimizes this pattern into a window group limit that each task applies before the shuffle (for counts
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles only a few rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("_place", row_number).where(col("_place") <= count)
    if place:
        top_rows = top_rows.withColumn(place, col("_place").cast("long"))
    return top_rows.drop("_place")

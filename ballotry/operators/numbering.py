"""Contiguous row numbering without a shuffle."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from ballotry.storage.scratch import materialize

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_BITS = 33


def number_rows(df: DataFrame, id_column: str) -> tuple[DataFrame, int]:
    """Return ``df`` numbered from 0 to n - 1, and the row count n. Sorted input is numbered in sort order.

    Ids are generated per partition and materialized, so a task retry cannot change them.
    Per-partition row counts then determine each partition's starting offset.
    """
    return _make_ids_contiguous(
        materialize(
            df.withColumn(id_column, monotonically_increasing_id()), "numbered"
        ),
        id_column,
    )


def number_in_passing(df: DataFrame, id_column: str) -> tuple[DataFrame, int]:
    """Number rows like :func:`number_rows` but skip materialization, for data that is about to be written anyway.

    This relies on partition sizes staying the same between the count and the write. The caller must verify that
    the output has n rows and no null ids, which together guarantee that the ids are contiguous.
    """
    return _make_ids_contiguous(
        df.withColumn(id_column, monotonically_increasing_id()), id_column
    )


def _make_ids_contiguous(df: DataFrame, id_column: str) -> tuple[DataFrame, int]:
    partition_id = shiftright(id_column, _ROW_INDEX_BITS).cast("int")
    sizes = dict(df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)), initial=0
        )
    )
    bounds = from_json(lit(json.dumps(offsets)), "array<bigint>")
    row_number = get(bounds, partition_id) + col(id_column).bitwiseAND(
        (1 << _ROW_INDEX_BITS) - 1
    )
    return (
        df.withColumn(
            id_column, when(row_number < get(bounds, partition_id + 1), row_number)
        ),
        offsets[-1],
    )

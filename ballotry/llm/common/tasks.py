"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.util import find_spec
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ballotry
from ballotry.storage.scratch import scratch_folder

Batches = Iterable[pa.RecordBatch]
# One array or list per output column.
Columns = Sequence

# Intermediate arrays are tens of times larger than the input slice and should roughly fit in the CPU cache.
SLICE_BYTES = 1 << 20

_shipped_app_ids: set[str] = set()


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long, :func:`sanitized_text` as ``text``, and ``extra_cols``."""
    return documents.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It may yield any number of column sets matching ``schema``."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def apply(group):
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the ``schema`` columns that ``func`` computes for each batch slice."""
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.fieldNames()

    def process_slices(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield [*batch.select(passthrough_cols).columns, *func(batch)]

    return map_partitions(
        df, process_slices, f"{passthrough_schema.toNullable().toDDL()}, {schema}"
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` on row boundaries into slices of at most ``size`` bytes of ``column``, plus one row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1)).tolist()
        for start, stop in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application, unless they can already import it."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped_app_ids and not _workers_have_library(spark):
        package_dir = Path(ballotry.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = scratch_folder(spark, "library")
        folder.write_file("ballotry-tasks.zip", buffer.getvalue())
        sc.addPyFile((folder / "ballotry-tasks.zip").path)
    _shipped_app_ids.add(sc.applicationId)


def _workers_have_library(spark: SparkSession) -> bool:
    def yield_if_importable(batches):
        yield from (batch for batch in batches if find_spec("ballotry"))

    return bool(
        spark.range(1, numPartitions=1)
        .mapInArrow(yield_if_importable, "id long")
        .collect()
    )


def _prepare_arrow_task(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return spark_schema, to_arrow_schema(
        spark_schema, prefers_large_types=use_large_types
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)

"""Parquet-backed working tables for streaming and batch jobs, with writes that are safe to retry."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from ballotry.operators.ranking import top_n_per_group
from ballotry.schemas import LONG, TEXT, build_schema
from ballotry.session import create_local_df
from ballotry.sources.files import stream_files
from ballotry.storage.folders import Folder, VersionedFolder

BATCH_SCHEMA = build_schema(run_id=TEXT, batch_id=LONG)


@dataclass(frozen=True)
class Batch:
    """Identifies a single append by its run id and batch id."""

    run_id: str
    batch_id: int

    def __post_init__(self) -> None:
        validate_run_id(self.run_id)

    @classmethod
    def one_off(cls, prefix: str) -> Batch:
        """Create a batch with a unique run id, for jobs that detect missing rows themselves."""
        return cls(f"{prefix}-{uuid.uuid4().hex}", 0)

    @classmethod
    def of_date(cls, run_id: str, run_date: date) -> Batch:
        """Create the batch for a daily job, using YYYYMMDD as the batch id."""
        return cls(run_id, int(f"{run_date:%Y%m%d}"))

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"run_id": lit(self.run_id), "batch_id": lit(self.batch_id).cast("long")}
        )


def validate_run_id(run_id: str) -> str:
    """Validate that a run id is safe to use in folder names and SQL literals, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,127}", run_id):
        raise ValueError(
            f"A run id is up to 128 letters, digits, '_', '.' or '-'; got {run_id!r}"
        )
    return run_id


class BatchTable:
    """An append-only table with one folder per batch. Appends are idempotent per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.folder = Folder(spark, path)
        self.schema = schema

    def has(self, batch: Batch) -> bool:
        return self._folder_of(batch).exists()

    def last_batch(self, run_id: str) -> int:
        """Return the highest batch id written for a run, or -1 if there is none."""
        return (self.folder / validate_run_id(run_id)).highest_number()

    def append(self, df: DataFrame, batch: Batch) -> None:
        if not self.has(batch):
            with self._folder_of(batch).written_atomically() as staging_folder:
                batch.stamp(df).write.parquet(staging_folder.path)

    def read(self) -> DataFrame:
        """Read all rows, including their ``run_id`` and ``batch_id``."""
        return self._read([self.folder] if self.folder.exists() else [])

    def read_batches(self, *batches: Batch) -> DataFrame:
        """Read the given batches, including ``run_id`` and ``batch_id``, without listing the rest of the table."""
        return self._read([self._folder_of(batch) for batch in batches])

    def read_batch(self, batch: Batch) -> DataFrame:
        return self.read_batches(batch).select(*self.schema.names)

    def size(self, batch: Batch) -> int:
        """Return the size of a stored batch in bytes."""
        return self._folder_of(batch).usage()[1]

    def stream(self) -> DataFrame:
        """Read all existing and future batches as a stream."""
        return stream_files(self.folder.spark, self.folder.create().path, self.schema)

    def _read(self, folders: Sequence[Folder]) -> DataFrame:
        return read_folders(
            self.folder.spark, folders, build_schema(self.schema, BATCH_SCHEMA)
        )

    def _folder_of(self, batch: Batch) -> Folder:
        return self.folder / batch.run_id / batch.batch_id


def read_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: StructType
) -> DataFrame:
    """Recursively read the Parquet files under ``folders``, or return an empty DataFrame if none are given."""
    if not folders:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(
        *[folder.path for folder in folders], recursiveFileLookup=True
    )


class KeyedTable:
    """A merge-on-read table for upserts from a single stream. Reads return the latest row per key.

    Each batch writes only its changed rows. Changes are compacted into a snapshot once they reach the size of the
    previous one or a maximum batch count. Amortized write cost is therefore proportional to the batch size, and
    read cost to the table size, regardless of history length.
    """

    _CHANGES, _SNAPSHOTS = "changes", "snapshots"
    _FEWEST_FOLDED, _MOST_FOLDED = 8, 256

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self._batches = BatchTable(spark, path, schema)
        self._key = key

    def last_batch(self) -> int:
        return self._batches.last_batch(self._CHANGES)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._batches.append(
            df.select(*self._batches.schema.names), Batch(self._CHANGES, batch_id)
        )
        if (batch_id + 1) % self._FEWEST_FOLDED:
            return
        base, *changes = self._live_batches(batch_id)
        if len(changes) >= self._MOST_FOLDED or sum(
            map(self._batches.size, changes)
        ) >= self._batches.size(base):
            snapshot = self._merge(self._batches.read_batches(base, *changes))
            self._batches.append(snapshot, Batch(self._SNAPSHOTS, batch_id))

    def read(self) -> DataFrame:
        return self._merge(
            self._batches.read_batches(*self._live_batches(self.last_batch()))
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest batch."""
        return top_n_per_group(df, self._key, [desc("batch_id")]).select(
            *self._batches.schema.names
        )

    def _live_batches(self, last_batch_id: int) -> list[Batch]:
        """Return the latest snapshot, if any, and the subsequent change batches through ``last_batch_id``."""
        changes = []
        for batch_id in range(last_batch_id, -1, -1):
            if self._batches.has(snapshot := Batch(self._SNAPSHOTS, batch_id)):
                return [snapshot, *changes]
            if self._batches.has(change := Batch(self._CHANGES, batch_id)):
                changes.insert(0, change)
        return changes


class VersionedTable:
    """A table that is overwritten by writing a new version. Readers see the previous one until the write commits."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.folder = Folder(spark, path)
        self.schema = schema
        self._versions = VersionedFolder(self.folder)

    def current(self) -> Snapshot:
        return Snapshot(self, self._versions.latest()[0])

    def read(self) -> DataFrame:
        return self.current().read()

    def has_label(self, label: str) -> bool:
        """Return whether any version was written with ``label``."""
        return self._versions.labelled(label) is not None

    def write(
        self, df: DataFrame, based_on: Snapshot | None = None, label: str | None = None
    ) -> None:
        """Atomically write the next version and record its ``label``.

        For optimistic concurrency control, pass the snapshot that ``df`` was computed from as ``based_on``.
        If another writer has committed since, the write fails instead of causing a lost update.
        """
        with self._versions.adding(
            (based_on or self.current()).version + 1, {}, label
        ) as staging_folder:
            df.select(*self.schema.names).write.parquet(staging_folder.path)


@dataclass(frozen=True)
class Snapshot:
    """One version of a :class:`VersionedTable`; version -1 is the empty table before the first write."""

    table: VersionedTable
    version: int

    def read(self) -> DataFrame:
        folder = self.table.folder
        return read_folders(
            folder.spark,
            [folder / self.version] if self.version >= 0 else [],
            self.table.schema,
        )

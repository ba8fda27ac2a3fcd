"""Parquet tables in the Spark catalog whose rows can be replaced without disrupting concurrent SQL readers."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, split_part
from pyspark.sql.types import StructType

from ballotry.schemas import TEXT, build_schema
from ballotry.session import create_local_df
from ballotry.sources.files import stream_files
from ballotry.storage.folders import Folder
from ballotry.storage.tables import BATCH_SCHEMA, Batch, validate_run_id, read_folders

# Partition names for an unpartitioned table and for rows with a null date, respectively.
WHOLE, UNDATED = "all", "undated"
# File name prefix that distinguishes appended files from rewritten ones.
APPEND_PREFIX = "batch-"
# Spark's directory name for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_JOB = 32


@dataclass(frozen=True)
class CatalogTable:
    """The catalog table ``name``, with its data files stored in ``<folder>/<partition>/<version>``.

    ``by_date``, a pair of partition column and source timestamp column, partitions the table by date.
    A partition is updated by writing its next version and pointing the catalog at it. The directory layout
    alone determines the current versions, so :meth:`register` can restore a non-persistent catalog. Superseded
    versions stay on disk for in-flight readers.
    """

    folder: Folder
    name: str
    schema: StructType
    by_date: tuple[str, str] | None = None
    sort_key: Sequence[str] = ()

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def register(self, properties: Mapping[str, str] | None = None) -> None:
        """Create the table in the catalog if it does not exist, and point it at the current files."""
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet
            {f"PARTITIONED BY ({self.by_date[0]} DATE)" if self.by_date else ""}
            LOCATION :path {properties_clause(properties or {})}
            """,
            {
                "path": (self.folder if self.by_date else self.current(WHOLE))
                .create()
                .path
            },
        )
        self._announce(self.parts())

    def parts(self) -> list[str]:
        """List the stored partition names, with dates in ascending order."""
        names = self.folder.names()
        if invalid_names := [
            name
            for name in names
            if not re.fullmatch(rf"[-+\d]+|{WHOLE}|{UNDATED}", name)
        ]:
            raise ValueError(
                f"{self.folder.path} holds entries that are no part of a table: {invalid_names[:3]}"
            )
        return names

    def part_of_row(self) -> Column:
        """Return an expression for each row's partition name."""
        if not self.by_date:
            return lit(WHOLE)
        return coalesce(col(self.by_date[1]).cast("date").cast("string"), lit(UNDATED))

    def current(self, partition: str) -> Folder:
        """Return the directory of a partition's current version."""
        return self.folder / partition / max(self._version(partition), 0)

    def current_folders(self, partitions: Iterable[str]) -> list[Folder]:
        """Return the current directories of ``partitions``, skipping any that do not exist."""
        return [folder for folder in map(self.current, partitions) if folder.exists()]

    def superseded(self) -> list[Folder]:
        """Return the directories of old versions that the table no longer reads."""
        return [
            self.folder / partition / version
            for partition in self.parts()
            for version in range(self._version(partition))
        ]

    def read(self, *extra_schemas: StructType) -> DataFrame:
        """Read the current rows, bypassing the catalog. ``extra_schemas`` adds stored columns, e.g. origin or batch."""
        folders = [
            folder for folder in map(self.current, self.parts()) if folder.exists()
        ]
        return read_folders(
            self.spark, folders, build_schema(self.schema, *extra_schemas)
        )

    def read_parts(self, partitions: Iterable[str]) -> DataFrame:
        """Read the current rows of ``partitions`` without listing the rest of the table."""
        return read_folders(self.spark, self.current_folders(partitions), self.schema)

    def read_with_files(self) -> DataFrame:
        """Read the current rows with ``part`` and ``file`` columns. Filtering on either prunes files."""
        return self.read().withColumns(
            _partition_and_file_columns(
                col("_metadata.file_path") if self.parts() else lit("")
            )
        )

    def files(self) -> DataFrame:
        """List the ``part`` and ``file`` of every current file, including empty ones, without opening any."""
        paths = [folder.path for folder in self.current_folders(self.parts())]
        if not paths:
            return create_local_df(self.spark, [], build_schema(part=TEXT, file=TEXT))
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.withColumns(
            _partition_and_file_columns(col("_metadata.file_path"))
        ).select("part", "file")

    def read_run(self, run_id: str, *extra_schemas: StructType) -> DataFrame:
        df = self.read(*extra_schemas, BATCH_SCHEMA)
        return df.where(col("run_id") == run_id).drop(*BATCH_SCHEMA.names)

    def read_batch(self, batch: Batch, *extra_schemas: StructType) -> DataFrame:
        df = self.read(*extra_schemas, BATCH_SCHEMA).where(
            col("batch_id") == batch.batch_id
        )
        return df.where(col("run_id") == batch.run_id).drop(*BATCH_SCHEMA.names)

    def stream(self, checkpoint_dir: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream the snapshot at the query's first start plus all later appends. Rewrites do not re-emit rows."""
        metadata_dir = Folder(self.spark, checkpoint_dir)
        metadata_file = f"first-versions-{self.name.rpartition('.')[2]}"
        if metadata_dir.read_note(metadata_file) is None:
            metadata_dir.write_note(
                metadata_file,
                {
                    partition: max(self._version(partition), 0)
                    for partition in self.parts()
                },
            )
        initial_versions = from_json(
            lit(json.dumps(metadata_dir.read_note(metadata_file))), "map<string,int>"
        )
        partition, version, file_name = (
            split_part("_metadata.file_path", lit("/"), lit(index))
            for index in (-3, -2, -1)
        )
        version_delta = version.cast("int") - coalesce(
            initial_versions[partition], lit(0)
        )
        stream_df = stream_files(
            self.spark, self.folder.create().path, self.schema, batch_bytes
        )
        return stream_df.where(
            (version_delta == 0)
            | ((version_delta > 0) & file_name.startswith(APPEND_PREFIX))
        )

    def last_batch(self, run_id: str) -> int:
        """Return the highest batch ID that a run has fully committed, or -1 if there is none."""
        return (self.folder / "_batches" / validate_run_id(run_id)).highest_number()

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch idempotently. Files are staged, then moved into place; a retry completes a partial move."""
        staging_dir, commit_dir = (
            self.folder / subdir / batch.run_id / batch.batch_id
            for subdir in ("_staged", "_batches")
        )
        if commit_dir.exists():
            return
        if not staging_dir.exists():
            self._draft(batch.stamp(df)).move_to(staging_dir)
        partitions = _list_staged_partitions(staging_dir)
        for partition, source_dir in partitions.items():
            target_dir = self.current(partition)
            for file_name in source_dir.names():
                (source_dir / file_name).move_to(
                    target_dir / f"{APPEND_PREFIX}{file_name}"
                )
            if self.current(partition).path != target_dir.path:
                self._take_over_stragglers(partition, target_dir)
        self._announce(partitions)
        staging_dir.move_to(commit_dir)

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that are absent from it."""
        temp_dir = self._draft(df.select(*self.schema.names))
        self._install(
            temp_dir,
            {
                partition: self._version(partition)
                for partition in (*_list_staged_partitions(temp_dir), *partitions)
            },
        )

    def rewrite(
        self, partitions: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their rows, including all stored columns.

        Each task reads from a single partition. Concurrently appended batches are preserved unchanged.
        """
        for start in range(0, len(partitions), _PARTITIONS_PER_JOB):
            versions = {
                partition: self._version(partition)
                for partition in partitions[start : start + _PARTITIONS_PER_JOB]
            }
            paths = {
                partition: (self.folder / partition / version).path
                for partition, version in versions.items()
            }
            schema = self.spark.read.parquet(*paths.values(), mergeSchema=True).schema
            partition_dfs = {
                partition: self.spark.read.schema(schema).parquet(path)
                for partition, path in paths.items()
            }
            temp_dir = self._draft(
                transform(reduce(DataFrame.union, partition_dfs.values()))
            )
            for partition, df in partition_dfs.items():
                _staged_partition_folder(temp_dir, partition).write_note(
                    "_replaces", [uri.rpartition("/")[2] for uri in df.inputFiles()]
                )
            self._install(temp_dir, versions)
        self.finish_rewrites()

    def finish_rewrites(self) -> None:
        """Finalize all pending rewrites, including interrupted ones."""
        for partition in self.parts():
            current_dir = self.current(partition)
            if (current_dir / "_replaces").exists() and not (
                current_dir / "_finished"
            ).exists():
                self._take_over_stragglers(
                    partition, self.folder / partition / (self._version(partition) - 1)
                )
                self._announce([partition])
                (current_dir / "_finished").create()

    def _version(self, partition: str) -> int:
        return (self.folder / partition).highest_number()

    def _draft(self, df: DataFrame) -> Folder:
        temp_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        if self.by_date:
            dated_df = df.withColumn("part", col(self.by_date[1]).cast("date"))
            dated_df.sortWithinPartitions("part", *self.sort_key).write.partitionBy(
                "part"
            ).parquet(temp_dir.path)
        else:
            sorted_df = df.sortWithinPartitions(*self.sort_key) if self.sort_key else df
            sorted_df.write.parquet(_staged_partition_folder(temp_dir, WHOLE).path)
        return temp_dir

    def _install(self, temp_dir: Folder, replaced_versions: Mapping[str, int]) -> None:
        for partition, version in replaced_versions.items():
            _staged_partition_folder(temp_dir, partition).create().move_to(
                self.folder / partition / (version + 1)
            )
        self._announce(replaced_versions)

    def _take_over_stragglers(self, partition: str, superseded_dir: Folder) -> None:
        """Copy forward files appended to a version after a rewrite read it. Streams read the originals."""
        current_dir = self.current(partition)
        if (replaced_files := current_dir.read_note("_replaces")) is not None:
            for file_name in set(superseded_dir.names()) - set(replaced_files):
                with suppress(FileExistsError):
                    (superseded_dir / file_name).copy_to(
                        current_dir / f"late-{file_name}"
                    )

    def _announce(self, partitions: Iterable[str]) -> None:
        """Point the catalog at the current versions of ``partitions``, if the table is registered."""
        if not self.spark.catalog.tableExists(self.name):
            return
        for partition in partitions:
            sql_args = {"path": self.current(partition).path}
            partition_spec = ""
            if self.by_date:
                partition_spec = f"PARTITION ({self.by_date[0]} = {'NULL' if partition == UNDATED else repr(partition)})"
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_spec} LOCATION :path",
                    sql_args,
                )
            if self._version(partition) > 0:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {partition_spec} SET LOCATION :path",
                    sql_args,
                )
        self.spark.catalog.refreshTable(self.name)


def properties_clause(properties: Mapping[str, str]) -> str:
    """Build the ``TBLPROPERTIES`` clause for a table or view. Keys and values are not escaped."""
    pairs = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    return f"TBLPROPERTIES ({pairs})" if pairs else ""


def _partition_and_file_columns(path: Column) -> dict[str, Column]:
    return {"part": split_part(path, lit("/"), lit(-3)), "file": path}


def _staged_partition_folder(staging_dir: Folder, partition: str) -> Folder:
    return (
        staging_dir
        / f"part={_NULL_PARTITION_VALUE if partition == UNDATED else partition}"
    )


def _list_staged_partitions(staging_dir: Folder) -> dict[str, Folder]:
    return {
        name.removeprefix("part=").replace(_NULL_PARTITION_VALUE, UNDATED): staging_dir
        / name
        for name in staging_dir.names()
    }

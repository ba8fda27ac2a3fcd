"""Sets of binary files written and read directly by Spark tasks.

A file set is a directory with data files under ``files`` and a Parquet table ``manifest`` that lists them.
Each task attempt writes to unique file names, and Spark commits the manifest rows of only one attempt.
A lost executor can therefore leave orphan files, but the manifest never lists a partial or duplicate file.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ballotry.storage.folders import Folder
from ballotry.storage.scratch import write_if_absent


@dataclass(frozen=True)
class FileSet:
    """A file set at ``uri``, on a file system accessible to both Spark and Arrow: a mount, HDFS, S3 or GCS."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> FileSet:
        return cls(Folder(spark, path).absolute().path)

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> FileSet:
        """Create a file set at ``path``, raising ``FileExistsError`` rather than overwriting a committed one."""
        folder = Folder(spark, path).absolute()
        if (folder / "manifest").exists():
            raise FileExistsError(f"{folder.path} has been written to before")
        (folder / "files").create()
        return cls(folder.path)

    def commit(self, manifest: DataFrame) -> DataFrame:
        """Materialize and save ``manifest``, running the tasks that write the files in its ``file`` column."""
        return write_if_absent(
            manifest, Folder(manifest.sparkSession, self.uri) / "manifest"
        )

    def manifest(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.uri}/manifest")

    def new_file(self, file_index: int, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a file and return its name and output stream. Must be called inside a task."""
        task_context = TaskContext.get()
        name = f"{task_context.partitionId():07d}-{file_index:04d}-{task_context.taskAttemptId()}{suffix}"
        filesystem, path = self._locate(name)
        return name, filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        filesystem, path = self._locate(name)
        return filesystem.open_input_file(path)

    def _locate(self, name: str) -> tuple[FileSystem, str]:
        """Resolve ``name`` to a file system and path. Files outside the set are referenced by full URI."""
        uri = quote(name if ":/" in name else f"{self.uri}/files/{name}", safe="/:@")
        return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest so that each file is read by a separate task."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")

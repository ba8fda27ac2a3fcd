"""Directory utilities for any Hadoop file system available to the Spark session."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop file system path. Requires atomic renames, as streaming checkpoints do."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: object) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Folder:
        """Return this directory with a fully qualified path, including the file system scheme."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def uri(self) -> str:
        """The path with its special characters escaped, as Spark's ``_metadata.file_path`` has them."""
        return self._hadoop_path.toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether this is a regular OS path, on a local disk or a mounted network share."""
        return self._file_system.getUri().getScheme() == "file"

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def create(self) -> Folder:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def create_temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._file_system.deleteOnExit(child._hadoop_path)
        return child

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count the entries whose names match a glob ``pattern``."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(self._file_system.listStatus(self._hadoop_path, glob_filter))

    def set_time(self, mtime_ms: int) -> None:
        """Set the modification time, which determines the order in which a stream processes files."""
        self._file_system.setTimes(self._hadoop_path, mtime_ms, -1)

    def highest_number(self) -> int:
        """Return the highest numeric entry name, or -1 if there is none."""
        return max((int(name) for name in self.names() if name.isdigit()), default=-1)

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, which must not exist. If two writers race for the same target, one fails."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        moved = not target.exists() and self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        )
        # If the target was created after the check, Hadoop moves the source into it instead of failing.
        if not moved or (target / self._hadoop_path.getName()).exists():
            raise FileExistsError(f"{target.path} was written by another job")

    def copy_to(self, target: Folder) -> None:
        """Copy a small file to ``target``, which must not exist."""
        fs = self._file_system
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        with target.written_atomically() as temp_path:
            copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
            copy(fs, self._hadoop_path, fs, temp_path._hadoop_path, False, hadoop_conf)

    @contextmanager
    def written_atomically(self) -> Iterator[Folder]:
        """Yield a hidden sibling path to write to, then rename it to this path if the block succeeds."""
        temp_path = (
            Folder(self.spark, self._hadoop_path.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        yield temp_path
        temp_path.move_to(self)

    def read_note(self, name: str) -> Any:
        """Read a small JSON file from this directory, or return None if it does not exist."""
        json_file = self / name
        if not json_file.exists():
            return None
        stream = self._file_system.open(json_file._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Atomically write a small JSON file, which must not already exist."""
        self.write_file(name, json.dumps(content).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically write a small file, which must not already exist."""
        with (self / name).written_atomically() as temp_path:
            stream = self._file_system.create(temp_path._hadoop_path, False)
            try:
                stream.write(content)
            finally:
                stream.close()


class VersionedFolder:
    """Write-once version directories numbered from 0, each committed together with its metadata file."""

    _NOTE = "_note.json"

    def __init__(self, folder: Folder):
        self.folder = folder
        self._last_seen = -1

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its metadata, or ``(-1, {})`` if there are no versions."""
        # Streams call this on every micro-batch, so only the first call lists all versions.
        version = (
            self._last_seen
            if (self.folder / self._last_seen).exists()
            else self.folder.highest_number()
        )
        while (self.folder / (version + 1)).exists():
            version += 1
        self._last_seen = version
        return version, self.note(version) if version >= 0 else {}

    def note(self, version: int) -> dict:
        return (self.folder / version).read_note(self._NOTE)

    def labelled(self, label: str) -> int | None:
        """Return the version number committed with ``label``, or None if there is none."""
        version, metadata = self.latest()
        return (
            version
            if metadata.get("label") == label
            else self.folder.read_note(self._index_entry(label))
        )

    @contextmanager
    def adding(
        self, version: int, metadata: dict, label: str | None = None
    ) -> Iterator[Folder]:
        """Yield a temporary directory for the new version's files. The block may still update ``metadata``."""
        # A label is committed atomically with its version, and indexed before the next version is added.
        previous_label = self.note(version - 1).get("label") if version else None
        if (
            previous_label is not None
            and not (self.folder / self._index_entry(previous_label)).exists()
        ):
            self.folder.write_note(self._index_entry(previous_label), version - 1)
        with (self.folder / version).written_atomically() as temp_dir:
            yield temp_dir
            temp_dir.write_note(self._NOTE, metadata | {"label": label})

    @staticmethod
    def _index_entry(label: str) -> str:
        return f"_labels/{hashlib.sha256(label.encode()).hexdigest()}"

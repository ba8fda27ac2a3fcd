"""Per-plan workspace that provides stores, topics and working directories."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ballotry.schemas import STORE_TABLES
from ballotry.session import is_single_process
from ballotry.sources.topics import FolderTopic
from ballotry.storage.database import DatabaseStore
from ballotry.storage.folders import Folder
from ballotry.storage.jdbc import JdbcClient
from ballotry.storage.scratch import scratch_folder, write_table
from ballotry.storage.store import ParquetStore, Store
from ballotry.storage.tables import Batch

JDBC_URL = "spark.ballotry.jdbcUrl"

# Suppress Derby's log file in the working directory and size the page cache to fit the indexes.
_EMBEDDED_DATABASE_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "10000",
}


class Workspace:
    """A plan's working directory: ``work_dir`` if given, otherwise a temporary one that lasts until the application ends."""

    def __init__(self, spark: SparkSession, label: str, work_dir: str | None = None):
        self.spark = spark
        self._folder = (
            scratch_folder(spark, label)
            if work_dir is None
            else Folder(spark, work_dir).absolute()
        )
        self.database = f"election_{uuid.uuid4().hex}"
        self.checkpoint = self.path("checkpoint")
        self.quarantine = self.path("quarantine")

    def path(self, name: str) -> str:
        return (self._folder / name).path

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the new Parquet table ``name`` and read it back."""
        return write_table(df, self.path(name))

    def topic(self, partitions: int = 2) -> FolderTopic:
        return FolderTopic(self.spark, self.path("topic"), "voter_signups", partitions)

    def store(self, **dfs_by_table: DataFrame) -> ParquetStore:
        """Return a Parquet store seeded with the given DataFrames. It is not in the catalog until ``create()`` is called."""
        store = ParquetStore(self.spark, self.database, self.path("store"))
        load_tables(store, dfs_by_table)
        return store

    def jdbc(self) -> JdbcClient:
        """Return a client for ``spark.ballotry.jdbcUrl``, falling back to a process-local, in-memory database."""
        return JdbcClient(
            self.spark, self.spark.conf.get(JDBC_URL, None) or self._embedded_database()
        )

    def database_store(self, **dfs_by_table: DataFrame) -> DatabaseStore:
        """Create a store in a new database schema and seed it with the given DataFrames."""
        store = DatabaseStore(self.jdbc(), self.database)
        store.create()
        load_tables(store, dfs_by_table)
        return store

    def _embedded_database(self) -> str:
        if not is_single_process(self.spark):
            raise RuntimeError(
                f"Executors cannot reach an embedded database; set {JDBC_URL} to one that they can"
            )
        system_properties = self.spark._jvm.System.getProperties()
        for key, value in _EMBEDDED_DATABASE_PROPERTIES.items():
            system_properties.putIfAbsent(key, value)
        return f"jdbc:derby:memory:{self.database};create=true"


def load_tables(store: Store, dfs_by_table: dict[str, DataFrame]) -> None:
    """Load initial data into the named tables. Idempotent: each table is loaded only once."""
    tables = {table.name: table for table in STORE_TABLES}
    for name, df in dfs_by_table.items():
        store.append(tables[name], df, Batch("load", 0))

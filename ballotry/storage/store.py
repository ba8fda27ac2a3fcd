"""The store interface and its Parquet implementation: a database with candidates, voters and votes tables."""

from __future__ import annotations

import re
from functools import reduce
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballotry.schemas import BOOLEAN, INT, STORE_TABLES, TEXT, StoreTable, build_schema
from ballotry.session import create_local_df
from ballotry.storage.catalog import CatalogTable, properties_clause
from ballotry.storage.folders import Folder
from ballotry.storage.tables import Batch

_COLUMN_METADATA_SCHEMA = build_schema(
    table_name=TEXT,
    column_name=TEXT,
    ordinal=INT,
    data_type=TEXT,
    required=BOOLEAN,
    key_ordinal=INT,
)


@runtime_checkable
class Store(Protocol):
    """The storage interface used by the jobs, backed by either Parquet tables or a SQL database."""

    def create(self) -> None:
        """Create the database and any missing tables, leaving existing data unchanged."""

    def read(self, table: StoreTable) -> DataFrame:
        """Read the table's current rows, selecting only its declared columns."""

    def append(self, table: StoreTable, df: DataFrame, batch: Batch) -> None:
        """Append ``df``, matching columns by name. Idempotent: replaying a batch adds no duplicates."""

    def last_batch(self, table: StoreTable, run_id: str) -> int:
        """Return the highest batch ID that a run has written to the table, or -1 if there is none."""


def validate_database_name(name: str) -> str:
    """Validate that a database name is safe to use as a SQL identifier, and return it."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"A database name is a letter followed by letters, digits or '_'; got {name!r}"
        )
    return name


def conform_to_schema(df: DataFrame, table: StoreTable) -> DataFrame:
    """Cast and order columns to match the table, with extra columns last. A null in a required column fails the job."""

    def build_cast_expr(name: str) -> str:
        expr = f"CAST({name} AS {table.schema[name].dataType.simpleString()})"
        if name in table.required:
            expr = (
                f"coalesce({expr}, raise_error('{table.name}.{name} must not be null'))"
            )
        return f"{expr} AS {name}"

    extra_columns = [
        f"`{name}`" for name in df.columns if name not in table.schema.names
    ]
    return df.selectExpr(*map(build_cast_expr, table.schema.names), *extra_columns)


class ParquetStore:
    """A store backed by Parquet tables in the session catalog, queryable from Spark SQL and its clients.

    Every file is sorted by its table's sort key, so a lookup by ID skips most row groups. Files may contain
    extra columns, such as a row's origin; the catalog exposes only the declared ones. Votes are stored in
    ``votes_by_date``, partitioned by ``vote_date``, and ``votes`` is a view over its three declared columns.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = validate_database_name(database)
        self.folder = Folder(spark, location).absolute()

    def create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :path",
            {"path": self.folder.path},
        )

    def create(self) -> None:
        self.create_database()
        for table in STORE_TABLES:
            # Spark reads every Parquet column as nullable, so constraints are recorded as table properties.
            properties = {
                "ballotry.required": ",".join(table.required),
                "ballotry.sort_key": ",".join(table.sort_key),
            }
            catalog_table = self.table(table)
            catalog_table.register(properties)
            if table.by_date:
                query = (
                    f"SELECT {', '.join(table.schema.names)} FROM {catalog_table.name}"
                )
                self.spark.sql(
                    f"CREATE VIEW IF NOT EXISTS {self._name(table)} {properties_clause(properties)} AS {query}"
                )

    def table(self, table: StoreTable) -> CatalogTable:
        """Return the catalog table that backs one of the three store tables."""
        name = f"{self._name(table)}_by_date" if table.by_date else self._name(table)
        return CatalogTable(
            self.folder / table.name, name, table.schema, table.by_date, table.sort_key
        )

    def derived_table(
        self, name: str, schema: StructType, by_date: tuple[str, str] | None = None
    ) -> CatalogTable:
        """Get or create an additional table. The database must already exist."""
        table = CatalogTable(
            self.folder / name, f"{self.database}.{name}", schema, by_date
        )
        table.register()
        return table

    def read(self, table: StoreTable) -> DataFrame:
        return self.table(table).read()

    def append(self, table: StoreTable, df: DataFrame, batch: Batch) -> None:
        self.table(table).append(conform_to_schema(df, table), batch)

    def last_batch(self, table: StoreTable, run_id: str) -> int:
        return self.table(table).last_batch(run_id)

    def describe(self) -> DataFrame:
        """Return one row per column with its catalog metadata and its total and non-null row counts."""
        return reduce(DataFrame.union, map(self._describe, STORE_TABLES))

    def _describe(self, table: StoreTable) -> DataFrame:
        table_df = self.spark.table(self._name(table))
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table)}").collect()
        )
        required_columns = properties.get("ballotry.required", "").split(",")
        key_ordinals = {
            name: n
            for n, name in enumerate(
                properties.get("ballotry.sort_key", "").split(","), 1
            )
        }
        column_metadata = [
            {
                "table_name": table.name,
                "column_name": name,
                "ordinal": ordinal,
                "data_type": data_type.removesuffix("_ntz"),
                "required": name in required_columns,
                "key_ordinal": key_ordinals.get(name),
            }
            for ordinal, (name, data_type) in enumerate(table_df.dtypes, 1)
        ]
        counts_df = table_df.selectExpr(
            "count(*) AS stored_rows",
            *[f"count({name}) AS {name}" for name in table_df.columns],
        )
        non_null_counts_df = counts_df.unpivot(
            "stored_rows", None, "column_name", "filled_rows"
        )
        summary_df = create_local_df(
            self.spark, column_metadata, _COLUMN_METADATA_SCHEMA
        ).join(non_null_counts_df, "column_name")
        return summary_df.select(
            *_COLUMN_METADATA_SCHEMA.names, "stored_rows", "filled_rows"
        )

    def _name(self, table: StoreTable) -> str:
        return f"{self.database}.{table.name}"

"""A store implementation that manages its own tables in a SQL database."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
)

from ballotry.schemas import ORIGIN_SCHEMA, STORE_TABLES, StoreTable
from ballotry.storage.jdbc import JdbcClient, quote_identifiers
from ballotry.storage.store import validate_database_name, conform_to_schema
from ballotry.storage.tables import Batch, validate_run_id

log = logging.getLogger(__name__)

_WRITE_ATTEMPTS = 3
_COPIES_PER_CHUNK = 1000

# Composite key that identifies a batch and a row within it.
_BATCH_COLUMNS = {
    "run_id": "VARCHAR(128)",
    "batch_id": "BIGINT",
    "row_key": "VARCHAR(32)",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific ``CREATE TABLE`` syntax."""

    text: str = "TEXT"
    timestamp: str = "TIMESTAMP"
    namespace: str = "SCHEMA"
    nullable: str = "{}"
    ending: str = ', PRIMARY KEY ("run_id", "batch_id", "row_key"))'
    has_indexes: bool = True


# Keyed by JDBC subprotocol; all other databases use the defaults above.
DIALECTS = {
    "derby": Dialect(text="CLOB"),
    "clickhouse": Dialect(
        text="String",
        timestamp="DateTime",
        namespace="DATABASE",
        nullable="Nullable({})",
        ending=') ENGINE = ReplacingMergeTree ORDER BY ({sort_key}, "run_id", "batch_id", "row_key")',
        has_indexes=False,
    ),
}


def create_table_statement(table: StoreTable, database: str, dialect: Dialect) -> str:
    """Build a ``CREATE TABLE`` statement with the declared columns followed by the three batch key columns."""
    sql_types = {
        "string": dialect.text,
        "int": "INTEGER",
        "timestamp_ntz": dialect.timestamp,
    }
    columns = []
    for field in table.schema:
        sql_type = sql_types[field.dataType.simpleString()]
        is_required = field.name in (*table.required, *table.sort_key)
        columns.append(
            f'"{field.name}" '
            + (
                f"{sql_type} NOT NULL"
                if is_required
                else dialect.nullable.format(sql_type)
            )
        )
    columns += [
        f'"{name}" {sql_type} NOT NULL' for name, sql_type in _BATCH_COLUMNS.items()
    ]
    ddl_suffix = dialect.ending.format(sort_key=quote_identifiers(table.sort_key))
    return f'CREATE TABLE "{database}"."{table.name}" ({", ".join(columns)}{ddl_suffix}'


def batch_predicate(batch: Batch) -> str:
    """Build the SQL predicate that selects a batch's rows."""
    return f""""run_id" = '{batch.run_id}' AND "batch_id" = {batch.batch_id:d}"""


class DatabaseStore:
    """A store backed by a SQL database. For pre-existing tables, see ``ExistingDatabase``.

    Spark commits each task independently, so a failed batch may be partially written. Every row therefore
    has a deterministic key that is stable across retries, and an append inserts only the missing keys.
    The keys are indexed hashes, so key ranges split any table evenly for parallel reads.
    """

    def __init__(self, jdbc: JdbcClient, database: str):
        self.jdbc = jdbc
        self.database = validate_database_name(database)

    def create(self, *extra_tables: StoreTable) -> None:
        dialect = DIALECTS.get(self.jdbc.product, Dialect())
        if self.database not in self.jdbc.schemas():
            self.jdbc.execute(f'CREATE {dialect.namespace} "{self.database}"')
        existing_tables = self.jdbc.tables(self.database)
        for table in (*STORE_TABLES, *extra_tables):
            if table.name not in existing_tables:
                index_ddl = [
                    f'CREATE INDEX "{table.name}_by_key" ON {self.name(table)} ("row_key")'
                ] * dialect.has_indexes
                self.jdbc.execute(
                    create_table_statement(table, self.database, dialect), *index_ddl
                )

    def name(self, table: StoreTable) -> str:
        """Return the quoted, fully qualified table name."""
        return quote_identifiers([self.database, table.name], ".")

    def read(self, table: StoreTable) -> DataFrame:
        return self.jdbc.scan(self.name(table), '"row_key"').select(*table.schema.names)

    def append(self, table: StoreTable, df: DataFrame, batch: Batch) -> None:
        keyed_df = batch.stamp(
            _with_row_keys(conform_to_schema(df, table)).select(
                *table.schema.names, "row_key"
            )
        )
        for attempt in range(1, _WRITE_ATTEMPTS + 1):
            try:
                return self._insert_missing(table, keyed_df, batch)
            except Py4JJavaError:
                # A task retried after it committed violates the primary key; recheck which rows are already stored.
                if attempt == _WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "Attempt %d to append %s to %s failed", attempt, batch, table.name
                )

    def last_batch(
        self, table: StoreTable, run_id: str, condition: str = "1 = 1"
    ) -> int:
        query = f"""SELECT "batch_id" FROM {self.name(table)} WHERE "run_id" = '{validate_run_id(run_id)}' AND {condition}
                    ORDER BY "batch_id" DESC"""
        return self.jdbc.first_number(query, default=-1)

    def has_rows(self, table: StoreTable, condition: str) -> bool:
        return bool(
            self.jdbc.first_number(
                f"SELECT 1 FROM {self.name(table)} WHERE {condition}", default=0
            )
        )

    def _insert_missing(
        self, table: StoreTable, keyed_df: DataFrame, batch: Batch
    ) -> None:
        if self.has_rows(table, batch_predicate(batch)):
            existing_df = self.jdbc.scan(
                self.name(table), '"row_key"', batch_predicate(batch)
            )
            keyed_df = keyed_df.join(
                existing_df.select("row_key"), "row_key", "left_anti"
            )
        # Each connection inserts its own primary key ranges in order, which avoids page contention.
        partitioned_df = keyed_df.repartition(
            self.jdbc.connections, substring("row_key", 1, 3)
        )
        self.jdbc.insert(
            self.name(table), partitioned_df.sortWithinPartitions("row_key")
        )


def _with_row_keys(df: DataFrame) -> DataFrame:
    """Add a content hash as ``row_key``. Duplicates are distinguished by topic origin, or else a sequence number."""
    if not set(ORIGIN_SCHEMA.names) <= set(df.columns):
        df = _number_duplicates(df)
    row_json = to_json(
        struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return df.withColumn("row_key", substring(sha2(row_json, 256), 1, 32))


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number identical rows from 1 by counting them, then exploding the counts in chunks spread across tasks."""
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(_COPIES_PER_CHUNK)))
    )
    chunk_end = least(col("_first") + (_COPIES_PER_CHUNK - 1), "_copies")
    partitioned_df = chunks_df.repartition(*df.columns, "_first")
    return partitioned_df.select(
        *df.columns, explode(sequence("_first", chunk_end)).alias("_copy")
    )

"""A JDBC client for distributed Spark reads and writes and for individual SQL statements."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcClient:
    """A client for the database at ``url``. Construction raises ``ConnectionError`` if it is unreachable.

    ``properties`` are connection properties such as ``user`` and ``password``. At most ``connections``
    tasks read or write a table concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        with self.connect():
            pass

    @property
    def product(self) -> str:
        """The subprotocol of the JDBC URL, such as ``postgresql``."""
        return self.url.split(":")[1]

    @contextmanager
    def connect(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        try:
            if "driver" in self.properties:
                # Make a driver class loaded via --jars or --packages visible to DriverManager.
                registry = getattr(
                    jvm,
                    "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry",
                )
                registry.register(self.properties["driver"])
            connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        except Py4JJavaError as error:
            raise ConnectionError(
                f"Cannot connect to the {self.product} database"
            ) from error
        with closing(connection):
            yield connection

    def execute(self, *statements: str) -> None:
        """Execute the statements in order, in a single transaction if the database supports transactions."""
        with self.connect() as connection:
            supports_transactions = connection.getMetaData().supportsTransactions()
            connection.setAutoCommit(not supports_transactions)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                if supports_transactions:
                    connection.commit()
            finally:
                if supports_transactions:
                    connection.rollback()

    def first_number(self, query: str, default: int) -> int:
        with self.connect() as connection:
            statement = connection.createStatement()
            statement.setMaxRows(1)
            result_set = statement.executeQuery(query)
            return result_set.getLong(1) if result_set.next() else default

    def schemas(self) -> list[str]:
        with self.connect() as connection:
            return [
                name
                for (name,) in _rows(
                    connection.getMetaData().getSchemas(), "TABLE_SCHEM"
                )
            ]

    def tables(self, schema: str) -> list[str]:
        with self.connect() as connection:
            rows = _rows(
                connection.getMetaData().getTables(None, schema, "%", None),
                "TABLE_SCHEM",
                "TABLE_NAME",
            )
            return [name for table_schema, name in rows if table_schema == schema]

    def column_types(self, table: str) -> dict[str, str]:
        """Map each column name to its database-specific type name."""
        with self.connect() as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
                .getMetaData()
            )
            ordinals = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(ordinal): metadata.getColumnTypeName(ordinal)
                for ordinal in ordinals
            }

    def scan(self, table: str, key: str, condition: str = "1 = 1") -> DataFrame:
        """Read rows matching ``condition``, range-partitioned on the string ``key``. Hex keys split evenly."""
        bounds = [
            f"'{i * 0x10000 // self.connections:04x}'"
            for i in range(1, self.connections)
        ]
        key_ranges = [
            f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
        ]
        key_ranges += (
            [f"{key} < {bounds[0]} OR {key} IS NULL", f"{key} >= {bounds[-1]}"]
            if bounds
            else ["1 = 1"]
        )
        # Disable predicate pushdown: some databases cannot compare long text, and others use their own collation.
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
            "pushDownPredicate": "false",
        }
        predicates = [f"{condition} AND ({key_range})" for key_range in key_ranges]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def insert(self, table: str, df: DataFrame) -> None:
        df.write.jdbc(
            self.url, table, "append", {"batchsize": "10000", **self.properties}
        )


def quote_identifiers(names: Sequence[str], separator: str = ", ") -> str:
    """Double-quote and join SQL identifiers, preserving their case. Names are not escaped."""
    return separator.join(f'"{name}"' for name in names)


def _rows(result_set: Any, *columns: str) -> list[tuple[str, ...]]:
    rows = []
    while result_set.next():
        rows.append(tuple(map(result_set.getString, columns)))
    return rows

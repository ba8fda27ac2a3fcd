"""Test data builders and assertion helpers."""

import contextlib
import io
import json
import re
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ballotry.plans.sql import load_equivalent_sql, with_shared_ctes
from ballotry.schemas import (
    CANDIDATE_SCHEMA,
    MESSAGE_SCHEMA,
    REPLY_SCHEMA,
    VOTE_SCHEMA,
    VOTER_SCHEMA,
)
from ballotry.session import create_local_df
from ballotry.sources.files import stream_files
from ballotry.sources.tables import TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 15)

# All people and credentials in these tests are synthetic. Every credential contains this marker.
SECRET = "made-up-secret"


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def person(uuid="p1", age=30, **changes):
    """Build a complete person record. ``changes`` overrides fields, using ``__`` to separate nested keys."""
    credentials = {
        name: f"{SECRET}-{name}"
        for name in ("password", "salt", "md5", "sha1", "sha256")
    }
    fields = {
        "gender": "female",
        "name": {"title": "Ms", "first": "Ada", "last": "Quill"},
        "location": {
            "street": {"number": 12, "name": "Elm Row"},
            "city": "Harbury",
            "state": "Northmark",
            "country": "Examplia",
            "postcode": 12345,
        },
        "email": "ada@mail.example",
        "login": {"uuid": uuid, "username": "ada", **credentials},
        "dob": {"date": "1994-05-17T08:30:00.123Z", "age": age},
        "phone": "(555) 010-0100",
        "picture": {"large": "https://portraits.example/1.jpg"},
        "nat": "XE",
    }
    for path, value in changes.items():
        *parents, name = path.split("__")
        target = fields
        for parent in parents:
            target = target[parent]
        target[name] = value
    return fields


def document(*persons):
    return json.dumps(
        {
            "results": list(persons),
            "info": {"seed": "s", "results": len(persons), "page": 1},
        }
    )


def make_message(offset, payload, timestamp=None, partition=0):
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "topic": "signups",
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "msg_time": timestamp or at(offset),
        "time_type": 0,
    }


def make_reply(reply_id, body, status=200, run_date=START_TIME.date()):
    return {
        "reply_id": reply_id,
        "run_date": run_date,
        "fetched_at": at(reply_id),
        "status": status,
        "body": body,
    }


def make_voter(voter_id, **changes):
    return {
        "id": voter_id,
        "first_name": "Ada",
        "last_name": "Quill",
        "full_name": "Ada Quill",
        "date_of_birth": "1994-05-17T08:30:00.123Z",
        "gender": "female",
        "age": 30,
        "email": f"{voter_id}@mail.example",
        "phone_number": None,
        "street": "Elm Row",
        "city": "Harbury",
        "state": "Northmark",
        "country": "Examplia",
        "national_id": "XE",
        **changes,
    }


def make_vote(voter_id, candidate_id, seconds=0):
    return {
        "voter_id": voter_id,
        "candidate_id": candidate_id,
        "voting_time": at(seconds),
    }


def make_messages_df(spark, *payloads):
    return create_local_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def make_replies_df(spark, *bodies):
    return create_local_df(
        spark,
        [make_reply(reply_id, body) for reply_id, body in enumerate(bodies)],
        REPLY_SCHEMA,
    )


def make_candidates_df(spark, *ids):
    return create_local_df(
        spark, [make_voter(candidate_id) for candidate_id in ids], CANDIDATE_SCHEMA
    )


def make_voters_df(spark, rows):
    return create_local_df(spark, rows, VOTER_SCHEMA)


def make_votes_df(spark, rows):
    return create_local_df(spark, rows, VOTE_SCHEMA)


def write_rows(path, rows, schema):
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_tables(data_dir, **rows_by_table):
    """Write every table as Parquet and return the directory path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(
            Path(data_dir) / f"{name}.parquet", rows_by_table.get(name, []), schema
        )
    return str(data_dir)


class StreamInputDir:
    """Input directory for a streaming file source, to which tests add Parquet files."""

    def __init__(self, spark, path, schema):
        self._spark = spark
        self._schema = schema
        self.path = path
        path.mkdir()

    def add(self, *rows):
        name = f"{len(list(self.path.iterdir()))}.parquet"
        write_rows(self.path / f"_{name}", rows, self._schema)
        (self.path / f"_{name}").rename(self.path / name)

    def stream(self):
        return stream_files(self._spark, str(self.path), self._schema)


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it commits."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint_dir / "commits").iterdir()
        if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def _sort_rows(rows):
    def to_sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(
        map(tuple, rows), key=lambda row: [to_sort_key(value) for value in row]
    )


def collect_rows(df, *columns):
    """Collect rows as a sorted list of tuples, with nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_column(df, column):
    return [value for (value,) in collect_rows(df, column)]


def explain_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _build_duckdb_relation(data_dir, sql):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection, connection.sql(sql)


def fetch_sql_rows(data_dir, sql):
    """Run a query in DuckDB and return its sorted rows. The query may reference the shared CTEs."""
    connection, relation = _build_duckdb_relation(data_dir, with_shared_ctes(sql))
    with connection:
        return _sort_rows(relation.fetchall())


def assert_matches_sql(plan, spark, data_dir):
    """Assert that the plan matches its equivalent SQL and its final step uses no cross join or Python UDF."""
    result_df = plan(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", explain_plan(result_df)
    )
    connection, relation = _build_duckdb_relation(data_dir, load_equivalent_sql(plan))
    with connection:
        assert sorted(result_df.columns) == sorted(relation.columns)
        actual = collect_rows(result_df, *relation.columns)
        expected = _sort_rows(relation.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual) == len(expected)

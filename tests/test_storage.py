"""Tests for tables and stores: idempotency, failure recovery and concurrent writes."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from ballotry.plans.workspace import Workspace
from ballotry.schemas import (
    LONG,
    STORE_TABLES,
    VOTE_SCHEMA,
    VOTER_SCHEMA,
    VOTERS,
    VOTES,
    build_schema,
)
from ballotry.session import session_options
from ballotry.storage.database import DIALECTS, create_table_statement
from ballotry.storage.folders import Folder
from ballotry.storage.jdbc import JdbcClient
from ballotry.storage.scratch import CHECKPOINT_DIR_KEY, materialize, scratch_folder
from ballotry.storage.store import ParquetStore
from ballotry.storage.tables import Batch, BatchTable, KeyedTable, VersionedTable
from tests.support import (
    collect_column,
    collect_rows,
    make_vote,
    make_voter,
    make_voters_df,
    make_votes_df,
)

ID_SCHEMA = build_schema(id=LONG)


def make_failing_df(spark):
    id_or_error = when(col("id") < 7, col("id")).otherwise(raise_error("lost"))
    return spark.range(8, numPartitions=4).select(id_or_error.alias("id"))


@pytest.fixture(params=["parquet", "database"])
def store(request, spark):
    workspace = Workspace(spark, "test")
    return (
        workspace.store() if request.param == "parquet" else workspace.database_store()
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "table", ID_SCHEMA)
    assert (table.read().count(), table.last_batch("run")) == (0, -1)
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), Batch("run", 10))
    assert (table.read().count(), table.last_batch("run")) == (0, -1)
    for batch in (
        Batch("run", 10),
        Batch("run", 10),
        Batch("run", 9),
        Batch("other", 10),
    ):
        table.append(spark.range(1), batch)
    assert collect_rows(table.read()) == [
        (0, "other", 10),
        (0, "run", 9),
        (0, "run", 10),
    ]
    assert table.last_batch("run") == 10


@pytest.mark.parametrize("run_id", ["", "../up", "_hidden", "a'b", "a/b"])
def test_rejects_run_ids_unsafe_for_paths_or_sql(run_id):
    with pytest.raises(ValueError, match="run id"):
        Batch(run_id, 0)


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, build_schema(id=LONG, value=LONG), key=["id"])
    table.upsert(spark.range(2).withColumn("value", lit(1).cast("long")), 9)
    table.upsert(spark.range(1, 3).withColumn("value", lit(None).cast("long")), 10)
    assert collect_rows(table.read()) == [(0, 1), (1, None), (2, None)]


def test_upserts_are_compacted_so_reads_skip_old_files(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, build_schema(id=LONG, value=LONG), key=["id"])
    for batch_id in range(18):
        table.upsert(
            spark.sql(f"SELECT {min(batch_id, 2)}L AS id, {batch_id}L AS value"),
            batch_id,
        )
    assert collect_rows(table.read()) == [(0, 0), (1, 1), (2, 17)]
    assert len(table.read().inputFiles()) == 3


def test_failed_write_preserves_previous_version_and_labels(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, ID_SCHEMA)
    table.write(spark.range(2), label="first")
    with pytest.raises(PySparkException):
        table.write(make_failing_df(spark), label="second")
    assert (
        collect_column(table.read(), "id"),
        table.has_label("first"),
        table.has_label("second"),
    ) == ([0, 1], True, False)


def test_write_based_on_stale_snapshot_fails(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, ID_SCHEMA)
    snapshot = table.current()
    table.write(spark.range(1), based_on=snapshot)
    with pytest.raises(FileExistsError):
        table.write(spark.range(5), based_on=snapshot)
    assert collect_column(table.read(), "id") == [0]


def test_reader_sees_latest_version_from_another_writer(spark, tmp_path):
    reader, writer = (VersionedTable(spark, tmp_path, ID_SCHEMA) for _ in range(2))
    for row_counts in ([1], [2, 3]):
        for row_count in row_counts:
            writer.write(spark.range(row_count))
        assert reader.read().count() == row_counts[-1]


def test_retry_completes_append_interrupted_between_date_partitions(spark, monkeypatch):
    store = Workspace(spark, "test").store()
    original_move_to = Folder.move_to
    store.create()
    votes_df = make_votes_df(
        spark,
        [make_vote("a", "x"), make_vote("b", "x", 86_400), {"voter_id": "no time"}],
    )

    def fail_on_second_date(source, target):
        if "2025-03-16/" in target.path:
            raise KeyboardInterrupt
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", fail_on_second_date)
        store.append(VOTES, votes_df, Batch("run", 0))
    assert store.last_batch(VOTES, "run") == -1
    store.append(VOTES, votes_df, Batch("run", 0))
    assert (
        collect_rows(spark.table(f"{store.database}.votes"))
        == collect_rows(store.read(VOTES))
        == collect_rows(votes_df)
    )


def test_store_is_idempotent_and_preserves_duplicates_within_batch(spark, store):
    votes_df = make_votes_df(
        spark, [make_vote("a", "x"), make_vote("a", "x"), make_vote("b", "y", 5)]
    )
    store.append(
        VOTES,
        votes_df.select("voting_time", "candidate_id", "voter_id"),
        Batch("run", 3),
    )
    store.append(VOTES, votes_df, Batch("run", 3))
    store.create()
    assert collect_rows(store.read(VOTES)) == collect_rows(votes_df)
    assert (store.last_batch(VOTES, "run"), store.last_batch(VOTES, "other")) == (3, -1)


def test_store_round_trips_strings_unchanged(spark, store):
    streets = [
        "",
        " padded  ",
        "two\nlines\x00",
        "é\U0001f600'\"",
        "long " * 20_000,
        None,
    ]
    voters_df = make_voters_df(
        spark, [make_voter("same", street=street, age=None) for street in streets]
    )
    store.append(VOTERS, voters_df, Batch("run", 0))
    assert collect_rows(store.read(VOTERS)) == collect_rows(voters_df)
    assert store.read(VOTERS).where(col("street") == " padded").count() == 0


def test_store_rejects_null_in_required_column(spark, store):
    with pytest.raises(PySparkException, match="voters.last_name must not be null"):
        store.append(
            VOTERS,
            make_voters_df(spark, [make_voter("a"), make_voter("b", last_name=None)]),
            Batch("run", 0),
        )
    assert store.read(VOTERS).count() == 0


def test_parquet_store_exposes_batches_to_sql_with_declared_columns_and_sorts_files(
    spark, tmp_path
):
    store = ParquetStore(spark, "sql_view", tmp_path / "it's a store")
    store.create()
    for batch_id in range(2):
        voters_df = (
            make_voters_df(spark, [make_voter(voter_id) for voter_id in "cab"])
            .coalesce(1)
            .withColumn("origin", lit(1))
        )
        store.append(VOTERS, voters_df, Batch("run", batch_id))
        assert spark.table("sql_view.voters").count() == 3 * (batch_id + 1)
    assert spark.table("sql_view.voters").columns == VOTER_SCHEMA.names
    assert [
        pq.read_table(path)["id"].to_pylist() for path in tmp_path.rglob("*.parquet")
    ] == [list("abc")] * 2


def test_database_store_completes_partially_written_batch(spark):
    store = Workspace(spark, "test").database_store()
    votes = [
        make_vote("a", "x"),
        make_vote("a", "x"),
        make_vote("a", "x"),
        make_vote("b", "x"),
        make_vote("c", "x"),
    ]
    store.append(VOTES, make_votes_df(spark, votes[1:4]), Batch("run", 0))
    store.append(VOTES, make_votes_df(spark, votes), Batch("run", 0))
    assert collect_column(store.read(VOTES), "voter_id") == list("aaabc")


def test_insert_retries_on_conflict_with_existing_rows(spark, monkeypatch, caplog):
    store = Workspace(spark, "test").database_store()
    votes = [make_vote("a", "x"), make_vote("b", "x")]
    store.append(VOTES, make_votes_df(spark, votes[:1]), Batch("run", 0))
    # The first existence check misses the stored row, simulating a task that is retried after committing.
    has_rows_results = iter([False])
    monkeypatch.setattr(store, "has_rows", lambda *_: next(has_rows_results, True))
    store.append(VOTES, make_votes_df(spark, votes), Batch("run", 0))
    assert collect_column(store.read(VOTES), "voter_id") == ["a", "b"]
    assert "Attempt 1 to append" in caplog.text


def test_database_store_preserves_thousands_of_duplicate_rows(spark):
    store = Workspace(spark, "test").database_store()
    votes_df = make_votes_df(spark, [make_vote("stuck", "x")] * 2001)
    for _ in range(2):
        store.append(VOTES, votes_df, Batch("run", 0))
    assert store.read(VOTES).count() == 2001


def test_jdbc_client_fails_fast_on_connection_error(spark):
    with pytest.raises(ConnectionError):
        JdbcClient(spark, "jdbc:nowhere:election")


def test_clickhouse_ddl_includes_sort_key_and_nullable_columns():
    statement = create_table_statement(VOTES, "election", DIALECTS["clickhouse"])
    assert (
        '"voter_id" String NOT NULL' in statement
        and '"voting_time" Nullable(DateTime)' in statement
    )
    assert statement.endswith(
        'ORDER BY ("voter_id", "candidate_id", "run_id", "batch_id", "row_key")'
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark, tmp_path):
    allow_core_conf_overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
    }
    with session_options(spark, allow_core_conf_overrides), session_options(
        spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}
    ):
        input_files = materialize(spark.range(3), "numbers").inputFiles()
    assert input_files and all(str(tmp_path) in path for path in input_files)


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "numbers")

"""Tests that table maintenance jobs neither lose nor duplicate rows when rerun or interrupted."""

from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, lit

from ballotry.audits.ballots import classify_votes, write_classified_votes
from ballotry.audits.quality import SchemaMismatchError, quarantine_incomplete_voters
from ballotry.ingest.archive import get_archive_table, flat_archive
from ballotry.ingest.readmission import readmit
from ballotry.ingest.signups import filter_rejected, triage
from ballotry.maintenance import register
from ballotry.maintenance.compaction import (
    compact_closed_days,
    describe_date_partitions,
)
from ballotry.maintenance.daily_tally import apply_load, daily_tally_table
from ballotry.maintenance.erasure import UnderageErasureJob
from ballotry.maintenance.repair import cast_missing_votes
from ballotry.maintenance.sorting import build_key_index, write_sorted
from ballotry.operators import lookup
from ballotry.plans.audits import validate_voter_schema
from ballotry.plans.maintenance import sort_store_by_key
from ballotry.plans.workspace import Workspace
from ballotry.reports.dashboard import extract_table, refresh_extract
from ballotry.reports.serving import refresh_dashboard
from ballotry.schemas import CANDIDATES, INT, VOTERS, VOTES, build_schema
from ballotry.storage.catalog import CatalogTable
from ballotry.storage.folders import Folder
from ballotry.storage.scratch import materialize
from ballotry.storage.store import ParquetStore
from ballotry.storage.tables import Batch, read_folders
from tests.support import (
    at,
    make_candidates_df,
    collect_column,
    document,
    make_messages_df,
    person,
    collect_rows,
    fetch_sql_rows,
    make_vote,
    make_voter,
    make_voters_df,
    make_votes_df,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def interrupted(monkeypatch):
    """Return a helper that runs a job and interrupts it just before it commits its output."""

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def run_interrupted(job, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Folder, "move_to", raise_interrupt)
            job(*args)

    return run_interrupted


def test_merge_is_atomic_and_idempotent(spark, tmp_path, interrupted):
    unchanged_voter = make_voter(
        "same", email="ada@mail.example", phone_number="(555) 010-0100"
    )
    existing_df = make_voters_df(
        spark,
        [
            make_voter("other"),
            make_voter("other"),
            make_voter("moved"),
            make_voter("moved", age=99),
            unchanged_voter,
            make_voter("same"),
        ],
    )
    messages_df = make_messages_df(
        spark,
        document(
            person("moved"),
            person("same"),
            person("new"),
            person("moved", location=None),
        ),
    )
    table = register.register_table(spark, tmp_path)
    register.copy_into_register(existing_df, table)
    interrupted(register.merge_signups, messages_df, table)
    assert collect_rows(table.read().drop("merge_action")) == collect_rows(existing_df)

    register.merge_signups(messages_df, table)
    merged_df = table.read()
    assert collect_rows(merged_df, "id", "city", "merge_action") == [
        ("moved", None, "updated"),
        ("new", "Harbury", "inserted"),
        ("other", "Harbury", "kept"),
        ("other", "Harbury", "kept"),
        ("same", "Harbury", "unchanged"),
    ]
    register.merge_signups(messages_df, table)
    assert collect_rows(table.read().drop("merge_action")) == collect_rows(
        merged_df.drop("merge_action")
    )


def test_missing_vote_repair_is_idempotent(spark):
    voters_df = make_voters_df(
        spark,
        [
            make_voter("a"),
            make_voter("A"),
            make_voter("A", age=None),
            make_voter("minor", age=18),
        ],
    )
    store = Workspace(spark, "test").store(
        votes=make_votes_df(spark, [make_vote("a", "unknown", 5)])
    )
    with pytest.raises(ValueError, match="no candidates"):
        cast_missing_votes(voters_df, make_candidates_df(spark), store)
    for _ in range(2):
        cast_missing_votes(voters_df, make_candidates_df(spark, "x"), store)
    assert collect_rows(store.read(VOTES)) == [
        ("A", "x", at(5)),
        ("a", "unknown", at(5)),
    ]


def test_readmission_recovers_from_partial_failure_without_duplicates(
    spark, monkeypatch
):
    birth_dates = {
        "19 today": "2006-03-15",
        "19 tomorrow": "2006-03-16",
        "placeholder": "1900-01-01",
        "no date": "soon",
    }
    persons = [
        person(voter_id, "unknown", dob__date=birth_date)
        for voter_id, birth_date in birth_dates.items()
    ]
    messages_df = make_messages_df(
        spark, document(*persons, person("accepted"), person(None, None))
    )
    rejected_df = materialize(filter_rejected(triage(messages_df)), "rejects")
    store = Workspace(spark, "test").store(candidates=make_candidates_df(spark, "x"))

    def fail_on_votes_append(table, df, batch):
        if table is VOTES:
            raise ConnectionError
        ParquetStore.append(store, table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "append", fail_on_votes_append)
        readmit(messages_df, rejected_df, store)
    for _ in range(2):
        readmit(messages_df, rejected_df, store)
    assert collect_rows(store.read(VOTERS), "id", "age") == [("19 today", 19)]
    assert collect_rows(store.read(VOTES)) == [("19 today", "x", at(0))]


def test_load_is_applied_exactly_once_despite_redelivery_or_interruption(
    spark, tmp_path, interrupted
):
    tally_table = daily_tally_table(spark, tmp_path)
    first_load_df = make_votes_df(
        spark,
        [
            make_vote("a", "x", 50),
            make_vote("a", "x", 50),
            make_vote("b", "y", SECONDS_PER_DAY),
        ],
    )
    late_load_df = make_votes_df(spark, [make_vote("c", "x", 10)])
    assert apply_load(tally_table, "first", first_load_df)
    interrupted(apply_load, tally_table, "late", late_load_df)
    assert [
        apply_load(tally_table, "late", late_load_df),
        apply_load(tally_table, "first", first_load_df),
    ] == [True, False]
    assert collect_rows(tally_table.read()) == [
        (date(2025, 3, 15), "x", 3, at(10), at(50)),
        (date(2025, 3, 16), "y", 1, at(SECONDS_PER_DAY), at(SECONDS_PER_DAY)),
    ]


def test_sorted_store_indexes_every_key_in_ascending_file_order(spark, data_dir):
    key_index = collect_rows(sort_store_by_key(spark, data_dir))
    expected_sql = """
        SELECT 'voters', id, '', count(*) FROM voters GROUP BY ALL
        UNION ALL SELECT 'candidates', id, '', count(*) FROM candidates GROUP BY ALL
        UNION ALL SELECT 'votes', voter_id, candidate_id, count(*) FROM votes GROUP BY ALL"""
    assert [row[:4] for row in key_index] == fetch_sql_rows(data_dir, expected_sql)
    assert all(
        curr[4] >= (prev[5] if prev[0] == curr[0] else 0)
        for prev, curr in pairwise(key_index)
    )


def test_write_sorted_orders_globally_and_splits_duplicates_across_files(
    spark, tmp_path
):
    rows = [make_vote("m", "x")] * 500 + [
        make_vote(f"{chr(97 + n % 26)}{n}", "é", n) for n in range(500)
    ]
    votes_df = materialize(make_votes_df(spark, rows), "votes")
    sorted_df = write_sorted(votes_df, VOTES, str(tmp_path / "sorted"), files=8)
    ids_per_file = [
        pq.read_table(path)["voter_id"].to_pylist()
        for path in sorted(tmp_path.glob("sorted/*.parquet"))
    ]
    assert sum(ids_per_file, []) == sorted(row["voter_id"] for row in rows)
    assert max(map(len, ids_per_file)) < 250
    assert collect_rows(sorted_df) == collect_rows(votes_df)
    hot_key_files = [
        file_index for file_index, ids in enumerate(ids_per_file) if "m" in ids
    ]
    assert (
        "votes",
        "m",
        "x",
        500,
        hot_key_files[0],
        hot_key_files[-1],
    ) in collect_rows(build_key_index(sorted_df, VOTES))


@pytest.fixture
def small_batches(spark, tmp_path):
    """Return a store with four single-file batches in each of three date partitions."""
    store = Workspace(spark, "test", str(tmp_path / "a store")).store()
    store.create()
    for n in range(12):
        batch_df = make_votes_df(
            spark, [make_vote(f"v{n % 3}", "x", n // 4 * SECONDS_PER_DAY + n)] * 2
        ).coalesce(1)
        store.append(VOTES, batch_df.withColumn("choices", lit(n)), Batch("run", n))
    return store


def count_files_by_day(store):
    return [
        file_count
        for _, file_count in collect_rows(
            describe_date_partitions(store.table(VOTES)), "vote_date", "files"
        )
    ]


def test_compaction_preserves_rows_and_skips_compacted_partitions(
    spark, small_batches, interrupted
):
    table = small_batches.table(VOTES)
    choices_schema = build_schema(choices=INT)
    original_rows = collect_rows(table.read(choices_schema))
    interrupted(compact_closed_days, table)
    assert (
        count_files_by_day(small_batches),
        collect_rows(table.read(choices_schema)),
    ) == ([4, 4, 4], original_rows)

    assert compact_closed_days(table) == [date(2025, 3, 15), date(2025, 3, 16)]
    assert compact_closed_days(table) == []
    small_batches.append(
        VOTES, make_votes_df(spark, [make_vote("replayed", "x")]), Batch("run", 0)
    )
    assert (
        count_files_by_day(small_batches),
        collect_rows(table.read(choices_schema)),
    ) == ([1, 1, 4], original_rows)
    assert sum(len(folder.names()) for folder in table.superseded()) == 8
    assert (
        spark.table(f"{small_batches.database}.votes")
        .select(input_file_name())
        .distinct()
        .count()
        == 6
    )

    small_batches.append(
        VOTES, make_votes_df(spark, [make_vote("late", "x")]), Batch("run", 12)
    )
    assert compact_closed_days(table) == [date(2025, 3, 15)]
    reregistered_store = ParquetStore(
        spark, f"{small_batches.database}_again", small_batches.folder.path
    )
    reregistered_store.create()
    assert (count_files_by_day(reregistered_store), table.read().count()) == (
        [1, 1, 4],
        len(original_rows) + 1,
    )


def test_compaction_respects_target_file_size_and_sort_key(small_batches, tmp_path):
    max_file_bytes = max(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    compact_closed_days(
        small_batches.table(VOTES), target_file_bytes=2 * max_file_bytes
    )
    assert count_files_by_day(small_batches) == [2, 2, 4]
    ids_per_file = [
        pq.ParquetFile(path).read()["voter_id"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert all(ids == sorted(ids) for ids in ids_per_file)


def test_batch_and_stream_reads_see_each_vote_once_with_append_during_rewrite(
    spark, small_batches, tmp_path
):
    table = small_batches.table(VOTES)
    rows_by_stream = {"old": [], "new": []}

    def drain_stream(name):
        checkpoint = str(tmp_path / name)
        writer = table.stream(checkpoint).writeStream.foreachBatch(
            lambda batch_df, _: rows_by_stream[name].extend(collect_rows(batch_df))
        )
        writer.trigger(availableNow=True).option(
            "checkpointLocation", checkpoint
        ).start().awaitTermination()

    def append_during_rewrite(df):
        small_batches.append(
            VOTES, make_votes_df(spark, [make_vote("meanwhile", "x")]), Batch("run", 12)
        )
        return df

    drain_stream("old")
    table.rewrite(["2025-03-15"], append_during_rewrite)
    small_batches.append(
        VOTES, make_votes_df(spark, [make_vote("afterwards", "x")]), Batch("run", 13)
    )
    for name in rows_by_stream:
        drain_stream(name)
        assert (
            sorted(rows_by_stream[name])
            == collect_rows(spark.table(f"{small_batches.database}.votes"))
            and len(rows_by_stream[name]) == 26
        )


def test_extract_refresh_overwrites_only_input_date_partitions(spark):
    store = Workspace(spark, "test").store()
    dimension_dfs = (
        make_voters_df(spark, [make_voter("a")]),
        make_candidates_df(spark, "x"),
    )
    store.create()
    table = extract_table(store)
    refresh_extract(
        make_votes_df(
            spark, [make_vote("a", "x"), make_vote("replaced", "x", SECONDS_PER_DAY)]
        ),
        *dimension_dfs,
        table,
    )
    refresh_extract(
        make_votes_df(spark, [make_vote("b", "x", SECONDS_PER_DAY)]),
        *dimension_dfs,
        table,
    )
    extract_df = spark.sql(f"SELECT voter_id, registered FROM {store.database}.extract")
    assert collect_rows(extract_df) == [("a", True), ("b", False)]


def test_failed_refresh_preserves_dashboard_and_retry_joins_late_voter(
    spark, interrupted
):
    votes_df = make_votes_df(spark, [make_vote("a", "x")])
    candidates_df = make_candidates_df(spark, "x")
    store = Workspace(spark, "test").store(votes=votes_df, candidates=candidates_df)
    dashboard_sql = f"""SELECT state, board.vote_count, hours.vote_count FROM {store.database}.extract
        JOIN {store.database}.leaderboard board USING (candidate_id)
        JOIN {store.database}.turnout hours USING (candidate_id)"""
    refresh_dashboard(store)
    store.append(VOTERS, make_voters_df(spark, [make_voter("a")]), Batch("run", 0))
    interrupted(refresh_dashboard, store)
    assert collect_rows(spark.sql(dashboard_sql)) == [(None, 1, 1)]
    refresh_dashboard(store)
    assert collect_rows(spark.sql(dashboard_sql)) == [("Northmark", 1, 1)]


def test_refresh_rewrites_only_changed_partitions(spark):
    votes_df = make_votes_df(
        spark,
        [
            make_vote("a", "x"),
            make_vote("b", "x", SECONDS_PER_DAY),
            make_vote("minor", "y", 2 * SECONDS_PER_DAY),
        ],
    )
    voters_df = make_voters_df(
        spark, [make_voter("a"), make_voter("b"), make_voter("minor", age=17)]
    )
    store = Workspace(spark, "test").store(
        votes=votes_df, voters=voters_df, candidates=make_candidates_df(spark, "x")
    )
    dates = ["2025-03-15", "2025-03-16", "2025-03-17", "2025-03-18"]
    assert [refresh_dashboard(store), refresh_dashboard(store)] == [dates[:3], []]
    store.append(
        VOTERS,
        make_voters_df(spark, [make_voter("a"), make_voter("b", age=31)]),
        Batch("run", 0),
    )
    store.append(
        VOTES,
        make_votes_df(spark, [make_vote("a", "y", 3 * SECONDS_PER_DAY)]),
        Batch("run", 0),
    )
    assert refresh_dashboard(store) == [dates[1], dates[3]]
    store.append(CANDIDATES, make_candidates_df(spark, "y"), Batch("run", 0))
    UnderageErasureJob(store).run()
    assert refresh_dashboard(store) == dates
    assert collect_rows(
        spark.table(f"{store.database}.extract"), "voter_id", "age"
    ) == [("a", 30), ("a", 30), ("b", 31)]
    assert collect_rows(
        spark.table(f"{store.database}.leaderboard").drop("full_name")
    ) == [("x", 2, 1), ("y", 1, 2)]


def corrupt_parquet_files(folder):
    """Zero out every Parquet file under ``folder`` so reads fail, preserving file names and sizes."""
    paths = list(folder.rglob("*.parquet"))
    assert paths
    for path in paths:
        # This corruption is synthetic and only serves the test.
        path.write_bytes(bytes(path.stat().st_size))


def test_refresh_change_detection_does_not_read_unchanged_files(spark, tmp_path):
    votes_df = make_votes_df(spark, [make_vote("a", "x")])
    voters_df = make_voters_df(spark, [make_voter("a")])
    workspace = Workspace(spark, "test", str(tmp_path / "a folder"))
    store = workspace.store(
        votes=votes_df, voters=voters_df, candidates=make_candidates_df(spark, "x")
    )
    refresh_dashboard(store)
    corrupt_parquet_files(tmp_path / "a folder/store/votes")
    store.append(
        VOTES,
        make_votes_df(spark, [make_vote("a", "x", SECONDS_PER_DAY)]),
        Batch("run", 0),
    )
    assert refresh_dashboard(store) == ["2025-03-16"]
    corrupt_parquet_files(tmp_path / "a folder/store/voters")
    assert refresh_dashboard(store) == []
    assert collect_column(
        spark.table(f"{store.database}.leaderboard"), "vote_count"
    ) == [2]


def test_refresh_skips_attribute_comparison_for_already_stale_partitions(
    spark, tmp_path
):
    votes_df = make_votes_df(
        spark, [make_vote("a", "x"), make_vote("b", "x", SECONDS_PER_DAY)]
    )
    store = Workspace(spark, "test", str(tmp_path)).store(votes=votes_df)
    dates = ["2025-03-15", "2025-03-16"]
    refresh_dashboard(store)
    for num_days in (1, 2):
        for day in dates[:num_days]:
            corrupt_parquet_files(tmp_path / "store/extract" / day)
        store.append(
            VOTERS,
            make_voters_df(spark, [make_voter("b", age=30 + num_days)]),
            Batch("run", num_days),
        )
        store.append(
            VOTES,
            make_votes_df(
                spark,
                [make_vote("a", "x", n * SECONDS_PER_DAY) for n in range(num_days)],
            ),
            Batch("run", num_days),
        )
        assert refresh_dashboard(store) == dates
        assert collect_column(
            spark.table(f"{store.database}.extract").where("voter_id = 'b'"), "age"
        ) == [30 + num_days]


def test_refresh_keeps_duplicate_and_incomplete_votes_and_skips_empty_batches(spark):
    undated_vote = {**make_vote("a", "x"), "voting_time": None}
    votes_df = make_votes_df(
        spark,
        [
            make_vote("a", "x"),
            make_vote("a", "x"),
            make_vote(None, "x"),
            make_vote("", None),
            undated_vote,
        ],
    )
    voters_df = make_voters_df(
        spark, [make_voter("a"), make_voter("a"), make_voter("", age=None, state=None)]
    )
    store = Workspace(spark, "test").store()
    loads = ((VOTES, votes_df), (VOTERS, voters_df))
    assert refresh_dashboard(store) == []
    for table, df in loads:
        store.append(table, df, Batch("run", 0))
    assert refresh_dashboard(store) == ["2025-03-15", "undated"]
    for table, df in (*loads, (CANDIDATES, make_candidates_df(spark, "x"))):
        store.append(table, df.limit(0), Batch("run", 1))
    assert refresh_dashboard(store) == []
    extract_rows = collect_rows(
        spark.table(f"{store.database}.extract"), "voter_id", "registered", "state"
    )
    assert extract_rows == [
        (None, False, None),
        ("", True, None),
        *[("a", True, "Northmark")] * 3,
    ]
    turnout_rows = collect_rows(
        spark.table(f"{store.database}.turnout").drop("vote_date")
    )
    assert turnout_rows == [(None, "x", 1), (at(0), None, 1), (at(0), "x", 3)]


def test_file_listing_matches_row_file_metadata(small_batches):
    table = small_batches.table(VOTES)
    assert collect_rows(table.files()) == collect_rows(
        table.read_with_files().select("part", "file").distinct()
    )


def test_interrupted_erasure_resumes_from_log_idempotently(spark, monkeypatch):
    voters = [
        make_voter("minor", age=17),
        make_voter("minor", age=None),
        make_voter("grew up", age=18),
        make_voter("no age", age=None),
    ]
    votes = [
        make_vote("minor", "x"),
        make_vote("child", "x"),
        make_vote("grew up", "x", SECONDS_PER_DAY),
    ]
    tables = {
        "voters": make_voters_df(spark, voters).coalesce(1),
        "votes": make_votes_df(spark, votes).coalesce(1),
    }
    store = Workspace(spark, "test").store(**tables)
    erasure_job = UnderageErasureJob(store)
    original_rewrite = CatalogTable.rewrite
    messages_df = make_messages_df(
        spark, document(person("child", 9), person("grew up", 19), person(None, 5))
    )
    get_archive_table(store).append(flat_archive(messages_df), Batch("run", 0))

    def fail_on_date_partitioned_table(table, *args):
        if table.by_date:
            raise KeyboardInterrupt
        original_rewrite(table, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CatalogTable, "rewrite", fail_on_date_partitioned_table)
        erasure_job.run()
    erasure_job.run()
    remaining_ids = {
        "voters.id": ["grew up", "no age"],
        "votes.voter_id": ["grew up"],
        "archive.login_uuid": [None, "grew up"],
    }
    for column, ids in remaining_ids.items():
        assert (
            collect_column(
                spark.table(f"{store.database}.{column.partition('.')[0]}"), column
            )
            == ids
        )
    assert collect_rows(
        erasure_job.log(), "voter_id", "table_name", "removed_rows"
    ) == [
        ("child", "archive", 1),
        ("child", "votes", 1),
        ("minor", "voters", 2),
        ("minor", "votes", 1),
    ]
    assert collect_rows(erasure_job.residue(), "table_name", "erased_rows") == [
        ("archive", 1),
        ("voters", 2),
        ("votes", 2),
    ]


@pytest.fixture
def with_minors(spark, tmp_path):
    """Return a store with minors and duplicate, empty and null IDs, at a path that needs escaping."""
    voters = [make_voter("minor", age=17)] * 2 + [
        make_voter("", age=3),
        make_voter("grew up", age=18),
        make_voter("no age", age=None),
    ]
    votes = [make_vote("minor", "x")] * 2 + [
        make_vote(None, "x"),
        make_vote("grew up", "x"),
        {**make_vote("", "x"), "voting_time": None},
    ]
    tables = {
        "voters": make_voters_df(spark, voters).coalesce(1),
        "votes": make_votes_df(spark, votes).coalesce(1),
    }
    store = Workspace(spark, "test", str(tmp_path / "100% ü")).store(**tables)
    store.create()
    messages_df = make_messages_df(
        spark, document(person("minor", None), person("grew up", 19), person(None, 5))
    )
    get_archive_table(store).append(flat_archive(messages_df), Batch("run", 0))
    return store


def scan_superseded_files(store, *ids):
    """Compute the expected ``residue()`` rows by counting ``ids`` in every superseded file."""
    tables_by_id_column = {
        "id": store.table(VOTERS),
        "voter_id": store.table(VOTES),
        "login_uuid": get_archive_table(store),
    }
    counts_per_file = []
    for table_name, (id_column, table) in zip(
        ("voters", "votes", "archive"), tables_by_id_column.items()
    ):
        matching_df = read_folders(store.spark, table.superseded(), table.schema).where(
            col(id_column).isin(*ids)
        )
        counts_per_file += collect_rows(
            matching_df.groupBy(lit(table_name), "_metadata.file_path").count()
        )
    return sorted(counts_per_file)


def test_erasure_does_not_rescan_superseded_files(with_minors, tmp_path, monkeypatch):
    original_rewrite = CatalogTable.rewrite
    original_is_small = lookup.is_small
    is_small_calls = []

    def rewrite_and_corrupt_superseded(table, partitions, transform):
        original_rewrite(table, partitions, transform)
        for folder in table.superseded():
            corrupt_parquet_files(tmp_path / folder.path.partition(f"{tmp_path}/")[2])

    monkeypatch.setattr(CatalogTable, "rewrite", rewrite_and_corrupt_superseded)
    monkeypatch.setattr(
        lookup,
        "is_small",
        lambda df: is_small_calls.append(df) or original_is_small(df),
    )
    erasure_job = UnderageErasureJob(with_minors)
    erasure_job.run()
    residual_counts = collect_rows(erasure_job.residue(), "table_name", "erased_rows")
    assert residual_counts == [
        ("archive", 1),
        ("voters", 3),
        ("votes", 1),
        ("votes", 2),
    ]
    assert not is_small_calls, "a join counted the ids anew"


@pytest.mark.parametrize("broadcast_rows", [lookup.MAX_BROADCAST_ROWS, 1])
def test_residue_includes_late_files_and_previous_erasures(
    strained, with_minors, monkeypatch, broadcast_rows
):
    spark = strained
    store = with_minors
    erasure_job = UnderageErasureJob(with_minors)
    original_rewrite = CatalogTable.rewrite

    def append_and_rewrite(*args):
        store.append(
            VOTES, make_votes_df(spark, [make_vote("minor", "late")]), Batch("run", 0)
        )
        original_rewrite(*args)

    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(CatalogTable, "rewrite", append_and_rewrite)
    erasure_job.run()
    assert collect_rows(erasure_job.residue()) == scan_superseded_files(
        store, "minor", ""
    )

    # An erased ID that re-registers as an adult is retained, and shares a file with a new minor.
    store.append(
        VOTERS,
        make_voters_df(
            spark, [make_voter("minor")] * 5 + [make_voter("child", age=9)]
        ).coalesce(1),
        Batch("run", 0),
    )
    erasure_job.run()
    assert collect_rows(erasure_job.residue()) == scan_superseded_files(
        store, "minor", "", "child"
    )
    assert collect_rows(erasure_job.account()) == [
        ("", True, 2, 0, 0, 0),
        ("child", True, 1, 0, 0, 0),
        ("grew up", False, 0, 1, 1, 1),
        ("minor", True, 5, 5, 0, 0),
        ("no age", False, 0, 1, 0, 0),
    ]
    assert collect_column(store.read(VOTES), "voter_id") == [None, "grew up"]


def test_erasure_on_empty_store_is_noop(spark):
    erasure_job = UnderageErasureJob(Workspace(spark, "test").store())
    erasure_job.run()
    assert (
        collect_rows(erasure_job.log())
        == collect_rows(erasure_job.residue())
        == collect_rows(erasure_job.account())
        == []
    )


def test_classified_votes_are_partitioned_by_outcome(spark, tmp_path):
    votes = [
        make_vote("a", "gone", 0),
        make_vote("a", "y", 1),
        make_vote("a", "x", 1),
        make_vote("a", "x", 2),
        make_vote("kid", "x"),
        make_vote("?", "x"),
    ]
    voters_df = make_voters_df(spark, [make_voter("a"), make_voter("kid", age=None)])
    write_classified_votes(
        classify_votes(
            make_votes_df(spark, votes), voters_df, make_candidates_df(spark, "x", "y")
        ),
        str(tmp_path / "ledger"),
    )
    counted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/ledger/outcome={outcome}")
        for outcome in ("counted", "rejected")
    )
    assert collect_rows(counted_df, *VOTES.schema.names) == [("a", "x", at(1))]
    assert collect_column(rejected_df, "verdict") == [
        "conflict",
        "ineligible",
        "repeat",
        "unknown_candidate",
        "unknown_voter",
    ]


def test_quarantines_incomplete_voters_and_rejects_schema_mismatch(spark, tmp_path):
    voters_df = make_voters_df(
        spark, [make_voter("whole", phone_number=""), make_voter("gaps", age=None)]
    )
    paths = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    for mismatched_df in (
        voters_df.drop("city"),
        voters_df.withColumn("age", col("age").cast("long")),
    ):
        with pytest.raises(SchemaMismatchError):
            quarantine_incomplete_voters(mismatched_df, *paths)
    quarantine_incomplete_voters(voters_df, *paths)
    assert collect_column(spark.read.parquet(paths[0]), "id") == ["whole"]
    assert collect_rows(spark.read.parquet(paths[1]), "id", "null_columns") == [
        ("gaps", "age,phone_number")
    ]


def test_schema_validation_checks_stored_columns(spark, tmp_path):
    make_voters_df(spark, [make_voter("a")]).drop("city").write.parquet(
        f"{tmp_path}/voters.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="city"):
        validate_voter_schema(spark, str(tmp_path))

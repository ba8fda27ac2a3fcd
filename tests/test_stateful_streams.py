"""Tests for stateful streams. Each load restarts the query, and most are replayed to simulate crash recovery."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ballotry.plans.streams import stream_dedup_voters, stream_one_vote_per_voter
from ballotry.plans.workspace import Workspace
from ballotry.schemas import (
    MESSAGE_SCHEMA,
    RECEIPT_SCHEMA,
    VOTE_SCHEMA,
    VOTER_SCHEMA,
    VOTES,
)
from ballotry.sources.topics import FolderTopic, MessageArchive
from ballotry.storage.tables import Batch, BatchTable
from ballotry.streaming import alerts, lateness, once, producer, standings, turnout
from ballotry.streaming.runner import (
    UNTIL_CAUGHT_UP,
    ZERO_INTERVAL,
    CheckpointMismatchError,
)
from tests.support import (
    SECRET,
    StreamInputDir,
    at,
    make_candidates_df,
    collect_column,
    document,
    delete_last_commit,
    make_message,
    person,
    explain_plan,
    collect_rows,
    fetch_sql_rows,
    make_vote,
    make_voter,
    make_votes_df,
)

SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def topic(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "topic", MESSAGE_SCHEMA)


@pytest.fixture
def ballots(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "ballots", VOTE_SCHEMA)


@pytest.fixture
def run(tmp_path):
    def run_job(start_query, *args, replay=False, **kwargs):
        checkpoint_dir = tmp_path / "checkpoint"
        start_query(
            *args, str(checkpoint_dir), UNTIL_CAUGHT_UP, **kwargs
        ).awaitTermination()
        if replay:
            delete_last_commit(checkpoint_dir)
            run_job(start_query, *args, **kwargs)

    return run_job


def test_dedup_keeps_one_signup_per_eligible_id(spark, data_dir):
    stored_rows = collect_rows(stream_dedup_voters(spark, data_dir))
    signups_sql = "SELECT id, partition_id, msg_offset, person_index, msg_time, full_name, age, state FROM eligible_persons"
    assert set(stored_rows) <= set(fetch_sql_rows(data_dir, signups_sql))
    assert [row[:1] for row in stored_rows] == fetch_sql_rows(
        data_dir, "SELECT DISTINCT id FROM eligible_persons"
    )


def test_dedup_state_never_expires(spark, topic, run, tmp_path):
    path = str(tmp_path / "signups")
    topic.add(make_message(0, document(person("a"), person("a"), person("b", 17))))
    run(once.start_first_signups, topic.stream(), path, replay=True)
    topic.add(
        make_message(1, document(person("a")), at(SECONDS_PER_YEAR)),
        make_message(2, document(person("a"), person("b")), at(-SECONDS_PER_YEAR)),
    )
    run(once.start_first_signups, topic.stream(), path)
    stored_df = BatchTable(spark, path, once.FIRST_SIGNUP_SCHEMA).read()
    assert collect_rows(stored_df, "voter_id", "msg_offset", "batch_id") == [
        ("a", 0, 0),
        ("b", 2, 1),
    ]


def test_skips_voters_with_existing_vote_from_any_writer(spark, topic, run):
    existing_votes_df = make_votes_df(
        spark, [make_vote("old", "gone"), make_vote("old", "gone")]
    )
    store = Workspace(spark, "test").store(
        votes=existing_votes_df, candidates=make_candidates_df(spark, "x")
    )
    topic.add(make_message(1, document(person("old"), person("new"), person("new"))))
    run(once.start_single_votes, topic.stream(), store, replay=True)
    store.append(
        VOTES, make_votes_df(spark, [make_vote("by post", "y")]), Batch("post", 0)
    )
    topic.add(
        make_message(2, document(*map(person, ["old", "new", "by post", "newer"])))
    )
    run(once.start_single_votes, topic.stream(), store)
    run(once.start_single_votes, topic.stream(), store)
    expected_new_rows = [
        ("by post", "y", at(0)),
        ("new", "x", at(1)),
        ("newer", "x", at(2)),
    ]
    assert collect_rows(store.read(VOTES)) == expected_new_rows + collect_rows(
        existing_votes_df
    )


def test_leaderboard_updates_after_every_batch(spark, ballots, run, tmp_path):
    leaderboard = standings.leaderboard_table(spark, tmp_path / "board")
    voter_source = StreamInputDir(spark, tmp_path / "register", VOTER_SCHEMA)
    voter_source.add(make_voter("a"), make_voter("a"))
    job = (
        standings.start_standings,
        ballots.stream(),
        voter_source.stream(),
        lambda: make_candidates_df(spark, *"xyy"),
        leaderboard,
    )
    ballots.add(make_vote("a", "x"), make_vote("a", "unknown"))
    run(*job, replay=True)
    assert collect_rows(leaderboard.read()) == [
        ("state", "Northmark", "x", 1, 1),
        ("total", None, "x", 1, 1),
        ("total", None, "y", 0, 2),
    ]
    ballots.add(make_vote("a", "y"), make_vote("stranger", "y"))
    run(*job)
    assert collect_rows(leaderboard.read()) == [
        ("state", None, "y", 1, 1),
        ("state", "Northmark", "x", 1, 1),
        ("state", "Northmark", "y", 1, 1),
        ("total", None, "x", 1, 2),
        ("total", None, "y", 2, 1),
    ]


def test_leaderboard_includes_voters_and_candidates_added_after_query_start(
    spark, ballots, tmp_path
):
    leaderboard = standings.leaderboard_table(spark, tmp_path / "board")
    voter_source = StreamInputDir(spark, tmp_path / "register", VOTER_SCHEMA)
    candidate_ids = []
    checkpoint_dir = str(tmp_path / "checkpoint")
    voter_source.add(make_voter("early"))
    inputs = (
        ballots.stream(),
        voter_source.stream(),
        lambda: make_candidates_df(spark, *candidate_ids),
    )
    query = standings.start_standings(
        *inputs, leaderboard, checkpoint_dir, ZERO_INTERVAL
    )
    try:
        query.processAllAvailable()
        candidate_ids.append("x")
        voter_source.add(make_voter("newcomer", state="Southmark"))
        ballots.add(make_vote("early", "x"), make_vote("newcomer", "x"))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(leaderboard.read(), "state", "vote_count") == [
        (None, 2),
        ("Northmark", 1),
        ("Southmark", 1),
    ]


def test_batch_is_partially_aggregated_before_single_shuffle_by_voter(
    spark, ballots, run, tmp_path, monkeypatch
):
    leaderboard = standings.leaderboard_table(spark, tmp_path / "board")
    voter_source = StreamInputDir(spark, tmp_path / "register", VOTER_SCHEMA)
    original_cached, plans = standings.cached, []
    monkeypatch.setattr(
        standings,
        "cached",
        lambda df: plans.append(explain_plan(df, "simple")) or original_cached(df),
    )
    voter_source.add(make_voter("a"))
    ballots.add(make_vote("a", "x"))
    run(
        standings.start_standings,
        ballots.stream(),
        voter_source.stream(),
        lambda: make_candidates_df(spark, *"xy"),
        leaderboard,
    )
    _, *shuffle_subplans = plans[0].split("Exchange hashpartitioning(voter_id")
    assert len(shuffle_subplans) == 1 and "partial_count" in shuffle_subplans[0]


@pytest.mark.parametrize("also_rans", [0, 14, 15])
def test_leaderboard_handles_edge_case_rows_regardless_of_candidate_count(
    spark, ballots, run, tmp_path, also_rans
):
    leaderboard = standings.leaderboard_table(spark, tmp_path / "board")
    voter_source = StreamInputDir(spark, tmp_path / "register", VOTER_SCHEMA)
    extra_candidate_ids = [f"other {index:02}" for index in range(also_rans)]
    candidates_df = make_candidates_df(
        spark, "x'`.", "x'`.", "", None, *extra_candidate_ids
    )
    job = (
        standings.start_standings,
        ballots.stream(),
        voter_source.stream(),
        lambda: candidates_df,
        leaderboard,
    )
    voter_source.add(
        make_voter("a"),
        make_voter("a"),
        make_voter("b"),
        make_voter("b", age=31, state=None),
        make_voter(None, state=""),
    )
    ballots.add(
        *[make_vote("a", "x'`.")] * 3,
        make_vote("a", ""),
        make_vote("a", None),
        make_vote("a", "X'`."),
        make_vote("b", ""),
    )
    run(*job)
    voter_source.add(make_voter("a", age=31, state="Southmark"))
    ballots.add(make_vote("a", "x'`."), make_vote(None, ""))
    run(*job)
    assert collect_rows(leaderboard.read()) == [
        ("state", None, "", 1, 1),
        ("state", "", "", 1, 1),
        ("state", "Northmark", "", 1, 2),
        ("state", "Northmark", "x'`.", 3, 1),
        ("state", "Southmark", "x'`.", 1, 1),
        ("total", None, "", 3, 2),
        *[("total", None, candidate_id, 0, 3) for candidate_id in extra_candidate_ids],
        ("total", None, "x'`.", 4, 1),
    ]


def test_late_vote_updates_its_hourly_window_regardless_of_delay(
    spark, ballots, run, tmp_path
):
    counts_table = turnout.window_counts_table(spark, tmp_path / "counts")
    ballots.add(make_vote("a", "x", 0), make_vote("b", "x", SECONDS_PER_YEAR))
    run(turnout.start_span_counts, ballots.stream(), counts_table, replay=True)
    ballots.add(make_vote("c", "x", 3599), make_vote("d", "x", 3600))
    run(turnout.start_span_counts, ballots.stream(), counts_table)
    assert collect_rows(counts_table.read(), "window_start", "vote_count") == [
        (at(0), 2),
        (at(3600), 1),
        (at(SECONDS_PER_YEAR), 1),
    ]
    with pytest.raises(CheckpointMismatchError):
        turnout.start_span_counts(
            ballots.stream(), counts_table, str(tmp_path / "new-checkpoint")
        )


def test_late_votes_update_only_open_windows(spark, ballots, run, tmp_path):
    counts_table = turnout.window_counts_table(spark, tmp_path / "counts")
    for votes in (
        [make_vote("a", "x", 0), make_vote("b", "x", SECONDS_PER_YEAR)],
        [make_vote("c", "x", 1), make_vote("d", "x", SECONDS_PER_YEAR - 3600)],
    ):
        ballots.add(*votes)
        run(
            turnout.start_span_counts,
            ballots.stream(),
            counts_table,
            close_after="1 day",
            late_path=str(tmp_path / "late"),
        )
    assert collect_rows(counts_table.read(), "window_start", "vote_count") == [
        (at(0), 1),
        (at(SECONDS_PER_YEAR - 3600), 1),
        (at(SECONDS_PER_YEAR), 1),
    ]
    late_df = BatchTable(spark, tmp_path / "late", turnout.LATE_VOTE).read()
    assert collect_rows(late_df, *turnout.LATE_VOTE.names) == [("c", "x", at(1), at(0))]


def test_alert_is_created_on_second_distinct_vote_and_updated_afterwards(
    spark, ballots, run, tmp_path
):
    table = alerts.AlertsTable(spark, tmp_path / "alerts")
    job = alerts.start_repeat_vote_alerts, ballots.stream(), table
    ballots.add(
        make_vote("a", "x", 50),
        make_vote("a", "x", 50),
        make_vote("b", "x", 7),
        make_vote("c", "x", 1),
    )
    run(*job)
    assert table.read().count() == 0
    ballots.add(
        make_vote("a", "y", 10),
        make_vote("a", "y", 90),
        make_vote("b", "y", 7),
        make_vote("c", "x", 1),
    )
    run(*job, replay=True)
    assert collect_rows(table.read()) == [
        ("a", 3, 2, at(10), at(50), at(90)),
        ("b", 2, 2, at(7), at(7), at(7)),
    ]
    ballots.add(make_vote("a", "x", 50), make_vote("a", "z", 5))
    run(*job)
    assert collect_rows(table.read()) == [
        ("a", 4, 3, at(5), at(10), at(90)),
        ("b", 2, 2, at(7), at(7), at(7)),
    ]


def test_late_messages_are_quarantined_per_partition_across_restarts(
    spark, topic, run, tmp_path
):
    table = lateness.lateness_table(spark, tmp_path / "punctuality")
    late_path = str(tmp_path / "late")
    job = (
        lateness.start_lateness_cutoff,
        FolderTopic(spark, topic.path, "signups"),
        table,
        late_path,
    )
    payload = document(person())
    topic.add(
        make_message(0, payload, at(1000)),
        make_message(1, payload, at(400)),
        make_message(2, payload, at(0)),
    )
    run(*job, replay=True)
    topic.add(
        make_message(3, payload, at(399.999)),
        make_message(0, payload, at(0), partition=1),
    )
    run(*job)
    assert collect_rows(table.read(), *lateness.LATENESS_SCHEMA.names) == [
        (0, at(0), 2, 2, 1_000_000),
        (1, at(0), 1, 0, 0),
    ]
    late_df = BatchTable(spark, late_path, lateness.LATE_MESSAGE_SCHEMA).read()
    assert collect_rows(late_df, "msg_offset", "delay_ms") == [
        (2, 1_000_000),
        (3, 600_001),
    ]
    assert all(
        b"Quill" in value and SECRET.encode() not in value
        for value in collect_column(late_df, "msg_value")
    )

    topic.add(make_message(3, payload))
    with pytest.raises(StreamingQueryException, match="earlier batches had passed"):
        run(*job)


@pytest.mark.parametrize(("batch_bytes", "batches"), [(None, 1), (1, 4)])
def test_archive_lateness_is_independent_of_batch_size(
    spark, topic, run, tmp_path, batch_bytes, batches
):
    topic.add(make_message(1, "", at(0)), make_message(3, "", at(900)))
    topic.add(make_message(0, "", at(1000)), make_message(2, "", at(100)))
    table = lateness.lateness_table(spark, tmp_path / "punctuality")
    job = (
        lateness.start_lateness_cutoff,
        MessageArchive(spark, topic.path, batch_bytes),
        table,
        str(tmp_path / "late"),
    )
    run(*job)
    assert collect_rows(table.read(), *lateness.LATENESS_SCHEMA.names) == [
        (0, at(0), 2, 2, 1_000_000)
    ]
    assert table.current().version + 1 == batches
    topic.add(make_message(4, ""))
    with pytest.raises(ValueError, match="has changed"):
        run(*job)


def test_late_message_merges_two_sessions(spark, topic, run, tmp_path):
    table = producer.SessionsTable(spark, tmp_path / "sessions")
    topic.add(
        make_message(0, "ab", at(0)),
        make_message(1, None, at(600)),
        make_message(2, "é", at(900.001)),
    )
    run(producer.start_sessions, topic.stream(), table, replay=True)
    assert table.read().count() == 3
    topic.add(make_message(3, "c", at(300)))
    run(producer.start_sessions, topic.stream(), table)
    assert collect_rows(table.read()) == [
        (0, at(0), at(600), 3, 3),
        (0, at(900.001), at(900.001), 1, 2),
    ]


def test_receipt_confirms_message_regardless_of_arrival_order(
    spark, topic, run, tmp_path
):
    def make_receipt(offset, delay_seconds):
        return {
            "partition_id": 0,
            "msg_offset": offset,
            "logged_at": at(offset) + timedelta(seconds=delay_seconds),
        }

    receipt_source = StreamInputDir(spark, tmp_path / "log", RECEIPT_SCHEMA)
    table = producer.ConfirmationsTable(spark, tmp_path / "confirmations")
    job = producer.start_confirmations, topic.stream(), receipt_source.stream(), table
    topic.add(make_message(1, ""), make_message(2, ""))
    receipt_source.add(
        make_receipt(299, 60), make_receipt(2, -1), make_receipt(2, 60.000001)
    )
    run(*job, replay=True)
    assert collect_rows(table.read(), "msg_offset", "confirmed") == [
        (1, False),
        (2, False),
    ]
    topic.add(make_message(299, ""))
    receipt_source.add(make_receipt(1, 9), make_receipt(1, 0))
    run(*job)
    assert collect_rows(table.read(), "msg_offset", "confirmed_at") == [
        (1, at(1)),
        (2, None),
        (299, at(359)),
    ]

"""Tests for the main streaming job and its daily workflow, including failures and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from ballotry.plans.streams import stream_cast_votes
from ballotry.plans.workspace import Workspace
from ballotry.schemas import (
    CONSUMER_OFFSET_SCHEMA,
    MESSAGE_SCHEMA,
    ORIGIN_SCHEMA,
    REPLY_SCHEMA,
    VOTERS,
    VOTES,
)
from ballotry.session import create_local_df
from ballotry.sources.topics import MessageArchive
from ballotry.streaming.runner import UNTIL_CAUGHT_UP
from ballotry.streaming.takeover import TAKEOVER_DETAILS_SCHEMA, start_takeover
from ballotry.workflow import DailyWorkflow
from tests.support import (
    START_TIME,
    StreamInputDir,
    make_candidates_df,
    collect_column,
    document,
    make_message,
    person,
    make_reply,
    collect_rows,
    fetch_sql_rows,
    make_vote,
    make_votes_df,
)


class FailBeforeVotesStore:
    """Store wrapper that fails the given batch after writing its voters but before writing its votes."""

    def __init__(self, store, batch_id):
        self._store, self._batch_id = store, batch_id
        self.refused = None

    def __getattr__(self, name):
        return getattr(self._store, name)

    def append(self, table, df, batch):
        if table is VOTES and batch.batch_id == self._batch_id:
            self.refused = collect_rows(df, *VOTES.schema.names)
            raise RuntimeError("the store is down")
        self._store.append(table, df, batch)


@pytest.fixture
def topic(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "topic", MESSAGE_SCHEMA)


def make_signup_messages(first_offset, *voter_ids):
    return [
        make_message(offset, document(person(voter_id)))
        for offset, voter_id in enumerate(voter_ids, first_offset)
    ]


def make_store_with_candidates(spark, *candidate_ids):
    return Workspace(spark, "test").store(
        candidates=make_candidates_df(spark, *candidate_ids)
    )


def test_votes_in_each_batch_share_one_stored_candidate_and_timestamp(spark, data_dir):
    votes_df = stream_cast_votes(spark, data_dir)
    eligible_sql = (
        "SELECT partition_id, msg_offset, person_index, id FROM eligible_persons"
    )
    assert collect_rows(votes_df, *ORIGIN_SCHEMA.names, "voter_id") == fetch_sql_rows(
        data_dir, eligible_sql
    )

    batch_ids, voting_times, candidate_ids = zip(
        *collect_rows(
            votes_df.select("batch_id", "voting_time", "candidate_id").distinct()
        )
    )
    assert batch_ids == (0, 1, 2)
    assert list(voting_times) == sorted(
        voting_time.replace(microsecond=0) for voting_time in voting_times
    )
    assert {(candidate_id,) for candidate_id in candidate_ids} <= set(
        fetch_sql_rows(data_dir, "SELECT id FROM candidates")
    )


def test_takeover_resumes_from_own_checkpoint_after_first_start(spark, topic, tmp_path):
    def run_takeover(*batches):
        offset_rows = [
            {
                "batch_id": n,
                "partition_id": 0,
                "next_offset": offset,
                "planned_at": START_TIME,
                "committed_at": committed_at,
            }
            for n, (offset, committed_at) in enumerate(batches)
        ]
        source = MessageArchive(spark, topic.path)
        offsets_df = create_local_df(spark, offset_rows, CONSUMER_OFFSET_SCHEMA)
        start_takeover(
            source, offsets_df, store, str(tmp_path / "checkpoint"), UNTIL_CAUGHT_UP
        ).awaitTermination()

    store = make_store_with_candidates(spark)
    topic.add(
        *make_signup_messages(0, "done", "unfinished", "new"),
        make_message(0, document(person("new partition")), partition=1),
    )
    run_takeover((1, START_TIME), (2, None))
    topic.add(*make_signup_messages(3, "later"))
    run_takeover((99, START_TIME))
    assert collect_rows(
        store.table(VOTERS).read(TAKEOVER_DETAILS_SCHEMA), "id", "replayed"
    ) == [
        ("later", False),
        ("new", False),
        ("new partition", False),
        ("unfinished", True),
    ]


def test_workflow_stops_on_failure_and_backfills_remaining_days_on_rerun(spark):
    run_dates = [date(2025, 3, day) for day in (1, 2, 3, 4)]
    reply_rows = [
        make_reply(1, document(person("a"), person("b")), run_date=run_dates[0]),
        make_reply(2, document(person("c")), run_date=run_dates[1]),
        make_reply(3, "{", run_date=run_dates[1]),
        make_reply(4, document(person("d")), status=503, run_date=run_dates[2]),
        make_reply(5, document(person("e")), run_date=run_dates[3]),
    ]
    replies_df = create_local_df(spark, reply_rows, REPLY_SCHEMA)
    workspace = Workspace(spark, "test")
    store = workspace.store()
    topic = workspace.topic()
    with pytest.raises(StreamingQueryException):
        DailyWorkflow(
            spark,
            FailBeforeVotesStore(store, batch_id=1),
            topic,
            workspace.path("work"),
        ).catch_up(replies_df)
    assert topic.read().count() == 3

    workflow = DailyWorkflow(spark, store, topic, workspace.path("work"))
    assert workflow.catch_up(replies_df) == run_dates[1:]
    assert workflow.catch_up(replies_df) == []
    assert collect_rows(workflow.history()) == [
        (run_dates[0], 1, 1, 1, 2, 2, 2),
        (run_dates[1], 2, 2, 1, 1, 1, 3),
        (run_dates[2], 1, 0, 1, 0, 0, 3),
        (run_dates[3], 1, 1, 0, 1, 1, 4),
    ]


def test_workflow_counts_stored_votes_only_once(spark, monkeypatch):
    workspace = Workspace(spark, "test")
    tables_read = []
    store = workspace.store(votes=make_votes_df(spark, [make_vote("old", "x")] * 5))
    monkeypatch.setattr(
        store,
        "read",
        lambda table, original_read=store.read: tables_read.append(table.name)
        or original_read(table),
    )
    reply_rows = [
        make_reply(day, document(person(f"p{day}")), run_date=date(2025, 3, day))
        for day in (1, 2)
    ]
    workflow = DailyWorkflow(spark, store, workspace.topic(), workspace.path("work"))
    workflow.catch_up(create_local_df(spark, reply_rows, REPLY_SCHEMA))
    assert collect_column(workflow.history(), "total_votes") == [6, 7]
    assert [name for name in tables_read if name != "candidates"] == ["votes"]

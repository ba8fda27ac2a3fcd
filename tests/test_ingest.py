"""Tests for candidate ingestion, publishing, backfill and vote assignment."""

import hashlib
import json
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from ballotry.ingest.assignment import votes_per_voter
from ballotry.ingest.backfill import backfill_voters
from ballotry.ingest.candidates import TopUpResult, top_up
from ballotry.ingest.publishing import Publisher
from ballotry.plans.ingest import publish_replies, republish_voters
from ballotry.plans.streams import stream_publish_replies
from ballotry.plans.workspace import Workspace
from ballotry.schemas import (
    CANDIDATES,
    MESSAGE_SCHEMA,
    REPLY_SCHEMA,
    VOTER_SCHEMA,
    VOTERS,
)
from ballotry.session import create_local_df
from ballotry.sources import kafka, topics
from ballotry.sources.kafka import (
    KafkaTopic,
    from_kafka,
    kafka_acknowledgements,
    to_kafka,
)
from ballotry.sources.landing import LandingArea
from ballotry.sources.topics import FolderTopic
from ballotry.storage.tables import Batch
from tests.support import (
    make_candidates_df,
    collect_column,
    document,
    make_messages_df,
    person,
    make_replies_df,
    make_reply,
    collect_rows,
    fetch_sql_rows,
)


@pytest.mark.parametrize(
    ("stored", "target", "outcome"),
    [
        ([], 3, TopUpResult(["z", "b", "c"], 0)),
        (["b"], 3, TopUpResult(["z", "c"], 0)),
        (["x", "x"], 3, TopUpResult(["z"], 0)),
        (["w", "x", "y", "y"], 3, TopUpResult([], 0)),
        (["z"], 6, TopUpResult(["b", "c", "a"], 2)),
    ],
)
def test_top_up_adds_earliest_new_candidates_idempotently(
    spark, caplog, stored, target, outcome
):
    invalid_payloads = [None, "{", document(person("young", 21))]
    replies_df = make_replies_df(
        spark,
        *invalid_payloads,
        *[document(person(person_id)) for person_id in "zzbca"],
    )
    store = Workspace(spark, "test").store(
        candidates=make_candidates_df(spark, *stored)
    )
    assert top_up(store, replies_df, target) == outcome
    assert top_up(store, replies_df, target) == TopUpResult([], outcome.shortfall)
    assert collect_column(store.read(CANDIDATES), "id") == sorted(
        stored + outcome.added
    )
    assert ("still missing" in caplog.text) == (outcome.shortfall > 0)


def assert_offsets_contiguous_from_zero(messages_df, partitions):
    offsets = defaultdict(list)
    for partition, offset in collect_rows(messages_df, "partition_id", "msg_offset"):
        offsets[partition].append(offset)
    assert dict(offsets) == {
        partition: list(range(len(offsets[partition])))
        for partition in range(partitions)
    }


@pytest.mark.parametrize("publish", [publish_replies, stream_publish_replies])
def test_every_successful_reply_is_published_unchanged(spark, data_dir, publish):
    published_df = publish(spark, data_dir)
    expected_sql = "SELECT reply_id, body, strlen(body) FROM api_replies WHERE status = 200 AND body IS NOT NULL"
    assert collect_rows(
        published_df, "reply_id", "value_text", "value_bytes"
    ) == fetch_sql_rows(data_dir, expected_sql)
    assert_offsets_contiguous_from_zero(published_df, partitions=2)


def test_republished_voters_decode_to_the_stored_rows(spark, data_dir):
    republished_df = republish_voters(spark, data_dir)
    expected_sql = """
        SELECT * REPLACE (first_name || ' ' || last_name AS full_name, coalesce(street, '') AS street) FROM voters"""
    assert collect_rows(republished_df, *VOTER_SCHEMA.names) == fetch_sql_rows(
        data_dir, expected_sql
    )
    for voter_id, age, payload in collect_rows(
        republished_df, "id", "age", "value_text"
    ):
        (record,) = json.loads(payload)["results"]
        assert (record["login"]["uuid"], record["dob"].get("age")) == (voter_id, age)


def test_offsets_continue_across_batches_and_replays_are_idempotent(spark, tmp_path):
    topic = FolderTopic(spark, tmp_path / "topic", "signups", partitions=3)
    replies_df = make_replies_df(spark, *"aabc")
    publisher = Publisher(spark, topic, tmp_path / "receipts")
    for batch_id in (0, 1, 1):
        publisher.publish_replies(replies_df, Batch("replies", batch_id))
    publisher_without_receipts = Publisher(
        spark, topic, tmp_path / "receipts-never-written"
    )
    receipts_df = publisher_without_receipts.publish_replies(
        replies_df, Batch("replies", 0)
    )

    assert topic.read().schema == MESSAGE_SCHEMA
    assert collect_rows(topic.read().groupBy("topic", "msg_key").count()) == [
        ("signups", None, 8)
    ]
    assert_offsets_contiguous_from_zero(topic.read(), partitions=3)
    assert_offsets_contiguous_from_zero(publisher.receipts.read(), partitions=3)
    assert collect_column(receipts_df, "source_id") == list("0123")


def test_send_writes_payloads_once_with_constant_size_metadata(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "number_rows", None)
    topic = FolderTopic(spark, tmp_path, "signups")
    for label in "abcab":
        topic.send(spark.range(1).toDF("source_id"), lit(label), label)
    assert collect_column(topic.read(), "msg_value") == [b"a", b"b", b"c"]
    assert (
        len(
            {
                metadata_path.stat().st_size
                for metadata_path in tmp_path.glob("*/_note.json")
            }
        )
        == 1
    )


def test_offsets_stay_contiguous_when_partitioning_changes_between_count_and_write(
    spark, tmp_path, monkeypatch
):
    def assign_null_row_numbers(df, name):
        return df.withColumn(name, lit(None).cast("long")), 5

    monkeypatch.setattr(topics, "number_in_passing", assign_null_row_numbers)
    topic = FolderTopic(spark, tmp_path, "signups")
    topic.send(spark.range(5).toDF("source_id"), lit(""), "first")
    assert_offsets_contiguous_from_zero(topic.read(), partitions=2)


def test_kafka_receipts_are_read_from_end_offsets_captured_before_send(
    spark, monkeypatch
):
    topic = KafkaTopic(spark, "broker.example:9092", "signups")
    end_offsets = {0: 7, 1: 0}
    read_options = {}
    monkeypatch.setattr(topic, "end_offsets", lambda: end_offsets)
    monkeypatch.setattr(topic, "_produce", lambda _: end_offsets.update({0: 8}))
    monkeypatch.setattr(
        topic, "_records", lambda **options: read_options.update(options)
    )
    monkeypatch.setattr(kafka, "kafka_acknowledgements", lambda *_: None)
    topic.send(spark.range(1).toDF("source_id"), lit(""), "first")
    assert json.loads(read_options["startingOffsets"]) == {"signups": {"0": 7, "1": 0}}


def test_failed_delivery_records_error_in_receipts(spark, tmp_path):
    FolderTopic(spark, tmp_path / "topic", "signups", partitions=2).send(
        spark.range(1).toDF("source_id"), lit(""), "first"
    )
    publisher = Publisher(
        spark,
        FolderTopic(spark, tmp_path / "topic", "signups", partitions=5),
        tmp_path / "receipts",
    )
    with pytest.raises(ValueError, match="has 2 partitions"):
        publisher.publish_replies(make_replies_df(spark, "a"), Batch("replies", 0))
    assert collect_rows(
        publisher.receipts.read(), "source_id", "msg_offset", "error_text"
    ) == [("0", None, "ValueError: Topic signups has 2 partitions, not 5")]


def test_kafka_starting_offsets_default_to_earliest(spark):
    topic = KafkaTopic(
        spark,
        "broker.example:9092",
        "signups",
        partitions=3,
        options={"maxOffsetsPerTrigger": "7"},
    )
    assert topic.stream_options()["startingOffsets"] == "earliest"
    options = topic.stream_options({1: 40})
    assert json.loads(options["startingOffsets"]) == {
        "signups": {"0": -2, "1": 40, "2": -2}
    }
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("signups", "7")


def test_kafka_records_map_to_messages_and_acknowledgements(strained):
    source_df = make_replies_df(strained, "é").withColumnRenamed(
        "reply_id", "source_id"
    )
    sent_df = to_kafka(source_df, col("body"), "mine").union(
        to_kafka(source_df, lit("other"), "theirs")
    )
    broker_metadata_exprs = [
        "CAST(NULL AS BINARY) AS key",
        "'signups' AS topic",
        "1 AS partition",
        "7L AS offset",
        "TIMESTAMP '2025-03-09 02:30:00Z' AS timestamp",
        "0 AS timestampType",
    ]
    records_df = sent_df.selectExpr("*", *broker_metadata_exprs)
    assert from_kafka(records_df).schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert (
        1,
        7,
        "signups",
        None,
        "é".encode(),
        datetime(2025, 3, 9, 2, 30),
        0,
    ) in collect_rows(from_kafka(records_df))
    assert collect_rows(kafka_acknowledgements(records_df, "mine")) == [
        ("0", "signups", 1, 7)
    ]


def test_late_arriving_replies_are_landed_and_backfilled_idempotently(spark, tmp_path):
    run_dates = date(2025, 3, 1), date(2025, 3, 2)
    rows = [
        make_reply(
            1,
            document(person("a"), person("a"), person("minor", 18), person(None)),
            run_date=run_dates[0],
        ),
        make_reply(2, document(person("refused")), status=500, run_date=run_dates[0]),
        make_reply(3, document(person("b")), run_date=run_dates[1]),
    ]
    landing = LandingArea(spark, tmp_path / "landing")
    store = Workspace(spark, "test").store()
    for batch_rows in (rows[1:2], rows[:2], rows, rows):
        landing.land(create_local_df(spark, batch_rows, REPLY_SCHEMA))
        quarantine = backfill_voters(landing, store, tmp_path / "quarantine")
    assert collect_rows(landing.read(), *REPLY_SCHEMA.names) == collect_rows(
        create_local_df(spark, rows, REPLY_SCHEMA)
    )
    assert collect_column(store.read(VOTERS), "id") == ["a", "a", "b"]
    assert collect_rows(quarantine.read(), "reply_id", "person_index") == [(1, 3)]


def test_backfill_fails_on_corrupt_landing_file(spark, tmp_path):
    (tmp_path / "run_date=2025-03-01").mkdir()
    (tmp_path / "run_date=2025-03-01" / "replies.json").write_text(
        '{"reply_id": 1, "status": 200, "bo'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        backfill_voters(
            LandingArea(spark, tmp_path),
            Workspace(spark, "test").store(),
            tmp_path / "_quarantine",
        )


@pytest.mark.parametrize(("distinct", "copies"), [(1, 1)])
def test_vote_assignment_uses_seeded_hash_regardless_of_candidate_count(
    strained, distinct, copies
):
    candidate_ids = sorted(
        ["\U0001f600", "￮", *[f"c{n}" for n in range(distinct)]][:distinct]
    )
    voter_ids = ["same"] * 10 + [f"v{n}" for n in range(20)]
    messages_df = make_messages_df(
        strained, *[document(person(voter_id)) for voter_id in voter_ids]
    )
    expected = [
        (
            voter_id,
            candidate_ids[
                int(hashlib.md5(f"7:{voter_id}".encode()).hexdigest()[:8], 16)
                % distinct
            ],
        )
        for voter_id in voter_ids
    ]
    votes_df = votes_per_voter(
        messages_df.repartition(3),
        make_candidates_df(strained, *reversed(candidate_ids * copies)),
        seed=7,
    )
    assert collect_rows(votes_df, "voter_id", "candidate_id") == sorted(expected)

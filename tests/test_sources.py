"""Tests for repartitioning file scans with too few splits and for replaying tables as streams."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from ballotry.plans import streams
from ballotry.schemas import MESSAGE_SCHEMA, MESSAGE_KEY
from ballotry.session import cores, session_options
from ballotry.sources import files
from ballotry.sources.replay import replay
from ballotry.sources.topics import FolderTopic, MessageArchive
from ballotry.storage.folders import Folder
from tests.support import (
    SECRET,
    StreamInputDir,
    collect_column,
    make_message,
    explain_plan,
    collect_rows,
    make_vote,
    write_rows,
    write_tables,
)


def collect_batches(
    stream_df,
    checkpoint_dir,
    collect_fn=lambda batch_df: collect_rows(batch_df, *MESSAGE_KEY),
):
    results = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: results.append(collect_fn(batch_df))
    )
    writer.trigger(availableNow=True).option(
        "checkpointLocation", str(checkpoint_dir)
    ).start().awaitTermination()
    return results


@pytest.mark.parametrize(
    ("file_count", "rows_per_file", "rows_per_group", "is_spread"),
    [
        pytest.param(1, 100, 100, False, id="tiny"),
        pytest.param(1, 5000, 5000, True, id="few splits"),
        pytest.param(1, 20_000, 20_000, True, id="one row group"),
        pytest.param(1, 20_000, 1000, False, id="many row groups"),
        pytest.param(8, 700, 700, False, id="many files"),
    ],
)
def test_repartitions_only_scans_with_too_few_tasks(
    spark, tmp_path, monkeypatch, file_count, rows_per_file, rows_per_group, is_spread
):
    monkeypatch.setattr(files, "cores", lambda _: 8)
    rng = random.Random(5)
    for file_index in range(file_count):
        table = pa.table({"value": [rng.randbytes(1000) for _ in range(rows_per_file)]})
        pq.write_table(
            table, tmp_path / f"{file_index}.parquet", row_group_size=rows_per_group
        )
    source_df = spark.read.schema("value binary").parquet(str(tmp_path))
    with session_options(spark, {"spark.sql.files.minPartitionNum": "8"}):
        result_df = files.repartition_for_parallelism(
            source_df, Folder(spark, tmp_path), ["value"]
        )
    assert (result_df is not source_df) == is_spread
    if is_spread:
        partition_sizes = collect_column(
            result_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert (len(partition_sizes), sum(partition_sizes)) == (8, rows_per_file)


def test_stream_created_on_small_topic_uses_all_cores_for_large_batch(spark, tmp_path):
    rng = random.Random(6)
    topic = StreamInputDir(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    messages = [make_message(offset, rng.randbytes(1000)) for offset in range(1200)]
    topic.add(*messages)
    stream_df = MessageArchive(spark, topic.path).stream()
    for _ in range(2 * cores(spark) - 1):
        topic.add(*messages)
    partition_id = spark_partition_id()
    (partition_count,) = collect_batches(
        stream_df,
        tmp_path / "checkpoint",
        lambda batch_df: batch_df.select(partition_id).distinct().count(),
    )
    assert partition_count >= cores(spark)


def test_repartitions_each_batch_based_on_its_size(spark, tmp_path, monkeypatch):
    def count_output_partitions(batch_df):
        return (
            files.repartition_batch(batch_df, MESSAGE_KEY)
            .select(spark_partition_id())
            .distinct()
            .count()
        )

    monkeypatch.setattr(files, "cores", lambda _: 4)
    rng = random.Random(7)
    topic = StreamInputDir(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    partition_counts = []
    stream_df = topic.stream()
    for batch_size in (1200, 10, 3000):
        topic.add(
            *[make_message(offset, rng.randbytes(1000)) for offset in range(batch_size)]
        )
        partition_counts += collect_batches(
            stream_df, tmp_path / "checkpoint", count_output_partitions
        )
    assert partition_counts == [2, 1, 4]


@pytest.mark.parametrize(
    ("file_count", "share", "batches"),
    [(1, 1, 3), (1, 0.21, 5), (12, 1, 3), (12, 0.17, 6)],
)
def test_replay_scales_batch_count_with_input_size_without_copying_rows(
    spark, tmp_path, file_count, share, batches
):
    topic = StreamInputDir(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    for _ in range(file_count):
        topic.add(*[make_message(offset, "") for offset in range(10)])
    total_bytes = Folder(spark, topic.path).usage()[1]
    checkpoint_dir = tmp_path / "checkpoint"
    for expected_count in (batches, 0):
        stream_df = replay(
            spark,
            str(topic.path),
            MESSAGE_SCHEMA,
            str(checkpoint_dir),
            batch_bytes=int(share * total_bytes),
        )
        actual_batches = collect_batches(stream_df, checkpoint_dir)
        assert len(actual_batches) == expected_count and all(actual_batches)
        assert not actual_batches or sorted(sum(actual_batches, [])) == sorted(
            [(0, offset) for offset in range(10)] * file_count
        )
    assert not list(checkpoint_dir.rglob("*.parquet"))


def test_folder_topic_streams_in_offset_order_regardless_of_task_completion_order(
    spark, tmp_path
):
    topic = FolderTopic(
        spark, tmp_path / "topic", "signups", partitions=1, batch_bytes=1
    )
    skewed_payload = when(
        col("source_id") == 0, repeat(lit("x"), 20_000_000)
    ).otherwise("")
    topic.send(
        spark.range(6, numPartitions=6).toDF("source_id"), skewed_payload, "first"
    )
    assert collect_batches(topic.stream(), tmp_path / "checkpoint") == [
        [(0, offset)] for offset in range(6)
    ]


def test_start_offsets_are_pushed_down_to_scan(spark, tmp_path):
    write_rows(tmp_path / "topic.parquet", [make_message(0, "")], MESSAGE_SCHEMA)
    writer = (
        MessageArchive(spark, tmp_path / "topic.parquet")
        .stream({0: 40})
        .writeStream.format("noop")
    )
    query = (
        writer.trigger(availableNow=True)
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .start()
    )
    query.awaitTermination()
    expected_filters = "PushedFilters: [Or(Not(EqualTo(partition_id,0)),GreaterThanOrEqual(msg_offset,40))]"
    assert expected_filters in explain_plan(query, False)


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_cast_votes,
        streams.stream_dedup_voters,
        streams.stream_late_message_cutoff,
        streams.stream_producer_sessions,
    ],
)
def test_work_dir_contains_no_credentials(spark, awkward_dir, tmp_path, plan):
    plan(spark, awkward_dir, str(tmp_path))
    for path in (path for path in tmp_path.rglob("*") if path.is_file()):
        content = (
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        assert SECRET not in str(content)


def test_rerunning_stream_plan_in_same_work_dir_does_not_double_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, votes=[make_vote("a", "x", seconds) for seconds in range(4)]
    )
    for _ in range(2):
        assert collect_column(
            streams.stream_hourly_turnout(spark, data_dir, str(tmp_path / "work")),
            "vote_count",
        ) == [4]

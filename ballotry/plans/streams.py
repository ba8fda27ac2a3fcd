"""Streaming jobs that run until they have consumed an entire table.

Tables are streamed in place, in micro-batches of bounded size. Jobs that keep state across batches get
at least three micro-batches, regardless of table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballotry.audits.comparison import diff_tables
from ballotry.ingest.publishing import Publisher
from ballotry.ingest.signups import REJECT
from ballotry.plans.workspace import Workspace
from ballotry.reports.turnout import store_contents_by_state
from ballotry.schemas import ORIGIN_SCHEMA, VOTE_SCHEMA, VOTERS, VOTES
from ballotry.sources.files import UNLIMITED_BATCH_BYTES, stream_files
from ballotry.sources.replay import replay
from ballotry.sources.tables import (
    TABLE_SCHEMAS,
    read_repartitioned,
    read_table,
    read_tables,
    table_path,
)
from ballotry.sources.topics import MessageArchive
from ballotry.storage.store import Store
from ballotry.storage.tables import BATCH_SCHEMA, Batch, BatchTable
from ballotry.streaming import (
    alerts,
    lateness,
    once,
    producer,
    relay,
    standings,
    takeover,
    turnout,
    voting,
)
from ballotry.streaming.runner import UNTIL_CAUGHT_UP


def stream_publish_replies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish successful replies in micro-batches as they arrive and return each message with its reply."""
    workspace = Workspace(spark, "relay", work_dir)
    replies = _stream_table(spark, data_dir, "api_replies")
    publisher = Publisher(spark, workspace.topic(), workspace.path("receipts"))
    relay.start_relay(
        replies, publisher, workspace.checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return publisher.published_replies()


def stream_register_voters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the voting job from the topic into a store seeded only with candidates and return the voters table."""
    workspace = Workspace(spark, "register", work_dir)
    store = workspace.store(candidates=read_table(spark, data_dir, "candidates"))
    _vote_until_caught_up(_topic(spark, data_dir).stream(), store, workspace)
    return store.read(VOTERS)


def stream_cast_votes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the voting job with one random candidate per micro-batch and return the votes with lineage and batch ID."""
    workspace = Workspace(spark, "cast", work_dir)
    store = workspace.store(candidates=read_table(spark, data_dir, "candidates"))
    _vote_until_caught_up(
        _replay_table(workspace, data_dir, "voter_messages"), store, workspace
    )
    return (
        store.table(VOTES)
        .read(ORIGIN_SCHEMA, BATCH_SCHEMA)
        .select(*ORIGIN_SCHEMA.names, *VOTE_SCHEMA.names, "batch_id")
    )


def stream_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the voting job against a SQL database and summarize the stored data by state."""
    workspace = Workspace(spark, "database")
    store = workspace.database_store(
        candidates=read_table(spark, data_dir, "candidates")
    )
    _vote_until_caught_up(_topic(spark, data_dir).stream(), store, workspace)
    return store_contents_by_state(store.read(VOTES), store.read(VOTERS))


def refill_store_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish the voters through the voting job into a second store and return the IDs whose rows differ."""
    workspace = Workspace(spark, "refill", work_dir)
    voters, candidates = read_tables(spark, data_dir, "voters", "candidates")
    topic = workspace.topic()
    store = workspace.store(candidates=candidates)
    publisher = Publisher(spark, topic, workspace.path("receipts"))
    publisher.publish_voters(
        read_repartitioned(spark, data_dir, "voters"), Batch("voters", 0)
    )
    _vote_until_caught_up(topic.stream(), store, workspace)
    return diff_tables(voters, store.read(VOTERS), ["id"])


def stream_resume_from_checkpoint(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume from the previous consumer's ``checkpoint_offsets`` and return the lineage of each newly stored voter."""
    workspace = Workspace(spark, "takeover", work_dir)
    topic = _topic(spark, data_dir)
    store = workspace.store()
    offsets = read_table(spark, data_dir, "checkpoint_offsets")
    takeover.start_takeover(
        topic, offsets, store, workspace.checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()
    voters = store.table(VOTERS).read(takeover.TAKEOVER_DETAILS_SCHEMA)
    return voters.select(*ORIGIN_SCHEMA.names, col("id").alias("voter_id"), "replayed")


def quarantine_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic's invalid messages and person records into a quarantine table and read it back."""
    workspace = Workspace(spark, "quarantine", work_dir)
    messages = _topic(spark, data_dir).stream()
    voting.start_quarantine(
        messages, workspace.quarantine, workspace.checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return BatchTable(spark, workspace.quarantine, REJECT).read().select(*REJECT.names)


def stream_dedup_voters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate eligible sign-ups by voter ID, keeping one from the first micro-batch containing that ID."""
    workspace = Workspace(spark, "first-signups", work_dir)
    messages = _replay_table(workspace, data_dir, "voter_messages")
    path = workspace.path("signups")
    once.start_first_signups(
        messages, path, workspace.checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return (
        BatchTable(spark, path, once.FIRST_SIGNUP_SCHEMA)
        .read()
        .select(*once.FIRST_SIGNUP_SCHEMA.names)
    )


def stream_one_vote_per_voter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add a vote to a copy of the store for each incoming voter who has not voted yet and return the new votes."""
    workspace = Workspace(spark, "single-votes", work_dir)
    messages = _replay_table(workspace, data_dir, "voter_messages")
    votes = read_repartitioned(spark, data_dir, "votes")
    candidates = read_table(spark, data_dir, "candidates")
    store = workspace.store(votes=votes, candidates=candidates)
    run_id = "newcomers"
    once.start_single_votes(
        messages, store, workspace.checkpoint, UNTIL_CAUGHT_UP, run_id=run_id
    ).awaitTermination()
    return store.table(VOTES).read_run(run_id)


def stream_live_standings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream all votes and return the final leaderboard, overall and per state."""
    workspace = Workspace(spark, "standings", work_dir)
    votes = _stream_table(spark, data_dir, "votes")
    voters = _stream_table(spark, data_dir, "voters", UNLIMITED_BATCH_BYTES)
    candidates = read_table(spark, data_dir, "candidates")
    leaderboard = standings.leaderboard_table(spark, workspace.path("board"))
    query = standings.start_standings(
        votes,
        voters,
        lambda: candidates,
        leaderboard,
        workspace.checkpoint,
        UNTIL_CAUGHT_UP,
    )
    query.awaitTermination()
    return leaderboard.read()


def stream_hourly_turnout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream all votes and return counts per hour and candidate, including late-arriving votes."""
    workspace = Workspace(spark, "hours", work_dir)
    counts = _run_windowed_counts(
        _replay_table(workspace, data_dir, "votes"), workspace, length="1 hour"
    )
    return counts.withColumnsRenamed(
        {"window_start": "hour_start", "window_end": "hour_end"}
    )


def stream_sliding_vote_rate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each candidate's vote count, rate and share over five-minute windows sliding every minute."""
    votes = _stream_table(spark, data_dir, "votes")
    workspace = Workspace(spark, "rates", work_dir)
    return turnout.compute_vote_rates(
        _run_windowed_counts(votes, workspace, length="5 minutes", slide="1 minute")
    )


def stream_repeat_vote_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream all votes and return alerts for voters with multiple distinct votes."""
    workspace = Workspace(spark, "alerts", work_dir)
    votes = _replay_table(workspace, data_dir, "votes")
    table = alerts.AlertsTable(spark, workspace.path("alerts"))
    alerts.start_repeat_vote_alerts(
        votes, table, workspace.checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return table.read()


def stream_late_message_cutoff(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route messages over ten minutes late to a separate sink and return on-time and late counts per partition and hour."""
    workspace = Workspace(spark, "lateness", work_dir)
    topic = _topic(spark, data_dir)
    table = lateness.lateness_table(spark, workspace.path("punctuality"))
    late_path = workspace.path("late")
    lateness.start_lateness_cutoff(
        topic, table, late_path, workspace.checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return table.read().select(*lateness.LATENESS_SCHEMA.names)


def stream_producer_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize messages per partition and return each session's duration and volume."""
    workspace = Workspace(spark, "sessions", work_dir)
    messages = _topic(spark, data_dir).stream()
    table = producer.SessionsTable(spark, workspace.path("sessions"))
    producer.start_sessions(
        messages, table, workspace.checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return table.read()


def stream_match_receipts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match the message and receipt streams and report whether each message was acknowledged within a minute."""
    workspace = Workspace(spark, "confirmations", work_dir)
    messages = _topic(spark, data_dir).stream()
    receipts = _stream_table(spark, data_dir, "send_receipts")
    table = producer.ConfirmationsTable(spark, workspace.path("confirmations"))
    producer.start_confirmations(
        messages, receipts, table, workspace.checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()
    return table.read()


def _topic(spark: SparkSession, data_dir: str) -> MessageArchive:
    return MessageArchive(spark, table_path(data_dir, "voter_messages"))


def _stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    return stream_files(
        spark, table_path(data_dir, table), TABLE_SCHEMAS[table], batch_bytes
    )


def _replay_table(workspace: Workspace, data_dir: str, table: str) -> DataFrame:
    return replay(
        workspace.spark,
        table_path(data_dir, table),
        TABLE_SCHEMAS[table],
        workspace.checkpoint,
    )


def _vote_until_caught_up(
    messages: DataFrame, store: Store, workspace: Workspace
) -> None:
    voting.start_voting(
        messages, store, workspace.quarantine, workspace.checkpoint, UNTIL_CAUGHT_UP
    ).awaitTermination()


def _run_windowed_counts(
    votes: DataFrame, workspace: Workspace, **spans: str
) -> DataFrame:
    counts = turnout.window_counts_table(workspace.spark, workspace.path("counts"))
    turnout.start_span_counts(
        votes, counts, workspace.checkpoint, UNTIL_CAUGHT_UP, **spans
    ).awaitTermination()
    return counts.read()

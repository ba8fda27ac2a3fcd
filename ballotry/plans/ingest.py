"""Store setup and batch ingestion of person records from API replies and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ballotry.ingest.archive import flat_archive, redacted_messages
from ballotry.ingest.assignment import votes_per_batch, votes_per_voter
from ballotry.ingest.backfill import REPLY_ORIGIN, backfill_voters
from ballotry.ingest.candidates import screen_replies, top_up
from ballotry.ingest.publishing import Publisher
from ballotry.ingest.readmission import readmit
from ballotry.ingest.signups import (
    MESSAGE_METADATA_COLUMNS,
    flatten_persons,
    message_text,
    filter_rejected,
    triage,
)
from ballotry.plans.workspace import Workspace, load_tables
from ballotry.schemas import (
    CANDIDATES,
    ORIGIN_SCHEMA,
    STORE_TABLES,
    VOTE_SCHEMA,
    VOTER_SCHEMA,
    VOTERS,
    VOTES,
)
from ballotry.sources.landing import LandingArea
from ballotry.sources.tables import (
    read_messages,
    read_replies,
    read_repartitioned,
    read_table,
)
from ballotry.storage.tables import BATCH_SCHEMA, Batch
from ballotry.workflow import DailyWorkflow


def create_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create a store, load its three tables, rerun the idempotent creation, and describe its columns."""
    store = Workspace(spark, "create", work_dir).store()
    store.create()
    load_tables(
        store,
        {
            table.name: read_repartitioned(spark, data_dir, table.name)
            for table in STORE_TABLES
        },
    )
    store.create()
    return store.describe()


def top_up_candidates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fill a store seeded with ``partial_candidates`` to three candidates and return them, flagging new ones as ``added``."""
    store = Workspace(spark, "top-up", work_dir).store(
        candidates=read_table(spark, data_dir, "partial_candidates")
    )
    result = top_up(store, read_replies(spark, data_dir))
    return store.read(CANDIDATES).withColumn("added", col("id").isin(result.added))


def screen_candidate_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each API reply and return its candidate row or rejection reason."""
    return screen_replies(read_replies(spark, data_dir))


def publish_replies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish successful replies to a new topic and return each message, matched to its reply via the receipt."""
    workspace = Workspace(spark, "publish", work_dir)
    publisher = Publisher(
        spark, workspace.topic(partitions=2), workspace.path("receipts")
    )
    publisher.publish_replies(
        read_table(spark, data_dir, "api_replies"), Batch("replies", 0)
    )
    return publisher.published_replies()


def republish_voters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the stored voters as documents and return each message payload with its decoded voter."""
    workspace = Workspace(spark, "republish", work_dir)
    topic = workspace.topic()
    publisher = Publisher(spark, topic, workspace.path("receipts"))
    publisher.publish_voters(
        read_repartitioned(spark, data_dir, "voters"), Batch("voters", 0)
    )
    payloads = topic.read().select(message_text().alias("value_text"))
    return flatten_persons(payloads, col("value_text"), keep=["value_text"]).select(
        *VOTER_SCHEMA.names, "value_text"
    )


def daily_run_with_catch_up(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the daily workflow for every reply date, starting without a store, and return the run history."""
    workspace = Workspace(spark, "daily", work_dir)
    workflow = DailyWorkflow(
        spark, workspace.store(), workspace.topic(), workspace.path("work")
    )
    workflow.catch_up(read_replies(spark, data_dir))
    return workflow.history()


def backfill_from_landed_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the replies as JSON Lines, backfill voters from them, and return the stored and quarantined rows."""
    workspace = Workspace(spark, "backfill", work_dir)
    landing = LandingArea(spark, workspace.path("landing"))
    store = workspace.store()
    landing.land(read_table(spark, data_dir, "api_replies"))
    quarantined = (
        backfill_voters(landing, store, workspace.quarantine)
        .read()
        .withColumn("storable", lit(False))
    )
    stored = (
        store.table(VOTERS)
        .read(REPLY_ORIGIN, BATCH_SCHEMA)
        .withColumn("storable", lit(True))
    )
    return stored.unionByName(quarantined).select(
        *REPLY_ORIGIN.names, *VOTER_SCHEMA.names, "storable"
    )


def decode_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the topic's person records as a flattened, typed table and read it back."""
    return Workspace(spark, "archive", work_dir).write(
        flat_archive(read_messages(spark, data_dir)), "persons"
    )


def redact_credentials(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the topic's messages with credentials redacted and return the archived payloads."""
    archive = Workspace(spark, "archive", work_dir).write(
        redacted_messages(read_messages(spark, data_dir)), "messages"
    )
    return archive.select(
        *MESSAGE_METADATA_COLUMNS, message_text().alias("clean_text"), "redactions"
    )


def assign_votes_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate votes from the topic, with one reproducible random candidate per 30-second window."""
    return votes_per_batch(
        read_messages(spark, data_dir), read_table(spark, data_dir, "candidates")
    )


def assign_votes_per_voter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate votes from the topic, with one reproducible random candidate per voter ID."""
    return votes_per_voter(
        read_messages(spark, data_dir), read_table(spark, data_dir, "candidates")
    )


def readmit_quarantined_voters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store quarantined voters with an unparseable age who are adults by birth date, and return each with a vote."""
    workspace = Workspace(spark, "readmit", work_dir)
    messages = read_messages(spark, data_dir)
    store = workspace.store(candidates=read_table(spark, data_dir, "candidates"))
    batch = readmit(
        messages, workspace.write(filter_rejected(triage(messages)), "rejects"), store
    )
    voters, votes = (
        store.table(table).read_batch(batch, ORIGIN_SCHEMA) for table in (VOTERS, VOTES)
    )
    return votes.join(voters, ORIGIN_SCHEMA.names).select(
        *ORIGIN_SCHEMA.names, *VOTE_SCHEMA.names, "full_name", "date_of_birth", "age"
    )

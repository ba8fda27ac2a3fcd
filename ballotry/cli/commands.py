"""Pipeline, maintenance and plan commands. Each function's docstring is used as its CLI help text."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql.functions import col, desc

from ballotry.cli import resources
from ballotry.ingest import candidates, readmission
from ballotry.ingest.archive import flat_archive, redacted_messages
from ballotry.ingest.backfill import backfill_voters
from ballotry.ingest.signups import REJECT
from ballotry.maintenance.compaction import compact_closed_days
from ballotry.maintenance.daily_tally import apply_load, daily_tally_table
from ballotry.maintenance.erasure import UnderageErasureJob
from ballotry.maintenance.repair import cast_missing_votes
from ballotry.plans.catalog import all_plans
from ballotry.reports import serving
from ballotry.schemas import CANDIDATES, STORE_TABLES, VOTE_SCHEMA, VOTERS, VOTES
from ballotry.sources.landing import LandingArea
from ballotry.sources.tables import table_path
from ballotry.storage.tables import Batch, BatchTable
from ballotry.streaming.archiving import start_archiving
from ballotry.streaming.relay import start_relay
from ballotry.streaming.takeover import resolve_takeover_positions, get_start_offsets
from ballotry.streaming.voting import start_voting
from ballotry.workflow import DailyWorkflow

ARCHIVE_FORMATS = {"flat": flat_archive, "redacted": redacted_messages}


def create_store(args: Namespace) -> None:
    """Create the database and its three tables if they do not exist."""
    resources.store(args).create()


def top_up(args: Namespace) -> None:
    """Add candidates from replies, up to the target count."""
    result = candidates.top_up(
        resources.store(args), resources.replies(args), args.candidates
    )
    print(f"Added {len(result.added)} candidates; {result.shortfall} still missing")


def publish(args: Namespace) -> None:
    """Publish one date's successful replies to the topic."""
    replies = resources.replies(args).where(col("run_date") == args.date)
    receipts = resources.build_publisher(args).publish_replies(
        replies, Batch.of_date("replies", args.date)
    )
    print(f"{receipts.count()} messages published")


def relay(args: Namespace) -> None:
    """Stream successful replies to the topic as they arrive, instead of in daily batches."""
    replies = LandingArea(resources.get_spark_session(), args.landing).stream()
    checkpoint = f"{args.work}/relay-checkpoint"
    start_relay(
        replies, resources.build_publisher(args), checkpoint, resources.interval(args)
    ).awaitTermination()


def stream(args: Namespace) -> None:
    """Stream the topic into the voters and votes tables."""
    checkpoint = f"{args.work}/checkpoint"
    start_offsets = None
    if args.take_over:
        start_offsets = get_start_offsets(
            resolve_takeover_positions(
                resources.get_spark_session().read.parquet(args.take_over), checkpoint
            )
        )
    query = start_voting(
        resources.topic(args).stream(start_offsets),
        resources.store(args),
        f"{args.work}/quarantine",
        checkpoint,
        resources.interval(args),
        draw=args.draw,
        seed=args.seed,
        run_id=args.run_id,
    )
    query.awaitTermination()


def daily_run(args: Namespace) -> None:
    """Run the create, top-up, publish and stream steps for every incomplete date."""
    store = resources.store(args)
    topic = resources.topic(args)
    workflow = DailyWorkflow(
        resources.get_spark_session(), store, topic, args.work, args.candidates
    )
    workflow.catch_up(resources.replies(args))
    workflow.history().orderBy(desc("run_date")).show()


def backfill(args: Namespace) -> None:
    """Load voters from JSON Lines files in the landing area, bypassing the topic."""
    landing = LandingArea(resources.get_spark_session(), args.landing)
    backfill_voters(
        landing, resources.store(args), f"{args.work}/backfill-quarantine", args.date
    )


def republish(args: Namespace) -> None:
    """Publish the stored voters to a topic so that the stream job can populate another store."""
    voters = resources.store(args).read(VOTERS)
    receipts = resources.build_publisher(args).publish_voters(
        voters, Batch(args.run_id, 0)
    )
    print(f"{receipts.count()} messages published")


def readmit(args: Namespace) -> None:
    """Reprocess quarantined persons whose age can be derived from their birth date, storing each with a vote."""
    rejects = BatchTable(
        resources.get_spark_session(), f"{args.work}/quarantine", REJECT
    ).read()
    store = resources.get_parquet_store(args)
    batch = readmission.readmit(resources.topic(args).read(), rejects, store)
    print(f"Readmitted {store.table(VOTERS).read_batch(batch).count()} voters")


def repair(args: Namespace) -> None:
    """Append a vote for every stored adult who has none."""
    store = resources.store(args)
    cast_missing_votes(store.read(VOTERS), store.read(CANDIDATES), store)


def compact(args: Namespace) -> None:
    """Compact the small vote files of closed days in a Parquet store."""
    days = compact_closed_days(
        resources.get_parquet_store(args).table(VOTES), args.file_bytes
    )
    print(f"Compacted {len(days)} days")


def refresh_dashboard(args: Namespace) -> None:
    """Refresh the extract, leaderboard and turnout tables of a Parquet store."""
    print(
        f"Refreshed {len(serving.refresh_dashboard(resources.get_parquet_store(args)))} dates"
    )


def keep_archive(args: Namespace) -> None:
    """Stream the topic's person records, without credentials, into a Parquet store's archive table."""
    messages = resources.topic(args).stream()
    checkpoint = f"{args.work}/archive-checkpoint"
    start_archiving(
        messages,
        resources.get_parquet_store(args),
        checkpoint,
        resources.interval(args),
    ).awaitTermination()


def erase_minors(args: Namespace) -> None:
    """Erase underage persons from a Parquet store and list the superseded files that still contain their data."""
    erasure_job = UnderageErasureJob(resources.get_parquet_store(args))
    erasure_job.run()
    for row in erasure_job.residue().toLocalIterator():
        print(row.file_path)


def refresh_tally(args: Namespace) -> None:
    """Merge a load of votes into the tally per day and candidate, unless it has been merged before."""
    spark = resources.get_spark_session()
    tally = daily_tally_table(spark, f"{args.work}/daily-tally")
    if not apply_load(
        tally, args.load_id, spark.read.schema(VOTE_SCHEMA).parquet(args.load)
    ):
        print(f"Load {args.load_id} was merged before")
    tally.read().orderBy(desc("vote_date"), "candidate_id").show(truncate=False)


def archive(args: Namespace) -> None:
    """Archive the topic without credentials, as flattened, typed person records or as redacted messages."""
    ARCHIVE_FORMATS[args.form](resources.topic(args).read()).write.parquet(args.output)


def export(args: Namespace) -> None:
    """Export the store's three tables to a new data folder as input for plans."""
    store = resources.store(args)
    for table in STORE_TABLES:
        store.read(table).write.parquet(table_path(args.data, table.name))


def plans(_args: Namespace) -> None:
    """List the plans."""
    for name, plan in all_plans().items():
        print(f"{name}: {plan.__doc__}")


def run(args: Namespace) -> None:
    """Run a plan on a folder of tables or on a store."""
    plan = all_plans()[args.plan]
    if args.work and "work_dir" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{args.plan} keeps no tables; use --output for its result")
    options = {"work_dir": args.work} if args.work else {}
    result = plan(
        resources.get_spark_session(), args.data or resources.store(args), **options
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)

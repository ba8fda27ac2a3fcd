"""Commands that maintain live views of the votes or the topic, each stored under ``<work>/<view>``."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql.streaming import StreamingQuery

from ballotry.cli import resources
from ballotry.schemas import CANDIDATES, VOTERS, VOTES
from ballotry.sources.files import UNLIMITED_BATCH_BYTES
from ballotry.storage.tables import KeyedTable, VersionedTable
from ballotry.streaming import alerts, lateness, producer, standings, turnout

_WINDOW_VIEWS = {
    "hourly-turnout": {"length": "1 hour"},
    "vote-rate": {"length": "5 minutes", "slide": "1 minute"},
}

VOTE_VIEWS = ("standings", "repeat-alerts", *_WINDOW_VIEWS)
TOPIC_VIEWS = ("sessions", "lateness", "confirmations")


def watch_votes(args: Namespace) -> None:
    """Maintain a live view of a Parquet store's votes."""
    spark = resources.get_spark_session()
    store = resources.get_parquet_store(args)
    view_dir = f"{args.work}/{args.view}"
    checkpoint = f"{view_dir}/checkpoint"
    interval = resources.interval(args)
    votes = store.table(VOTES).stream(checkpoint)
    if args.view == "standings":
        table = standings.leaderboard_table(spark, f"{view_dir}/table")
        voters = store.table(VOTERS).stream(checkpoint, UNLIMITED_BATCH_BYTES)
        query = standings.start_standings(
            votes, voters, lambda: store.read(CANDIDATES), table, checkpoint, interval
        )
    elif args.view == "repeat-alerts":
        table = alerts.AlertsTable(spark, f"{view_dir}/table")
        query = alerts.start_repeat_vote_alerts(votes, table, checkpoint, interval)
    else:
        table = turnout.window_counts_table(spark, f"{view_dir}/table")
        window_options = _WINDOW_VIEWS[args.view] | {
            "close_after": args.close_after,
            "late_path": f"{view_dir}/late",
        }
        query = turnout.start_span_counts(
            votes, table, checkpoint, interval, **window_options
        )
    _show_when_done(query, table)


def watch_topic(args: Namespace) -> None:
    """Maintain a live view of the topic."""
    spark = resources.get_spark_session()
    view_dir = f"{args.work}/{args.view}"
    topic = resources.topic(args)
    checkpoint = f"{view_dir}/checkpoint"
    interval = resources.interval(args)
    if args.view == "sessions":
        table = producer.SessionsTable(spark, f"{view_dir}/table")
        query = producer.start_sessions(topic.stream(), table, checkpoint, interval)
    elif args.view == "lateness":
        table = lateness.lateness_table(spark, f"{view_dir}/table")
        query = lateness.start_lateness_cutoff(
            topic, table, f"{view_dir}/late", checkpoint, interval
        )
    else:
        table = producer.ConfirmationsTable(spark, f"{view_dir}/table")
        receipts = resources.build_publisher(args).receipts.stream()
        query = producer.start_confirmations(
            topic.stream(), receipts, table, checkpoint, interval
        )
    _show_when_done(query, table)


def _show_when_done(query: StreamingQuery, table: KeyedTable | VersionedTable) -> None:
    query.awaitTermination()
    table.read().show(truncate=False)

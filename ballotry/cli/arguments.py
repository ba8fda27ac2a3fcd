"""The commands' names and options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from ballotry.cli import commands, watch
from ballotry.ingest.candidates import DEFAULT_CANDIDATES
from ballotry.maintenance.compaction import DEFAULT_FILE_BYTES
from ballotry.plans.catalog import all_plans
from ballotry.streaming.runner import DEFAULT_INTERVAL
from ballotry.streaming.voting import DEFAULT_RUN_ID


def build_parser() -> ArgumentParser:
    """The parsed arguments hold the function to call with them as ``command``."""
    parser = ArgumentParser(
        prog="ballotry", description="Voter sign-ups, votes and reports as Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None], *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for add_options in groups:
            add_options(added)
        return added

    add(commands.create_store, _store)
    add(commands.top_up, _store, _replies, _candidates)
    add(commands.publish, _topic, _replies, _work).add_argument(
        "--date", type=date.fromisoformat, required=True
    )
    add(commands.relay, _topic, _landing, _work, _pace)

    stream = add(commands.stream, _store, _topic, _work, _pace)
    stream.add_argument(
        "--draw", choices=["per_batch", "per_voter"], default="per_batch"
    )
    stream.add_argument("--seed", type=int, help="makes the draws repeatable")
    stream.add_argument(
        "--run-id",
        default=DEFAULT_RUN_ID,
        help="tells apart the streams that share a store",
    )
    stream.add_argument(
        "--take-over",
        metavar="OFFSETS",
        help="the Parquet table of a stopped consumer's batches",
    )

    add(commands.daily_run, _store, _topic, _replies, _work, _candidates)
    watch_votes = add(watch.watch_votes, _store, _work, _pace)
    watch_votes.add_argument("view", choices=watch.VOTE_VIEWS)
    watch_votes.add_argument(
        "--close-after",
        metavar="DELAY",
        help="for turnout and rate: when a span becomes final",
    )
    add(watch.watch_topic, _topic, _work, _pace).add_argument(
        "view", choices=watch.TOPIC_VIEWS
    )

    add(commands.backfill, _store, _landing, _work).add_argument(
        "--date", type=date.fromisoformat, action="append"
    )
    republish = add(commands.republish, _store, _topic, _work)
    republish.add_argument(
        "--run-id", default="voters", help="the voters are sent once for each run id"
    )
    add(commands.readmit, _store, _topic, _work)
    add(commands.repair, _store)
    add(commands.compact, _store).add_argument(
        "--file-bytes", type=int, default=DEFAULT_FILE_BYTES
    )
    add(commands.refresh_dashboard, _store)
    add(commands.keep_archive, _store, _topic, _work, _pace)
    add(commands.erase_minors, _store)
    refresh = add(commands.refresh_tally, _work)
    refresh.add_argument("--load", required=True, help="a Parquet table of votes")
    refresh.add_argument(
        "--load-id",
        required=True,
        help="the name by which a second delivery is recognised",
    )
    archive = add(commands.archive, _topic)
    archive.add_argument("form", choices=commands.ARCHIVE_FORMATS)
    archive.add_argument("--output", required=True, help="a new folder")

    add(commands.export, _store, _data)
    add(commands.plans)
    run = add(commands.run, _database)
    tables = run.add_mutually_exclusive_group(required=True)
    tables.add_argument("--data", help="a folder of <table>.parquet")
    tables.add_argument(
        "--store",
        help="a store whose tables are read in place: its folder, or a JDBC URL",
    )
    run.add_argument("plan", choices=all_plans(), metavar="PLAN")
    run.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    run.add_argument(
        "--work", help="a folder in which to keep the tables that the plan writes"
    )
    return parser


def _store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="the folder of a Parquet store, or a JDBC URL"
    )
    _database(parser)


def _database(parser: ArgumentParser) -> None:
    parser.add_argument("--database", default="election")
    parser.add_argument(
        "--existing",
        action="store_true",
        help="use the tables that a JDBC database has, as they are",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=8,
        help="how many tasks use a JDBC table at a time",
    )


def _topic(parser: ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--kafka", metavar="SERVERS")
    place.add_argument("--topic-folder")
    parser.add_argument("--topic", default="voter_signups")
    parser.add_argument("--partitions", type=int, default=2)
    parser.add_argument(
        "--batch-bytes", type=int, help="how much of a folder's backlog one batch takes"
    )


def _replies(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--replies",
        required=True,
        help="a landing area of JSON lines, or a *.parquet table",
    )


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--replies", dest="landing", required=True, help="a landing area of JSON lines"
    )


def _candidates(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--candidates",
        type=int,
        default=DEFAULT_CANDIDATES,
        help="how many there should be",
    )


def _work(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--work",
        required=True,
        help="the folder for checkpoints, receipts, quarantine and views",
    )


def _pace(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="the time from one batch to the next",
    )
    parser.add_argument(
        "--until-caught-up", action="store_true", help="stop when the input is consumed"
    )


def _data(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="a folder of <table>.parquet")

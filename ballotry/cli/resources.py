"""The session, store, topic and replies that a command's options name."""

from __future__ import annotations

import os
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from ballotry.ingest.publishing import Publisher
from ballotry.schemas import REPLY
from ballotry.session import build_session
from ballotry.sources.kafka import KafkaTopic
from ballotry.sources.landing import LandingArea
from ballotry.sources.topics import FolderTopic, Topic
from ballotry.storage.database import DatabaseStore
from ballotry.storage.existing import ExistingDatabase
from ballotry.storage.jdbc import Jdbc
from ballotry.storage.store import ParquetStore, Store
from ballotry.streaming.runner import UNTIL_CAUGHT_UP

# Connection properties come from the environment, to keep them out of process listings.
_JDBC_VARIABLES = {
    "user": "BALLOTRY_DB_USER",
    "password": "BALLOTRY_DB_PASSWORD",
    "driver": "BALLOTRY_DB_CLASS",
}


def session() -> SparkSession:
    """The running session, or a new one."""
    return SparkSession.getActiveSession() or build_session("ballotry")


def store(args: Namespace) -> Store:
    """The database at a JDBC URL, or else the Parquet store in a folder."""
    if not args.store.startswith("jdbc:"):
        return parquet_store(args)
    properties = {
        name: os.environ[variable]
        for name, variable in _JDBC_VARIABLES.items()
        if variable in os.environ
    }
    jdbc = Jdbc(session(), args.store, properties, args.connections)
    return (ExistingDatabase if args.existing else DatabaseStore)(jdbc, args.database)


def parquet_store(args: Namespace) -> ParquetStore:
    """The store, for commands that work on its files."""
    if args.store.startswith("jdbc:"):
        raise SystemExit("This command needs a Parquet store, not a database")
    return ParquetStore(session(), args.database, args.store)


def topic(args: Namespace) -> Topic:
    """The topic in Kafka or in a folder."""
    if args.kafka:
        return KafkaTopic(session(), args.kafka, args.topic, args.partitions)
    return FolderTopic(
        session(), args.topic_folder, args.topic, args.partitions, args.batch_bytes
    )


def publisher(args: Namespace) -> Publisher:
    """Sends to the topic, with its receipts in the work folder."""
    return Publisher(session(), topic(args), f"{args.work}/receipts")


def replies(args: Namespace) -> DataFrame:
    """The replies in a Parquet table or a landing area."""
    if args.replies.rstrip("/").endswith(".parquet"):
        return session().read.schema(REPLY).parquet(args.replies)
    return LandingArea(session(), args.replies).read()


def interval(args: Namespace) -> str:
    """The pace of a stream."""
    return UNTIL_CAUGHT_UP if args.until_caught_up else args.interval

"""Parsing and validation of person records. All transformations are shuffle-free and support streaming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    posexplode_outer,
    to_json,
    when,
)

from ballotry.functions.documents import decode_document
from ballotry.functions.json_text import is_well_formed
from ballotry.functions.persons import (
    ELIGIBILITY_COLUMNS,
    is_of_voting_age,
    has_required_columns,
    voter_columns,
    voter_paths,
)
from ballotry.functions.redaction import scrub
from ballotry.schemas import LONG, ORIGIN_SCHEMA, TEXT, TIME, VOTER_SCHEMA, build_schema

REJECT = build_schema(
    ORIGIN_SCHEMA, reason=TEXT, msg_time=TIME, value_bytes=LONG, payload=TEXT
)

# A message's partition, offset and timestamp, propagated to every row decoded from it.
MESSAGE_METADATA_COLUMNS = ("partition_id", "msg_offset", "msg_time")


def message_text() -> Column:
    """Return the message value decoded as UTF-8."""
    return col("msg_value").cast("string")


def value_bytes() -> Column:
    """Return the size of the message value in bytes, or null if the value is null."""
    return octet_length("msg_value").cast("long").alias("value_bytes")


def explode_persons(
    documents: DataFrame, text: Column, paths: Iterable[str], keep: Sequence[str]
) -> DataFrame:
    """Explode documents to one row per person with the ``keep`` columns, ``person_index`` and decoded ``person``."""
    # Decoding in a separate select would let Spark infer filters that parse each document two more times.
    results = decode_document(text, paths)["results"]
    return documents.select(*keep, posexplode(results).alias("person_index", "person"))


def flatten_persons(
    documents: DataFrame,
    text: Column,
    keep: Sequence[str],
    columns: Sequence[str] = tuple(VOTER_SCHEMA.names),
) -> DataFrame:
    """Return one row per person of any age with the ``keep`` columns, ``person_index`` and the voter ``columns``."""
    persons = explode_persons(documents, text, voter_paths(columns), keep)
    return persons.withColumns(voter_columns(col("person"), columns)).drop("person")


def eligible_voters(
    messages: DataFrame, columns: Sequence[str] = tuple(VOTER_SCHEMA.names)
) -> DataFrame:
    """Return the origin, ``msg_time`` and voter ``columns`` of each person over 18 with an id, first and last name."""
    needed_columns = list(dict.fromkeys([*columns, *ELIGIBILITY_COLUMNS]))
    persons = flatten_persons(
        messages, message_text(), MESSAGE_METADATA_COLUMNS, needed_columns
    )
    return persons.where(is_of_voting_age(col("age")) & has_required_columns()).select(
        *ORIGIN_SCHEMA.names, "msg_time", *columns
    )


def triage(messages: DataFrame) -> DataFrame:
    """Parse and validate messages, returning one row per person and one per undecodable message.

    Split the result with :func:`filter_accepted` and :func:`filter_rejected`. A rejected person's payload
    contains only the decoded voter fields, and a rejected message's payload is scrubbed, so no credentials
    are passed downstream.
    """
    text, results = message_text(), col("results")
    decoded = messages.withColumn(
        "results", _decoded_persons(messages.sparkSession.sparkContext)
    )
    message_reason = (
        when(text.isNull() | text.rlike(r"^\s*+\z"), "empty")
        .when(~is_well_formed(text), "malformed")
        .otherwise("no_results")
    )
    classified = decoded.select(
        *MESSAGE_METADATA_COLUMNS,
        value_bytes(),
        when(results.isNull(), message_reason).alias("reason"),
        when(results.isNull(), scrub(make_valid_utf8(text))).alias("payload"),
        results,
    )
    persons = classified.select(
        "*", posexplode_outer(results).alias("person_index", "person")
    ).drop("results")
    persons = persons.where(col("person_index").isNotNull() | col("reason").isNotNull())
    persons = persons.withColumns(voter_columns(col("person")))
    person_reason = (
        when(col("id").isNull(), "missing_id")
        .when(~has_required_columns(), "missing_name")
        .when(col("age").isNull(), "bad_age")
    )
    return persons.withColumns(
        {
            "person_index": coalesce("person_index", lit(-1)),
            "reason": coalesce("reason", person_reason),
            "payload": coalesce(
                "payload", when(person_reason.isNotNull(), scrub(to_json("person")))
            ),
        }
    ).select(*REJECT.names, *VOTER_SCHEMA.names)


@lru_cache(maxsize=1)
def _decoded_persons(_context: SparkContext) -> Column:
    """Build the expression that decodes a message's person records.

    Cached per application because building it takes thousands of JVM calls and every batch needs it.
    """
    return decode_document(message_text(), voter_paths(VOTER_SCHEMA.names))["results"]


def is_accepted() -> Column:
    """Return whether a triaged row is an eligible voter. Minors are neither accepted nor rejected."""
    return col("reason").isNull() & is_of_voting_age(col("age"))


def filter_accepted(triaged: DataFrame) -> DataFrame:
    """Return the eligible persons as voter rows with their origin columns."""
    return triaged.where(is_accepted()).select(
        *VOTER_SCHEMA.names, *ORIGIN_SCHEMA.names
    )


def filter_rejected(triaged: DataFrame) -> DataFrame:
    """Return the invalid person records and messages. Message-level rejects have ``person_index`` -1."""
    return triaged.where(col("reason").isNotNull()).select(*REJECT.names)

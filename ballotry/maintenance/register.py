"""Voter register maintenance: deduplication, sign-up upserts and address history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, lit, struct, when

from ballotry.ingest.signups import eligible_voters
from ballotry.operators.lookup import lookup_join
from ballotry.operators.ordered import (
    lead_value,
    ordered_groups,
    position,
    lag_value,
    running_min,
)
from ballotry.operators.ranking import top_n_per_group
from ballotry.reports.electorate import PROFILE_COLUMNS
from ballotry.schemas import ORIGIN_SCHEMA, TEXT, VOTER_SCHEMA, VOTERS, build_schema
from ballotry.storage.scratch import materialize
from ballotry.storage.store import conform_to_schema
from ballotry.storage.tables import VersionedTable

_MESSAGE_ORDER = ("msg_time", *ORIGIN_SCHEMA.names)
_DETAIL_COLUMNS = [name for name in VOTER_SCHEMA.names if name != "id"]
_ADDRESS_COLUMNS = ("street", "city", "state")


def deduplicate(voters: DataFrame) -> DataFrame:
    """Keep one intact row per id, adding its total (``copies``) and distinct (``versions``) row counts.

    The row matching the voter's profile is kept. Ties are broken by the remaining columns, ascending with nulls last.
    """
    sort_keys = {name: col(name) for name in (*PROFILE_COLUMNS, *_DETAIL_COLUMNS)} | {
        "age": -col("age").cast("long")
    }
    fields = [
        field
        for name, key in sort_keys.items()
        for field in (key.isNull().alias(f"no_{name}"), key.alias(name))
    ]
    distinct_rows = voters.groupBy(*VOTER_SCHEMA.names).agg(count("*").alias("copies"))
    per_id = distinct_rows.groupBy("id").agg(
        F.min(struct(*fields)).alias("best"),
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
    )
    deduplicated = per_id.select("id", "best.*", "copies", "versions").withColumn(
        "age", (-col("age")).cast("int")
    )
    return deduplicated.select(*VOTER_SCHEMA.names, "copies", "versions")


def register_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the register table, which holds voter rows and their ``merge_action`` from the last merge."""
    return VersionedTable(spark, path, build_schema(VOTER_SCHEMA, merge_action=TEXT))


def copy_into_register(voters: DataFrame, register: VersionedTable) -> None:
    """Write ``voters`` as the next version of the register. The job fails if a row has no id or name."""
    register.write(
        conform_to_schema(voters, VOTERS).withColumn("merge_action", lit("kept"))
    )


def merge_signups(messages: DataFrame, register: VersionedTable) -> None:
    """Upsert the latest eligible sign-up per id, replacing all of its existing rows. Other rows are marked ``kept``.

    The result is written as a new register version, so a failed merge leaves the current version intact.
    """
    base_version = register.current()
    # Ids are never null, but the filter gives both uses of the join the same plan, so Spark shuffles the register once.
    existing = (
        base_version.read().select(*VOTER_SCHEMA.names).where(col("id").isNotNull())
    )
    latest_signups = top_n_per_group(
        eligible_voters(messages), ["id"], [desc(name) for name in _MESSAGE_ORDER]
    )
    incoming = materialize(
        latest_signups.select("id", struct(*_DETAIL_COLUMNS).alias("incoming")),
        "incoming",
    )

    joined = lookup_join(existing, incoming, ["id"])
    unmatched = joined.where(col("incoming").isNull()).select(
        *VOTER_SCHEMA.names, lit("kept").alias("merge_action")
    )
    is_unchanged = bool_or(col("incoming") == struct(*_DETAIL_COLUMNS)).alias(
        "is_stored"
    )
    matched = joined.where(col("incoming").isNotNull()).groupBy("id").agg(is_unchanged)
    action = (
        when(col("is_stored"), "unchanged")
        .when(~col("is_stored"), "updated")
        .otherwise("inserted")
    )
    register.write(
        unmatched.union(
            incoming.join(matched, "id", "left").select("id", "incoming.*", action)
        ),
        based_on=base_version,
    )


def build_address_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history. Each version is valid from its first sign-up until the address changes."""
    signups = eligible_voters(messages, ["id", *_ADDRESS_COLUMNS])
    events = signups.select(
        col("id").alias("voter_id"),
        *_MESSAGE_ORDER,
        struct(*_ADDRESS_COLUMNS).alias("address"),
    )
    # Keep each version's last event, which carries the next version's start time and the running event count.
    last_events = (
        ordered_groups(materialize(events, "sightings"), ["voter_id"], _MESSAGE_ORDER)
        .scan(
            so_far=position(),
            first_time=running_min(col("msg_time")),
            next=lead_value(struct("address", "msg_time")),
        )
        .where(~col("next.address").eqNullSafe(col("address")))
        .scan(
            version_no=position(),
            before=lag_value(struct("so_far", col("next.msg_time").alias("valid_to"))),
        )
        .rows()
    )
    return last_events.select(
        "voter_id",
        col("version_no").cast("int"),
        "address.*",
        coalesce("before.valid_to", "first_time").alias("valid_from"),
        col("next.msg_time").alias("valid_to"),
        (col("so_far") - coalesce("before.so_far", lit(0))).alias("sightings"),
    )

"""Topic metrics: validation outcomes, offset gaps, duplicate messages and partition skew.

Topics have few partitions and a value can repeat any number of times, so all ordered windows use ``ordered_groups``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    struct,
    unhex,
    when,
    window,
)

from ballotry.functions.documents import decode_document
from ballotry.functions.persons import (
    ELIGIBILITY_COLUMNS,
    is_of_voting_age,
    has_required_columns,
    voter_columns,
    voter_paths,
)
from ballotry.functions.times import millis_between
from ballotry.ingest.assignment import BATCH_SECONDS
from ballotry.ingest.signups import MESSAGE_METADATA_COLUMNS, message_text, value_bytes
from ballotry.operators.ordered import ordered_groups, position, lag_value, running_min
from ballotry.storage.scratch import materialize

_VALIDATION_OUTCOMES = ("no_age", "underage", "incomplete", "accepted")


def summarize_batch_progress(
    messages: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count messages per event-time window, and persons by the first validation rule they fail, if any."""
    results = col("results")
    decoded = messages.withColumn(
        "results", decode_document(message_text(), voter_paths([]))["results"]
    )
    with_size = decoded.select(
        "msg_time", value_bytes(), results.isNull().alias("undecodable"), results
    )
    persons = with_size.select(
        "*", posexplode_outer(results).alias("person_index", "person")
    ).drop("results")
    index, age = col("person_index"), col("age")
    rejection_reason = (
        when(age.isNull(), "no_age")
        .when(~is_of_voting_age(age), "underage")
        .when(~has_required_columns(), "incomplete")
    )
    # Count each message on its first exploded row. A message without persons has one row with a null index.
    is_first_row = coalesce(index, lit(0)) == 0
    return (
        persons.withColumns(voter_columns(col("person"), ELIGIBILITY_COLUMNS))
        .withColumn(
            "fate", when(index.isNotNull(), rejection_reason.otherwise("accepted"))
        )
        .groupBy(
            window("msg_time", f"{batch_seconds} seconds")["start"].alias("batch_start")
        )
        .agg(
            count_if(is_first_row).alias("messages"),
            coalesce(F.sum(when(is_first_row, col("value_bytes"))), lit(0)).alias(
                "value_bytes"
            ),
            count_if("undecodable").alias("undecodable"),
            count(index).alias("persons"),
            *[
                count_if(col("fate") == outcome).alias(outcome)
                for outcome in _VALIDATION_OUTCOMES
            ],
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets in a partition, with the times of the messages before and after it."""
    offset = col("msg_offset")
    previous = col("below")
    partitions = ordered_groups(
        messages.select(*MESSAGE_METADATA_COLUMNS), ["partition_id"], ["msg_offset"]
    )
    with_previous = partitions.scan(below=lag_value(struct(offset, "msg_time"))).rows()
    return with_previous.where(offset > previous["msg_offset"] + 1).select(
        "partition_id",
        (previous["msg_offset"] + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - previous["msg_offset"] - 1).alias("missing"),
        previous["msg_time"].alias("time_before"),
        col("msg_time").alias("time_after"),
    )


def find_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Return each message whose payload duplicates an earlier one, with its original and its copy number.

    Payloads are compared by SHA-256 digest, so only 32 bytes are shuffled instead of the full document.
    """
    order_by = ["msg_time", "partition_id", "msg_offset"]
    digest = unhex(sha2("msg_value", 256)).alias("digest")
    digests = materialize(
        messages.where(octet_length("msg_value") > 0).select(digest, *order_by),
        "digests",
    )
    copies = ordered_groups(digests, ["digest"], order_by).scan(
        copy_no=position(), original=running_min(struct(*order_by))
    )
    return (
        copies.rows()
        .where(col("copy_no") > 1)
        .select(
            "partition_id",
            "msg_offset",
            col("original.partition_id").alias("original_partition"),
            col("original.msg_offset").alias("original_offset"),
            "copy_no",
            millis_between(col("original.msg_time"), col("msg_time")).alias("delay_ms"),
        )
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's daily message count, bytes and peak messages per minute, to reveal partition skew.

    ``load_factor`` is the partition's message count divided by the mean across partitions active that day.
    """
    minute = window("msg_time", "1 minute")["start"].alias("minute")
    minute_stats = messages.groupBy("partition_id", minute).agg(
        count("*").alias("messages"),
        F.sum(octet_length("msg_value")).alias("value_bytes"),
    )
    daily_stats = minute_stats.groupBy(
        col("minute").cast("date").alias("msg_date"), "partition_id"
    ).agg(
        F.sum("messages").alias("messages"),
        coalesce(F.sum("value_bytes"), lit(0)).alias("value_bytes"),
        F.max("messages").alias("peak_per_minute"),
    )
    return daily_stats.withColumn(
        "load_factor",
        col("messages") / avg("messages").over(Window.partitionBy("msg_date")),
    )

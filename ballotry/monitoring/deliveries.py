"""Producer delivery log metrics and reconciliation against the topic's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, percentile_approx, when

from ballotry.functions.shares import percent
from ballotry.functions.times import millis_between
from ballotry.ingest.signups import MESSAGE_METADATA_COLUMNS
from ballotry.schemas import MESSAGE_KEY

_DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def summarize_daily_receipts(receipts: DataFrame) -> DataFrame:
    """Summarize log lines and offsets by day, topic, partition and error, with each group's share of the day."""
    dated_receipts = receipts.withColumn("log_date", col("logged_at").cast("date"))
    group_stats = dated_receipts.groupBy(
        "log_date", "topic", "partition_id", "error_text"
    ).agg(
        count("*").alias("log_lines"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    # Errors are free text, so a day can have too many groups for a single window partition.
    daily_totals = dated_receipts.groupBy("log_date").agg(count("*").alias("day_lines"))
    day_pct = percent(col("log_lines"), col("day_lines"))
    return (
        group_stats.join(daily_totals, "log_date")
        .withColumn("day_pct", day_pct)
        .drop("day_lines")
    )


def find_delivery_anomalies(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Return offsets that are ``lost`` (acknowledged but absent), ``unacknowledged`` or ``acknowledged_again``."""
    problem = (
        when(col("msg_time").isNull(), "lost")
        .when(col("acknowledgements") == 0, "unacknowledged")
        .when(col("acknowledgements") > 1, "acknowledged_again")
    )
    anomalies = _reconcile_offsets(receipts, messages).where(problem.isNotNull())
    return anomalies.select(
        *MESSAGE_KEY,
        problem.alias("problem"),
        "acknowledgements",
        "first_logged",
        "msg_time",
    )


def compute_delay_quantiles(
    receipts: DataFrame, messages: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Return daily quantiles of the delay from message to first receipt, with rank error at most 1/``accuracy``."""
    delay = millis_between(col("msg_time"), col("first_logged"))
    daily_stats = (
        _reconcile_offsets(receipts, messages)
        .dropna()
        .groupBy(col("msg_time").cast("date").alias("msg_date"))
        .agg(
            count("*").alias("messages"),
            percentile_approx(delay, list(_DELAY_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantile_columns = [
        col("quantiles")[i].alias(name) for i, name in enumerate(_DELAY_QUANTILES)
    ]
    return daily_stats.select("msg_date", "messages", *quantile_columns)


def _reconcile_offsets(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Full-outer-join messages and acknowledgements on partition and offset, using a union and one aggregation."""
    acknowledgements = receipts.select(*MESSAGE_KEY, "logged_at").dropna(
        subset=MESSAGE_KEY
    )
    events = messages.select(*MESSAGE_METADATA_COLUMNS).unionByName(
        acknowledgements, allowMissingColumns=True
    )
    return events.groupBy(*MESSAGE_KEY).agg(
        count("logged_at").alias("acknowledgements"),
        F.min("logged_at").alias("first_logged"),
        F.min("msg_time").alias("msg_time"),
    )

"""Pipeline monitoring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotry.monitoring import consumer, deliveries, service, topic
from ballotry.sources.tables import read_messages, read_table, read_tables


def reply_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the person API's request outcomes and response times per daily run."""
    return service.summarize_reply_health(read_table(spark, data_dir, "api_replies"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types of incoming person records with the declared schema."""
    return service.detect_schema_drift(read_messages(spark, data_dir))


def receipt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize producer receipts by day, partition and error."""
    return deliveries.summarize_daily_receipts(
        read_table(spark, data_dir, "send_receipts")
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that were lost, never acknowledged, or acknowledged more than once."""
    return deliveries.find_delivery_anomalies(
        *read_tables(spark, data_dir, "send_receipts", "voter_messages")
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of the latency from message creation to acknowledgement."""
    return deliveries.compute_delay_quantiles(
        *read_tables(spark, data_dir, "send_receipts", "voter_messages")
    )


def batch_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processing outcomes for messages and person records per 30-second window."""
    return topic.summarize_batch_progress(read_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges within each partition."""
    return topic.find_offset_gaps(read_table(spark, data_dir, "voter_messages"))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that are byte-for-byte duplicates of an earlier message."""
    return topic.find_duplicate_messages(read_table(spark, data_dir, "voter_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per batch and partition."""
    return consumer.compute_lag_per_batch(
        *read_tables(spark, data_dir, "checkpoint_offsets", "send_receipts")
    )


def consumption_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from message to batch commit, per partition and hour."""
    return consumer.compute_latency_per_hour(
        *read_tables(spark, data_dir, "checkpoint_offsets", "voter_messages")
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's daily volume, peak load and skew relative to the other partitions."""
    return topic.compute_partition_load(read_table(spark, data_dir, "voter_messages"))

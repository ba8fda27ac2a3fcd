"""Read and write Kafka topics through Spark's Kafka connector."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, get, lit, map_entries

from ballotry.functions.times import to_utc_ntz
from ballotry.session import cores
from ballotry.sources.topics import OrderedFeed

# The connector's sentinel value for the earliest offset of a partition.
_EARLIEST_OFFSET = -2
_BATCH_MESSAGES_PER_CORE = 100_000


class KafkaTopic:
    """An existing Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    As with every Spark write to Kafka, delivery is at-least-once: a retried task produces duplicate messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        partitions: int = 2,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.partitions = partitions
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def stream_options(
        self, start_offsets: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Return the connector's streaming options. Starting offsets are ignored once a checkpoint exists."""
        offsets = dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET) | dict(
            start_offsets or {}
        )
        return {
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: offsets}) if start_offsets else "earliest"
            ),
            "minPartitions": str(cores(self.spark)),
            "maxOffsetsPerTrigger": str(cores(self.spark) * _BATCH_MESSAGES_PER_CORE),
            **self._options,
        }

    def stream(self, starts: Mapping[int, int] | None = None) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options(starts))
            .load()
        )

    def in_offset_order(self, checkpoint: str) -> OrderedFeed:
        return OrderedFeed(self.stream())

    def read(self) -> DataFrame:
        return from_kafka(self._records())

    def send(self, rows: DataFrame, value: Column, label: str) -> DataFrame:
        offsets_before_send = json.dumps({self.name: self.end_offsets()})
        self._produce(to_kafka(rows, value, label))
        return kafka_acknowledgements(
            self._records(includeHeaders="true", startingOffsets=offsets_before_send),
            label,
        )

    def end_offsets(self) -> dict[int, int]:
        """Fetch the next offset to be written in each partition, using the connector's bundled Kafka client."""
        kafka = self.spark._jvm.org.apache.kafka
        client_keys = [key for key in self._options if key.startswith("kafka.")]
        consumer_config = {
            key.removeprefix("kafka."): self._options[key] for key in client_keys
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(
                consumer_config, deserializer, deserializer
            )
        ) as consumer:
            partition_ids = [
                partition.partition() for partition in consumer.partitionsFor(self.name)
            ]
            offsets = consumer.endOffsets(
                [
                    kafka.common.TopicPartition(self.name, partition_id)
                    for partition_id in partition_ids
                ]
            )
            return {
                partition.partition(): offset for partition, offset in offsets.items()
            }

    def _produce(self, records: DataFrame) -> None:
        records.write.format("kafka").options(topic=self.name, **self._options).save()

    def _records(self, **options: str) -> DataFrame:
        defaults = {"subscribe": self.name, "minPartitions": str(cores(self.spark))}
        return (
            self.spark.read.format("kafka")
            .options(**(defaults | self._options | options))
            .load()
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        to_utc_ntz(col("timestamp")).alias("msg_time"),
        col("timestampType").alias("time_type"),
    )


def to_kafka(rows: DataFrame, value: Column, label: str) -> DataFrame:
    """Build Kafka records with headers that identify them on read-back, since the connector reports no offsets."""
    headers = create_map(
        lit("delivery"),
        lit(label.encode()),
        lit("source_id"),
        col("source_id").cast("string").cast("binary"),
    )
    return rows.select(
        value.cast("binary").alias("value"), map_entries(headers).alias("headers")
    )


def kafka_acknowledgements(records: DataFrame, label: str) -> DataFrame:
    """Return the source id, topic, partition and offset of each record whose delivery header matches ``label``."""

    def get_header(name: str) -> Column:
        return get(F.filter("headers", lambda entry: entry["key"] == name), 0)[
            "value"
        ].cast("string")

    return records.where(get_header("delivery") == label).select(
        get_header("source_id").alias("source_id"),
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
    )

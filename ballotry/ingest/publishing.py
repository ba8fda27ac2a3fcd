"""Publishing documents to a topic and storing a delivery receipt for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from ballotry.functions.persons import voter_to_json
from ballotry.functions.times import to_utc_ntz
from ballotry.ingest.signups import message_text, value_bytes
from ballotry.schemas import MESSAGE_KEY, RECEIPT_SCHEMA, TEXT, build_schema
from ballotry.sources.topics import Topic
from ballotry.storage.tables import Batch, BatchTable

SUCCESS_STATUS = 200

SOURCED_RECEIPT = build_schema(RECEIPT_SCHEMA, source_id=TEXT)


class Publisher:
    """Publishes messages to ``topic`` and stores delivery receipts at ``receipts_path``.

    Calls block until all messages are delivered. Batches that already have receipts are not resent.
    """

    def __init__(self, spark: SparkSession, topic: Topic, receipts_path: str):
        self.topic = topic
        self.receipts = BatchTable(spark, receipts_path, SOURCED_RECEIPT)

    def publish_replies(self, replies: DataFrame, batch: Batch) -> DataFrame:
        """Publish each successful reply's body as is, without validation, and return the batch's receipts."""
        successful = replies.where(
            (col("status") == SUCCESS_STATUS) & col("body").isNotNull()
        )
        return self._publish(
            successful.select(col("reply_id").alias("source_id"), "body"),
            col("body"),
            batch,
        )

    def publish_voters(self, voters: DataFrame, batch: Batch) -> DataFrame:
        """Publish each voter as a document the streaming job parses back into a row, and return the batch's receipts."""
        return self._publish(
            voters.withColumn("source_id", col("id")).drop("full_name"),
            voter_to_json(),
            batch,
        )

    def published_replies(self) -> DataFrame:
        """Join topic messages to their receipts to add ``reply_id``. Only valid for a publisher of replies."""
        reply_id = col("source_id").cast("long").alias("reply_id")
        published = self.topic.read().join(self.receipts.read(), MESSAGE_KEY)
        return published.select(
            reply_id, *MESSAGE_KEY, message_text().alias("value_text"), value_bytes()
        )

    def _publish(self, df: DataFrame, value: Column, batch: Batch) -> DataFrame:
        if not self.receipts.has(batch):
            try:
                acknowledgements = self.topic.send(
                    df, value, f"{batch.run_id}/{batch.batch_id}"
                )
            except Exception as error:
                error_text = f"{type(error).__name__}: {error}".splitlines()[0]
                self._log(
                    df.select("source_id", lit(error_text).alias("error_text")),
                    Batch.one_off("failed"),
                )
                raise
            self._log(acknowledgements, batch)
        return self.receipts.read_batch(batch)

    def _log(self, delivery_results: DataFrame, batch: Batch) -> None:
        new_receipts = delivery_results.withColumn(
            "logged_at", to_utc_ntz(current_timestamp())
        )
        self.receipts.append(new_receipts.to(SOURCED_RECEIPT), batch)

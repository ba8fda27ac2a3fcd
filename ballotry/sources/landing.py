"""Landing area for person service responses, stored as JSON Lines and partitioned by run date."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballotry.schemas import REPLY_SCHEMA
from ballotry.sources.files import default_batch_bytes, file_stream_reader
from ballotry.storage.folders import Folder

_PARTITION_PREFIX = "run_date="


class LandingArea:
    """Storage for raw API responses. They include credentials, so access to this directory should be restricted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def dates(self) -> list[date]:
        """List the landed run dates, oldest first."""
        names = self.folder.names()
        return [
            date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]

    def land(self, replies: DataFrame) -> None:
        """Append responses not yet landed, including to existing partitions. Each file is published atomically."""
        new_replies = replies.select(*REPLY_SCHEMA.names)
        if existing_dates := set(self.dates()):
            # Only scan the partitions present in the input when checking for existing reply ids.
            overlapping_dates = [
                day
                for (day,) in new_replies.select("run_date").distinct().collect()
                if day in existing_dates
            ]
            new_replies = new_replies.join(
                self.read().where(col("run_date").isin(overlapping_dates)),
                "reply_id",
                "left_anti",
            )
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        new_replies.write.partitionBy("run_date").option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        ).json(staging_dir.path)
        for partition in staging_dir.names():
            for name in (staging_dir / partition).names():
                (staging_dir / partition / name).move_to(self.folder / partition / name)

    def files(self, run_date: date) -> list[str]:
        """List the file names in the ``run_date`` partition."""
        return (self.folder / f"{_PARTITION_PREFIX}{run_date}").names()

    def read(
        self, run_date: date | None = None, files: Sequence[str] = ("",)
    ) -> DataFrame:
        """Read all partitions, one partition, or selected ``files`` within it. A malformed file fails the job."""
        folder = (
            self.folder
            if run_date is None
            else self.folder / f"{_PARTITION_PREFIX}{run_date}"
        )
        reader = self.spark.read.schema(REPLY_SCHEMA).options(
            basePath=self.folder.path, mode="FAILFAST"
        )
        return reader.json([(folder / name).path for name in files])

    def stream(self) -> DataFrame:
        """Stream existing and newly landed responses, without the ``run_date`` column."""
        reader = file_stream_reader(self.spark, REPLY_SCHEMA).option("mode", "FAILFAST")
        reader = reader.option("maxBytesPerTrigger", default_batch_bytes(self.spark))
        return reader.json(self.folder.create().path).drop("run_date")

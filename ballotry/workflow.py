"""Daily workflow: create the store, fill in missing candidates, publish replies, stream them into voters and votes."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ballotry.ingest.candidates import DEFAULT_CANDIDATES, top_up
from ballotry.ingest.publishing import Publisher
from ballotry.schemas import CANDIDATES, DATE, LONG, VOTES, build_schema
from ballotry.session import create_local_df
from ballotry.sources.topics import Topic
from ballotry.storage.folders import Folder
from ballotry.storage.store import Store
from ballotry.storage.tables import Batch
from ballotry.streaming.journal import Journal
from ballotry.streaming.runner import UNTIL_CAUGHT_UP
from ballotry.streaming.voting import start_voting

log = logging.getLogger(__name__)

DAILY_RUN = build_schema(
    run_date=DATE,
    replies=LONG,
    published=LONG,
    candidates_added=LONG,
    voters_added=LONG,
    votes_added=LONG,
    total_votes=LONG,
)


class DailyWorkflow:
    """Idempotent daily workflow. :meth:`catch_up` is safe to call repeatedly from any scheduler.

    ``work_path`` holds the streaming checkpoint, send receipts, quarantined records and per-date run state.
    Every stage is idempotent, so a date that failed partway through is simply rerun.

    Existing votes are counted once, before the first date is processed. The total is then updated incrementally
    from the counts the stream reports, so it excludes votes that other jobs append later.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: Store,
        topic: Topic,
        work_path: str,
        candidates: int = DEFAULT_CANDIDATES,
    ):
        self._spark = spark
        self._store = store
        self._topic = topic
        self._candidates = candidates
        self._work = Folder(spark, work_path)
        self._started = self._work / "started"
        self._finished = self._work / "finished"
        self._checkpoint = (self._work / "checkpoint").path
        self._journal = Journal(spark, self._checkpoint)

    def catch_up(self, replies: DataFrame) -> list[date]:
        """Process and return the pending run dates in ``replies``, oldest first. Stop at the first failure."""
        completed_dates = set(self._finished.names())
        reply_counts = dict(replies.groupBy("run_date").count().collect())
        pending_dates = sorted(
            run_date
            for run_date in reply_counts
            if run_date.isoformat() not in completed_dates
        )
        for run_date in pending_dates:
            self._run(
                run_date,
                replies.where(col("run_date") == run_date),
                reply_counts[run_date],
            )
        return pending_dates

    def history(self) -> DataFrame:
        """Return one ``DAILY_RUN`` row per completed run date."""
        completed_dates = self._finished.names()
        rows = [
            {"run_date": date.fromisoformat(day), **self._finished.read_note(day)}
            for day in completed_dates
        ]
        return create_local_df(self._spark, rows, DAILY_RUN)

    def _run(self, run_date: date, replies: DataFrame, reply_count: int) -> None:
        self._store.create()
        baseline_votes = self._at_first_attempt("other-votes", self._count_other_votes)
        counts_before = self._at_first_attempt(run_date.isoformat(), self._sizes)
        top_up(self._store, replies, self._candidates)
        publisher = Publisher(self._spark, self._topic, (self._work / "receipts").path)
        published_count = publisher.publish_replies(
            replies, Batch.of_date("replies", run_date)
        ).count()
        if published_count:
            stream_paths = (self._work / "quarantine").path, self._checkpoint
            start_voting(
                self._topic.stream(), self._store, *stream_paths, UNTIL_CAUGHT_UP
            ).awaitTermination()
        counts_after = self._sizes()
        added_count = counts_after["streamed"] - counts_before["streamed"]
        metrics = {
            "replies": reply_count,
            "published": published_count,
            "candidates_added": counts_after["candidates"]
            - counts_before["candidates"],
            "voters_added": added_count,
            "votes_added": added_count,
            "total_votes": baseline_votes + counts_after["streamed"],
        }
        self._finished.write_note(run_date.isoformat(), metrics)
        log.info("Finished %s: %s", run_date, metrics)

    def _at_first_attempt(self, name: str, compute_value: Callable[[], Any]) -> Any:
        if not (self._started / name).exists():
            self._started.write_note(name, compute_value())
        return self._started.read_note(name)

    def _sizes(self) -> dict[str, int]:
        return {
            "candidates": self._store.read(CANDIDATES).count(),
            "streamed": self._journal.total_votes(),
        }

    def _count_other_votes(self) -> int:
        return self._store.read(VOTES).count() - self._journal.total_votes()

"""Voter backfill from the landing area, for dates outside the topic's retention period."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql.functions import col

from ballotry.functions.persons import is_of_voting_age, has_required_columns
from ballotry.ingest.publishing import SUCCESS_STATUS
from ballotry.ingest.signups import flatten_persons
from ballotry.schemas import DATE, INT, LONG, VOTER_SCHEMA, VOTERS, build_schema
from ballotry.session import cached
from ballotry.sources.landing import LandingArea
from ballotry.storage.folders import Folder
from ballotry.storage.store import Store
from ballotry.storage.tables import Batch, BatchTable

# Lineage columns that trace a person record back to its reply in the landing area.
REPLY_ORIGIN = build_schema(reply_id=LONG, person_index=INT, run_date=DATE)


def backfill_voters(
    landing: LandingArea,
    store: Store,
    quarantine_path: str,
    dates: Iterable[date] | None = None,
) -> BatchTable:
    """Append voters over 18 from the successful replies for ``dates`` (default: all landed dates).

    Records missing an id or a name go to the quarantine table, which is returned. Loads are incremental:
    rerunning a date processes only the files that have landed since its last load.
    """
    quarantine = BatchTable(
        landing.spark, quarantine_path, build_schema(REPLY_ORIGIN, VOTER_SCHEMA)
    )
    for run_date in landing.dates() if dates is None else dates:
        for batch_id, files in enumerate(
            _plan_loads(
                landing.files(run_date), quarantine.folder / "_loads" / run_date
            )
        ):
            batch = Batch(f"backfill-{run_date}", batch_id)
            if quarantine.has(batch):
                continue
            replies = landing.read(run_date, files).where(
                col("status") == SUCCESS_STATUS
            )
            persons = flatten_persons(
                replies, col("body"), keep=["reply_id", "run_date"]
            )
            with cached(persons.where(is_of_voting_age(col("age")))) as adults:
                store.append(VOTERS, adults.where(has_required_columns()), batch)
                quarantine.append(adults.where(~has_required_columns()), batch)
    return quarantine


def _plan_loads(landed_files: list[str], checkpoint_dir: Folder) -> list[list[str]]:
    """Return the file list for each load of a date, checkpointed before loading so retries use the same files."""
    loads = [
        checkpoint_dir.read_note(str(batch_id))
        for batch_id in range(checkpoint_dir.highest_number() + 1)
    ]
    if new_files := sorted(set(landed_files).difference(*loads)):
        checkpoint_dir.write_note(str(len(loads)), new_files)
        loads.append(new_files)
    return loads

"""Reprocessing of quarantined person records that were rejected for a recoverable reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ballotry.functions.draws import DEFAULT_SEED, draw_number
from ballotry.functions.persons import MIN_VOTER_AGE
from ballotry.functions.times import age_in_years, leading_date, whole_second
from ballotry.ingest.roster import Roster
from ballotry.ingest.signups import (
    MESSAGE_METADATA_COLUMNS,
    flatten_persons,
    message_text,
)
from ballotry.schemas import (
    CANDIDATES,
    MESSAGE_KEY,
    ORIGIN_SCHEMA,
    TIME,
    VOTERS,
    VOTES,
    build_schema,
)
from ballotry.storage.store import ParquetStore
from ballotry.storage.tables import Batch

RUN_ID = "readmitted"

# A higher age indicates a placeholder birth date, such as 1900-01-01.
MAX_PLAUSIBLE_AGE = 120


def find_adults_by_birth_date(messages: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the ``bad_age`` rejects whose birth date shows they were of voting age on the message date.

    The result contains voter rows with the derived age, the origin columns and ``msg_time``. The quarantine
    stores only a scrubbed payload, so the source messages are decoded again, but only for ``bad_age`` rejects.
    """
    bad_age_keys = rejects.where(col("reason") == "bad_age").select(
        *ORIGIN_SCHEMA.names
    )
    persons = flatten_persons(
        messages.join(bad_age_keys, MESSAGE_KEY, "left_semi"),
        message_text(),
        MESSAGE_METADATA_COLUMNS,
    )
    age = age_in_years(leading_date(col("date_of_birth")), col("msg_time").cast("date"))
    persons_with_age = persons.join(
        bad_age_keys, ORIGIN_SCHEMA.names, "left_semi"
    ).withColumn("age", age)
    return persons_with_age.where(col("age").between(MIN_VOTER_AGE, MAX_PLAUSIBLE_AGE))


def readmit(
    messages: DataFrame,
    rejects: DataFrame,
    store: ParquetStore,
    seed: int = DEFAULT_SEED,
) -> Batch:
    """Append the voters from :func:`find_adults_by_birth_date` that are not yet readmitted, and a vote for each.

    Returns the batch written to both tables. Retrying after a failure completes the failed batch.
    """
    roster = Roster.of(store.read(CANDIDATES))
    batch = Batch(RUN_ID, store.last_batch(VOTES, RUN_ID) + 1)
    voters_table = store.table(VOTERS)
    metadata_schema = build_schema(ORIGIN_SCHEMA, msg_time=TIME)
    new_voters = find_adults_by_birth_date(messages, rejects).join(
        voters_table.read_run(RUN_ID, metadata_schema), ORIGIN_SCHEMA.names, "left_anti"
    )
    store.append(VOTERS, new_voters, batch)
    voting_time = whole_second(col("msg_time")).alias("voting_time")
    ballots = voters_table.read_batch(batch, metadata_schema).select(
        *ORIGIN_SCHEMA.names, col("id").alias("voter_id"), voting_time
    )
    store.append(VOTES, roster.pick(ballots, draw_number(col("voter_id"), seed)), batch)
    return batch

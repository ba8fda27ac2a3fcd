"""Candidate selection from person service replies."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, when

from ballotry.functions.documents import decode_document, get_typed_field
from ballotry.functions.persons import (
    CANDIDATE_PATHS,
    CANDIDATE_ELIGIBILITY_PATHS,
    candidate_columns,
    candidate_eligibility,
)
from ballotry.schemas import CANDIDATE_SCHEMA, CANDIDATES
from ballotry.storage.store import Store
from ballotry.storage.tables import Batch

log = logging.getLogger(__name__)

DEFAULT_CANDIDATES = 3


@dataclass(frozen=True)
class TopUpResult:
    """The ids that were added, and how many rows are still missing because the replies ran out."""

    added: list[str]
    shortfall: int


def screen_replies(replies: DataFrame) -> DataFrame:
    """Check the eligibility of each reply's first person, populating the candidate columns only if eligible."""
    classified = _classify_candidates(replies, CANDIDATE_PATHS)
    is_eligible = col("verdict") == "eligible"
    columns = [
        when(is_eligible, value).alias(name)
        for name, value in candidate_columns(col("person")).items()
    ]
    return classified.select("reply_id", "verdict", *columns)


def top_up(
    store: Store, replies: DataFrame, target_count: int = DEFAULT_CANDIDATES
) -> TopUpResult:
    """Fill the candidates table up to ``target_count`` rows with the earliest eligible persons not already in it."""
    existing_candidates = store.read(CANDIDATES)
    num_needed = target_count - existing_candidates.count()
    if num_needed <= 0:
        return TopUpResult(added=[], shortfall=0)
    selected_rows = (
        _classify_candidates(replies, CANDIDATE_ELIGIBILITY_PATHS)
        .where(col("verdict") == "eligible")
        .groupBy(get_typed_field(col("person"), "login.uuid").alias("id"))
        .agg(F.min("reply_id").alias("reply_id"))
        .join(existing_candidates, "id", "left_anti")
        .orderBy("reply_id")
        .limit(num_needed)
        .collect()
    )
    if selected_rows:
        new_candidates = screen_replies(
            replies.where(col("reply_id").isin([row.reply_id for row in selected_rows]))
        )
        store.append(
            CANDIDATES,
            new_candidates.select(*CANDIDATE_SCHEMA.names),
            Batch.one_off("top-up"),
        )
    result = TopUpResult(
        added=[row.id for row in selected_rows],
        shortfall=num_needed - len(selected_rows),
    )
    if result.shortfall:
        log.warning(
            "The replies ran out: %d of %d candidates are still missing",
            result.shortfall,
            target_count,
        )
    return result


def _classify_candidates(replies: DataFrame, paths: Iterable[str]) -> DataFrame:
    first_result = F.slice(decode_document(col("body"), paths)["results"], 1, 1)
    # Explode instead of indexing to block predicate pushdown on the verdict, which would re-parse the JSON.
    persons = replies.select("reply_id", explode_outer(first_result).alias("person"))
    return persons.withColumn("verdict", candidate_eligibility(col("person")))

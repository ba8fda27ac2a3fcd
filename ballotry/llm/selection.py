"""Filter and deduplicate documents using an operator's results.

The join key is (``doc_id``, ``text_hash``), so results match the right row even when ids are null or
duplicated. Texts are shuffled only if there are too many keys to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import min_by, struct, to_json, xxhash64

from ballotry.operators.lookup import broadcast_if_small
from ballotry.storage.scratch import materialize


def exclude_documents(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the ``documents`` with no matching key in ``rejected_df``, preserving all columns."""
    keys_df = materialize(
        rejected_df.select("doc_id", "text_hash").distinct(), "rejected"
    )
    return documents.join(
        broadcast_if_small(keys_df),
        _document_join_condition(documents, keys_df),
        "left_anti",
    )


def deduplicate_documents(documents: DataFrame, results_df: DataFrame) -> DataFrame:
    """Keep one row of ``documents`` for each id and text hash that occurs more than once in ``results_df``.

    If duplicates differ in other columns, a hash of the row breaks the tie so that reruns are deterministic.
    """
    keys_df = materialize(
        results_df.groupBy("doc_id", "text_hash").count().where("count > 1"), "repeated"
    )
    if keys_df.isEmpty():
        return documents
    duplicates = documents.join(
        broadcast_if_small(keys_df),
        _document_join_condition(documents, keys_df),
        "left_semi",
    )
    keyed_df = duplicates.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return exclude_documents(documents, keys_df).union(
        keyed_df.groupBy("doc_id", "text_hash").agg(canonical_row).select("row.*")
    )


def _document_join_condition(documents: DataFrame, keys_df: DataFrame) -> Column:
    return documents["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        xxhash64(documents["text"]) == keys_df["text_hash"]
    )

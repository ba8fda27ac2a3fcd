"""Exact similarity self-join for strings within a Levenshtein distance of two."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from ballotry.operators.lookup import lookup_join
from ballotry.session import cores
from ballotry.storage.scratch import materialize, materialize_and_count

MAX_EDIT_DISTANCE = 2

# Up to this block size, pairwise comparison is cheaper than generating signatures.
SMALL_BLOCK_SIZE = 128
_LONG_TEXT_LENGTH = 32
_NUM_CHAR_CLASSES = 8
_IDS_PER_TILE = 256


def find_similar_pairs(
    records: DataFrame, small_block_size: int = SMALL_BLOCK_SIZE
) -> DataFrame:
    """Return all pairs of distinct ids in the same block whose texts are within ``MAX_EDIT_DISTANCE``.

    ``records`` must have non-null ``id``, ``block`` and ``text`` columns. The result has ``first_id``,
    ``second_id`` and their minimum ``edits``. In blocks of more than ``small_block_size`` rows, only texts that
    share a signature are compared, so cost scales with the matches instead of quadratically with block size.
    """
    records = materialize(records.distinct(), "items")
    block_sizes = records.groupBy("block").count()
    large_blocks, num_large_blocks = materialize_and_count(
        block_sizes.where(col("count") > small_block_size), "large-blocks"
    )
    if num_large_blocks:
        with_block_size = lookup_join(records, large_blocks, ["block"])
        is_large = col("count").isNotNull()
        large_block_records = materialize(
            with_block_size.where(is_large).drop("count"), "crowded"
        )
        matches = _match_pairwise(with_block_size.where(~is_large)).union(
            _match_by_signature(large_block_records)
        )
    else:
        matches = _match_pairwise(records)
    pair_keys = ["first_id", "second_id"]
    return (
        matches.toDF(*pair_keys, "edits")
        .groupBy(*pair_keys)
        .agg(F.min("edits").alias("edits"))
    )


def _edit_distance() -> Column:
    """Return the Levenshtein distance between ``a.text`` and ``b.text``, or -1 if above ``MAX_EDIT_DISTANCE``."""
    return levenshtein("a.text", "b.text", MAX_EDIT_DISTANCE)


def _match_pairwise(records: DataFrame) -> DataFrame:
    """Compare all pairs within each block. The caller must limit block size to bound the comparisons per row."""
    return (
        records.alias("a")
        .join(records.alias("b").hint("merge"), "block")
        .where((col("a.id") < col("b.id")) & (_edit_distance() >= 0))
        .select("a.id", "b.id", _edit_distance())
    )


def _match_by_signature(records: DataFrame) -> DataFrame:
    """Match the distinct texts, then join the matches back to their ids.

    The ids of a very common text are salted into buckets (tiles), so no single task emits all of its pairs.
    """
    num_tiles = ceil(count("*") / _IDS_PER_TILE).alias("tiles")
    texts = (
        records.groupBy("block", "text")
        .agg(num_tiles)
        .withColumn("text_no", monotonically_increasing_id())
    )
    texts = materialize(texts, "texts")
    salted_ids = lookup_join(records, texts, ["block", "text"]).select(
        "text_no", pmod(xxhash64("id"), "tiles"), "id"
    )
    matches = _find_matching_texts(texts)
    for side in ("a", "b"):
        join_keys = [f"{side}_no", f"{side}_tile"]
        replicated = matches.withColumn(
            f"{side}_tile", explode(sequence(lit(0), col(f"{side}_tiles") - 1))
        )
        matches = replicated.join(
            salted_ids.toDF(*join_keys, f"{side}_id").hint("merge"), join_keys
        )
    return matches.where("a_id != b_id").select(
        least("a_id", "b_id"), greatest("a_id", "b_id"), "edits"
    )


def _find_matching_texts(texts: DataFrame) -> DataFrame:
    """Return the text ids, tile counts and edit distance of each matching pair of texts, including self-matches."""
    # Repartition because each text can explode into a hundred rows or more, which Spark cannot infer from file sizes.
    repartitioned = texts.repartition(cores(texts.sparkSession), "text_no")
    signatures = _deletion_signatures(repartitioned).union(
        _class_signatures(repartitioned)
    )
    return (
        signatures.toDF("signature", "a_no")
        .join(signatures.toDF("signature", "b_no").hint("merge"), "signature")
        .where("a_no < b_no")
        .select("a_no", "b_no")
        .distinct()
        .join(texts.alias("a"), col("a_no") == col("a.text_no"))
        .join(texts.alias("b"), col("b_no") == col("b.text_no"))
        .where((col("a.block") == col("b.block")) & (_edit_distance() >= 0))
        .select("a_no", "b_no", "a.tiles", "b.tiles", _edit_distance())
        .union(texts.select("text_no", "text_no", "tiles", "tiles", lit(0)))
        .toDF("a_no", "b_no", "a_tiles", "b_tiles", "edits")
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate deletion-neighbourhood signatures for short texts.

    Texts within two edits become equal after deleting at most two characters from each.
    ``i`` and ``j`` are the positions to delete; a position past the end deletes nothing.
    """
    return (
        texts.where(length("text") <= _LONG_TEXT_LENGTH + MAX_EDIT_DISTANCE)
        .selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, greatest(i, length(text)) + 1)) AS j")
        .selectExpr(
            "xxhash64(block, overlay(overlay(text, '', j, 1), '', i, 1))", "text_no"
        )
    )


def _class_signatures(texts: DataFrame) -> DataFrame:
    """Generate character-class signatures for long texts, which have too many deletion variants.

    Characters are assigned to classes by code point. An edit affects at most two classes, so texts within two
    edits become equal after removing some set of four classes from both. Unlike a substring signature, this
    covers the whole text, so texts with only a common prefix or suffix rarely collide.
    """
    exclusion_masks = [
        sum(1 << bit for bit in classes)
        for classes in combinations(range(_NUM_CHAR_CLASSES), 2 * MAX_EDIT_DISTANCE)
    ]
    keep_predicate = f"character -> getbit(left_out, pmod(ascii(character), {_NUM_CHAR_CLASSES})) = 0"
    return (
        texts.where(length("text") > _LONG_TEXT_LENGTH)
        .selectExpr("*", "split(text, '') AS characters")
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, exclusion_masks))})) AS left_out"
        )
        .selectExpr(
            f"xxhash64(block, left_out, filter(characters, {keep_predicate}))",
            "text_no",
        )
    )

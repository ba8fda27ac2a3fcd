"""Substring deduplication in three phases.

1. Run one Spark job per recompression level to count adjacent symbols across the corpus and choose which
   pairs to merge.
2. Generate candidates by keying each window on high-level symbols from its interior. A window is a candidate
   if another document has the same key, so identical windows are never missed.
3. Verify candidates with a 128-bit digest of their words, and remove them from all but the earliest document.

When whole texts are exact duplicates, only the earliest goes through the last two phases, since it contains every
window of the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    unhex,
)

from ballotry.llm.common.arrays import (
    change_mask,
    range_mask,
    lengths_to_offsets,
    find_runs,
)
from ballotry.llm.common.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_partitions,
    slice_batches,
)
from ballotry.llm.common.words import TokenizedTexts
from ballotry.llm.substrings.recompression import (
    NUM_SYMBOL_CLASSES,
    partition_symbol_classes,
    count_adjacent_classes,
    compute_window_anchors,
)
from ballotry.llm.substrings.sightings import OccurrenceMatcher
from ballotry.operators.lookup import anti_join, skew_aware_join, semi_join
from ballotry.session import get_hot_key_threshold, get_shuffle_partitions
from ballotry.storage.scratch import materialize

_LOCATION_FIELDS = [
    ("doc", "<i8"),
    ("variant", "<i8"),
    ("first", "<i4"),
    ("count", "<i4"),
]
_ANCHOR_MATCHER = OccurrenceMatcher(
    np.dtype([("key", "<u8"), *_LOCATION_FIELDS]), both_ways=True
)
_WINDOW_MATCHER = OccurrenceMatcher(
    np.dtype([("key", "<u8"), ("check", "<u8"), *_LOCATION_FIELDS]), both_ways=False
)
_WORDS_PER_BUCKET = 1 << 21
_MAX_DOC_ID = (1 << 63) - 1


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    levels: int | None = None,
    keep_layout: bool = False,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``text`` (the remaining words joined by single spaces) for each row. Windows are matched against the original
    input, and duplicates within one document are kept. ``levels`` affects performance but not the result.

    With ``keep_layout``, each passage is instead deleted from the original text, from its first removed word through
    its last. This preserves line breaks and indentation, and leaves documents without duplicates unchanged.

    Null text has no words, and nothing is removed from text shorter than a window. Rows with the same ``doc_id``
    are not deduplicated against each other, and a null id is treated as the largest. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    keyed_df = _assign_document_keys(select_id_and_text(documents))
    sides, approx_word_count = _choose_levels(
        keyed_df.select("text"), levels or max(window.bit_length() - 2, 1)
    )
    num_buckets = max(
        approx_word_count // _WORDS_PER_BUCKET,
        4 * get_shuffle_partitions(documents.sparkSession),
    )
    # All three passes read the same columns with the same partition key, so Spark shuffles the texts only once.
    texts_df = keyed_df.repartition("owner").join(
        _find_exact_duplicates(keyed_df).hint("shuffle_hash"), "owner", "left"
    )
    texts_df = texts_df.fillna({"copied": False})

    def join_matches(matches_df: DataFrame) -> DataFrame:
        return texts_df.join(matches_df.hint("shuffle_hash"), "owner", "left")

    candidates_df = _ANCHOR_MATCHER.run(
        texts_df,
        partial(_extract_anchor_occurrences, sides=sides, window=window),
        num_buckets,
    )
    duplicates_df = _WINDOW_MATCHER.run(
        join_matches(candidates_df),
        partial(_extract_window_occurrences, window=window),
        num_buckets,
    )
    schema = "doc_id long, n_words long, n_removed long, text string, times int"
    deduplicated_df = map_partitions(
        join_matches(duplicates_df),
        partial(_remove_windows, window=window, keep_layout=keep_layout),
        schema,
    )
    return deduplicated_df.withColumn("times", explode(sequence(lit(1), "times"))).drop(
        "times"
    )


def _assign_document_keys(rows: DataFrame) -> DataFrame:
    """Add a unique ``owner`` key (``doc``, ``variant``). Each output row represents ``times`` identical input rows.

    Only rows with duplicate ids get a generated variant. All others use 0, which adds no shuffle overhead.
    """

    def with_document_key(
        df: DataFrame, variant: Column, row_count: Column
    ) -> DataFrame:
        # Make the fields nullable to match a stored table. Otherwise a join would cast them and trigger another shuffle.
        document_key = struct("doc", variant).cast("struct<doc: long, variant: long>")
        return df.select(
            "doc_id",
            "text",
            document_key.alias("owner"),
            row_count.cast("int").alias("times"),
        )

    rows = rows.withColumn("doc", coalesce("doc_id", lit(_MAX_DOC_ID)))
    duplicate_ids_df = materialize(
        rows.groupBy("doc").count().where("count > 1").select("doc"), "shared-ids"
    )
    if duplicate_ids_df.isEmpty():
        return with_document_key(rows, lit(0), lit(1))
    max_chunk_size = lit(get_hot_key_threshold(rows.sparkSession))
    counts_df = semi_join(rows, duplicate_ids_df).groupBy(*rows.columns).count()
    chunks_df = counts_df.withColumn(
        "left", explode(sequence("count", lit(1), -max_chunk_size))
    )
    variants_df = materialize(
        with_document_key(
            chunks_df, monotonically_increasing_id(), least("left", max_chunk_size)
        ),
        "variants",
    )
    return with_document_key(
        anti_join(rows, duplicate_ids_df), lit(0), lit(1)
    ).unionByName(variants_df)


def _find_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return the ``owner`` key of each row whose text duplicates an earlier document, flagged as ``copied``."""
    digests_df = materialize(
        rows.select("owner", unhex(sha2("text", 256)).alias("digest")), "text-digests"
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.min("owner.doc").alias("earliest"), F.max("owner.doc").alias("latest")
    )
    duplicates_df = skew_aware_join(
        digests_df, groups_df.where("earliest < latest"), ["digest"]
    ).where("owner.doc > earliest")
    return materialize(
        duplicates_df.select("owner", lit(True).alias("copied")), "late-copies"
    )


def _choose_levels(texts_df: DataFrame, levels: int) -> tuple[list[np.ndarray], int]:
    """Return the left-class mask for each level and the approximate total word count."""
    sides, pair_counts_by_level = [], []
    for _ in range(levels):
        partial_counts_df = map_partitions(
            texts_df,
            partial(_count_partition_adjacencies, sides=tuple(sides)),
            "pair long, n long",
        )
        totals = partial_counts_df.groupBy("pair").sum("n").toArrow()
        counts = np.zeros(NUM_SYMBOL_CLASSES**2, np.int64)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        sides.append(partition_symbol_classes(counts))
        pair_counts_by_level.append(int(counts.sum()))
    return sides, pair_counts_by_level[0]


def _count_partition_adjacencies(
    batches: Batches, sides: Sequence[np.ndarray]
) -> Iterator[Columns]:
    counts = np.zeros(NUM_SYMBOL_CLASSES**2, np.int64)
    for batch in slice_batches(batches):
        counts += count_adjacent_classes(TokenizedTexts(batch["text"]), sides)
    yield np.flatnonzero(counts), counts[counts > 0]


def _extract_anchor_occurrences(
    rows: pa.RecordBatch, sides: Sequence[np.ndarray], window: int
) -> np.ndarray:
    rows = rows.filter(pc.invert(rows["copied"]))
    words = TokenizedTexts(rows["text"])
    window_starts, anchors = compute_window_anchors(
        words, sides, window, span=max(window // 2, 1)
    )
    return _build_occurrences(
        _ANCHOR_MATCHER.dtype, rows, words, window_starts, key=anchors
    )


def _extract_window_occurrences(rows: pa.RecordBatch, window: int) -> np.ndarray:
    rows = rows.filter(rows["stretches"].is_valid())
    words = TokenizedTexts(rows["text"])
    window_starts = np.flatnonzero(
        range_mask(len(words), *_get_window_run_bounds(rows, words))
    )
    digests = np.frombuffer(
        b"".join(
            map(
                xxhash.xxh3_128_digest,
                words.phrases(window_starts, window_starts + window),
            )
        ),
        "<u8",
    )
    return _build_occurrences(
        _WINDOW_MATCHER.dtype,
        rows,
        words,
        window_starts,
        key=digests[0::2],
        check=digests[1::2],
    )


def _build_occurrences(
    dtype: np.dtype,
    rows: pa.RecordBatch,
    words: TokenizedTexts,
    window_starts: np.ndarray,
    **keys,
) -> np.ndarray:
    """Build one occurrence record for each run of consecutive windows with the same ``keys``."""
    text_indices = words.owners[window_starts]
    run_starts = np.flatnonzero(
        change_mask(
            *keys.values(), text_indices, window_starts - np.arange(len(window_starts))
        )
    )
    text_indices = text_indices[run_starts]
    fields = {name: values[run_starts] for name, values in keys.items()}
    fields |= {
        "first": window_starts[run_starts] - words.bounds[text_indices],
        "count": np.diff(run_starts, append=len(window_starts)),
    }
    occurrences = np.empty(len(run_starts), dtype)
    for name in dtype.names:
        occurrences[name] = (
            fields[name]
            if name in fields
            else rows["owner"].field(name).to_numpy()[text_indices]
        )
    return occurrences


def _get_window_run_bounds(
    rows: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of window start indices into ``words`` for each run in the ``stretches`` column."""
    runs = rows["stretches"]
    offsets, lengths = (field.to_numpy() for field in runs.flatten().flatten())
    starts = (
        np.repeat(words.bounds[:-1], runs.value_lengths().fill_null(0).to_numpy())
        + offsets
    )
    return starts, starts + lengths


def _remove_windows(
    batches: Batches, window: int, keep_layout: bool
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        starts, ends = _get_window_run_bounds(batch, words)
        keep_mask = ~range_mask(len(words), starts, ends + window - 1)
        keep_mask &= ~(
            batch["copied"].to_numpy(zero_copy_only=False) & (words.counts >= window)
        )[words.owners]
        texts = (
            _join_preserving_layout(words, keep_mask)
            if keep_layout
            else _join_kept_words(words, keep_mask)
        )
        yield batch["doc_id"], words.counts, np.diff(
            lengths_to_offsets(~keep_mask)[words.bounds]
        ), texts, batch["times"]


def _join_kept_words(words: TokenizedTexts, keep_mask: np.ndarray) -> list[bytes]:
    kept_bytes = words.spaced[0][np.repeat(keep_mask, words.lengths + 1)].tobytes()
    offsets = lengths_to_offsets((words.lengths + 1) * keep_mask)[words.bounds].tolist()
    return [kept_bytes[start:end][:-1] for start, end in zip(offsets, offsets[1:])]


def _join_preserving_layout(
    words: TokenizedTexts, keep_mask: np.ndarray
) -> list[bytes]:
    run_starts, run_stops = find_runs(~keep_mask, words.owners)
    byte_keep_mask = ~range_mask(
        len(words.data), words.starts[run_starts], words.ends[run_stops - 1]
    )
    text_slices = map(slice, words.text_starts[:-1], words.text_starts[1:] - 1)
    return [
        words.data[text_slice][byte_keep_mask[text_slice]].tobytes()
        for text_slice in text_slices
    ]

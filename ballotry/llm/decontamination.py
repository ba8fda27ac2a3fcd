"""Finding benchmark questions and answers in a corpus, with one automaton and one scan of each text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ballotry.llm.automaton import AhoCorasickAutomaton
from ballotry.llm.common.arrays import range_mask, expand_ranges, find_runs
from ballotry.llm.common.tasks import (
    Columns,
    select_id_and_text,
    map_texts,
    ship_library,
    slice_batches,
    sanitized_text,
)
from ballotry.llm.common.words import TokenizedTexts
from ballotry.storage.scratch import materialize

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCHES_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"


class BenchmarkMatcher:
    """An automaton over the word n-grams of benchmark texts, with an index from each n-gram to its items."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window: int):
        words = TokenizedTexts(
            pa.array(texts, pa.large_string()), _SEPARATORS, lower=True
        )
        encoded = words.to_arrow().dictionary_encode()
        self._vocabulary = encoded.dictionary
        ngram_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        starts = expand_ranges(words.bounds[:-1], ngram_counts)
        lengths = np.repeat(np.minimum(words.counts, window), ngram_counts)
        self._automaton = AhoCorasickAutomaton(
            encoded.indices.to_numpy() + 1, starts, lengths
        )
        order = np.argsort(self._automaton.pattern_states)
        self._states = self._automaton.pattern_states[order]
        self._items = words.owners[starts][order]
        self._item_ids = item_ids

    def findings(self, texts: pa.Array) -> Columns:
        """Return the word count, matched item IDs and matched spans for each text."""
        words = TokenizedTexts(texts, _SEPARATORS, lower=True)
        # A zero sentinel after each text prevents matches from crossing text boundaries.
        word_positions = np.arange(len(words)) + words.owners
        token_ids = np.zeros(len(words) + len(texts), np.int32)
        token_ids[word_positions] = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        match_ends, states = self._automaton.find(token_ids)
        last_words = np.searchsorted(word_positions, match_ends)

        item_ids = [set() for _ in range(len(texts))]
        text_indices, distinct_states = np.unique(
            np.array([words.owners[last_words], states]), axis=1
        )
        item_starts, item_ends = (
            np.searchsorted(self._states, distinct_states, side).tolist()
            for side in ("left", "right")
        )
        for text_index, start, end in zip(
            text_indices.tolist(), item_starts, item_ends
        ):
            item_ids[text_index].update(
                self._item_ids[item] for item in self._items[start:end].tolist()
            )

        start_words, end_words = find_runs(
            range_mask(
                len(words),
                last_words + 1 - self._automaton.depth[states],
                last_words + 1,
            ),
            words.owners,
        )
        text_indices = words.owners[start_words]
        word_offsets = np.array([start_words, end_words]) - words.bounds[text_indices]
        char_offsets = words.code_points(
            np.array([words.starts[start_words], words.ends[end_words - 1]]),
            text_indices,
        )
        spans = [[] for _ in range(len(texts))]
        for text_index, span in zip(
            text_indices.tolist(), np.vstack([word_offsets, char_offsets]).T.tolist()
        ):
            spans[text_index].append(tuple(span))
        return words.counts, [sorted(ids - {None}) for ids in item_ids], spans


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Find benchmark n-grams of ``window`` words in ``documents`` (``doc_id``, ``text``).

    ``benchmark`` has ``item_id`` and the text columns in ``fields``, such as a question and its answer. Words
    are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A field shorter than
    ``window`` words must match in full. Each output row has ``doc_id``, ``text_hash`` (``xxhash64`` of the text),
    ``n_words``, ``n_hit`` (matched word count), the sorted ``item_ids`` as strings, and ``spans``: each
    run of matched words, as end-exclusive word and code point offsets into the original text.

    The automaton is broadcast, so scanning needs no shuffle. It holds at most ``max_automaton_bytes`` of benchmark
    text, or a single oversized field. Larger benchmarks need one scan per automaton, and the results are merged.

    Null texts and fields are treated as empty. Rows that share an ``item_id`` form one item. Items with a null
    ID still match but are omitted from ``item_ids``. Duplicate documents are preserved. An empty benchmark
    matches nothing.
    """
    texts_df = select_id_and_text(documents, xxhash64("text").alias("text_hash"))
    scans = [
        _scan(texts_df, matcher)
        for matcher in _broadcast_matchers(
            benchmark, fields, window, max_automaton_bytes
        )
    ]
    matches = scans[0] if len(scans) == 1 else _merge_scans(scans)
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return matches.select(
        "doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the ``documents`` with no :func:`find_contamination` matches, unchanged, using a plain filter."""
    for matcher in _broadcast_matchers(benchmark, fields, window, max_automaton_bytes):
        documents = documents.where(_is_clean(matcher))
    return documents


def _broadcast_matchers(
    benchmark: DataFrame, fields: Sequence[str], window: int, max_bytes: int
) -> Iterator[Broadcast]:
    ship_library(benchmark.sparkSession)
    for item_ids, texts in _chunk_benchmark(benchmark, fields, max_bytes):
        yield benchmark.sparkSession.sparkContext.broadcast(
            BenchmarkMatcher(item_ids, texts, window)
        )


def _chunk_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[tuple[list, list]]:
    """Yield item IDs and their texts in chunks. Always yields at least one chunk, which may be empty."""
    text = explode(
        array(*(make_valid_utf8(col(field).cast("string")) for field in fields))
    )
    items = benchmark.select(col("item_id").cast("string"), text.alias("text")).where(
        "text != ''"
    )
    item_ids, texts, chunk_bytes = [], [], 0
    for item_id, text, text_bytes in items.withColumn(
        "length", octet_length("text")
    ).toLocalIterator():
        if texts and chunk_bytes + text_bytes > max_bytes:
            yield item_ids, texts
            item_ids, texts, chunk_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        chunk_bytes += text_bytes
    yield item_ids, texts


def _scan(df: DataFrame, matcher: Broadcast) -> DataFrame:
    return map_texts(
        df, lambda batch: matcher.value.findings(batch["text"]), _MATCHES_SCHEMA
    )


def _is_clean(matcher: Broadcast) -> Column:
    def has_no_matches(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            [
                not spans
                for batch in batches
                for spans in matcher.value.findings(batch["text"])[2]
            ],
            pa.bool_(),
        )

    return arrow_udf(has_no_matches, "boolean")(sanitized_text())


def _merge_scans(scans: list[DataFrame]) -> DataFrame:
    """Merge the matches from all scans and left-join them onto the rows of the first scan."""
    join_key = struct("doc_id", "text_hash").alias("key")
    first_scan = materialize(scans[0], "findings")
    matches = reduce(DataFrame.unionByName, [first_scan, *scans[1:]]).where(
        size("spans") > 0
    )
    distinct_arrays = {
        name: array_distinct(flatten(collect_set(name)))
        for name in ("item_ids", "spans")
    }
    agg_exprs = [
        array_sort(values).alias(name) for name, values in distinct_arrays.items()
    ]
    joined = first_scan.select("doc_id", "text_hash", "n_words", join_key).join(
        matches.groupBy(join_key).agg(*agg_exprs), "key", "left"
    )
    empty_spans = array().cast(_SPANS_TYPE)

    def merge_span(acc, span):
        last_span = try_element_at(acc, lit(-1))
        merged_span = last_span.withField(
            "end_word", greatest(last_span["end_word"], span["end_word"])
        )
        merged_span = merged_span.withField(
            "end", greatest(last_span["end"], span["end"])
        )
        updated_spans = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        return when(
            span["first_word"] <= last_span["end_word"], updated_spans
        ).otherwise(array_append(acc, span))

    return joined.withColumns(
        {
            "item_ids": coalesce("item_ids", array().cast("array<string>")),
            "spans": aggregate(coalesce("spans", empty_spans), empty_spans, merge_span),
        }
    )

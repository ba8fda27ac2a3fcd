"""Corpus operators configured with production settings to run on a directory of Parquet tables.

Each plan runs its operator over full tables and returns one summary row per input row. Texts and ids are
replaced with hashes so that two runs can be compared.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    transform,
)

from ballotry.llm.decontamination import find_contamination
from ballotry.llm.embeddings import cluster_embeddings
from ballotry.llm.mixing import Curriculum, cycled_schedules, mix_sources, word_count
from ballotry.llm.quality import score_quality
from ballotry.llm.sensitive import personal, secrets
from ballotry.llm.sensitive.spans import Rule
from ballotry.llm.simhash import cluster_by_simhash
from ballotry.llm.substrings.removal import remove_repeated_passages
from ballotry.llm.tokens.shards import read_token_files, write_token_files
from ballotry.llm.warc.archives import write_archives
from ballotry.llm.warc.index import with_capture_history, build_capture_index
from ballotry.operators.lookup import dimension_join
from ballotry.operators.numbering import number_rows
from ballotry.sources.files import repartition_for_parallelism
from ballotry.sources.tables import table_path
from ballotry.storage.folders import Folder
from ballotry.storage.scratch import materialize, scratch_folder

# Sources are assigned mean weights of 5, 2 and 1 round-robin. Sampling shifts toward low-weight sources over time.
CURRICULUM = Curriculum(
    cycled_schedules((6, 5, 4), (1.5, 2, 2.5), (0.5, 1, 1.5)),
    knots=(0, 0.5, 1),
    budget=1.5,
    max_epochs=2,
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with enough partitions to use all available cores."""
    path = table_path(data_dir, table_name)
    return repartition_for_parallelism(spark.read.parquet(path), Folder(spark, path))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, source size and target, sampled word count (``taken``) and first training step."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes = documents.select(
        "doc_id", col("source").cast("string"), word_count().alias("size")
    )
    sizes = materialize(sizes.withColumn("row", monotonically_increasing_id()), "sizes")
    mix = mix_sources(sizes, CURRICULUM, col("size"))
    samples, _ = number_rows(mix.draws.select("document.row", "size"), "step")
    sample_stats = samples.groupBy("row").agg(
        F.sum("size").alias("taken"), F.min("step").alias("first_step")
    )
    source_key = struct("source").alias("origin")
    targets = mix.targets.select(source_key, "source_size", "target")
    joined_df = dimension_join(sizes.select("*", source_key), targets, ["origin"]).join(
        sample_stats, "row", "left"
    )
    sampled_words = coalesce("taken", lit(0)).alias("taken")
    return joined_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "first_step"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, ``keep`` flag, log-likelihood ratio and priors."""
    scores = score_corpus_quality(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    return scores.select(
        "doc_id", "quality", "keep", "evidence", "host_rate", "path_rate"
    )


def score_corpus_quality(documents: DataFrame, data_dir: str) -> DataFrame:
    """Score documents that have no URL, using the source as the host and the language as the path."""
    labels = documents.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return score_quality(documents, labels, host=col("source"), path=col("lang"))


def archive_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return their capture histories."""
    path = work_dir or scratch_folder(spark, "archives").path
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    captures = with_capture_history(build_capture_index(spark, path))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return captures.select(
        *record_columns, "position", "url_key", "timestamp", "visit", "changed"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarize the matched items."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its cluster, and whether deduplication keeps it."""
    return cluster_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.9
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a hash of the rule-matched spans, and all spans."""
    return _summarize_findings(
        secrets.find_secrets(read_corpus_table(spark, data_dir, "documents")),
        secrets.RULES,
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII count per rule, a hash of the rule-matched spans, and all spans."""
    return _summarize_findings(
        personal.find_personal_data(read_corpus_table(spark, data_dir, "documents")),
        personal.RULES,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in an earlier document, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(table_path(data_dir, "documents")), window=13
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write token files in ascending document id order, then read back each document's offset and checksum."""
    return tokenize_and_verify(
        read_corpus_table(spark, data_dir, "documents"), work_dir
    )


def tokenize_and_verify(
    documents: DataFrame,
    path: str | None = None,
    order: Column | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to ``path`` or a scratch directory; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    spark = documents.sparkSession
    path = path or scratch_folder(spark, "token-files").path
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, path, tokenizer_path, END_ID, order)
    return compute_token_checksums(spark, path)


def compute_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's offset and length in the token files at ``path``, and the CRC-32 of its token ids."""
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _summarize_findings(findings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return findings.select(
        "doc_id",
        *(count_matches(rule.kind) for rule in rules),
        sha2(_format_spans(rule_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )

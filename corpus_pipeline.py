"""Convert raw documents to token files in training order: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes the Spark session, the previous stage's output, and the directory containing the ``labels``
and ``benchmark`` tables. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
)

from ballotry.llm.decontamination import remove_contaminated
from ballotry.llm.mixing import mix_sources
from ballotry.llm.plans import (
    CURRICULUM,
    score_corpus_quality,
    read_corpus_table,
    compute_token_checksums,
    tokenize_and_verify,
)
from ballotry.llm.selection import exclude_documents
from ballotry.llm.simhash import remove_near_duplicates
from ballotry.session import build_session
from ballotry.sources.tables import table_path
from ballotry.storage.folders import Folder
from ballotry.storage.scratch import scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return exclude_documents(
        docs, score_corpus_quality(docs, sf_dir).where(~col("keep"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster, choosing the smallest ID."""
    return remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return remove_contaminated(
        docs, spark.read.parquet(table_path(sf_dir, "benchmark"))
    )


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the curriculum and return one row per draw, in training order."""
    return mix_sources(docs, CURRICULUM).draws.select("document.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the documents to token files in storage order and return each document's offset and checksum."""
    return tokenize_and_verify(docs, path, _storage_order_key(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix_by_curriculum),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each stage's output is written under its name in ``work_dir``, which defaults to a scratch directory.
    Rerunning with the same ``work_dir`` resumes after the last completed stage.
    """
    work_folder = (
        Folder(spark, work_dir) if work_dir else scratch_folder(spark, "corpus")
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (last_name, last_stage) = STAGES
    for name, stage in transform_stages:
        if not (work_folder / name).exists():
            with (work_folder / name).written_atomically() as staging_folder:
                stage(spark, docs, sf_dir).write.parquet(staging_folder.path)
        docs = spark.read.parquet((work_folder / name).path)
    if (work_folder / last_name / "manifest").exists():
        return compute_token_checksums(spark, (work_folder / last_name).path)
    return last_stage(spark, docs, sf_dir, (work_folder / last_name).path)


def _storage_order_key(docs: DataFrame) -> Column:
    """Build a sort key that restores the order in which rows were written.

    Spark reads files in arbitrary order, but numbers the part files of a sorted table in ascending order on write.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()

    def parse_index(pattern: str) -> Column:
        return coalesce(
            regexp_extract(metadata["file_name"], pattern, 1).try_cast("long"), lit(0)
        )

    # When maxRecordsPerFile is set, a partition can be split across several numbered files.
    rows_per_file = max(
        int(docs.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")), 0
    )
    return (
        shiftleft(parse_index(r"^part-(\d+)"), 36)
        + parse_index(r"-c(\d+)\.") * rows_per_file
        + metadata["row_index"]
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--work",
        required=True,
        help="the folder for each stage's output and the token files",
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data, args.work).show()

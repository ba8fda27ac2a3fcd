"""Audit plans for the store and for the person records on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotry.audits import ballots, batches, duplicates, integrity, quality
from ballotry.plans.workspace import Workspace
from ballotry.sources.tables import (
    read_messages,
    read_repartitioned,
    read_table,
    read_tables,
    table_path,
)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, repeated votes and orphaned records in the store."""
    return integrity.key_violations(
        *read_tables(spark, data_dir, "voters", "votes", "candidates")
    )


def reconcile_voters_and_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose voter row count differs from their vote count."""
    return integrity.count_mismatches(*read_tables(spark, data_dir, "voters", "votes"))


def adjudicate_votes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write counted and rejected votes separately, and return the classification of each distinct vote."""
    classified_votes = ballots.classify_votes(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )
    return ballots.write_classified_votes(
        classified_votes, Workspace(spark, "ledger", work_dir).path("votes")
    )


def recount_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic weighted sample of 50 ballots per state."""
    return ballots.sample_for_recount(*read_tables(spark, data_dir, "votes", "voters"))


def bloc_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each stored batch of votes is on a single candidate."""
    return batches.detect_bloc_batches(read_table(spark, data_dir, "votes"))


def candidate_draw_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether bloc-voting batches are uniformly distributed across candidates."""
    return batches.check_bloc_uniformity(
        *read_tables(spark, data_dir, "votes", "candidates")
    )


def validate_voter_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write complete voter rows, quarantine incomplete ones, and return row counts by missing columns."""
    workspace = Workspace(spark, "validation", work_dir)
    # Read without the declared schema, which would hide missing or extra columns.
    voters = spark.read.parquet(table_path(data_dir, "voters"))
    return quality.quarantine_incomplete_voters(
        voters, workspace.path("clean"), workspace.quarantine
    )


def voter_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the voters table: missing values, cardinality, length and most frequent value."""
    return quality.profile_columns(read_repartitioned(spark, data_dir, "voters"))


def age_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons on the topic whose stated age is inconsistent with their birth date."""
    return quality.find_age_mismatches(read_messages(spark, data_dir))


def similar_voter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of voter ids with the same state and birth date and a fuzzy name match."""
    return duplicates.find_similar_voters(read_repartitioned(spark, data_dir, "voters"))


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each voter id to a cluster based on shared emails and phone numbers."""
    return duplicates.cluster_voters_by_contact(
        read_repartitioned(spark, data_dir, "voters"),
        read_table(spark, data_dir, "votes"),
    )


def one_vote_per_person_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally one ballot per cluster of ids sharing emails or phone numbers, alongside the certified result."""
    return duplicates.tally_by_person(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )

"""Plans that fit models to the stored voters and votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotry.models.choice import evaluate_holdout_accuracy, predict_choices
from ballotry.models.confidence import bootstrap_share_intervals
from ballotry.models.projection import project_weighted_result
from ballotry.models.segments import cluster_cities
from ballotry.models.suspicion import compute_anomaly_scores
from ballotry.sources.tables import read_tables


def weighted_result_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the election result, weighted to represent all registered voters."""
    return project_weighted_result(*read_tables(spark, data_dir, "votes", "voters"))


def result_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's certified share, 95% confidence interval and probability of leading.

    The estimates account for correlated votes within a batch.
    """
    return bootstrap_share_intervals(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def predict_vote_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each voter's most likely candidate and log the holdout accuracy against a baseline."""
    predictions = predict_choices(*read_tables(spark, data_dir, "votes", "voters"))
    evaluate_holdout_accuracy(predictions)
    return predictions.drop("state")


def cluster_cities_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters with similar election results."""
    return cluster_cities(*read_tables(spark, data_dir, "votes", "voters"))


def score_suspicious_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every voter by an anomaly score based on their sign-ups and votes."""
    return compute_anomaly_scores(*read_tables(spark, data_dir, "voters", "votes"))

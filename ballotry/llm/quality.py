"""Document quality scoring with hierarchical empirical Bayes.

A classifier computes each text's ``evidence``: the log-likelihood ratio of high quality (positive) to low
quality (negative). Prior odds come from other documents on the same host and path. A host's positive rate is
shrunk toward the corpus rate, and a path's toward its host's, with the shrinkage estimated from the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
)

from ballotry.llm.common.logistic import fit_logistic
from ballotry.llm.common.tasks import select_id_and_text, map_texts
from ballotry.llm.text_signals import SIGNALS, signal_columns
from ballotry.operators.lookup import dimension_join
from ballotry.storage.scratch import materialize

# Bounds on prior strength (a pseudo-count of documents) and on how close a prior rate can get to 0 or 1.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6
_MIN_RATE = 1e-3


@dataclass(frozen=True)
class TextClassifier:
    """A linear model of the log-likelihood ratio, with one weight for each of ``SIGNALS``."""

    weights: tuple[float, ...] = (0.0,) * len(SIGNALS)
    bias: float = 0.0
    good_share: float = 0.5

    @classmethod
    def fit(cls, signals: np.ndarray, labels: np.ndarray) -> TextClassifier:
        """Fit the classifier. If either class is missing, only the class prior is learned and evidence is zero."""
        positive_rate = (int(labels.sum()) + 0.5) / (len(labels) + 1)
        if labels.all() or not labels.any():
            return cls(good_share=positive_rate)
        weights, bias = fit_logistic(signals, labels, penalty=0.02)
        return cls(
            tuple(weights.tolist()),
            bias - math.log(positive_rate / (1 - positive_rate)),
            positive_rate,
        )

    def evidence(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in zip(SIGNALS, self.weights)),
            lit(self.bias),
        )


def url_host(url_col: str = "url") -> Column:
    """Extract the lowercase URL host without the ``www.`` prefix, or null if there is no host."""
    return regexp_replace(lower(try_parse_url(url_col, lit("HOST"))), r"^www\.", "")


def url_path(url_col: str = "url") -> Column:
    """Extract the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url_col, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score ``documents`` (``doc_id``, ``text``) after training on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns one row per input row with ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``evidence``,
    ``host_rate``, ``path_rate``, the posterior probability ``quality``, and ``keep`` (``quality >= threshold``).
    The classifier is trained on at most ``max_training_rows`` labelled rows, sampled by hash. Rates are computed
    over all documents, leave-one-out, so that a document's own evidence is not double-counted.

    Texts that are null or contain no words get quality 0, are not kept and do not affect the rates. A null
    host or path is treated as a regular grouping key. Null labels are ignored, and conflicting labels count as
    negative. Without labels, every text with at least one word gets quality 0.5. Duplicate rows each get the
    same result.
    """
    site_key = struct(
        struct(host.cast("string").alias("name")).alias("host"),
        path.cast("string").alias("path"),
    )
    texts_df = select_id_and_text(
        documents, xxhash64("text").alias("text_hash"), site_key.alias("site")
    )
    schema = ", ".join(["has_words boolean", *(f"{name} float" for name in SIGNALS)])
    signals_df = materialize(map_texts(texts_df, signal_columns, schema), "signals")
    classifier = _fit_on_sample(
        signals_df.where("has_words"), labels, max_training_rows
    )
    evidence_df = signals_df.select(
        "doc_id",
        "text_hash",
        "site",
        "has_words",
        classifier.evidence().alias("evidence"),
    )
    text_prob = _sigmoid(col("evidence") + _logit(lit(classifier.good_share)))
    weight = col("has_words").cast("double")
    rates_df = _estimate_prior_strength(
        evidence_df.withColumns({"own_n": weight, "own_good": weight * text_prob}),
        classifier.good_share,
    )
    # Round so that floating-point summation order does not affect the result.
    posterior = F.round(_sigmoid(col("evidence") + _logit(col("path_rate"))), 9)
    scored_df = rates_df.withColumn(
        "quality", when(col("has_words"), posterior).otherwise(0.0)
    )
    keep = col("has_words") & (col("quality") >= threshold)
    return scored_df.select(
        "doc_id",
        "text_hash",
        "evidence",
        "host_rate",
        "path_rate",
        "quality",
        keep.alias("keep"),
    )


def _fit_on_sample(
    signals_df: DataFrame, labels: DataFrame, max_rows: int
) -> TextClassifier:
    labels_by_doc = labels.where(col("quality").isNotNull()).groupBy("doc_id")
    training_labels = labels_by_doc.agg(
        F.min(col("quality").cast("int") > 0).alias("is_good")
    )
    training_labels = training_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    examples = (
        signals_df.join(broadcast(training_labels), "doc_id")
        .orderBy("doc_id", "text_hash")
        .limit(max_rows)
    )
    training_data = np.array(
        examples.select("is_good", *SIGNALS).collect(), float
    ).reshape(-1, len(SIGNALS) + 1)
    return TextClassifier.fit(training_data[:, 1:], training_data[:, 0] > 0)


def _estimate_prior_strength(evidence_df: DataFrame, default_rate: float) -> DataFrame:
    """Add the leave-one-out posterior mean rates for each document's host and path."""
    agg_exprs = F.sum("own_n").alias("n"), F.sum("own_good").alias("good")
    paths = materialize(
        evidence_df.groupBy("site").agg(*agg_exprs), "paths"
    ).withColumn("host", col("site.host"))
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    hosts = materialize(hosts, "hosts")
    observed_rate = hosts.agg(try_divide(F.sum("host_good"), F.sum("host_n"))).first()[
        0
    ]
    corpus_rate = lit(default_rate if observed_rate is None else observed_rate)
    n, good, host_n, host_good = (
        col(name) for name in ("n", "good", "host_n", "host_good")
    )
    host_strength = _prior_strength(hosts, host_good, host_n, corpus_rate)

    # Estimate a path's prior from the host's other paths, since its own documents are added in the posterior.
    sites = dimension_join(paths, hosts, ["host"]).drop("host")
    path_prior = _posterior_mean(
        host_good - good, host_n - n, corpus_rate, host_strength
    )
    path_strength = _prior_strength(sites.where(host_n > n), good, n, path_prior)
    # The path and host variances add, so an uncertain host rate gives a weaker path prior.
    variance = 1 / (path_strength + 1) + 1 / (host_strength + host_n - n + 1)
    strength = greatest(1 / variance - 1, lit(_MIN_STRENGTH))
    own_n = col("own_n")
    own_good = col("own_good")
    rate_columns = {
        "host_rate": _posterior_mean(
            host_good - own_good, host_n - own_n, corpus_rate, host_strength
        ),
        "path_rate": _posterior_mean(good - own_good, n - own_n, path_prior, strength),
    }
    return dimension_join(evidence_df, sites, ["site"]).withColumns(rate_columns)


def _prior_strength(
    group_stats: DataFrame, positives: Column, n: Column, prior: Column
) -> float:
    """Estimate the beta prior's strength, as a pseudo-count of documents, from overdispersion across groups."""
    bernoulli_variance = prior * (1 - prior)
    excess_variance = F.sum((positives - n * prior) ** 2 / n - bernoulli_variance)
    correlation = (
        group_stats.where(n > 0)
        .agg(try_divide(excess_variance, F.sum((n - 1) * bernoulli_variance)))
        .first()[0]
    )
    if correlation is None or correlation <= 0:
        return _MAX_STRENGTH
    return min(max(1 / correlation - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def _posterior_mean(
    positives: Column, n: Column, prior: Column, strength: Column | float
) -> Column:
    return (positives + prior * strength) / (n + strength)


def _logit(rate: Column) -> Column:
    clipped = least(greatest(rate, lit(_MIN_RATE)), lit(1 - _MIN_RATE))
    return log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))

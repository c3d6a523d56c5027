"""Score document quality from text features and site-level priors.

A logistic regression on text features gives each document a probability of being high quality. These are summed
by host and by path within a host, over the whole corpus. A host's rate of high-quality documents is shrunk toward
the global rate, and a path's toward its host's. The shrinkage strength is estimated from the corpus by a nested
analysis of variance (ANOVA). The path's rate then replaces the global rate as the document's prior. Borderline
documents therefore follow their site, while confident predictions and sparse sites are barely affected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.arrays import from_matrix
from refrain.llm.documents import document_id, sanitize_text, anti_join_by_key
from refrain.llm.quality_features import FEATURES, extract_text_features
from refrain.llm.ragged import MIB, slice_batches_by_bytes
from refrain.plans.joins import join_balanced
from refrain.plans.materialize import measure, stage

# Maximum number of labelled documents used to fit the classifier, sampled by hash.
MAX_EXAMPLES = 100_000

# Bounds on prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e9

# Smoothing term that keeps the log-odds finite at probabilities 0 and 1.
EPSILON = 1e-6


class Priors(NamedTuple):
    """The global rate of high-quality documents, and the host and path prior strengths as pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host without "www." and its top-level directory. Both are null for an invalid URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.when(
        host.isNotNull(),
        F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1),
    )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep`` flag, ``quality`` score from 0 to 1, and score components.

    The components are ``text_quality``, from the classifier alone, and ``host_rate`` and ``path_rate``, the
    site's leave-one-out posterior rates. ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1. ``max_examples``
    limits only the classifier's training set; site rates are computed from all rows.

    ``threshold`` is inclusive. Null, empty and blank texts have quality 0. Null hosts and paths are treated as
    empty strings. Label rows containing a null are ignored, and without labels every text with a word has
    quality 0.5. Duplicate rows are all counted, and a label applies to every row with its id. Other columns are
    ignored, and empty input returns no rows.
    """
    return _score_documents(docs, labels, host, path, max_examples).select(
        "key.doc_id",
        (F.col("quality") >= threshold).alias("keep"),
        "quality",
        "text_quality",
        "host_rate",
        "path_rate",
    )


def filter_high_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the rows that ``classify`` flags as ``keep``, with all their columns."""
    rejected = _score_documents(docs, labels, host, path, max_examples).where(
        F.col("quality") < threshold
    )
    return anti_join_by_key(docs, _row_key(host, path), rejected.select("key"))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression by damped Newton steps on standardized features; return (intercept, weights)."""
    if not len(labels):
        return 0.0, np.zeros(features.shape[1])
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / std])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
            + penalty / 2 * weights @ weights
        )

    weights, step = np.zeros(design.shape[1]), np.inf
    while np.abs(step).max() > 1e-6:
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights[0] - weights[1:] @ (mean / std), weights[1:] / std


def estimate_priors(host_stats: DataFrame) -> Priors:
    """Estimate priors from the host, path and document variance components, using the method of moments."""
    n, good = F.col("host_n"), F.col("host_good")
    terms = [
        F.lit(1),
        "n_paths",
        n,
        good,
        "squares",
        "path_squares",
        good**2 / n,
        n**2,
        "sizes",
        F.col("sizes") / n,
    ]
    sums = host_stats.agg(*map(F.sum, terms)).first()
    if not sums[0]:
        return Priors(0.5, STRONGEST_PRIOR, STRONGEST_PRIOR)
    (
        n_hosts,
        n_paths,
        n_docs,
        total,
        squares,
        path_squares,
        host_squares,
        host_sizes,
        path_sizes,
        nested_sizes,
    ) = sums

    def variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares, 0.0) / divisor if divisor > 1e-6 else 0.0

    within_var = variance(squares - path_squares, n_docs - n_paths)
    path_var = variance(
        path_squares - host_squares - (n_paths - n_hosts) * within_var,
        n_docs - nested_sizes,
    )
    explained = (n_hosts - 1) * within_var + (
        nested_sizes - path_sizes / n_docs
    ) * path_var
    host_var = variance(
        host_squares - total**2 / n_docs - explained, n_docs - host_sizes / n_docs
    )

    def prior_strength(between_var: float) -> float:
        return (
            min(max(within_var / between_var, WEAKEST_PRIOR), STRONGEST_PRIOR)
            if between_var
            else STRONGEST_PRIOR
        )

    return Priors(total / n_docs, prior_strength(host_var), prior_strength(path_var))


def _row_key(host: Column, path: Column) -> Column:
    """Build a composite key of id and content hash, which distinguishes rows with null or duplicate ids."""
    return F.struct(
        document_id(),
        F.xxhash64(sanitize_text(), *_site_columns(host, path)).alias("content"),
    ).alias("key")


def _site_columns(host: Column, path: Column) -> list[Column]:
    return [
        F.coalesce(col.cast("string"), F.lit("")).alias(name)
        for name, col in (("host", host), ("path", path))
    ]


def _score_documents(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, max_examples: int
) -> DataFrame:
    keyed_docs = docs.select(
        _row_key(host, path), *_site_columns(host, path), sanitize_text().alias("text")
    )
    schema = "key struct<doc_id: bigint, content: bigint>, host string, path string, features array<float>"
    featurized = stage(keyed_docs.mapInArrow(_extract_features, schema))
    scored = featurized.withColumn(
        "text_quality", _predict_text_quality(featurized, labels, max_examples)
    )

    score = F.col("text_quality")
    n = F.col("path_n")
    good = F.col("path_good")
    path_stats = stage(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("path_n"),
            F.sum(score).alias("path_good"),
            F.sum(score**2).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("n_paths"),
        F.sum(n).alias("host_n"),
        F.sum(good).alias("host_good"),
        F.sum("squares").alias("squares"),
        F.sum(good**2 / n).alias("path_squares"),
        F.sum(n**2).alias("sizes"),
    )
    priors = estimate_priors(host_stats)
    site_stats = join_balanced(
        path_stats.drop("squares"),
        host_stats.select("host", "host_n", "host_good"),
        "host",
    )

    def posterior(level: str, prior: Column, strength: float) -> Column:
        """Compute the leave-one-out posterior rate, to avoid double-counting the document's own score."""
        n_others = F.col(f"{level}_n") - 1
        good_others = F.col(f"{level}_good") - score
        return (good_others + strength * prior) / (n_others + strength)

    with_rates = (
        join_balanced(scored, site_stats, ["host", "path"])
        .withColumn(
            "host_rate", posterior("host", F.lit(priors.rate), priors.host_strength)
        )
        .withColumn(
            "path_rate", posterior("path", F.col("host_rate"), priors.path_strength)
        )
    )
    combined_score = _sigmoid(
        _logit(score) + _logit(F.col("path_rate")) - _logit(F.lit(priors.rate))
    )
    has_words = F.col("features")[FEATURES.index("n_words")] > 0
    return with_rates.withColumn(
        "quality", F.when(has_words, combined_score).otherwise(0.0)
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "text", MIB):
        yield batch.drop_columns("text").append_column(
            "features", from_matrix(extract_text_features(batch["text"]))
        )


def _predict_text_quality(
    featurized: DataFrame, labels: DataFrame, max_examples: int
) -> Column:
    targets = labels.select(
        document_id(), (F.col("quality").cast("int") > 0).cast("double").alias("label")
    ).dropna()
    labelled = measure(
        join_balanced(
            featurized.select("key.*", "features"), targets.distinct(), "doc_id"
        )
    )
    # Pre-filter so that tasks send only the examples likely to fall within the limit.
    sample_key = F.xxhash64("doc_id", "content", "label") / 2.0**64 + 0.5
    candidates = labelled.rows.where(sample_key * labelled.n_rows <= 2 * max_examples)
    examples = candidates.orderBy(sample_key).limit(max_examples).toArrow()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    intercept, weights = fit_logistic(
        features.astype(np.float64), examples["label"].to_numpy()
    )
    terms = [
        F.col("features")[index].cast("double") * weight
        for index, weight in enumerate(weights.tolist())
    ]
    return _sigmoid(sum(terms, F.lit(float(intercept))))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability + EPSILON) - F.log(1 - probability + EPSILON)

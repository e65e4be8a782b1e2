"""Toxicity scores from logistic regression trained by FTRL-proximal (McMahan et al. 2013).

Features are hashed words, word stems, bigrams and skip-grams. Hashes keep all 64 bits, since a long non-toxic text
would otherwise be likely to collide with a toxic feature. Per-coordinate learning rates let rare words be learned from
few examples, and L1 regularization leaves most weights at exactly zero. The non-zero weights are broadcast for scoring.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrays import (
    HashIndex,
    sigmoid,
    ragged_indices,
    start_offsets,
    value_counts,
)
from spokewise.llm.texts import TokenBatch, to_list_array, apply_text_udf, pairs
from spokewise.llm.training import (
    SparseExamples,
    collect_examples,
    sample_labelled_documents,
)

# Bigrams, and skip-grams with a gap of one or two words.
PAIR_DISTANCES = (1, 2, 3)
STEM_LENGTHS = (4, 5, 6)
# Term frequencies are capped at this count before log scaling, so that text length alone cannot raise a score.
SATURATION_COUNT = 4


@dataclass(frozen=True)
class FtrlSettings:
    """The learning rate schedule ``alpha / (beta + sqrt(n))``, L1 and L2 penalties, and training limits.

    The model is fitted on at most ``max_examples`` documents with about ``max_bytes`` of text. Feature selection keeps
    at most ``max_features`` features whose G statistic against the label is at least ``least_evidence``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 10
    batch_examples: int = 8
    least_evidence: float = 10.83
    max_features: int = 1 << 16
    max_examples: int = 12_000
    max_bytes: int = 64 << 20


class ToxicityModel(NamedTuple):
    """A sparse linear model: sorted feature hashes, their non-zero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: FtrlSettings | None = None,
) -> ToxicityModel:
    """Fit a toxicity model on document ``text``, using the 0/1 values in the ``label_col`` column of ``labels``.

    Rows without a label, an id or a matching document are skipped, and duplicates count once. Unless both classes are
    present, the model predicts a constant: the smoothed fraction of toxic labels, or 0.5 if there are no labels.
    """
    settings = settings or FtrlSettings()
    sample, population = sample_labelled_documents(
        docs, labels, label_col, settings.max_examples, settings.max_bytes
    )
    if not population.keys() <= {0, 1}:
        raise ValueError(f"{label_col} must be 0 or 1")
    prior_log_odds = math.log((population.get(1, 0) + 1) / (population.get(0, 0) + 1))
    sample_counts = dict(sample.groupBy("label").count().collect())
    if len(sample_counts) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior_log_odds)

    features = _select_features(sample, sample_counts, settings)
    weights, bias = train_ftrl(
        collect_examples(sample, lambda texts: _vectorize(texts, features)),
        len(features),
        settings,
    )
    # Correct the intercept, since the sample's class balance differs from that of the full dataset.
    correction = prior_log_odds - math.log(
        (sample_counts[1] + 1) / (sample_counts[0] + 1)
    )
    return ToxicityModel(
        features[weights != 0], weights[weights != 0], bias + correction
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that ``text`` is toxic, without a shuffle.

    Null and empty texts are scored from the intercept alone. Scores depend only on the text, so duplicate rows get
    the same score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(texts: list[str]) -> pa.Array:
        features, weights, intercept = broadcast_model.value
        rows, feature_ids, values = _vectorize(texts, features)
        return pa.array(
            sigmoid(
                intercept + np.bincount(rows, weights[feature_ids] * values, len(texts))
            )
        )

    return docs.withColumn("toxicity", apply_text_udf(score, "double", "text"))


def train_ftrl(
    examples: SparseExamples, n_features: int, settings: FtrlSettings
) -> tuple[np.ndarray, float]:
    """Train with mini-batch FTRL-proximal, shuffling each epoch, and return the weights and intercept."""
    z = np.zeros(n_features + 1)
    n = np.zeros(n_features + 1)
    l1 = np.append(np.full(n_features, settings.l1), 0.0)

    def compute_weights(indices: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z[indices]) * (np.abs(z[indices]) - l1[indices]).clip(
            min=0
        )
        return -thresholded / (
            (settings.beta + np.sqrt(n[indices])) / settings.alpha + settings.l2
        )

    # Treat the intercept as an extra feature present in every example.
    lengths = np.bincount(examples.rows, minlength=len(examples.labels))
    feature_ids = np.insert(examples.features, start_offsets(lengths), n_features)
    values = np.insert(examples.values, start_offsets(lengths), 1)
    starts = start_offsets(lengths + 1)
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for batch in np.array_split(
            rng.permutation(len(starts)),
            math.ceil(len(starts) / settings.batch_examples),
        ):
            rows, offsets = ragged_indices(lengths[batch] + 1)
            entries = starts[batch][rows] + offsets
            active, inverse = np.unique(feature_ids[entries], return_inverse=True)
            weights = compute_weights(active)
            errors = (
                sigmoid(np.bincount(rows, weights[inverse] * values[entries]))
                - examples.labels[batch]
            )
            gradient = np.bincount(inverse, errors[rows] * values[entries])
            z[active] += (
                gradient
                - weights
                * (np.sqrt(n[active] + gradient**2) - np.sqrt(n[active]))
                / settings.alpha
            )
            n[active] += gradient**2
    weights = compute_weights(np.arange(n_features + 1))
    return weights[:-1], float(weights[-1])


def _hash_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence, including duplicates."""
    tokens = TokenBatch(texts)
    is_word = tokens.is_word()
    rows = tokens.row[is_word]
    words = tokens.hash[is_word]
    stems = [tokens.stems(length) for length in STEM_LENGTHS]
    feature_groups = [
        (rows, words),
        *stems,
        *[pairs(rows, words, distance) for distance in PAIR_DISTANCES],
    ]
    return tuple(map(np.concatenate, zip(*feature_groups)))


def _vectorize(
    texts: Sequence[str], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert texts to sparse (row, feature index, value) arrays over the sorted hashes in ``features``."""
    rows, hashes = _hash_ngrams(texts)
    matched, feature_ids = HashIndex(features).match(hashes)
    packed_keys, counts = value_counts(rows[matched] << 32 | feature_ids)
    return (
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        1 + np.log(counts.clip(max=SATURATION_COUNT)),
    )


def _select_features(
    sample: DataFrame, sample_counts: dict[int, int], settings: FtrlSettings
) -> np.ndarray:
    """Return the sorted hashes of the features with the highest G statistic against the label."""

    def hash_distinct_ngrams(texts: list[str]) -> pa.Array:
        rows, hashes = _hash_ngrams(texts)
        hashes, inverse = np.unique(hashes, return_inverse=True)
        packed_keys, _ = value_counts(rows << 32 | inverse)
        return to_list_array(
            len(texts),
            packed_keys >> 32,
            hashes[packed_keys & 0xFFFFFFFF].view(np.int64),
        )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        """Return the Bernoulli log-likelihood of ``toxic`` positives in ``total`` examples at the observed rate."""
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        )

    toxic = F.sum("label")
    total = F.count("*")
    sample_toxic = F.lit(sample_counts[1])
    sample_total = F.lit(sum(sample_counts.values()))
    split_log_likelihood = log_likelihood(toxic, total) + log_likelihood(
        sample_toxic - toxic, sample_total - total
    )
    top_features = (
        sample.select(
            "label",
            F.explode(
                apply_text_udf(hash_distinct_ngrams, "array<long>", "text")
            ).alias("feature"),
        )
        .groupBy("feature")
        .agg(
            (
                2 * (split_log_likelihood - log_likelihood(sample_toxic, sample_total))
            ).alias("evidence")
        )
        .filter(F.col("evidence") >= settings.least_evidence)
        .orderBy(F.desc("evidence"), "feature")
        .limit(settings.max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))

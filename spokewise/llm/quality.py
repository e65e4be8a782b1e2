"""Quality grades from ordinal regression with a cumulative logit link (McCullagh 1980).

A single weight vector over hashed text features scores each text, and ordered thresholds divide the scores into
grades: the probability of at least a given grade is ``sigmoid(score - threshold)``. The probabilities are therefore
monotonic across grades, and every rating informs all grades.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrays import hash64, sigmoid, value_counts
from spokewise.llm.columns import pack_columns, unpack_columns
from spokewise.llm.texts import TokenBatch, apply_text_udf, pairs
from spokewise.llm.training import (
    SparseExamples,
    collect_examples,
    sample_labelled_documents,
    minimize,
)

FEATURE_BITS = 17
MIN_PROBABILITY = 0.5


@dataclass(frozen=True)
class OrdinalSettings:
    """Training settings. The sample is capped at ``max_examples`` rated documents and about ``max_bytes`` of text."""

    l2: float = 0.05
    steps: int = 60
    max_examples: int = 6_000
    max_bytes: int = 32 << 20


class QualityModel(NamedTuple):
    """Feature weights, grades in ascending order, and an ascending threshold for each grade except the first."""

    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    label_col: str = "grade",
    settings: OrdinalSettings | None = None,
) -> QualityModel:
    """Fit a quality model on the ``text`` of documents with an integer grade in ``ratings``; higher is better.

    Rows missing a grade, an id or a matching document are skipped, and an id with multiple ratings uses the highest.
    If there is only one distinct grade, the model predicts it for every text.
    """
    settings = settings or OrdinalSettings()
    sample, _ = sample_labelled_documents(
        docs, ratings, label_col, settings.max_examples, settings.max_bytes
    )
    examples = collect_examples(sample, _extract_features)
    grades, ranks = np.unique(examples.labels, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(1 << FEATURE_BITS), tuple(grades.tolist()), ())
    weights, thresholds = _fit_ordinal_regression(
        examples._replace(labels=ranks), settings
    )
    return QualityModel(weights, tuple(grades.tolist()), tuple(thresholds.tolist()))


def with_quality(docs: DataFrame, model: QualityModel, least_grade: int) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the probability of at least ``least_grade``, without a shuffle.

    Scores depend only on the text, so duplicate rows score the same. Null, empty and blank texts get the lowest grade
    with probability 1. A model fitted on no ratings returns nulls.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_texts(texts: list[str]) -> pa.Array:
        rows, features, values = _extract_features(texts)
        scores = np.bincount(rows, weights.value[features] * values, len(texts))
        return pa.array(
            np.where(np.bincount(rows, minlength=len(texts)) > 0, scores, -np.inf)
        )

    def compute_tail_prob(threshold: float) -> Column:
        return 1 / (1 + F.exp(threshold - F.col("score")))

    expected_grade = tail_probability = F.lit(None).cast("double")
    if model.grades:
        tail_probs = [F.lit(1.0), *map(compute_tail_prob, model.thresholds), F.lit(0.0)]
        expected_grade = sum(
            int(increment) * prob
            for increment, prob in zip(np.diff(model.grades, prepend=0), tail_probs)
        )
        tail_probability = tail_probs[np.searchsorted(model.grades, least_grade)]
    scored = pack_columns(docs, score=apply_text_udf(score_texts, "double", "text"))
    return unpack_columns(
        scored, {"expected_grade": expected_grade, "tail_probability": tail_probability}
    )


def meets_quality_threshold(min_probability: float = MIN_PROBABILITY) -> Column:
    """Check that ``tail_probability`` is at least ``min_probability``. A model fitted on no ratings rejects nothing."""
    return F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    least_grade: int,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Drop rows whose probability of at least ``least_grade`` is below ``min_probability``; keep the rest unchanged."""
    graded = with_quality(pack_columns(docs, text=F.col("text")), model, least_grade)
    return graded.filter(meets_quality_threshold(min_probability)).select("row.*")


def ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the grade indices ``ranks``, and its score and threshold gradients."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_margin = scores - cutpoints[ranks]
    upper_margin = cutpoints[ranks + 1] - scores
    width = np.diff(cutpoints)[ranks]
    # Factor P(grade) as sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-width)) to avoid cancellation error.
    width_factor = -np.expm1(-width)
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(width_factor)
    )
    prob_below = sigmoid(-lower_margin)
    prob_above = sigmoid(-upper_margin)
    width_term = np.exp(-width) / width_factor
    cutpoint_grad = np.bincount(
        ranks, prob_below + width_term, len(cutpoints)
    ) - np.bincount(ranks + 1, prob_above + width_term, len(cutpoints))
    return loss.sum(), prob_above - prob_below, cutpoint_grad[1:-1]


def _extract_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an L2-normalized sparse vector per text, as arrays of row indices, feature indices and values.

    The features are tokens, their forms (shape, bucketed length, and whether they repeat the previous word), and form
    bigrams. Each value is the square root of the feature's relative frequency.
    """
    tokens = TokenBatch(texts)
    is_word = tokens.is_word()
    is_repeat = np.zeros(len(is_word), bool)
    is_repeat[np.flatnonzero(is_word)[1:]] = (np.diff(tokens.hash[is_word]) == 0) & (
        np.diff(tokens.row[is_word]) == 0
    )
    forms = hash64(
        (tokens.shapes() * 4 + (tokens.end - tokens.start).clip(max=7) // 2) * 2
        + is_repeat
    )
    feature_groups = [
        (tokens.row, tokens.hash),
        (tokens.row, forms),
        pairs(tokens.row, forms, 1),
    ]
    rows, hashes = map(np.concatenate, zip(*feature_groups))
    flat_indices, counts = value_counts(
        rows << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
    )
    rows, features = np.divmod(flat_indices, 1 << FEATURE_BITS)
    return rows, features, np.sqrt(counts / np.bincount(rows, counts)[rows])


def _fit_ordinal_regression(
    examples: SparseExamples, settings: OrdinalSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Gaps between thresholds are fitted in log space to keep thresholds ordered."""
    rows, features, values, ranks = examples
    dimension, features = 1 << FEATURE_BITS, features.astype(np.intp)

    def get_threshold_increments(parameters: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [parameters[dimension : dimension + 1], np.exp(parameters[dimension + 1 :])]
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:dimension]
        increments = get_threshold_increments(parameters)
        scores = np.bincount(rows, weights[features] * values, len(ranks))
        loss, score_grad, threshold_grad = ordinal_loss(
            scores, np.cumsum(increments), ranks
        )
        weight_grad = (
            np.bincount(features, score_grad[rows] * values, dimension)
            + settings.l2 * weights
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1.0, increments[1:]
        )
        return loss + settings.l2 / 2 * weights @ weights, np.concatenate(
            [weight_grad, increment_grad]
        )

    fitted = minimize(objective, np.zeros(dimension + ranks.max()), settings.steps)
    return fitted[:dimension], np.cumsum(get_threshold_increments(fitted))

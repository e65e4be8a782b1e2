"""Tests for the toxicity and quality classifiers on held-out data. Toxic and low-quality examples are synthetic."""

import math
import random

import numpy as np
import pytest

from spokewise.llm import quality, toxicity
from spokewise.llm.training import SparseExamples, sample_labelled_documents
from spokewise.llm.toxicity import FtrlSettings
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def labels(spark, pairs, label_column: str):
    return spark.createDataFrame(list(pairs), f"doc_id long, {label_column} int")


def remark(number: int) -> tuple[str, int]:
    """Generate a (text, label) pair. Toxic texts contain an insult or an ordered skip-gram of two harmless words."""
    filler_word = generate_text(f"gap {number}", 1)
    labelled_phrases = [
        ("grumblewort", 1),
        (f"you {filler_word} toad", 1),
        (f"toad {filler_word} you", 0),
        ("you", 0),
        ("toad", 0),
        ("", 0),
    ]
    phrase, is_toxic = random.Random(number).choice(labelled_phrases)
    return (
        f"{generate_text(f'before {number}', 20)} {phrase} {generate_text(f'after {number}', 20)}",
        is_toxic,
    )


def rated(number: int) -> tuple[str, int]:
    """Generate a (text, grade) pair. A higher share of uppercase words gives a lower grade."""
    rng = random.Random(number)
    uppercase_rate, grade = rng.choice([(0.95, 1), (0.5, 2), (0.15, 4), (0.0, 5)])
    words = generate_text(f"rated {number}", 120).split()
    return (
        " ".join(
            f"{word.upper()}!!" if rng.random() < uppercase_rate else word
            for word in words
        ),
        grade,
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts, targets = zip(*map(remark, range(600)))
    return toxicity.fit_toxicity(
        make_documents(spark, texts), labels(spark, enumerate(targets), "toxic")
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts, grades = zip(*map(rated, range(600)))
    return quality.fit_quality(
        make_documents(spark, texts), labels(spark, enumerate(grades), "grade")
    )


def test_toxicity_model_learns_sparse_weights_from_unigrams_and_skip_grams(
    spark, toxicity_model
):
    texts, targets = zip(*map(remark, range(1000, 1300)))
    scores = values(
        toxicity.with_toxicity(make_documents(spark, texts), toxicity_model),
        "doc_id",
        "toxicity",
    )
    assert [int(score >= 0.7) for _, score in scores] == list(targets)
    assert len(toxicity_model.weights) < 50


def test_detects_insult_at_end_of_long_text(spark, toxicity_model):
    long_text = generate_text("long", 60_000)
    scored = toxicity.with_toxicity(
        make_documents(spark, [long_text, f"{long_text} GRUMBLEWORT!"]), toxicity_model
    )
    assert [score >= 0.7 for _, score in values(scored, "doc_id", "toxicity")] == [
        False,
        True,
    ]


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(1)
    examples = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(80)]
    targets = np.array([0 in example for example in examples], int)
    settings = FtrlSettings(alpha=0.5, l1=1.5, l2=0.1, epochs=1, batch_examples=1)
    z, n = [0.0] * 13, [0.0] * 13

    def compute_weight(i: int) -> float:
        l1 = settings.l1 * (i < 12)
        return (
            0.0
            if abs(z[i]) <= l1
            else (math.copysign(l1, z[i]) - z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for row in np.random.default_rng(0).permutation(80):
        weights = {i: compute_weight(i) for i in (*examples[row], 12)}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - targets[row]
        for i, previous_weight in weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / 0.5
                * previous_weight
            )
            n[i] += gradient**2
    row_indices = np.repeat(np.arange(80), [len(example) for example in examples])
    weights, bias = toxicity.train_ftrl(
        SparseExamples(
            row_indices, np.concatenate(examples), np.ones(len(row_indices)), targets
        ),
        12,
        settings,
    )
    assert [*weights, bias] == pytest.approx([compute_weight(i) for i in range(13)])
    assert weights[0] > 0
    assert (weights == 0).sum() >= 3


def test_grades_are_ordered_and_predicted_on_held_out_texts(spark, quality_model):
    assert quality_model.grades == (1, 2, 4, 5)
    assert list(quality_model.thresholds) == sorted(quality_model.thresholds)
    texts, grades = zip(*map(rated, range(1000, 1300)))
    scored = quality.with_quality(
        make_documents(spark, texts), quality_model, least_grade=3
    )
    _, predicted_grades, tail_probs = np.array(
        values(scored, "doc_id", "expected_grade", "tail_probability")
    ).T
    assert np.abs(predicted_grades - grades).mean() < 0.15
    assert np.mean((tail_probs >= 0.5) == (np.array(grades) >= 3)) > 0.98


def test_ordinal_loss_and_gradient_match_reference_formula():
    scores = np.array([-2.0, 0.3, 1.0, 4.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    ranks = np.array([1, 0, 3, 2])

    def compute_reference_loss(step: float) -> float:
        cutpoints = np.array([-np.inf, *thresholds * (1 - step), np.inf])
        prob_at_least, prob_above = (
            1 / (1 + np.exp(cutpoints[rank] - scores - step))
            for rank in (ranks, ranks + 1)
        )
        return -np.log(prob_at_least - prob_above).sum()

    loss, score_grad, threshold_grad = quality.ordinal_loss(scores, thresholds, ranks)
    assert loss == pytest.approx(compute_reference_loss(0))
    assert score_grad.sum() - threshold_grad @ thresholds == pytest.approx(
        (compute_reference_loss(1e-6) - compute_reference_loss(-1e-6)) / 2e-6
    )


def test_scores_edge_case_rows(spark, toxicity_model, quality_model):
    docs = make_edge_case_documents(spark)
    scored = quality.with_quality(
        toxicity.with_toxicity(docs, toxicity_model), quality_model, 2
    )
    assert_extra_columns_preserved(scored, docs)
    rows = values(scored, "doc_id", "expected_grade", "tail_probability", "toxicity")
    assert len(rows) == len(EDGE_CASE_ROWS) == len(set(rows)) + 1
    assert all(
        0 <= tail_prob <= 1 and 0 < toxicity_score < 0.7
        for _, _, tail_prob, toxicity_score in rows
    )
    assert {row[1:3] for row in rows if row[0] in (1, 2, 3)} == {(1.0, 0.0)}
    filtered_docs = quality.drop_low_quality(docs, quality_model, 4)
    assert filtered_docs.columns == docs.columns
    assert (
        {None, 5, 6, 2**63 - 1}
        <= set(values(filtered_docs, "doc_id"))
        <= {None, -(2**63), 4, 5, 6, 2**63 - 1}
    )


def test_invalid_labels_are_skipped_and_single_class_gives_constant_score(spark):
    docs = make_edge_case_documents(spark)
    pairs = [(None, 0), (1, 1), (4, None), (5, 0), (5, 1), (6, 1), (404, 0)]
    constant_model = toxicity.fit_toxicity(docs, labels(spark, pairs, "toxic"))
    assert values(
        toxicity.with_toxicity(docs, constant_model), "toxicity"
    ) == pytest.approx([4 / 5] * len(EDGE_CASE_ROWS))
    single_grade_model = quality.fit_quality(docs, labels(spark, pairs, "grade"))
    assert set(
        values(
            quality.with_quality(docs, single_grade_model, 1),
            "expected_grade",
            "tail_probability",
        )
    ) == {(1.0, 1.0)}


def test_empty_tables(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, ["text"])
    untrained_toxicity = toxicity.fit_toxicity(empty_docs, labels(spark, [], "toxic"))
    untrained_quality = quality.fit_quality(empty_docs, labels(spark, [], "grade"))
    assert (
        quality.with_quality(
            toxicity.with_toxicity(empty_docs, untrained_toxicity), untrained_quality, 1
        ).collect()
        == []
    )
    assert values(toxicity.with_toxicity(docs, untrained_toxicity), "toxicity") == [0.5]
    assert quality.drop_low_quality(docs, untrained_quality, 1).count() == 1


def test_sampling_respects_size_limits_and_preserves_minority_class(spark):
    docs = make_documents(spark, ["x" * 100] * 1000)
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(1000)], "toxic"
    )
    sample, class_counts = sample_labelled_documents(
        docs, labels_df, "toxic", max_examples=200, max_bytes=1 << 20
    )
    assert (values(sample, "label"), class_counts) == (
        [0] * 180 + [1] * 20,
        {0: 980, 1: 20},
    )
    assert sample_labelled_documents(
        docs, labels_df, "toxic", 1000, max_bytes=20_000
    ).rows.count() == pytest.approx(200, abs=45)

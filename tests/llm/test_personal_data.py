"""Test PII patterns against reference regexes and the CRF tagger against brute force. All PII is synthetic."""

import itertools
import random
import re

import numpy as np
import pytest

from spokewise.llm import crf, personal_data
from spokewise.llm.patterns import pattern_spans
from spokewise.llm.texts import TokenBatch
from tests.building import values
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def spans_by_plain_patterns(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def example(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    rng = random.Random(seed)
    name = generate_text(f"name {seed}", 2).title()
    kind, cue, value = rng.choice(
        [
            ("person", "Dr. ", name),
            ("badge", "", f"{rng.randrange(100, 999)}/XQ"),
            (None, "So. ", name),
            (None, "", "12"),
        ]
    )
    prefix = f"{generate_text(seed, rng.randint(1, 6))} {cue}"
    return f"{prefix}{value} {generate_text(-seed, 3)}", (
        [(kind, len(prefix), len(prefix + value))] if kind else []
    )


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [
        (None, None),
        ("", [None]),
        ("short", [("person", 90, 99), (None, 0, 2)]),
        ("x" * 5000, [("huge", 0, 9)]),
    ]
    return personal_data.fit_tagger(
        spark.createDataFrame([*map(example, range(400)), *edge_cases], LABELLED_SCHEMA)
    )


def test_pattern_spans_match_reference_regexes():
    fragments = [
        *"@.-+_ ()1a",
        "255",
        "256",
        "0",
        "4111 1111",
        "11111111",
        "a@b.c",
        "1.2",
        "é",
        "\n",
        "+1 555",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(20_000)]
    actual = list(map(pattern_spans, texts))
    assert actual == list(map(spans_by_plain_patterns, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_character_runs_are_scanned_in_linear_time():
    length = 300_000
    assert pattern_spans(f"{'a' * length} @ {'7' * length} {'0' * length}.1.2.3") == [
        ("ip", 2 * length + 4, 3 * length + 10)
    ]


def test_viterbi_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    sequences = crf._PackedSequences(TokenBatch(["a b\nc d e f", "g"]))
    emissions = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    gold_tags = rng.integers(3, size=7)
    is_line_start = np.array([1, 0, 1, 0, 0, 0, 1], bool)

    def score_path(tags: np.ndarray) -> float:
        return (
            emissions[np.arange(7), tags].sum()
            + transitions[np.where(is_line_start, 0, np.roll(tags, 1)), tags].sum()
        )

    def compute_loss(step: float = 0.0) -> tuple:
        return crf._compute_loss_and_gradients(
            (emissions * (1 + step))[sequences.order],
            transitions * (1 - step),
            gold_tags[sequences.order],
            sequences,
        )

    paths = np.array(list(itertools.product(range(3), repeat=7)))
    path_scores = np.array([score_path(tags) for tags in paths])
    assert (
        crf._viterbi_decode(emissions[sequences.order], transitions, sequences)
        == paths[path_scores.argmax()][sequences.order]
    ).all()
    loss, emission_grad, transition_grad = compute_loss()
    assert loss == pytest.approx(
        np.logaddexp.reduce(path_scores) - score_path(gold_tags)
    )
    derivative = (emission_grad * emissions[sequences.order]).sum() - (
        transition_grad * transitions
    ).sum()
    assert derivative == pytest.approx(
        (compute_loss(1e-6)[0] - compute_loss(-1e-6)[0]) / 2e-6, rel=1e-5
    )


def test_tagger_predicts_exact_spans_on_held_out_examples(tagger):
    texts, spans = zip(*map(example, range(1000, 1500)))
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(crf.decode(tagger, texts), spans)
            ]
        )
        > 0.98
    )


def test_learned_spans_follow_pattern_spans_and_both_are_redacted(spark, tagger):
    filler = generate_text("filler", 20_000)
    text = f"\U0001f6b2 ask Dr. Bake Lomi or a@10.0.0.1 now\n{filler} mi 321/XQ ra"
    tagged_df = personal_data.with_pii_spans(make_documents(spark, [text]), tagger)
    row = tagged_df.select(
        "spans", personal_data.redact_spans("text", "spans").alias("masked")
    ).first()
    assert [
        (span.kind, text[span.start : span.end], span.learned) for span in row.spans
    ] == [
        ("email", "a@10.0.0.1", False),
        ("ip", "10.0.0.1", False),
        ("badge", "321/XQ", True),
        ("person", "Bake Lomi", True),
    ]
    assert (
        row.masked
        == f"\U0001f6b2 ask Dr. [PERSON] or [EMAIL] now\n{filler} mi [BADGE] ra"
    )


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    docs = make_edge_case_documents(spark)
    tagged_df = personal_data.with_pii_spans(docs, tagger)
    assert values(tagged_df, "spans") == [[]] * docs.count()
    assert_extra_columns_preserved(tagged_df, docs)
    assert (
        personal_data.with_pii_spans(make_documents(spark, []), tagger).collect() == []
    )


def test_untrained_tagger_yields_only_pattern_spans(spark):
    untrained_tagger = personal_data.fit_tagger(
        spark.createDataFrame([], LABELLED_SCHEMA)
    )
    tagged_df = personal_data.with_pii_spans(
        make_documents(spark, ["Dr. Bake 1.2.3.4", None]), untrained_tagger
    )
    assert values(tagged_df, "spans") == [[], [("ip", 9, 16, False)]]

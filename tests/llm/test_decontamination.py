"""Tests for spaced-seed decontamination against a brute-force comparison of all windows."""

import itertools
import random
import re

import pytest

from spokewise.llm import decontamination
from spokewise.llm.bloom import apply_bloom_filter
from spokewise.llm.decontamination import OverlapRule
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
)
from tests.plans import get_executed_plan


def make_benchmark(spark, texts):
    return make_documents(spark, texts).toDF("item_id", "text")


def has_overlap_brute_force(doc_text: str, item_text: str) -> bool:
    doc_tokens, item_tokens = (
        re.findall(r"\w+", text.lower()) for text in (doc_text, item_text)
    )
    return any(
        sum(
            a != b
            for a, b in zip(
                doc_tokens[doc_start : doc_start + 13],
                item_tokens[item_start : item_start + 13],
            )
        )
        <= 2
        for doc_start in range(len(doc_tokens) - 12)
        for item_start in range(len(item_tokens) - 12)
    )


def test_overlaps_allow_at_most_two_substitutions(spark):
    item = generate_text("item", 13)
    substitutions = [
        positions
        for count in (0, 1, 2, 3)
        for positions in itertools.combinations(range(13), count)
    ]
    texts = [
        f"{generate_text(n, 5)} {replace_words(item, positions)} {generate_text(-n, 5)}"
        for n, positions in enumerate(substitutions)
    ]
    overlaps = decontamination.find_overlaps(
        make_documents(spark, texts), make_benchmark(spark, [item])
    )
    assert values(
        overlaps, "doc_id", "start", "end", "item_start", "substitutions"
    ) == [
        (doc_id, 5, 18, 0, len(positions))
        for doc_id, positions in enumerate(substitutions)
        if len(positions) <= 2
    ]


def test_overlaps_match_brute_force_on_two_word_vocabulary(spark):
    rng = random.Random(0)
    texts, items = (
        [" ".join(rng.choices("ab", k=rng.randint(13, 22))) for _ in range(n)]
        for n in (60, 8)
    )
    overlaps = decontamination.find_overlaps(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    expected = [
        (d, i)
        for d in range(60)
        for i in range(8)
        if has_overlap_brute_force(texts[d], items[i])
    ]
    assert 50 < len(expected) < 400
    assert sorted(set(values(overlaps, "doc_id", "item_id"))) == expected


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    long_item = generate_text("long", 30)
    short_item = generate_text("short", 8)
    tiny_item = generate_text("tiny", 4)
    texts = [
        long_item.upper().replace(" ", "!!\n"),
        f"x {short_item} y",
        replace_words(short_item, [3]),
        tiny_item,
        generate_text("clean", 99),
    ]
    flagged = decontamination.flag_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, [long_item, long_item, short_item, tiny_item]),
    )
    assert "Python" not in get_executed_plan(flagged)
    assert values(flagged, "doc_id", "contaminated", "n_items", "longest_overlap") == [
        (0, True, 2, 30),
        (1, True, 1, 8),
        *[(doc_id, False, 0, 0) for doc_id in (2, 3, 4)],
    ]


def test_edge_case_rows_are_flagged_by_text_not_id(spark):
    long_doc_suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-14:])
    rows = [
        (None, generate_text("no id", 20)),
        (1, generate_text("one text", 25)),
        (2, long_doc_suffix),
        (2, long_doc_suffix),
        (3, None),
        (4, ""),
    ]
    docs = make_edge_case_documents(spark)
    items = spark.createDataFrame(rows, "item_id long, text string")
    flagged = values(
        decontamination.flag_contamination(docs, items), "doc_id", "n_items"
    )
    assert len(flagged) == len(EDGE_CASE_ROWS)
    assert [row for row in flagged if row[1]] == [(None, 1), (6, 1), (2**63 - 1, 1)]
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert values(clean_docs, "doc_id") == [-(2**63), 1, 2, 3, 4, 5, 5, 6]
    assert_extra_columns_preserved(clean_docs, docs)


def test_empty_tables(spark):
    docs = make_documents(spark, [generate_text(1, 20)])
    items = make_benchmark(spark, [generate_text(1, 20)])
    assert (
        decontamination.flag_contamination(make_documents(spark, []), items).count()
        == 0
    )
    assert (
        decontamination.drop_contaminated(docs, make_benchmark(spark, [])).count() == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("111111",))


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (1 << 20, 505)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    df = spark.range(5000).selectExpr("id", "xxhash64(id) AS hash")
    candidate_ids = values(
        apply_bloom_filter(df, df.filter("id < 500"), "hash", words), "id"
    )
    assert candidate_ids[:500] == list(range(500))
    assert len(candidate_ids) <= most

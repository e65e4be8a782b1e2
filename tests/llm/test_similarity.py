"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from unittest.mock import patch

import numpy as np
import pytest

from spokewise.llm import chosen_paths, similarity
from spokewise.llm.chosen_paths import LEVELS_PER_SPLIT, JoinSettings
from tests.building import values
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
)


def brute_force_similarity_join(
    texts: list[str], threshold: float
) -> list[tuple[int, int, int]]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for i, j in itertools.combinations(range(len(texts)), 2):
        if len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j]) >= threshold:
            link_counts[i] += 1
            link_counts[j] += 1
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, link_counts))


def make_mixed_corpus() -> list[str]:
    """Build a shuffled corpus for similarity tests.

    Includes near and exact duplicates, a chain of overlapping texts, pairs at the
    similarity threshold, texts that share a passage, and unrelated texts.
    """
    rng = random.Random(0)
    near_duplicates = [
        replace_words(
            generate_text("crowd", 150), rng.sample(range(150), rng.randint(1, 4)), n
        )
        for n in range(60)
    ]
    chain = [
        " ".join(generate_text("chain", 300).split()[start : start + 104])
        for start in range(0, 100, 10)
    ]
    borderline = [
        generate_text(f"pair {pair}", n_words)
        for pair in range(20)
        for n_words in (104, 84 - pair % 2)
    ]
    shared_passage_texts = [
        f"{generate_text('passage', 60)} {generate_text(f'quoting {n}', 40)}"
        for n in range(80)
    ]
    unrelated = [generate_text(n, 50) for n in range(40)]
    texts = [
        *near_duplicates,
        *near_duplicates[:3] * 20,
        *chain,
        *borderline,
        *shared_passage_texts,
        *unrelated,
        "Hi you",
        "hi  YOU",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), JoinSettings(bucket_texts=4, block_texts=16, block_shingles=1500)],
    ids=["small buckets", "deep splits and tiles"],
)
def test_classes_and_link_counts_match_brute_force(spark, settings):
    texts = make_mixed_corpus()
    result_df = similarity.similarity_join(make_documents(spark, texts), settings)
    assert values(
        result_df, "doc_id", "class_id", "n_links"
    ) == brute_force_similarity_join(texts, settings.threshold)


def test_pivots_reduce_comparisons_and_preserve_classes(spark):
    near_duplicates = [
        replace_words(generate_text("tight", 400), [n], n) for n in range(200)
    ]
    texts = make_mixed_corpus() + near_duplicates
    active_counts = []
    original_compare = similarity._compare

    def compare_spy(members, settings):
        active_counts.append(members.filter("active AND n_shingles = 396").count())
        return original_compare(members, settings)

    with patch.object(similarity, "_compare", compare_spy):
        deduplicated_df = similarity.drop_near_duplicates(
            make_documents(spark, texts), JoinSettings(block_texts=8)
        )
    assert values(deduplicated_df, "doc_id") == sorted(
        {class_id for _, class_id, _ in brute_force_similarity_join(texts, 0.8)}
    )
    assert 0 < sum(active_counts) < 20


def test_near_identical_texts_are_counted_without_pairwise_comparison(spark):
    base_text = generate_text("core", 94)
    close_variants = [base_text] * 3 + [
        replace_words(base_text, [5 + n % 80], n) for n in range(120)
    ]
    distant_variants = [
        replace_words(base_text, range(10, 30 + 10 * n, 10), f"far{n}")
        for n in range(3)
    ]
    texts = close_variants + distant_variants
    captured_members = []
    original_compare = similarity._compare

    def compare_spy(members, settings):
        captured_members.extend(values(members, "active", "n_differences"))
        return original_compare(members, settings)

    with patch.object(similarity, "_compare", compare_spy):
        result_df = similarity.similarity_join(
            make_documents(spark, texts), JoinSettings(block_texts=8)
        )
    assert values(
        result_df, "doc_id", "class_id", "n_links"
    ) == brute_force_similarity_join(texts, 0.8)
    assert [
        n_differences for active, n_differences in captured_members if not active
    ] == [0] + [10] * 120


@pytest.mark.parametrize("centre", [set(), set(range(10)), set(range(5, 30))])
def test_adjacency_is_exact_for_any_centre(centre):
    rng = random.Random(0)
    sets = [set(rng.sample(range(12), rng.randint(1, 12))) for _ in range(60)] + [
        set(range(10))
    ] * 2
    rows, differences = np.array(
        [
            (row, element)
            for row, elements in enumerate(sets)
            for element in elements ^ centre
        ]
    ).T
    adjacency = chosen_paths.compute_exact_adjacency(
        rows, differences, np.array([len(elements) for elements in sets]), 0.8
    )
    assert adjacency.tolist() == [
        [i != j and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)]
        for i, a in enumerate(sets)
    ]


def test_adds_runs_when_split_depth_exceeds_expected_depth(spark):
    settings = JoinSettings(threshold=0.7, bucket_texts=2)
    depths = []
    original_split = similarity._split_recursively

    def split_spy(sets, runs, join_settings):
        leaves = original_split(sets, runs, join_settings)
        depths.extend([LEVELS_PER_SPLIT * len(leaves)] * len(runs))
        return leaves

    texts = [
        f"{generate_text('passage', 60)} {generate_text(n // 2, 50)} {n}"
        for n in range(12)
    ]
    with patch.object(similarity, "EXPECTED_DEPTH", 1), patch.object(
        similarity, "_split_recursively", split_spy
    ):
        result_df = similarity.similarity_join(make_documents(spark, texts), settings)
    assert len(depths) > settings.further_runs([], 1)
    assert settings.recall_of(depths) >= settings.recall
    assert values(
        result_df, "doc_id", "class_id", "n_links"
    ) == brute_force_similarity_join(texts, 0.7)


def test_single_run_recall_matches_formula():
    n_pairs = 2000
    _, signatures = chosen_paths.compute_minhash_signatures(
        [
            generate_text(pair, n_words)
            for pair in range(n_pairs)
            for n_words in (54, 44)
        ],
        5,
    )
    rows = np.arange(2 * n_pairs)
    rows, paths = chosen_paths.extend_paths(
        rows, (rows // 2).astype(np.uint64), signatures, 0.8
    )
    matched_rows = np.unique(
        rows[(rows % 2 == 0) & np.isin(paths, paths[rows % 2 == 1])]
    )
    assert len(matched_rows) / n_pairs == pytest.approx(
        JoinSettings().recall_of([LEVELS_PER_SPLIT]), abs=0.04
    )


def test_handles_edge_case_rows(spark):
    assert values(
        similarity.similarity_join(make_edge_case_documents(spark)),
        "doc_id",
        "class_id",
        "n_links",
    ) == [
        (None, None, 0),
        (-(2**63), -(2**63), 0),
        *[(blank_doc_id, 1, 2) for blank_doc_id in (1, 2, 3)],
        (4, 4, 0),
        *[(5, 5, 1)] * 2,
        *[(6, 6, 0)] * 2,
        (2**63 - 1, 2**63 - 1, 0),
    ]


def test_deduplication_keeps_one_row_per_class(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = similarity.drop_near_duplicates(docs)
    assert values(deduplicated_df, "doc_id") == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        6,
        2**63 - 1,
    ]
    assert_extra_columns_preserved(deduplicated_df, docs)


def test_handles_empty_input(spark):
    assert similarity.similarity_join(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"recall": 1}, {"bucket_texts": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        JoinSettings(**wrong)

"""Tests for threshold-scaled (FracMinHash) sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from spokewise.llm import fingerprints
from spokewise.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    downsample_sketch,
    merge,
    estimate_jaccard,
    compute_sketch,
)
from tests.building import values
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
)
from tests.plans import get_executed_plan


def compare_fingerprints(
    spark, text_a, text_b, *exprs, scale=fingerprints.DEFAULT_SCALE
):
    pair_df = spark.createDataFrame(
        [(text_a, text_b)], "one string, other string"
    ).coalesce(1)
    sketches = pair_df.select(
        compute_sketch("one", scale).alias("a"),
        compute_sketch("other", scale).alias("b"),
    )
    return tuple(sketches.select(*exprs).first())


def test_jaccard_and_containment_are_exact_at_scale_one(spark):
    text = generate_text(1, 104)
    edited_text = replace_words(text.upper(), [50])
    estimates = compare_fingerprints(
        spark,
        text,
        edited_text,
        estimate_jaccard("a", "b"),
        estimate_containment("a", "b", 1),
        scale=1,
    )
    assert estimates == (95 / 105, 95 / 100)


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    all_hashes, downsampled = compare_fingerprints(
        spark,
        generate_text(1, 4000),
        "",
        "a",
        downsample_sketch(F.col("a"), 8),
        scale=1,
    )
    (sketch,) = compare_fingerprints(spark, generate_text(1, 4000), "", "a")
    assert sketch == downsampled == [value for value in all_hashes if value < 2**60]
    assert len(sketch) == pytest.approx(500, rel=0.15)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    excerpt = generate_text("quoted", 500)
    short_text = f"{excerpt} {generate_text('own', 500)}"
    long_text = (
        f"{generate_text('before', 30_000)} {excerpt} {generate_text('after', 30_000)}"
    )
    containment, jaccard = compare_fingerprints(
        spark,
        excerpt,
        long_text,
        estimate_containment("a", "b"),
        estimate_jaccard("a", "b"),
    )
    assert (containment, jaccard) == (1.0, pytest.approx(500 / 60_500, abs=0.003))
    assert compare_fingerprints(
        spark, short_text, long_text, estimate_containment("a", "b")
    ) == (
        pytest.approx(0.5, abs=0.12),
    )


def test_merged_sketches_match_full_text_sketch(spark):
    words = generate_text(1, 400).split()
    word_splits = [
        (words[:n], words[: n // 2 + 2], words[n // 2 - 2 : n]) for n in (6, 8, 12, 400)
    ]
    text_splits = [tuple(map(" ".join, parts)) for parts in word_splits]
    splits_df = spark.createDataFrame(
        text_splits, "whole string, head string, tail string"
    )
    sketches_match = merge(
        compute_sketch("head"), compute_sketch("tail")
    ) == compute_sketch("whole")
    assert values(splits_df.select(sketches_match.alias("same")), "same") == [True] * 4


def test_estimates_collection_containment(spark):
    corpus_docs = fingerprints.with_sketches(
        make_documents(spark, [generate_text(n, 300) for n in range(20)])
    )
    query_docs = fingerprints.with_sketches(
        make_documents(spark, [generate_text(3, 300), generate_text("new", 300), None])
    )
    estimates = fingerprints.estimate_collection_containment(
        query_docs, fingerprints.merge_sketches(corpus_docs)
    )
    assert values(estimates, "doc_id", "containment") == [(0, 1.0), (1, 0.0), (2, None)]


def test_short_and_blank_texts(spark):
    assert compare_fingerprints(
        spark, "one", "two", F.size("a"), estimate_jaccard("a", "b")
    ) == (1, 0.0)
    assert compare_fingerprints(
        spark,
        None,
        " ",
        sketch_to_hex("a"),
        estimate_jaccard("a", "b"),
        estimate_containment("a", "b"),
    ) == ("", 1.0, None)


def test_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    sketched_docs = fingerprints.with_sketches(docs.withColumn("sketch", F.lit("own")))
    assert "Python" not in get_executed_plan(sketched_docs)
    assert_extra_columns_preserved(sketched_docs, docs)
    hex_sketches = values(
        sketched_docs.select("doc_id", sketch_to_hex("sketch").alias("print")),
        "doc_id",
        "print",
    )
    assert [doc_id for doc_id, hex_sketch in hex_sketches if not hex_sketch] == [
        1,
        2,
        3,
    ]
    assert len({hex_sketch for _, hex_sketch in hex_sketches}) == 8
    assert fingerprints.with_sketches(make_documents(spark, [])).collect() == []

"""Test the predefined text queries and the pipeline on the sample corpus."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from spokewise.definitions import render_sql
from spokewise.llm import queries
from spokewise.session import stash
from tests.building import values
from tests.comparing import assert_tables_equal, connect_duckdb
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    generate_text,
    replace_words,
)
from tests.llm.test_similarity import brute_force_similarity_join


@pytest.fixture(scope="module")
def sample(sample_folder):
    return lambda sql: connect_duckdb(sample_folder).sql(sql).fetchall()


def write_corpus(spark, folder, documents=(), labels=(), benchmark=()) -> str:
    tables = {
        "documents": (documents, "doc_id long, text string, source string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_contamination_matches_reference_sql(spark, sample_folder):
    expected = (
        connect_duckdb(sample_folder)
        .sql(render_sql("benchmark_contamination"))
        .to_arrow_table()
    )
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_contamination(spark, sample_folder), expected)


def test_near_duplicates_match_brute_force(spark, sample_folder, sample):
    texts = [text for (text,) in sample("SELECT text FROM documents ORDER BY doc_id")]
    result_df = queries.near_duplicates(spark, sample_folder)
    assert values(
        result_df, "doc_id", "class_id", "n_links"
    ) == brute_force_similarity_join(texts, 0.8)


def test_archived_payload_sizes_match_source_pages(spark, sample_folder, sample):
    actual = values(
        queries.archived_pages(spark, sample_folder), "page_id", "payload_bytes"
    )
    assert actual == sample("SELECT page_id, strlen(html) FROM pages ORDER BY page_id")


def test_shards_cover_all_documents_and_resharding_only_moves_to_new_shard(
    spark, sample_folder, sample
):
    sharded_df = queries.document_shards(spark, sample_folder)
    actual = values(sharded_df, "doc_id", "size", "text_crc32", "shard", "grown_shard")
    texts = sample("SELECT doc_id, encode(text) FROM documents ORDER BY doc_id")
    assert [row[:3] for row in actual] == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    ]
    assert {
        new_shard for *_, old_shard, new_shard in actual if new_shard != old_shard
    } == {8}


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_folder, sample
):
    predictions = dict(
        values(
            queries.toxicity_scores(spark, sample_folder).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions)
    confusion_matrix = Counter(
        (toxic, predictions.get(doc_id))
        for doc_id, toxic in sample("SELECT doc_id, toxic FROM labels")
    )
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_quality_predictions_match_held_out_labels(
    spark, sample_folder, sample, tmp_path
):
    train_labels = sample(
        "SELECT doc_id, quality, toxic FROM labels WHERE doc_id % 2 = 0"
    )
    folder = write_corpus(
        spark,
        tmp_path,
        sample("SELECT doc_id, text, source FROM documents"),
        train_labels,
    )
    predictions = dict(values(queries.quality_grades(spark, folder), "doc_id", "keep"))
    test_labels = sample("SELECT doc_id, quality FROM labels WHERE doc_id % 2 = 1")
    assert sum(
        predictions[doc_id] == label for doc_id, label in test_labels
    ) >= 0.98 * len(test_labels)


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    clean = [
        (n, generate_text(n, 1500), "hot" if n >= 40 else f"small {n % 4}")
        for n in range(120)
    ]
    low_quality = [
        (200 + n, generate_text(f"junk {n}", 80).upper().replace(" ", "!! "), "small 0")
        for n in range(20)
    ]
    duplicates = [
        (300, clean[0][1], "small 0"),
        (301, replace_words(clean[1][1], [7]), "small 1"),
    ]
    contaminated = (
        302,
        f"{generate_text('leak', 200)} {replace_words(benchmark_text, [15])}",
        "small 2",
    )
    labels = [
        (doc_id, int(doc_id < 200), 0) for doc_id, _, _ in [*clean, *low_quality][::2]
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        [*clean, *low_quality, *duplicates, contaminated],
        labels,
        [(0, benchmark_text)],
    )

    docs = queries.read_table(spark, folder, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        input_ids = set(values(docs, "doc_id"))
        docs = stash(stage(spark, docs, folder))
        dropped_ids[name] = input_ids - set(values(docs, "doc_id"))
    assert len(dropped_ids["mixing"]) > 25
    assert dropped_ids.pop("mixing") < set(range(40, 120))
    assert dropped_ids == {
        "quality": set(range(200, 220)),
        "near_duplicates": {300, 301},
        "decontamination": {302},
        "sharding": set(),
    }
    assert docs.columns == ["doc_id", "text", "source", "shard", "slot"]


def test_each_pipeline_stage_handles_edge_case_rows(spark, tmp_path):
    folder = write_corpus(
        spark,
        tmp_path,
        labels=[(1, 0, None), (5, 1, 0), (6, 1, 1), (4, None, 1), (None, 1, 0)],
    )
    docs = make_edge_case_documents(spark)
    for name, stage in corpus_pipeline.STAGES:
        assert_extra_columns_preserved(
            stage(spark, docs, folder),
            docs,
            ["shard", "slot"] if name == "sharding" else [],
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []

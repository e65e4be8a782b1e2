"""Queries that run the text operators with production settings on ``documents.parquet`` and related tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import (
    decontamination,
    mixing,
    quality,
    sharding,
    similarity,
    token_counts,
    toxicity,
    warc,
)
from spokewise.llm.columns import null_to_empty
from spokewise.session import stash, new_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.7
JUNK, READABLE, CLEAN = range(3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read the records back and index them."""
    archive_folder = new_work_folder(spark, "archives")
    warc.write_pages(read_table(spark, folder, "pages"), archive_folder)
    return warc.index_pages(warc.read_records(spark, archive_folder, payloads=False))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. Requires ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts.with_token_counts(
        read_table(spark, folder, "documents"), tokenizer_file
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards, and report its shard if a ninth were added."""
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        mixing.text_size().alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(stash(manifest), sharding.DEFAULT_SHARD_WEIGHTS)
    return sharded.withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", (*sharding.DEFAULT_SHARD_WEIGHTS, 1.0)),
    )


def mixed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule every document piece in a training stream that downweights the largest sources."""
    doc_sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    weights = mixing.compute_damped_weights(doc_sizes, size=F.col("size"))
    return mixing.schedule_sources(doc_sizes, weights, size=F.col("size"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact and near-duplicate documents and count their duplicates."""
    return similarity.similarity_join(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels for evaluation."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return toxicity.with_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``grade`` derived from the quality and toxic flags: junk, readable but toxic, or clean."""
    non_junk_grade = F.when(F.col("toxic") == 1, READABLE).otherwise(CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, non_junk_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade and flag those at least 50% likely to be graded above junk."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    graded = quality.with_quality(
        docs, quality.fit_quality(docs, labels_to_grades(labels)), READABLE
    )
    return graded.select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        quality.meets_quality_threshold().alias("keep"),
    )

"""Build a sharded training corpus from raw documents using five ``spokewise.llm`` stages.

``sf_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage consumes the full
output of the previous one, and all but the last return rows of ``docs`` unchanged, including extra columns. Null text
is treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm import decontamination, mixing, quality, sharding, similarity
from spokewise.llm.queries import READABLE, labels_to_grades, read_table
from spokewise.session import stash


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more than 50% likely to be low quality, including blank ones. Keep all if there are no labels."""
    model = quality.fit_quality(
        docs, labels_to_grades(read_table(spark, sf_dir, "labels"))
    )
    return quality.drop_low_quality(docs, model, READABLE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the lowest id."""
    return similarity.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to their damped weights and interleave the result. Null counts as one source."""
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` (one of eight) and a ``slot`` within it, overwriting columns of those names."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs

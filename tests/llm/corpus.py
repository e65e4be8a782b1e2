"""Synthetic documents for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ke lo mi nu pé ra si tö ve".split()
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row key size lane block range draw shift offset score label seed words position path root count".split(),
    *"text_hash item_id signature n_links shard slot a.b c`d".split(),
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate text from random pseudo-words. Different seeds share almost no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    words = text.split()
    for position in positions:
        words[position] = f"changed{tag}x{position}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t", None),
    (4, "solo", "b"),
    (None, generate_text("no id", 30), "b"),
    (5, generate_text("repeated", 40), "a"),
    (5, generate_text("repeated", 40), "a"),
    (6, generate_text("one text", 25), "b"),
    (6, generate_text("another text", 25), None),
    (-(2**63), "\U0001f6b2 漢字 \x00 İ", "b"),
    (2**63 - 1, generate_text("very long", 60_000), "a"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with a map column and extra columns that have conflicting names."""
    docs = spark.createDataFrame(
        EDGE_CASE_ROWS, "doc_id long, text string, source string"
    ).coalesce(2)
    extra_columns = [
        F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("meta")
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that the extra columns from ``make_edge_case_documents`` remain, unchanged unless in ``replaced``."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert set(input_df.columns) <= set(result_df.columns)
    row = result_df.drop("text").first()
    assert [
        name for name in CONFLICTING_COLUMN_NAMES if row[name] != f"own {name}"
    ] == list(replaced)

"""Benchmark decontamination of training text using spaced seeds (Ma, Tromp and Li 2002; Kucherov et al. 2005).

A document overlaps a benchmark item if a window of its words matches a window of the item, allowing a few word
substitutions. A seed is the hash of the words at the 1 positions of a fixed mask; words at the 0 positions are
ignored. Documents and items are joined on their seeds, and each candidate is verified by comparing the surrounding
words. The masks are validated to be lossless: for any placement of substitutions, at least one mask avoids them all,
so there are no false negatives.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.bloom import apply_bloom_filter
from spokewise.llm.columns import pack_columns, word_hashes
from spokewise.operators.joins import broadcast_if_small, join_null_safe
from spokewise.session import stash

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
MAX_BROADCAST_MATCHES = 2_000_000


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: the window size in words, the maximum number of substitutions, and the seed masks.

    Case and punctuation are ignored. An item shorter than the window must match exactly and in full. Null items and
    items shorter than every mask are not evidence of contamination and never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _get_mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    @property
    def reach(self) -> int:
        """Maximum number of words by which a window's start can precede its seed."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return one row per overlapping document, benchmark item (``item_id``, ``text``) and alignment.

    The output columns are ``doc_id``, ``text_hash`` (distinguishes texts that share an id), ``item_id``, ``start`` and
    ``end`` (document word offsets spanning the first to the last matching window, end exclusive), ``item_start`` and
    ``substitutions`` in the best window. Null ids are treated as regular ids, and duplicate rows count once.
    """
    rule = rule or OverlapRule()
    item_seeds = _generate_seeds(benchmark.select("item_id", "text"), rule).filter(
        F.col("seed").isNotNull()
    )
    item_seeds = stash(
        item_seeds.withColumnsRenamed(
            {"position": "item_position", "context": "item_context"}
        )
    )
    doc_seeds = _generate_seeds(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), rule
    ).drop("n_words")
    candidates = apply_bloom_filter(doc_seeds, item_seeds, "seed").join(
        item_seeds, "seed"
    )

    width = F.least("n_words", F.lit(rule.window))
    max_substitutions = F.when(width == rule.window, rule.substitutions).otherwise(0)
    start = F.col("position") - rule.reach + F.col("window.shift")
    return (
        candidates.withColumn(
            "differs",
            F.zip_with(
                "context",
                "item_context",
                lambda left, right: (left != right).cast("int"),
            ),
        )
        .withColumn(
            "window",
            F.explode(
                _find_matching_windows(
                    F.col("differs"), width, max_substitutions, rule.reach
                )
            ),
        )
        .groupBy(
            "doc_id",
            "text_hash",
            "item_id",
            (F.col("position") - F.col("item_position")).alias("diagonal"),
        )
        .agg(
            F.min(start).alias("start"),
            F.max(start + width).alias("end"),
            F.min("window.substitutions").alias("substitutions"),
        )
        .withColumn("item_start", F.col("start") - F.col("diagonal"))
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            "start",
            "end",
            "item_start",
            "substitutions",
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and ``longest_overlap`` in words for each document row.

    Each row is evaluated on its own text, so null and duplicate ids are safe. Null and empty texts are never flagged,
    and an empty benchmark flags nothing. Other columns are ignored.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max(F.col("end") - F.col("start")).alias("longest"))
        .groupBy("doc_id", "text_hash")
        .agg(F.count("*").alias("n_items"), F.max("longest").alias("longest_overlap"))
    )
    doc_keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return join_null_safe(
        doc_keys, overlap_stats, ["doc_id", "text_hash"], "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_items", "longest_overlap")
        ],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contamination`` would flag and return the rest unchanged."""
    contaminated_hashes = stash(
        find_overlaps(docs, benchmark, rule).select("text_hash").distinct()
    )
    packed = pack_columns(docs, text_hash=F.xxhash64("text"))
    return packed.join(
        broadcast_if_small(contaminated_hashes, MAX_BROADCAST_MATCHES),
        "text_hash",
        "left_anti",
    ).select("row.*")


def _get_mask_positions(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _generate_seeds(df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode ``text`` into one ``seed`` per mask and word ``position``, with nearby word hashes as ``context``.

    Seeds and context words that fall outside the text are null.
    """
    id_cols = [name for name in df.columns if name != "text"]
    position = F.col("position")

    def compute_seed(mask: str) -> Column:
        words = [
            F.get("words", position + offset) for offset in _get_mask_positions(mask)
        ]
        return F.when(
            position + len(mask) <= F.size("words"),
            F.xxhash64(F.lit(int(mask, 2)), *words),
        )

    # Use an outer explode so the optimizer does not tokenize every text a second time just to check if it is empty.
    return (
        df.select(*id_cols, word_hashes("text", WORD_PATTERN).alias("words"))
        .select(
            *id_cols, "words", F.posexplode_outer("words").alias("position", "word")
        )
        .withColumn("seed", F.explode(F.array(*map(compute_seed, rule.masks))))
        .withColumn(
            "context",
            F.array(
                *[
                    F.get("words", position + offset)
                    for offset in range(-rule.reach, rule.window)
                ]
            ),
        )
        .select(
            *id_cols, F.size("words").alias("n_words"), "position", "seed", "context"
        )
    )


def _find_matching_windows(
    mismatches: Column, width: Column, max_substitutions: Column, max_shift: int
) -> Column:
    """Return ``shift`` and ``substitutions`` for each window inside both texts and within the substitution limit."""

    def score_window(shift: Column) -> Column:
        substitutions = F.aggregate(
            F.slice(mismatches, shift + 1, width), F.lit(0), lambda acc, x: acc + x
        )
        return F.struct(shift.alias("shift"), substitutions.alias("substitutions"))

    windows = F.transform(F.sequence(F.lit(0), F.lit(max_shift)), score_window)
    return F.filter(
        windows, lambda window: window["substitutions"] <= max_substitutions
    )

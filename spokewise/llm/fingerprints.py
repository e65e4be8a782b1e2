"""Threshold-scaled fingerprints (Broder's modulo sketch of 1997, also known as FracMinHash).

A sketch retains every shingle hash in the lowest 1 / ``scale`` of the hash range. Shingles are thus sampled
consistently across texts, and sketch size grows with text length. Unlike fixed-size sketches, these can estimate the
containment of a paragraph in a book or an entire collection, and they merge by set union. Sketches are only comparable
at the same scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName
from spokewise.llm.columns import bind_once, word_hashes

DEFAULT_SCALE = 8
SHINGLE_WORDS = 5

_HASH_RANGE = 1 << 63


def compute_sketch(
    text: ColumnOrName, scale: int = DEFAULT_SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct hashes sampled from a text's lowercased, whitespace-separated word shingles.

    A text shorter than a shingle is treated as one shingle, and a null or blank text has an empty sketch. If no hash
    is below the threshold, the minimum hash is retained so that short texts remain distinguishable.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(
                    *[F.get(words, start + offset) for offset in range(shingle_words)]
                ),
                1,
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(words) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(words)

    return downsample_sketch(bind_once(word_hashes(text, r"\S+"), hash_shingles), scale)


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch from any smaller scale to ``scale``."""

    def filter_hashes(values: Column) -> Column:
        threshold = F.greatest(F.array_min(values), F.lit(_max_hash(scale)))
        return bind_once(
            threshold, lambda bound: F.filter(values, lambda value: value <= bound)
        )

    return F.sort_array(F.array_distinct(bind_once(hashes, filter_hashes)))


def merge(
    left: ColumnOrName, right: ColumnOrName, scale: int = DEFAULT_SCALE
) -> Column:
    """Merge two sketches into a sketch of the union of their shingles."""
    return downsample_sketch(F.concat(left, right), scale)


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two blank texts have similarity 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(left) + F.size(right) - intersection_size
        ),
        F.lit(1.0),
    )


def estimate_containment(
    query: ColumnOrName, reference: ColumnOrName, scale: int = DEFAULT_SCALE
) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if no query hash is below the threshold."""
    sampled = _filter_below_threshold(query, scale)
    return F.try_divide(F.size(F.array_intersect(sampled, reference)), F.size(sampled))


def with_sketches(docs: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Add the ``sketch`` of ``text`` to every row, including duplicates. Identical texts get identical sketches."""
    return docs.withColumn("sketch", compute_sketch("text", scale))


def merge_sketches(sketches: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Merge the sketches of all rows. The result has one row per ``hash`` because it grows with the collection."""
    return sketches.select(
        F.explode(_filter_below_threshold("sketch", scale)).alias("hash")
    ).distinct()


def estimate_collection_containment(
    sketches: DataFrame, collection: DataFrame, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id`` in a collection sketch built by ``merge_sketches``.

    Rows with the same id, including null, are aggregated. The estimate is null if no hash is below the threshold.
    """
    hashes = sketches.select(
        "doc_id",
        F.explode_outer(_filter_below_threshold("sketch", scale)).alias("hash"),
    )
    joined = hashes.join(
        collection.select("hash", F.lit(True).alias("found")), "hash", "left"
    )
    return joined.groupBy("doc_id").agg(
        F.try_divide(F.count("found"), F.count("hash")).alias("containment")
    )


def _max_hash(scale: int) -> int:
    if scale < 1:
        raise ValueError("scale must be at least 1")
    return _HASH_RANGE // scale - 1


def _filter_below_threshold(hashes: ColumnOrName, scale: int) -> Column:
    return F.filter(hashes, lambda value: value <= _max_hash(scale))

"""A Bloom filter built from DataFrame operations, to prefilter the large side of a join before the shuffle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 20

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_SPARE_WORDS = 1 << 14


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, hash_col: str, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return all rows of ``df`` whose 64-bit ``hash_col`` occurs in ``keys_df``, plus some false positives.

    Each key sets four bits in one of at most ``max_words`` 64-bit words, which caps the broadcast row count. The
    false positive rate stays below 1% until the keys exceed the filter's capacity. ``keys_df`` is read twice.
    """
    n_words = min(max_words, _SPARE_WORDS + keys_df.count() // _KEYS_PER_WORD)
    word_idx = F.pmod(F.shiftright(hash_col, 6 * _BITS_PER_KEY), n_words)
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [F.call_function("shiftleft", one, pos) for pos in positions],
    )
    bloom_df = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_idx == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")

"""Null-safe joins, Bloom filter prefiltering, scalar subqueries and broadcast helpers."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spokewise.session import cached

JoinType = Literal["inner", "left", "full", "left_semi", "left_anti"]

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 32 << 20
# Maximum Bloom filter size in 64-bit words. With three million keys, the false positive rate is a few percent.
FILTER_WORDS = 1 << 19


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality; ``where`` is an additional join condition.

    The join keys appear once in the result. Both sides are shuffled only for the join, which lets
    adaptive query execution split a skewed key across many tasks.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    right = right.toDF(*[key_aliases.get(name, name) for name in right.columns])
    joined = left.join(right, condition if where is None else condition & where, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``keys`` may be in ``lookup`` and definite non-matches.

    A Bloom filter of bounded size is broadcast. The more keys it holds, the more false positives the first
    DataFrame contains, so it still needs an exact join. Key comparison is null-safe.
    """
    key_hash = F.xxhash64(*keys)
    lookup = _cast_keys_to_match(rows, lookup, keys)
    word_index = F.pmod(F.shiftright("_key_hash", 18), FILTER_WORDS)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_key_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = (
        lookup.select(key_hash.alias("_key_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    probed = rows.withColumn("_key_hash", key_hash).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def prefilter_by_key_hash(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``split_by_bloom_filter`` candidates when ``lookup`` is also large, by semi-joining key hashes first."""
    hashed_rows, hashed_lookup = (
        df.withColumn("_digest", F.xxhash64(*keys))
        for df in (rows, _cast_keys_to_match(rows, lookup, keys))
    )
    shared_hashes = hashed_rows.select("_digest").join(
        hashed_lookup.select("_digest").distinct(), "_digest", "left_semi"
    )
    return split_by_bloom_filter(hashed_rows, shared_hashes, ["_digest"])[0].drop(
        "_digest"
    )


def without_keys(rows: DataFrame, removed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a null-safe anti join that avoids shuffling nearly all retained ``rows`` when ``removed`` is small."""
    candidates, unmatched = split_by_bloom_filter(rows, removed, keys)
    return unmatched.unionByName(
        join_null_safe(candidates, removed.select(*keys), keys, "left_anti")
    )


def _cast_keys_to_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select ``keys`` from ``lookup``, cast to their types in ``rows``, since hashes depend on the data type."""
    return lookup.select(
        *[F.col(key).cast(rows.schema[key].dataType).alias(key) for key in keys]
    )


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all ``rows`` as a scalar subquery, usable in any filter or projection."""
    return rows.agg(aggregate).scalar()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it is small enough; otherwise return it unchanged for a shuffle join.

    Spark overestimates the size of an aggregate of a large table, and shuffles the other side before it has runtime
    statistics. This evaluates ``df`` eagerly, measures it on the executors, and collects it only if it fits.
    """
    with cached(df.limit(max_rows + 1)) as head:
        rows, size_bytes = head.agg(
            F.count("*"), F.sum(_estimate_row_bytes(df))
        ).first()
        if rows > max_rows or (size_bytes or 0) > MAX_BROADCAST_BYTES:
            return df
        return F.broadcast(df.sparkSession.createDataFrame(head.toArrow(), df.schema))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate row size as eight bytes per numeric column plus the byte length of the other values as strings."""
    non_numeric = [
        rows[i]
        for i, field in enumerate(rows.schema)
        if not isinstance(field.dataType, NumericType)
    ]
    text = F.concat_ws("", *[column.cast("string") for column in non_numeric])
    return F.octet_length(text) + 8 * (len(rows.columns) - len(non_numeric))

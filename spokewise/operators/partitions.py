"""Skew-aware partitioning of wide rows in a single shuffle, keeping task size bounded as the table grows."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
ROWS_PER_SLICE = 200_000
SAMPLES_PER_SLICE = 200
# Approximate row count at which a key is considered hot, and approximate cap on hot keys per table.
CROWD_ROWS = 50_000
MAX_HOT_KEYS = 2_000
DRAWS_PER_CROWD = 10

SLICE_COLUMN = "_day_slice"
_SLICE_BITS = 32


class SkewProfile(NamedTuple):
    """Approximate row counts of a table and its largest group, and the hashes of its hot keys."""

    size: int
    largest_group: int
    crowds: list[int]


def profile_skew(
    df: DataFrame, keys: Sequence[str], groups: Sequence[Column] = ()
) -> SkewProfile:
    """Count rows by low-cardinality ``groups``, such as the days of a year, and sample ``keys`` in the same scan.

    Sampled rows are counted by key, and only the largest counts are collected. The totals therefore omit some sampled
    rows, so use the profile only to distribute work, never to compute a result.
    """
    sample_fraction = DRAWS_PER_CROWD / CROWD_ROWS
    tagged_df = df.withColumn(
        "_drawn", F.when(F.rand(seed=0) < sample_fraction, F.xxhash64(*keys))
    )
    counts_df = tagged_df.groupBy("_drawn", *groups).count().select("_drawn", "count")
    top_counts = counts_df.orderBy(F.desc("count")).take(2 * MAX_HOT_KEYS)
    sizes = [count for _, count in top_counts]
    min_samples = max(DRAWS_PER_CROWD, sample_fraction * sum(sizes) / MAX_HOT_KEYS)
    hot_key_hashes = [
        key_hash
        for key_hash, count in top_counts
        if key_hash is not None and count >= min_samples
    ]
    return SkewProfile(sum(sizes), max(sizes, default=0), hot_key_hashes)


def spread(df: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Hash-partition ``df`` on ``by``, with enough partitions for ``size`` rows."""
    if size <= ROWS_PER_TASK:
        return df.repartition(*by)
    return df.repartition(
        max(
            ceil(size / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
        ),
        *by,
    )


def preaggregate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    size: int,
    hot_key_hashes: list[int] | None = None,
) -> DataFrame:
    """Apply ``aggregate`` to the rows of hot keys that would overload a task, and pass other rows through unchanged.

    ``size`` is the row count of ``df``. ``hot_key_hashes`` comes from its skew profile, and is computed if omitted.
    """
    if size < CROWD_ROWS:
        return df
    if hot_key_hashes is None:
        hot_key_hashes = profile_skew(df, keys).crowds
    if not hot_key_hashes:
        return df
    is_hot_key = F.xxhash64(*keys).isin(hot_key_hashes)
    return df.filter(~is_hot_key).unionByName(aggregate(df.filter(is_hot_key)))


def aggregate_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``groupBy(keys).agg(agg_exprs)`` for nearly unique keys, partitioned on ``by``, a subset of the keys.

    Spark's partial aggregation would hold each input split in memory while barely reducing it. Here only hot keys
    are pre-aggregated before the shuffle, so each of ``agg_exprs`` must preserve the name and type of its column.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*agg_exprs)

    size, _, hot_key_hashes = profile_skew(df, keys)
    return aggregate(
        spread(
            preaggregate_hot_keys(df, keys, aggregate, size, hot_key_hashes),
            by or keys,
            size,
        )
    )


def make_day_slicer(
    outline: DataFrame, time: str, key: str, size: int, copies: int = 1
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``SLICE_COLUMN``, which identifies a row's day or its slice of a high-volume day.

    For a given key, the slice ID never decreases over time. A hash sample of ``outline`` sets a boundary about every
    ``ROWS_PER_SLICE`` rows within each day, ordered by ``time`` and ``key``. The other columns of ``outline`` should
    make its rows unique. It is not scanned if its largest day, of ``size`` rows, fits in one slice. The slice size is
    divided by ``copies``, the number of copies that downstream tasks make of each row.
    """
    day = F.unix_date(F.to_date(time)).cast("long")
    sort_key = F.struct(time, key)
    first_slice = F.shiftleft(day, _SLICE_BITS)
    rows_per_slice = ceil(ROWS_PER_SLICE / copies)
    if size <= rows_per_slice:
        return lambda df: df.withColumn(SLICE_COLUMN, first_slice)

    stride = ceil(rows_per_slice / SAMPLES_PER_SLICE)
    boundaries_df = (
        outline.filter(F.pmod(F.xxhash64(*outline.columns), stride) == 0)
        .distinct()
        .withColumn(
            "_draw", F.row_number().over(Window.partitionBy(day).orderBy(time, key))
        )
        .filter(F.col("_draw") % (rows_per_slice // stride) == 0)
        .groupBy(day.alias("_day"))
        .agg(F.sort_array(F.collect_set(sort_key)).alias("_cuts"))
    )

    def add_slice_column(df: DataFrame) -> DataFrame:
        joined_df = df.join(F.broadcast(boundaries_df), day == F.col("_day"), "left")
        slice_offset = F.col("_before")
        joined_df = joined_df.withColumn("_before", F.lit(0))
        # Binary search for the number of preceding boundaries, unrolled to stay within whole-stage codegen.
        for step in (
            1 << bit
            for bit in reversed(range((2 * size // rows_per_slice).bit_length()))
        ):
            is_past_boundary = F.get("_cuts", slice_offset + (step - 1)) < sort_key
            joined_df = joined_df.withColumn(
                "_before",
                F.when(is_past_boundary, slice_offset + step).otherwise(slice_offset),
            )
        return joined_df.select(
            *df.columns, (first_slice + slice_offset).alias(SLICE_COLUMN)
        )

    return add_slice_column


def days_between_slices(later: Column, earlier: Column) -> Column:
    """Return the number of calendar days between two ``SLICE_COLUMN`` values."""
    return (F.shiftright(later, _SLICE_BITS) - F.shiftright(earlier, _SLICE_BITS)).cast(
        "int"
    )

"""Top-N selection and ranking without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName
from spokewise.functions.periods import floor_period, minute_index
from spokewise.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    scalar_aggregate,
)
from spokewise.operators.windows import running_total
from spokewise.session import checkpoint


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def filter_since(df: DataFrame, time_col: str, start: Column) -> DataFrame:
    """Return the rows where ``time_col`` is at or after ``start``.

    A matching month column, such as ``trip_month`` for ``trip_time``, is also filtered so that Spark can prune the
    earlier partitions of a stored table.
    """
    filtered_df = df.filter(F.col(time_col) >= start)
    month_col = f"{time_col.rpartition('_')[0]}_month"
    return (
        filtered_df.filter(F.col(month_col) >= floor_period(start, "month"))
        if month_col in df.columns
        else filtered_df
    )


def filter_latest_period(df: DataFrame, date_col: str, grain: str) -> DataFrame:
    """Return the rows where ``date_col`` falls in the latest non-empty period."""
    return filter_since(
        df, date_col, scalar_aggregate(df, floor_period(F.max(date_col), grain))
    )


def latest_with_ties(
    df: DataFrame, time_col: str, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``count`` rows of each group, including ties at the cutoff.

    No group is fully sorted. The latest ``count`` distinct timestamps give a safe lower bound, and counting
    the rows above that bound gives the exact cutoff. The first pass ignores duplicates, so an upstream
    ``distinct`` in ``df`` only runs on the few rows above the bound.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    return (
        _latest_with_ties_per_group(df, time_col, count, by)
        if by
        else _latest_with_ties_global(df, time_col, count)
    )


def _latest_with_ties_global(df: DataFrame, time_col: str, count: int) -> DataFrame:
    """Return the latest rows overall, computing each cutoff once, eagerly, so that it is pushed down as a literal."""

    def compute_cutoff(times_df: DataFrame) -> Column:
        (earliest,) = (
            times_df.orderBy(F.desc(time_col))
            .limit(count)
            .agg(F.min(time_col).cast("string"))
            .first()
        )
        return F.lit(earliest).cast(df.schema[time_col].dataType)

    candidates_df = filter_since(
        df, time_col, compute_cutoff(df.select(time_col).distinct())
    )
    return filter_since(df, time_col, compute_cutoff(candidates_df.select(time_col)))


def _latest_with_ties_per_group(
    df: DataFrame, time_col: str, count: int, by: Sequence[str]
) -> DataFrame:
    def compute_cutoffs(
        input_df: DataFrame, bucket: Column, bucket_size: Column
    ) -> DataFrame:
        """Return each group's oldest bucket needed to reach a cumulative size of ``count``, starting from the latest."""
        return (
            input_df.groupBy(*by, bucket.alias("_bucket"))
            .agg(bucket_size.alias("_size"))
            .withColumn(
                "_later", running_total("_size", by, F.desc("_bucket")) - F.col("_size")
            )
            .filter(F.col("_later") < count)
            .groupBy(*by)
            .agg(F.min("_bucket").alias("_cutoff"))
        )

    distinct_seconds = F.bit_count(
        F.bit_or(F.expr(f"shiftleft(1L, second(`{time_col}`))"))
    )
    for bucket, bucket_size in (
        (minute_index(time_col), distinct_seconds),
        (F.col(time_col), F.count(time_col)),
    ):
        cutoffs_df = broadcast_if_small(compute_cutoffs(df, bucket, bucket_size))
        df = join_null_safe(
            df, cutoffs_df, by, "left_semi", where=bucket >= F.col("_cutoff")
        )
    return df


def with_dense_rank(
    df: DataFrame, rank_col: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_col``, the 1-based dense rank within each group in ascending ``order_by`` order.

    Rows are range-partitioned, ranked within each partition, and offset by the number of ranks in preceding
    partitions. The partitions are checkpointed because Spark resamples range boundaries on every execution.
    """
    range_window = Window.partitionBy(*by, "_range").orderBy(*order_by)
    ranked_df = checkpoint(
        df.repartitionByRange(*by, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(rank_col, F.dense_rank().over(range_window))
    )
    max_ranks_df = ranked_df.groupBy(*by, "_range").agg(F.max(rank_col).alias("_used"))
    offsets_df = max_ranks_df.select(
        *by,
        "_range",
        (running_total("_used", by, "_range") - F.col("_used")).alias("_shift"),
    )
    joined_df = join_null_safe(ranked_df, offsets_df, [*by, "_range"])
    return joined_df.select(
        *df.columns, (F.col(rank_col) + F.col("_shift")).cast("int").alias(rank_col)
    )

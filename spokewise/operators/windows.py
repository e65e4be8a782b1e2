"""Skew-resistant window computations whose partitions stay small regardless of the row count per account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName
from spokewise.functions.measures import null_to_zero
from spokewise.operators.joins import scalar_aggregate

BOUNDARIES_PER_PARTITION = 4
MIN_BOUNDARIES = 400

# Encode the key as two non-null columns so that a window and a join on it share the same partitioning.
_KEY_COLUMNS = ["_id", "_no_id"]
_SLICE_COLUMNS = [*_KEY_COLUMNS, "_slice"]


def group_total(value: ColumnOrName, by: Sequence[str]) -> Column:
    """Return the sum of ``value`` over each row's group. Use only on aggregated data, never on raw rows."""
    return F.sum(value).over(Window.partitionBy(*by))


def running_total(
    value: ColumnOrName, by: Sequence[str], order_by: ColumnOrName
) -> Column:
    """Return the cumulative sum of ``value``, including the current row. Use on series with one row per period."""
    return F.sum(value).over(
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_previous_time(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreakers: Sequence[ColumnOrName] = (),
    attributes: DataFrame | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous_time``: the ``time_col`` of the preceding row with the same key, or null for the first row.

    Equivalent to ``lag(time_col)`` partitioned by the integer ``key`` and ordered by ``time_col`` and ``tiebreakers``,
    with null treated as a single key. To avoid skew, boundaries from a small sample split each key's rows into time
    slices that are distributed across all tasks. Boundaries follow the data distribution, so a hot key is split even
    if its rows are clustered in time, while most keys are not split. A slice ends at its boundary timestamp,
    inclusive, so that timestamp is the ``previous_time`` of the first row in the next slice.

    ``attributes`` has at most one row per key and is joined without reshuffling ``df``. ``outline`` is a cheaper
    table to sample: its keys and times must occur in ``df``, and its other columns should make its rows unique.
    """
    num_boundaries = max(
        MIN_BOUNDARIES,
        BOUNDARIES_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    boundaries_df = _sample_slice_boundaries(
        df if outline is None else outline, key, time_col, num_boundaries
    )

    sliced_df = (
        _add_null_safe_key(df, key)
        .join(boundaries_df, _KEY_COLUMNS, "left")
        .withColumn("_slice", F.lit(0))
    )
    # Binary search for the number of preceding boundaries, unrolled to stay within whole-stage codegen.
    for step in (
        1 << bit
        for bit in reversed(range((num_boundaries + num_boundaries // 4).bit_length()))
    ):
        next_slice = F.expr(
            f"if(get(_cuts, _slice + {step - 1}) < `{time_col}`, _slice + {step}, _slice)"
        )
        sliced_df = sliced_df.withColumn("_slice", next_slice)
    lag_in_slice = F.lag(time_col).over(
        Window.partitionBy(*_SLICE_COLUMNS).orderBy(time_col, *tiebreakers)
    )
    lagged_df = (
        sliced_df.withColumn("previous_time", F.expr("get(_cuts, _slice - 1)"))
        .drop("_cuts")
        .withColumn("previous_time", F.coalesce(lag_in_slice, "previous_time"))
    )
    if attributes is not None:
        slice_ids = F.explode(F.sequence(F.lit(0), null_to_zero(F.array_size("_cuts"))))
        replicated_df = (
            _add_null_safe_key(attributes, key)
            .join(boundaries_df, _KEY_COLUMNS, "left")
            .withColumn("_slice", slice_ids)
        )
        lagged_df = lagged_df.join(
            replicated_df.drop(key, "_cuts"), _SLICE_COLUMNS, "left"
        )
    return lagged_df.drop(*_SLICE_COLUMNS)


def _add_null_safe_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumns({"_id": null_to_zero(key), "_no_id": F.isnull(key)})


def _sample_slice_boundaries(
    outline: DataFrame, key: str, time_col: str, num_boundaries: int
) -> DataFrame:
    """Return each key's sorted slice boundaries as ``_cuts``.

    Hash sampling selects about ``num_boundaries`` rows regardless of table size, which bounds the broadcast.
    """
    stride = scalar_aggregate(
        outline, F.greatest(F.ceil(F.count("*") / num_boundaries), F.lit(1))
    )
    sampled_df = _add_null_safe_key(
        outline.filter(F.pmod(F.xxhash64(*outline.columns), stride) == 0), key
    )
    return F.broadcast(
        sampled_df.groupBy(*_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(time_col)).alias("_cuts")
        )
    )

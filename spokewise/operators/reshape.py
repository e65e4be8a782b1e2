"""DataFrame unions, set differences and time series gap filling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import null_to_zero
from spokewise.functions.periods import validate_grain
from spokewise.operators.joins import prefilter_by_key_hash


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_except(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` absent from the much larger ``existing_df``, compared on the columns of ``df``.

    Hashes are used only to prefilter existing rows before the shuffle. A single aggregation on all columns then
    removes both duplicates and existing rows.
    """
    candidates_df = prefilter_by_key_hash(
        existing_df.select(*df.columns), df, df.columns
    )
    combined_df = union_by_name(
        df.withColumn("_is_new", F.lit(True)),
        candidates_df.withColumn("_is_new", F.lit(False)),
    )
    return (
        combined_df.groupBy(*df.columns)
        .agg(F.bool_and("_is_new").alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def fill_calendar(
    df: DataFrame,
    by: Sequence[str],
    period_col: str,
    grain: str,
    last: Column,
    first: Column | None = None,
) -> DataFrame:
    """Fill in the missing periods of each time series through ``last``, setting the measures of added rows to 0.

    ``df`` has at most one row per ``by`` and ``period_col``; all other columns are measures. Each series
    starts at its own earliest period, or at ``first`` if that is earlier. Rows after ``last`` are dropped.
    """
    step = F.expr(f"INTERVAL 1 {validate_grain(grain)}")
    window = Window.partitionBy(*by).orderBy(period_col)
    period = F.col(period_col)
    start = (
        period
        if first is None
        else F.when(
            F.lag(period).over(window).isNull(), F.least(period, first)
        ).otherwise(period)
    )
    stop = F.coalesce((F.lead(period).over(window) - step).cast("date"), "_last")
    measures = [name for name in df.columns if name not in (*by, period_col)]
    is_original = F.col("_period") == period
    return (
        df.withColumn("_last", last)
        .filter(period <= F.col("_last"))
        .withColumns({"_start": start, "_stop": stop})
        .withColumn("_period", F.explode(F.sequence("_start", "_stop", step)))
        .select(
            *by,
            F.col("_period").alias(period_col),
            *[null_to_zero(F.when(is_original, F.col(m))).alias(m) for m in measures],
        )
    )

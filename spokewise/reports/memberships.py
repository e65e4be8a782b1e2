"""Pass membership periods and the trips taken during them.

Passes and trips are never joined directly. Both are aggregated by day and unioned into one timeline
per user, where a running maximum of pass end dates determines which days are covered. The timeline's
size is bounded by the number of calendar days, regardless of how many passes and trips an account has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.measures import amount_paid, sum_dollars, sum_or_zero
from spokewise.operators.reshape import union_by_name


def pass_trip_coverage(trips: DataFrame, passes: DataFrame) -> DataFrame:
    """Count total and pass-covered trips by market, month and payment type.

    Identifies pass rides taken without a valid pass, and payments collected from riders who held one.
    """
    group_keys = ["market", "trip_month", "trip_payment_type"]
    daily_trips = trips.groupBy(
        "user_id", F.col("trip_date").alias("day"), *group_keys
    ).agg(
        F.count("*").alias("trips"),
        F.sum(amount_paid()).alias("collected"),
        F.sum("price").alias("price"),
    )
    is_covered = F.coalesce(F.col("day") <= F.col("covered_through"), F.lit(False))
    return (
        _build_coverage_timeline(passes, daily_trips)
        .filter(F.col("trips").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.sum("trips").alias("trips"),
            sum_or_zero("trips", where=is_covered).alias("covered_trips"),
            sum_dollars("collected", where=is_covered).alias("covered_collected"),
            sum_dollars("price", where=~is_covered).alias("uncovered_price"),
        )
    )


def pass_membership_spells(passes: DataFrame, trips: DataFrame) -> DataFrame:
    """Find each user's continuous periods of pass coverage (gaps and islands), with pass and trip totals for each."""
    daily_trips = trips.groupBy("user_id", F.col("trip_date").alias("day")).agg(
        F.count("*").alias("trips")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap_days = F.datediff("day", F.lag("covered_through").over(user_window)) - 1
    return (
        _build_coverage_timeline(passes, daily_trips)
        .filter(F.col("day") <= F.col("covered_through"))
        .withColumn(
            "opening", F.when(F.coalesce(gap_days > 0, F.lit(True)), F.col("day"))
        )
        .withColumn("spell_start", F.max("opening").over(user_window))
        .groupBy("user_id", "spell_start")
        .agg(
            F.max("covered_through").alias("spell_end"),
            F.sum("pass_records").alias("pass_records"),
            sum_dollars("money").alias("revenue"),
            sum_or_zero("trips").alias("trips"),
        )
    )


def _build_coverage_timeline(passes: DataFrame, daily_trips: DataFrame) -> DataFrame:
    """Union daily trips with daily pass starts and add each user's running maximum end date as ``covered_through``."""
    daily_pass_starts = (
        passes.filter(
            F.col("user_id").isNotNull() & (F.col("start_date") <= F.col("end_date"))
        )
        .groupBy("user_id", F.col("start_date").alias("day"))
        .agg(
            F.max("end_date").alias("end_date"),
            F.count("*").alias("pass_records"),
            F.sum("money").alias("money"),
        )
    )
    covered_through = F.max("end_date").over(
        Window.partitionBy("user_id").orderBy("day")
    )
    return union_by_name(daily_pass_starts, daily_trips).withColumn(
        "covered_through", covered_through
    )

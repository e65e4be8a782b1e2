"""Summary reports that combine all four curated tables, by market and week or by rider."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.labels import LAPSE_DAYS
from spokewise.functions.measures import (
    amount_paid,
    distinct_count,
    sum_dollars,
    grade_or_null,
    null_to_zero,
    safe_divide,
    sum_or_zero,
)
from spokewise.functions.periods import floor_period
from spokewise.operators.joins import join_null_safe, scalar_aggregate
from spokewise.operators.reshape import union_by_name
from spokewise.operators.windows import group_total


def market_scorecard(
    users: DataFrame, trips: DataFrame, passes: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Aggregate signups, trips, revenue and grades by market and week, with week-over-week trip growth."""

    def aggregate_weekly(df: DataFrame, date_col: str, **measures: Column) -> DataFrame:
        grouped = df.filter(F.col(date_col).isNotNull()).groupBy(
            "market", floor_period(date_col, "week").alias("week_start")
        )
        return grouped.agg(*[measure.alias(name) for name, measure in measures.items()])

    rider_count = distinct_count("user_id")
    weekly_measures = union_by_name(
        aggregate_weekly(
            users,
            "join_date",
            downloads=F.count("*"),
            registrations=F.sum("has_registered"),
        ),
        aggregate_weekly(
            trips,
            "trip_date",
            trips=F.count("*"),
            riders=rider_count,
            trip_revenue=F.sum(amount_paid()),
        ),
        aggregate_weekly(passes, "pay_date", pass_revenue=F.sum("money")),
        aggregate_weekly(feedback, "feedback_date", mean_grade=F.avg(grade_or_null())),
    )
    previous_week_window = (
        Window.partitionBy("market")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_week_trips = F.sum("trips").over(previous_week_window)
    return (
        weekly_measures.groupBy("market", "week_start")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("downloads", "registrations", "trips", "riders")
            ],
            *[
                sum_dollars(name).alias(name)
                for name in ("trip_revenue", "pass_revenue")
            ],
            F.max("mean_grade").alias("mean_grade"),
        )
        .withColumn(
            "trip_growth",
            safe_divide(F.col("trips") - previous_week_trips, previous_week_trips),
        )
    )


def rider_profiles(
    users: DataFrame,
    trips: DataFrame,
    passes: DataFrame,
    feedback: DataFrame,
    lapse_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Build one marketing profile per account, with trip activity, spend, mean grade and a lapsed flag."""
    summaries = (
        _summarize_rider_trips(trips),
        passes.groupBy("user_id").agg(sum_dollars("money").alias("pass_revenue")),
        feedback.groupBy("user_id").agg(F.avg(grade_or_null()).alias("mean_grade")),
    )
    profiles = users.select(
        "user_id", "join_date", F.col("market").alias("home_market")
    )
    for summary in summaries:
        profiles = join_null_safe(profiles, summary, ["user_id"], "left")
    days_since_last_trip = F.datediff(
        scalar_aggregate(trips, F.max("trip_date")), F.to_date("last_trip_time")
    )
    zero_filled_cols = {
        name: null_to_zero(name)
        for name in ("trips", "active_days", "trip_revenue", "pass_revenue")
    }
    return profiles.withColumns(
        {**zero_filled_cols, "lapsed": days_since_last_trip > lapse_days}
    )


def _summarize_rider_trips(trips: DataFrame) -> DataFrame:
    """Aggregate trips to one row per user, pre-aggregating by market and month with a bitmask of active days."""
    agg_exprs = [
        F.sum("trips").alias("trips"),
        F.sum("paid").alias("paid"),
        F.max("trip_time").alias("trip_time"),
    ]
    day_bit = F.expr("shiftleft(1, day(trip_date) - 1)")
    market_sort_key = F.struct(-group_total("trips", ["user_id", "market"]), "market")
    return (
        trips.withColumns({"trips": F.lit(1), "paid": amount_paid()})
        .groupBy("user_id", "market", "trip_month")
        .agg(*agg_exprs, F.bit_or(day_bit).alias("days"))
        .repartition("user_id")
        .withColumn("preference", F.when(F.col("market").isNotNull(), market_sort_key))
        .groupBy("user_id", "trip_month")
        .agg(
            *agg_exprs,
            F.bit_count(F.bit_or("days")).alias("days"),
            F.min("preference").alias("preference"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("days").alias("active_days"),
            F.max("trip_time").alias("last_trip_time"),
            F.min("preference")["market"].alias("main_market"),
            sum_dollars("paid").alias("trip_revenue"),
        )
    )

"""Usage reports by payment type, rider lifecycle, hour of week and market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.labels import (
    LAPSE_DAYS,
    NEW_RIDER_DAYS,
    PAYMENT_TYPES,
    lifecycle_segment,
    position_in,
)
from spokewise.functions.measures import (
    amount_paid,
    distinct_count,
    sum_dollars,
    safe_divide,
)
from spokewise.functions.periods import GRAINS, explode_periods, floor_period
from spokewise.operators.joins import join_null_safe
from spokewise.operators.windows import group_total
from spokewise.reports.revenue import REVENUE_PARTS, sum_revenue_parts
from spokewise.reports.scope import PERIOD_COLUMN, WEEKLY, Scope


def trip_mix(trips: DataFrame, scope: Scope = WEEKLY) -> DataFrame:
    """Return trips, riders and trip share by payment type. Adds the chart stacking order unless grouped by market."""
    mix = (
        scope.apply(trips, "trip_date")
        .groupBy(*scope.keys, "trip_payment_type")
        .agg(F.count("*").alias("trips"), distinct_count("user_id").alias("users"))
        .withColumn("total_trips", group_total("trips", scope.keys))
        .withColumn("trip_share", safe_divide("trips", "total_trips"))
    )
    return (
        mix
        if scope.by_market
        else mix.withColumn(
            "type_order", position_in("trip_payment_type", PAYMENT_TYPES)
        )
    )


def aggregate_rider_periods(trips: DataFrame, scope: Scope = WEEKLY) -> DataFrame:
    """Aggregate to one row per rider and period, with the trip count and the first trip's ``time_since_*`` values.

    Those values depend only on the trip date and on whether it is the rider's first trip of the day
    (``time_since_last_trip`` is not 0). The sort key therefore fits in one integer, which allows a hash aggregate.
    If the input already has a ``trips`` count, as rider days do, it is summed instead of counting rows.
    """
    sort_key = F.unix_date("trip_date") * 2 + F.col("time_since_last_trip").eqNullSafe(
        0
    ).cast("int")
    return (
        scope.apply(trips, "trip_date")
        .groupBy(*scope.keys, "user_id")
        .agg(
            (F.sum("trips") if "trips" in trips.columns else F.count("*")).alias(
                "trips"
            ),
            *[
                F.min_by(name, sort_key).alias(name)
                for name in ("time_since_join", "time_since_last_trip")
            ],
        )
    )


def recency_segments(
    trips: DataFrame,
    scope: Scope = WEEKLY,
    new_days: int = NEW_RIDER_DAYS,
    lapse_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Count trips by lifecycle segment. All of a rider's trips in a period take the segment of the first one."""
    return (
        aggregate_rider_periods(trips, scope)
        .groupBy(
            *scope.keys, lifecycle_segment(new_days, lapse_days).alias("trip_type")
        )
        .agg(F.sum("trips").alias("trips"))
    )


def usage_all_grains(trips: DataFrame) -> DataFrame:
    """Aggregate trips, exact distinct riders and revenue components at every grain, per market and overall.

    Each rider is counted on their first ride day of a period. This makes rider counts additive, so the
    eight rollups can use one small pre-aggregate by market and day instead of the trip-level data.
    """
    rider_days = trips.groupBy("user_id", "market", "trip_date").agg(
        F.count("*").alias("trips"), *sum_revenue_parts()
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("trips", *REVENUE_PARTS)]
    rider_window = Window.partitionBy("user_id").orderBy("trip_date", "market")
    rider_market_window = Window.partitionBy("user_id", "market").orderBy("trip_date")

    def count_first_rides_by_grain(prev_date_col: str) -> Column:
        """Map each grain to the number of riders with no earlier ride in the same period."""
        counts = [
            F.count("*")
            - F.count_if(F.col(prev_date_col) >= floor_period("trip_date", g))
            for g in GRAINS
        ]
        return F.map_from_arrays(F.lit(list(GRAINS)), F.array(*counts))

    daily_totals = (
        rider_days.withColumn("anywhere", F.lag("trip_date").over(rider_window))
        .withColumn("in_market", F.lag("trip_date").over(rider_market_window))
        .groupBy("market", "trip_date")
        .agg(
            *sum_exprs,
            count_first_rides_by_grain("anywhere").alias("anywhere"),
            count_first_rides_by_grain("in_market").alias("in_market"),
        )
    )
    all_markets = F.col("all_markets")
    rider_count = F.when(all_markets, F.col("anywhere")).otherwise(F.col("in_market"))[
        F.col("grain")
    ]
    return (
        daily_totals.select("*", explode_periods("trip_date"))
        .withColumn("all_markets", F.explode(F.lit([False, True])))
        .groupBy(
            "grain",
            PERIOD_COLUMN,
            "all_markets",
            F.when(~all_markets, F.col("market")).alias("market"),
        )
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(rider_count).alias("riders"),
            *[sum_dollars(name).alias(name) for name in REVENUE_PARTS],
        )
    )


def hour_of_week_profile(trips: DataFrame) -> DataFrame:
    """Count trips and riders by market, weekday and hour, with each hour's share of the market's trips."""
    return (
        trips.groupBy("market", "start_day", "start_hour")
        .agg(F.count("*").alias("trips"), distinct_count("user_id").alias("riders"))
        .withColumn(
            "trip_share", safe_divide("trips", group_total("trips", ["market"]))
        )
    )


def home_away_flows(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate monthly trips by home market and start market, with their share of the start market's trips."""
    rider_totals = trips.groupBy(
        "user_id", "trip_month", F.col("market").alias("trip_market")
    ).agg(F.count("*").alias("trips"), F.sum(amount_paid()).alias("collected"))
    return (
        join_null_safe(
            rider_totals,
            users.select("user_id", F.col("market").alias("home_market")),
            ["user_id"],
            "left",
        )
        .groupBy("trip_month", "home_market", "trip_market")
        .agg(
            F.sum("trips").alias("trips"),
            F.count("*").alias("riders"),
            sum_dollars("collected").alias("collected"),
        )
        .withColumn(
            "trip_share",
            safe_divide("trips", group_total("trips", ["trip_month", "trip_market"])),
        )
    )

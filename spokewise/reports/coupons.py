"""Coupon reports: redemptions by rider segment and repeat rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.curation.trips import trip_order
from spokewise.functions.labels import LAPSE_DAYS, has_coupon, lifecycle_segment
from spokewise.functions.measures import (
    amount_paid,
    distinct_count,
    sum_dollars,
    safe_divide,
)
from spokewise.functions.periods import floor_period, start_of_day
from spokewise.operators.joins import scalar_aggregate
from spokewise.operators.ranking import (
    first_per_key,
    filter_since,
    filter_latest_period,
    with_dense_rank,
)
from spokewise.operators.windows import group_total
from spokewise.reports.scope import PERIOD_COLUMN, WEEKLY, Scope


def get_latest_coupon_period(trips: DataFrame, scope: Scope = WEEKLY) -> date | None:
    """Return the start date of the latest period with a coupon trip in the selected markets."""
    return (
        scope.select(trips.filter(has_coupon()))
        .agg(floor_period(F.max("trip_time"), scope.grain))
        .first()[0]
    )


def filter_coupon_trips(
    trips: DataFrame, scope: Scope = WEEKLY, period: date | None = None
) -> DataFrame:
    """Return coupon trips in the selected markets for the period starting on ``period``.

    Defaults to the period given by ``get_latest_coupon_period``. The same period applies to all selected
    markets, so a market with no redemptions in that period has no rows.
    """
    coupon_trips = scope.apply(trips.filter(has_coupon()), "trip_date")
    if period is None:
        return filter_latest_period(coupon_trips, "trip_date", scope.grain)
    return filter_since(coupon_trips, "trip_time", start_of_day(period)).filter(
        F.col(PERIOD_COLUMN) == period
    )


def count_redemptions(
    trips: DataFrame, scope: Scope = WEEKLY, period: date | None = None
) -> DataFrame:
    """Count redemptions and distinct users from ``filter_coupon_trips`` by coupon and the trip's lifecycle segment."""
    return (
        filter_coupon_trips(trips, scope, period)
        .groupBy(*scope.keys, "coupon_name", lifecycle_segment().alias("trip_type"))
        .agg(
            F.count("*").alias("coupons_used"),
            distinct_count("user_id").alias("unique_users"),
        )
    )


def coupon_usage(
    trips: DataFrame, scope: Scope = WEEKLY, period: date | None = None
) -> DataFrame:
    """Add per-coupon totals to ``count_redemptions``. Unless grouped by market, rank coupons from least to most used."""
    coupon_total = group_total("coupons_used", [*scope.series, "coupon_name"])
    usage = count_redemptions(trips, scope, period).withColumn(
        "total_coupons", coupon_total
    )
    return (
        usage
        if scope.by_market
        else with_dense_rank(usage, "coupon_order", ["total_coupons", "coupon_name"])
    )


def coupon_riders(
    trips: DataFrame, scope: Scope = WEEKLY, period: date | None = None
) -> DataFrame:
    """Sum each coupon's riders across segments for the stacked bar chart. A rider in two segments counts twice."""
    grouped = count_redemptions(trips, scope, period).groupBy(
        *scope.series, "coupon_name"
    )
    return grouped.agg(F.sum("unique_users").alias("riders"))


def coupon_repeat_rate(
    trips: DataFrame, trip_log: DataFrame | None = None, days: int = LAPSE_DAYS
) -> DataFrame:
    """Compute the repeat rate and revenue within ``days`` days of a rider's first trip, by that trip's month and coupon.

    A null ``coupon_name`` groups riders whose first trip had no coupon. Trips on the first day do not count as
    repeats, and riders observed for fewer than ``days`` days are excluded. ``trip_log`` optionally provides
    the same trips before deduplication, which is sufficient to find each rider's first trip.
    """
    trip_log = trips if trip_log is None else trip_log
    has_id = F.col("user_id").isNotNull()
    eligible = trip_log.filter(
        has_id
        & (
            F.col("trip_date")
            <= scalar_aggregate(trip_log, F.date_sub(F.max("trip_date"), days))
        )
    )
    first_trips = first_per_key(eligible, ["user_id"], trip_order()).select(
        "user_id",
        "trip_month",
        F.col("trip_date").alias("first_date"),
        F.when(has_coupon(), F.col("coupon_name")).alias("coupon_name"),
        "coupon_amount",
    )
    daily_payments = (
        trips.filter(has_id)
        .groupBy("user_id", "trip_date")
        .agg(F.sum(amount_paid()).alias("paid"))
    )
    in_repeat_window = F.datediff("trip_date", "first_date").between(1, days)
    return (
        first_trips.join(daily_payments, "user_id")
        .groupBy(*first_trips.columns)
        .agg(
            F.max(in_repeat_window).alias("returned"),
            F.sum(F.when(in_repeat_window, F.col("paid"))).alias("paid"),
        )
        .groupBy("trip_month", "coupon_name")
        .agg(
            F.count("*").alias("riders"),
            F.count_if("returned").alias("repeat_riders"),
            safe_divide(F.count_if("returned"), F.count("*")).alias("repeat_rate"),
            sum_dollars("coupon_amount").alias("coupon_cost"),
            sum_dollars("paid").alias("later_revenue"),
        )
    )

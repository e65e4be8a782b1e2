"""Signup cohort reports: retention, trip frequency and lifetime value.

A cohort is the registered users of one signup period, filtered by home market. Their trips count regardless
of location. Trips are aggregated per user before the join to users, so shared accounts do not cause join skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.curation.trips import REPORTING_YEAR
from spokewise.functions.measures import (
    amount_paid,
    distinct_count,
    safe_divide,
    sum_or_zero,
)
from spokewise.functions.periods import (
    GRAINS,
    explode_periods,
    floor_period,
    start_of_day,
    months_between,
    weeks_between,
)
from spokewise.operators.joins import join_null_safe, scalar_aggregate
from spokewise.operators.reshape import fill_calendar, union_by_name
from spokewise.operators.windows import group_total, running_total
from spokewise.reports.scope import PERIOD_COLUMN, WEEKLY, Scope

FIRST_COHORT_DAY = date(REPORTING_YEAR, 1, 1)
# Chart axis limits: periods since signup, and trips per user.
CHART_OFFSETS = 13
CHART_TRIPS = 20


def get_cohort_members(users: DataFrame, since: date = FIRST_COHORT_DAY) -> DataFrame:
    """Return registered users who downloaded the app on or after ``since``."""
    return users.filter(
        (F.col("has_registered") == 1) & (F.col("download_date") >= start_of_day(since))
    )


def cohort_retention(
    users: DataFrame,
    trips: DataFrame,
    scope: Scope = WEEKLY,
    since: date = FIRST_COHORT_DAY,
    horizon: int | None = None,
) -> DataFrame:
    """Compute the share of each cohort that rides ``period_offset`` periods after signup, up to ``horizon``.

    Offsets are in months for monthly cohorts, and otherwise in weeks from the member's own signup week.
    Cohort sizes include members who never rode. Offsets with no riders are omitted.
    """
    members = scope.select(get_cohort_members(users, since))
    return _compute_retention(
        members, trips, scope.series, [scope.grain], horizon
    ).drop("grain")


def retention_all_grains(
    users: DataFrame,
    trips: DataFrame,
    since: date = FIRST_COHORT_DAY,
    horizon: int | None = CHART_OFFSETS,
) -> DataFrame:
    """Compute ``cohort_retention`` across all mapped markets at every grain, in one pass over the trips."""
    return _compute_retention(
        WEEKLY.select(get_cohort_members(users, since)), trips, [], GRAINS, horizon
    )


def _compute_retention(
    members: DataFrame,
    trips: DataFrame,
    group_cols: Sequence[str],
    grains: Sequence[str],
    horizon: int | None,
) -> DataFrame:
    keys = [*group_cols, "grain", PERIOD_COLUMN]
    units = sorted({"month" if grain == "month" else "week" for grain in grains})
    active_periods = trips.select(
        "user_id", explode_periods("trip_date", units).alias("unit", "ridden")
    ).distinct()
    is_monthly = F.col("unit") == "month"
    offset = F.when(is_monthly, months_between("ridden", "join_date")).otherwise(
        weeks_between("ridden", "join_date")
    )
    rider_counts = (
        join_null_safe(members, active_periods, ["user_id"])
        .filter(offset >= 0 if horizon is None else offset.between(0, horizon))
        .select(
            *group_cols,
            explode_periods("join_date", grains),
            "unit",
            offset.alias("period_offset"),
        )
        .filter((F.col("grain") == "month") == is_monthly)
        .groupBy(*keys, "period_offset")
        .agg(F.count("*").alias("riders"))
    )
    sizes = (
        members.select(*group_cols, explode_periods("join_date", grains))
        .groupBy(*keys)
        .agg(F.count("*").alias("users"))
    )
    return join_null_safe(rider_counts, sizes, keys).withColumn(
        "cohort_conversion", safe_divide("riders", "users")
    )


def add_order_counts(members: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``orders``, each member's distinct order count, or null for members who never rode."""
    order_counts = trips.groupBy("user_id").agg(
        distinct_count("order_id").alias("orders")
    )
    return join_null_safe(members, order_counts, ["user_id"], "left")


def trip_distribution(
    users: DataFrame,
    trips: DataFrame,
    scope: Scope = WEEKLY,
    since: date = FIRST_COHORT_DAY,
    horizon: int | None = None,
    zero_bucket: bool = False,
) -> DataFrame:
    """Compute a histogram of distinct orders per member for each cohort, up to ``horizon`` orders.

    Bucket 1 means "at most one trip": it includes members who never rode, unless ``zero_bucket``
    puts them in bucket 0. Shares are computed before the horizon is applied.
    """
    members = scope.apply(get_cohort_members(users, since), "join_date")
    histogram = (
        add_order_counts(members, trips)
        .groupBy(
            *scope.keys,
            F.coalesce("orders", F.lit(0 if zero_bucket else 1)).alias("total_trips"),
        )
        .agg(F.count("*").alias("riders"))
        .withColumn("total_riders", group_total("riders", scope.keys))
        .withColumn("percent_riders", safe_divide("riders", "total_riders"))
    )
    return (
        histogram
        if horizon is None
        else histogram.filter(F.col("total_trips") <= horizon)
    )


def cohort_lifetime_value(
    users: DataFrame,
    trips: DataFrame,
    passes: DataFrame,
    since: date = FIRST_COHORT_DAY,
) -> DataFrame:
    """Compute trip revenue, pass revenue and cumulative revenue per member by home market and monthly cohort.

    Every cohort has a row for each month from its signup month through the month of the latest trip.
    """
    cohort_keys = ["market", "start_month"]
    revenue_aggs = [
        sum_or_zero(name).alias(name) for name in ("trip_revenue", "pass_revenue")
    ]
    members = get_cohort_members(users, since).select("user_id", *cohort_keys)
    user_revenue = (
        union_by_name(
            trips.select(
                "user_id",
                F.col("trip_month").alias("month"),
                amount_paid().alias("trip_revenue"),
            ),
            passes.select(
                "user_id",
                F.col("pay_month").alias("month"),
                F.col("money").alias("pass_revenue"),
            ),
        )
        .groupBy("user_id", "month")
        .agg(*revenue_aggs)
    )
    monthly = (
        union_by_name(
            members.withColumns({"month": F.col("start_month"), "joined": F.lit(1)}),
            join_null_safe(members, user_revenue, ["user_id"]).filter(
                F.col("month") >= F.col("start_month")
            ),
        )
        .groupBy(*cohort_keys, "month")
        .agg(sum_or_zero("joined").alias("joined"), *revenue_aggs)
    )
    cohort_size = running_total("joined", cohort_keys, "month")
    cumulative_revenue = running_total(
        F.col("trip_revenue") + F.col("pass_revenue"), cohort_keys, "month"
    )
    last_month = scalar_aggregate(trips, floor_period(F.max("trip_time"), "month"))
    return fill_calendar(monthly, cohort_keys, "month", "month", last_month).select(
        *cohort_keys,
        months_between("month", "start_month").alias("month_offset"),
        cohort_size.alias("users"),
        F.col("trip_revenue").cast("double"),
        F.col("pass_revenue").cast("double"),
        safe_divide(cumulative_revenue, cohort_size).alias("value_per_user"),
    )

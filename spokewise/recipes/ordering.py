"""Recipes for sorting and window functions: latest records, running and group totals, ranks and horizons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.curation.tables import Curated
from spokewise.curation.trips import with_previous_trip
from spokewise.curation.users import get_latest_records
from spokewise.functions.labels import PAYMENT_TYPES, has_coupon, position_in
from spokewise.functions.measures import distinct_count
from spokewise.operators import ranking, windows
from spokewise.reports import cohorts
from spokewise.reports.heatmaps import RECENT_TRIP_LIMIT


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest raw record for each account."""
    return get_latest_records(Curated.in_folder(spark, folder).extracts.users())


def lag_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip with the rider's previous trip time and the gap in days."""
    tables = Curated.in_folder(spark, folder)
    gap_days = F.datediff("trip_date", F.to_date("previous_time")).alias(
        "time_since_last_trip"
    )
    lagged = with_previous_trip(tables.rides, tables.trip_log)
    return lagged.select("order_id", "user_id", "trip_time", "previous_time", gap_days)


def partition_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily trip counts with the total for each week."""
    daily = (
        Curated.in_folder(spark, folder)
        .rides.groupBy("trip_week", "trip_date")
        .agg(F.count("*").alias("trips"))
    )
    return daily.withColumn("week_trips", windows.group_total("trips", ["trip_week"]))


def partition_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per pass type with the monthly total across all pass types."""
    records = Curated.in_folder(spark, folder).pass_records
    sales = records.groupBy("pay_month", "pass_type").agg(
        F.sum("money").alias("revenue")
    )
    month_revenue = (
        windows.group_total("revenue", ["pay_month"])
        .cast("double")
        .alias("month_revenue")
    )
    return sales.select(
        "pay_month", "pass_type", F.col("revenue").cast("double"), month_revenue
    )


def partition_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Count weekly distinct riders by payment type and overall. The counts are not additive across types."""
    trips = Curated.in_folder(spark, folder).trip_log
    by_type = trips.groupBy("trip_week", "trip_payment_type").agg(
        distinct_count("user_id").alias("riders")
    )
    by_week = trips.groupBy("trip_week").agg(
        distinct_count("user_id").alias("week_riders")
    )
    return by_type.join(by_week, "trip_week")


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly running total of registered users per home market."""
    users = Curated.in_folder(spark, folder).users.filter(
        F.col("start_week").isNotNull()
    )
    weekly = users.groupBy("market", "start_week").agg(
        F.sum("has_registered").alias("registrations")
    )
    return weekly.withColumn(
        "registered_users",
        windows.running_total("registrations", ["market"], "start_week"),
    )


def latest_period(spark: SparkSession, folder: str) -> DataFrame:
    """Count month-to-date trips per market for the latest month."""
    latest = ranking.filter_latest_period(
        Curated.in_folder(spark, folder).located_rides, "trip_date", "month"
    )
    return latest.groupBy("market", "trip_month").agg(F.count("*").alias("trips"))


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sort accounts by download time descending, with nulls last."""
    accounts = Curated.in_folder(spark, folder).accounts.select(
        "user_id", "download_date"
    )
    return accounts.orderBy(
        F.desc_nulls_last("download_date"), F.asc_nulls_last("user_id")
    )


def top_n_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 10,000 trips overall, including ties at the cutoff."""
    rides = Curated.in_folder(spark, folder).rides
    return ranking.latest_with_ties(rides, "trip_time", RECENT_TRIP_LIMIT).select(
        "order_id", "trip_time"
    )


def order_fixed_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Count the year's trips by payment type, sorted in chart stacking order."""
    by_type = (
        Curated.in_folder(spark, folder)
        .rides.groupBy("trip_payment_type")
        .agg(F.count("*").alias("trips"))
    )
    return by_type.withColumn(
        "type_order", position_in("trip_payment_type", PAYMENT_TYPES)
    ).orderBy("type_order")


def order_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the year's coupons from least to most used."""
    coupon_trips = Curated.in_folder(spark, folder).rides.filter(has_coupon())
    usage_counts = coupon_trips.groupBy("coupon_name").agg(F.count("*").alias("uses"))
    return ranking.with_dense_rank(
        usage_counts, "coupon_order", ["uses", "coupon_name"]
    )


def cap_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention up to the chart horizon. The horizon does not affect cohort sizes or rates."""
    tables = Curated.in_folder(spark, folder)
    return cohorts.cohort_retention(
        tables.users, tables.trip_log, horizon=cohorts.CHART_OFFSETS
    )

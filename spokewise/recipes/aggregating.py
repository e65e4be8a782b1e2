"""Recipes for grouped aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.curation.tables import Curated
from spokewise.functions.labels import has_coupon, lifecycle_segment
from spokewise.functions.measures import COMPLAINT_GRADES, distinct_count, sum_dollars
from spokewise.reports.usage import aggregate_rider_periods


def agg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per day."""
    return (
        Curated.in_folder(spark, folder)
        .rides.groupBy("trip_date")
        .agg(F.count("*").alias("trips"))
    )


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum wallet, credit and direct payments per month."""
    sums = [
        sum_dollars(name).alias(name)
        for name in ("balance", "credit_balance", "receipts")
    ]
    return Curated.in_folder(spark, folder).rides.groupBy("trip_month").agg(*sums)


def agg_sum_if(spark: SparkSession, folder: str) -> DataFrame:
    """Sum refunds and the list price of coupon trips per month."""
    refunds = sum_dollars("receipts", where=F.col("receipts") < 0).alias("refunds")
    coupon_trip_price = sum_dollars("price", where=has_coupon()).alias(
        "coupon_trip_price"
    )
    return (
        Curated.in_folder(spark, folder)
        .rides.groupBy("trip_month")
        .agg(refunds, coupon_trip_price)
    )


def agg_count_if(spark: SparkSession, folder: str) -> DataFrame:
    """Count ratings and complaints per day."""
    complaints = F.count_if(F.col("grade").isin(*COMPLAINT_GRADES)).alias("complaints")
    ratings = Curated.in_folder(spark, folder).ratings
    return ratings.groupBy("feedback_date").agg(
        F.count("*").alias("ratings"), complaints
    )


def agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct riders per month, treating all null user IDs as one rider."""
    trips = Curated.in_folder(spark, folder).trip_log
    return trips.groupBy("trip_month").agg(distinct_count("user_id").alias("riders"))


def agg_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and latest trip times and the highest trip price per market."""
    time_bounds = [
        F.min("trip_time").alias("first_trip"),
        F.max("trip_time").alias("latest_trip"),
    ]
    trips = Curated.in_folder(spark, folder).located_log
    return trips.groupBy("market").agg(*time_bounds, F.max("price").alias("top_price"))


def agg_first_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rider's first lifecycle segment for each week in which they rode in a mapped market."""
    rider_weeks = aggregate_rider_periods(Curated.in_folder(spark, folder).trips)
    return rider_weeks.select(
        "time_dimension", "user_id", lifecycle_segment().alias("trip_type"), "trips"
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw trip rows for all years, deduplicated across overlapping extracts."""
    return Curated.in_folder(spark, folder).extracts.trips().distinct()


def agg_two_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and maximum number of trips per rider for each week."""
    per_rider = (
        Curated.in_folder(spark, folder)
        .rides.groupBy("trip_week", "user_id")
        .agg(F.count("*").alias("trips"))
    )
    return per_rider.groupBy("trip_week").agg(
        F.avg("trips").alias("mean_trips"), F.max("trips").alias("most_trips")
    )

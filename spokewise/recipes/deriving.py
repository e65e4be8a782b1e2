"""Recipes for derived columns: flags, labels, dates and ratios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.curation.tables import Curated
from spokewise.functions import labels, periods
from spokewise.functions.formats import format_count, format_dollars, format_percent
from spokewise.functions.measures import (
    amount_paid,
    sum_dollars,
    null_to_zero,
    safe_divide,
    sum_or_zero,
)
from spokewise.sources.queries import read_trips_csv


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trip's collected amount and waived amount (list price minus payments and coupons)."""
    return (
        Curated.in_folder(spark, folder)
        .rides.withColumn("collected", amount_paid())
        .withColumn(
            "waived",
            null_to_zero("price") - F.col("collected") - null_to_zero("coupon_amount"),
        )
        .select(
            "order_id",
            F.col("collected").cast("double"),
            F.col("waived").cast("double"),
        )
    )


def select_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Count signups per day, week, month and year."""
    signups = Curated.in_folder(spark, folder).accounts.select(
        periods.explode_periods("join_date")
    )
    return signups.groupBy(*signups.columns).agg(F.count("*").alias("downloads"))


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amounts and renewal status of each pass record, with nulls filled with 0."""
    records = Curated.in_folder(spark, folder).pass_records
    return records.select(
        "user_id", "price", "discount_price", "money", "autorenew_status"
    )


def conditional_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each account has ridden and whether it has a card on file, preserving nulls."""
    accounts = Curated.in_folder(spark, folder).accounts
    return accounts.select(
        "user_id", "has_trip", labels.yes_no(F.col("has_cc") == 1).alias("card_on_file")
    )


def classify_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by payment method and derived payment type."""
    rides = Curated.in_folder(spark, folder).rides
    return rides.groupBy("payment_method", "trip_payment_type").agg(
        F.count("*").alias("trips")
    )


def classify_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Label each trip with the rider's lifecycle segment at the time of the trip."""
    trips = Curated.in_folder(spark, folder).trips
    return trips.select(
        "order_id",
        "user_id",
        "trip_time",
        labels.lifecycle_segment().alias("trip_type"),
    )


def decode_renewal_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count pass records per renewal status code, with the status name where one is defined."""
    status_name = labels.decode("autorenew_status", labels.RENEWAL_STATUSES).alias(
        "status_name"
    )
    records = Curated.in_folder(spark, folder).pass_records
    return records.groupBy("autorenew_status", status_name).agg(
        F.count("*").alias("records")
    )


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse trip start times from the CSV extracts, whose timestamp format varies by file."""
    return read_trips_csv(spark, folder).select("record_id", "local_time")


def to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start, end and payment dates of each pass."""
    return Curated.in_folder(spark, folder).pass_records.select(
        "user_id", "start_date", "end_date", "pay_date"
    )


def floor_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's weekly, monthly and yearly cohort."""
    return Curated.in_folder(spark, folder).accounts.select(
        "user_id", "start_week", "start_month", "start_year"
    )


def ceil_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start of each account's first full week."""
    accounts = Curated.in_folder(spark, folder).accounts
    return accounts.select(
        "user_id", periods.ceil_week("download_date").alias("first_whole_week")
    )


def shift_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's local download time and the end of its first week."""
    first_week_end = periods.shift_time(
        "download_date", days=labels.NEW_RIDER_DAYS
    ).alias("first_week_over")
    return Curated.in_folder(spark, folder).accounts.select(
        "user_id", "download_date", first_week_end
    )


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by ISO week, weekday and start hour."""
    rides = Curated.in_folder(spark, folder).rides
    return rides.groupBy("trip_iso_week", "start_day", "start_hour").agg(
        F.count("*").alias("trips")
    )


def days_between(spark: SparkSession, folder: str) -> DataFrame:
    """Count accounts by days from signup to first trip. A reinstall can make the difference negative."""
    days_to_first_trip = F.datediff("first_trip", "join_date").alias(
        "days_to_first_trip"
    )
    return (
        Curated.in_folder(spark, folder)
        .accounts.groupBy(days_to_first_trip)
        .agg(F.count("*").alias("users"))
    )


def period_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the calendar weeks and months between each account's signup and last trip."""
    return Curated.in_folder(spark, folder).accounts.select(
        "user_id",
        periods.weeks_between("last_trip", "join_date").alias("weeks"),
        periods.months_between("last_trip", "join_date").alias("months"),
    )


def compose_label(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw pass records per pass type, including unlisted products."""
    raw_passes = Curated.in_folder(spark, folder).extracts.passes()
    return raw_passes.groupBy(labels.pass_type().alias("pass_type")).agg(
        F.count("*").alias("records")
    )


def normalize_id(spark: SparkSession, folder: str) -> DataFrame:
    """Count pass records per normalized buyer ID, both in total and with a negative raw ID."""
    raw_passes = Curated.in_folder(spark, folder).extracts.passes()
    return raw_passes.groupBy(labels.unsigned_id("user_id").alias("buyer_id")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("user_id") < 0).alias("negated_records"),
    )


def ratio_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's collected amount in total, as a share of list price and per trip."""
    return (
        Curated.in_folder(spark, folder)
        .located_rides.groupBy("market")
        .agg(
            F.count("*").alias("trips"),
            sum_dollars(amount_paid()).alias("collected"),
            safe_divide(sum_or_zero(amount_paid()), sum_dollars("price")).alias(
                "collected_share"
            ),
            safe_divide(sum_or_zero(amount_paid()), F.count("*")).alias(
                "collected_per_trip"
            ),
        )
    )


def format_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Format each market's trip count, collected amount and collected share for display."""
    return ratio_arithmetic(spark, folder).select(
        "market",
        format_count("trips").alias("trips"),
        format_dollars("collected").alias("collected"),
        format_percent("collected_share").alias("collected_share"),
    )

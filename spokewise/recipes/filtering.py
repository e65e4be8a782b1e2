"""Recipes for filtering rows and selecting columns."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.curation.tables import Curated
from spokewise.curation.trips import REPORTING_YEAR
from spokewise.functions.choices import WILDCARD, matches
from spokewise.functions.labels import has_coupon
from spokewise.functions.parsing import field_text, split_fields
from spokewise.functions.periods import in_year
from spokewise.reports.cohorts import get_cohort_members
from spokewise.reports.headline import PREVIOUS_WEEK, filter_week
from spokewise.sources.csv_records import header_column_names, read_staged_records


def strip_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Map each CSV header field to its column name by stripping the source table alias."""
    headers = (
        read_staged_records(spark, folder).select("kind", "header_line").distinct()
    )
    pairs = F.inline(
        F.arrays_zip(split_fields("header_line"), header_column_names())
    ).alias("heading", "column_name")
    return (
        headers.select("kind", pairs)
        .withColumn("heading", field_text(F.col("heading")))
        .distinct()
    )


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the key columns of the ratings table so it can be joined to the trips table."""
    ratings = Curated.in_folder(spark, folder).ratings.select(
        "id", "user_id", "orderno", "grade"
    )
    return ratings.withColumnsRenamed({"id": "rating_id", "orderno": "order_id"})


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select each account's funnel flags by their ``has_`` prefix."""
    accounts = Curated.in_folder(spark, folder).accounts
    return accounts.select("user_id", accounts.colRegex("`has_.*`"))


def filter_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts that downloaded the app in the reporting year."""
    accounts = Curated.in_folder(spark, folder).accounts
    return accounts.filter(in_year("download_date", REPORTING_YEAR)).select(
        "user_id", "download_date"
    )


def filter_between(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips counted in last week's headline KPI, with both bounds inclusive."""
    rides = Curated.in_folder(spark, folder).rides
    return filter_week(rides, "trip_time", PREVIOUS_WEEK).select(
        "order_id", "trip_time"
    )


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts that belong to a signup cohort."""
    return get_cohort_members(Curated.in_folder(spark, folder).accounts).select(
        "user_id", "join_date"
    )


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Count records for each title and content variant that maps to a listed pass product."""
    records = Curated.in_folder(spark, folder).pass_records
    return records.groupBy("pass_type", "title", "content").agg(
        F.count("*").alias("records")
    )


def filter_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips in any mapped market that were free or covered by a pass."""
    is_free_or_pass = matches("market", WILDCARD) & matches(
        "trip_payment_type", re.compile("Free|Pass")
    )
    rides = Curated.in_folder(spark, folder).located_rides
    return rides.filter(is_free_or_pass).select(
        "order_id", "market", "trip_payment_type"
    )


def filter_has_coupon(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips that used a coupon."""
    return (
        Curated.in_folder(spark, folder)
        .rides.filter(has_coupon())
        .select("order_id", "coupon_name", "coupon_amount")
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return curated users with no nulls in any column."""
    return Curated.in_folder(spark, folder).users.dropna()

"""Queries that build the curated tables from a delivery folder."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.curation.tables import Curated


def clean_market_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return one market per city, with the number of markets the sheet lists for that city."""
    return Curated.in_folder(spark, folder).markets


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each account, with cohort dates, funnel flags and home market."""
    return Curated.in_folder(spark, folder).users


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year's deduplicated trips, with calendar fields, payment type, rider history and start market."""
    return Curated.in_folder(spark, folder).trips


def clean_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records for known pass products, with the buyer's home market."""
    return Curated.in_folder(spark, folder).passes


def clean_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rating, with its date and its author's home market."""
    return Curated.in_folder(spark, folder).feedback

"""Read typed extracts from the CSV records in a delivery folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.sources import csv_records
from spokewise.sources.csv_records import CsvDelivery, CsvExtract, read_staged_records


def read_users_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed account records, matching columns by header name."""
    return _read(spark, folder, csv_records.USERS)


def read_trips_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read quarterly and recent trip records into one table, normalizing column layouts and timestamp formats."""
    return _read(spark, folder, csv_records.TRIPS)


def read_passes_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read pass records, with separate columns for renewal status and record status."""
    return _read(spark, folder, csv_records.PASSES)


def read_feedback_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read ratings, whose comments may contain commas, quotes and line breaks."""
    return _read(spark, folder, csv_records.FEEDBACK)


def _read(spark: SparkSession, folder: str, extract: CsvExtract) -> DataFrame:
    return CsvDelivery(
        read_staged_records(spark, folder).filter(F.col("kind").isin(*extract.kinds))
    ).read(extract)

"""Recipes for writing tables and reading them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.reshape import union_by_name
from spokewise.plans import exports
from spokewise.plans.refresh import refresh_snapshot
from spokewise.plans.snapshot import TRIPS
from spokewise.reports.queries import trip_mix_by_market
from spokewise.sources.extracts import ParquetExtracts
from spokewise.sources.store import Store


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write a snapshot and return row counts per table, with trips broken down by monthly partition."""
    snapshot = refresh_snapshot(
        ParquetExtracts.in_folder(spark, folder), Store.scratch(spark, "snapshot")
    )
    combined = union_by_name(
        *[
            table.withColumn("table_name", F.lit(name))
            for name, table in snapshot.tables.items()
        ]
    )
    return combined.groupBy("table_name", TRIPS.partition_by).agg(
        F.count("*").alias("row_count")
    )


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write a snapshot and read back its trips table, preserving column types."""
    return refresh_snapshot(
        ParquetExtracts.in_folder(spark, folder), Store.scratch(spark, "snapshot")
    ).trips


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the weekly trip mix per market to CSV and read it back."""
    store = Store.scratch(spark, "downloads")
    with store.commit() as staging:
        exports.export_report(staging, "trip_mix", trip_mix_by_market(spark, folder))
    return store.current().read(exports.get_export_table("trip_mix"))

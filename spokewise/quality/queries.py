"""Data quality checks that run on a delivery folder."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.curation.tables import Curated
from spokewise.quality import accounting, csv_checks, reconciliation, volume
from spokewise.sources.csv_records import CsvDelivery, read_staged_records
from spokewise.sources.extracts import ParquetExtracts
from spokewise.sources.store import Store


def refresh_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count the refresh's input rows by outcome (kept, or the reason dropped) and quarantine the dropped rows."""
    return accounting.reconcile_row_counts(
        ParquetExtracts.in_folder(spark, folder), Store.scratch(spark, "quarantine")
    )


def unmapped_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cities missing from the market sheet."""
    tables = Curated.in_folder(spark, folder)
    return reconciliation.unmapped_cities(tables.accounts, tables.rides, tables.markets)


def trip_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a market's trip volume is far above or below its day-of-week baseline."""
    tables = Curated.in_folder(spark, folder)
    return volume.trip_volume_alerts(tables.located_rides, tables.trip_log)


def conflicting_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that are counted more than once because they were restated."""
    return reconciliation.conflicting_orders(Curated.in_folder(spark, folder).trip_log)


def user_summary_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users whose reported trip summary does not match the trip extracts."""
    tables = Curated.in_folder(spark, folder)
    return reconciliation.user_summary_mismatches(tables.accounts, tables.trip_log)


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the missing, extra and duplicate columns in each delivered CSV file."""
    return csv_checks.detect_header_drift(read_staged_records(spark, folder))


def csv_parse_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Report every CSV value and record that does not match the declared schema, and quarantine those records."""
    with Store.scratch(spark, "quarantine").commit() as draft:
        faulty_records = csv_checks.quarantine_faulty_records(
            draft, CsvDelivery(read_staged_records(spark, folder))
        )
    return csv_checks.explode_problems(faulty_records)

"""Streaming jobs for trip ingestion and hourly metrics per market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokewise.curation.trips import REPORTING_YEAR
from spokewise.functions.measures import amount_paid, distinct_count, sum_dollars
from spokewise.functions.periods import floor_hour
from spokewise.operators.joins import join_null_safe
from spokewise.plans.landing import (
    LANDED_TRIPS,
    collect_distinct_dates,
    land_trips,
    read_trips_for_dates,
)
from spokewise.plans.merging import KeyedTable, partition_by_period
from spokewise.sources.store import Transaction, Store
from spokewise.streaming.runner import build_store_writer

MARKET_HOURS = KeyedTable(
    "market_hours", ("market", "hour_start"), partition_by_period("hour_start", "month")
)


def ingest_trips(
    raw_trips: DataFrame, markets: DataFrame, store: Store, year: int = REPORTING_YEAR
) -> DataStreamWriter:
    """Append deduplicated trips from ``year`` to ``LANDED_TRIPS``, enriched with market and payment type."""

    def process_batch(txn: Transaction, trips: DataFrame) -> None:
        land_trips(txn, trips, markets, year)

    return build_store_writer(store, process_batch, trips=raw_trips)


def market_hours(
    raw_trips: DataFrame, markets: DataFrame, store: Store, year: int = REPORTING_YEAR
) -> DataStreamWriter:
    """Upsert the trip count, distinct rider count and amount collected per market and hour into ``MARKET_HOURS``.

    Exact distinct counts are not additive, so hours with new trips are recomputed from the landed trips.
    """
    keys = MARKET_HOURS.keys

    def with_hour(trips: DataFrame) -> DataFrame:
        return trips.withColumn("hour_start", floor_hour("trip_time"))

    def process_batch(txn: Transaction, trips: DataFrame) -> None:
        trips_to_aggregate = with_hour(land_trips(txn, trips, markets, year))
        if txn.has(MARKET_HOURS.table):
            same_day_trips = with_hour(
                read_trips_for_dates(
                    txn, LANDED_TRIPS, collect_distinct_dates(trips_to_aggregate)
                )
            )
            trips_to_aggregate = join_null_safe(
                same_day_trips,
                trips_to_aggregate.select(*keys).distinct(),
                keys,
                "left_semi",
            )
        hourly_metrics = trips_to_aggregate.groupBy(*keys).agg(
            F.count("*").alias("trips"),
            distinct_count("user_id").alias("riders"),
            sum_dollars(amount_paid()).alias("collected"),
        )
        MARKET_HOURS.upsert(txn, hourly_metrics)

    return build_store_writer(store, process_batch, trips=raw_trips)

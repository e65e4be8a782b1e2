"""Exactly-once trip ingestion that deduplicates across repeated and late-arriving extracts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.curation.markets import attach_market
from spokewise.curation.trips import (
    DEDUP_COLUMNS,
    REPORTING_YEAR,
    enrich_trips,
    filter_trips_by_year,
)
from spokewise.sources.store import Transaction, Table, Version

LANDED_TRIPS = Table("landed_trips", partition_by="trip_month")


def collect_distinct_dates(df: DataFrame, time_col: str = "trip_date") -> list[date]:
    """Collect the distinct dates of a DataFrame that is already filtered to the reporting year."""
    return [day for (day,) in df.select(F.to_date(time_col)).distinct().collect()]


def read_trips_for_dates(
    version: Version, table: Table, dates: Collection[date]
) -> DataFrame:
    """Read the stored trips for ``dates``, pruning other month partitions and skipping other days by file statistics."""
    months = {day.replace(day=1).isoformat() for day in dates}
    return version.read(table, months).filter(F.col("trip_date").isin(list(dates)))


def land_trips(
    draft: Transaction,
    raw_trips: DataFrame,
    markets: DataFrame | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Append the trips of ``year`` that are not yet in ``LANDED_TRIPS``, and return the written rows.

    The market is attached if ``markets`` is given. Every trip is stored with a digest, so deduplication reads only
    that column, and only for the dates in the incoming batch.
    """
    batch_df = filter_trips_by_year(raw_trips, year)
    new_trips = batch_df.distinct().withColumn("trip_digest", _trip_digest())
    if draft.has(LANDED_TRIPS):
        existing_df = read_trips_for_dates(
            draft, LANDED_TRIPS, collect_distinct_dates(batch_df, "trip_time")
        ).select("trip_digest")
        # Semi-join on the batch's digests first: if they can be broadcast, the stored table is not shuffled.
        duplicates_df = existing_df.join(
            batch_df.select(_trip_digest().alias("trip_digest")).distinct(),
            "trip_digest",
            "left_semi",
        )
        new_trips = new_trips.join(duplicates_df, "trip_digest", "left_anti")
    derived_cols = (
        "trip_date",
        "trip_week",
        "trip_month",
        "trip_payment_type",
        "trip_digest",
    )
    new_trips = enrich_trips(new_trips).select(*DEDUP_COLUMNS, *derived_cols)
    if markets is not None:
        new_trips = attach_market(new_trips, markets, "start_city")
    return draft.append(
        LANDED_TRIPS, new_trips.sortWithinPartitions("trip_month", "trip_date")
    )


def read_landed_trips(version: Version) -> DataFrame:
    """Read all trips landed so far."""
    return version.read(LANDED_TRIPS).drop(LANDED_TRIPS.partition_by, "trip_digest")


def _trip_digest() -> Column:
    """Return a 128-bit digest of a trip's ``DEDUP_COLUMNS``. Spark's hash skips nulls, so null flags are hashed too."""
    hash_inputs = [expr for name in DEDUP_COLUMNS for expr in (F.isnull(name), name)]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("forward"),
        F.xxhash64(*reversed(hash_inputs)).alias("backward"),
    )

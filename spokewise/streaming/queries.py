"""Entry points that run each streaming job over all files in an input folder and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.curation.tables import Curated
from spokewise.plans.landing import read_landed_trips
from spokewise.plans.snapshot import TOPLINE
from spokewise.sources import schemas
from spokewise.sources.extracts import Locations
from spokewise.sources.store import Store
from spokewise.streaming import complaints, figures, riders, trips
from spokewise.streaming.runner import run_available_now, read_parquet_stream


def stream_trip_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and return deduplicated trips, enriched with market and payment type."""
    store = Store.scratch(spark, "ingest")
    run_available_now(
        trips.ingest_trips(
            _read_trip_stream(spark, folder),
            Curated.in_folder(spark, folder).markets,
            store,
        )
    )
    return read_landed_trips(store.current())


def stream_market_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip count, distinct rider count and amount collected per market and hour."""
    store = Store.scratch(spark, "hours")
    run_available_now(
        trips.market_hours(
            _read_trip_stream(spark, folder),
            Curated.in_folder(spark, folder).markets,
            store,
        )
    )
    return trips.MARKET_HOURS.read(store.current())


def stream_rider_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rider's latest trip and lifecycle segment."""
    store = Store.scratch(spark, "recency")
    run_available_now(
        riders.rider_recency(
            _read_trip_stream(spark, folder),
            Curated.in_folder(spark, folder).accounts,
            store,
        )
    )
    return riders.RIDER_RECENCY.read(store.current())


def stream_ride_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rider's trips grouped into sessions."""
    store = Store.scratch(spark, "sessions")
    run_available_now(riders.ride_sessions(_read_trip_stream(spark, folder), store))
    return riders.read_ride_sessions(store.current())


def stream_topline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine topline metrics."""
    store = Store.scratch(spark, "topline")
    paths = Locations.in_folder(folder)
    users = read_parquet_stream(spark, paths.users, schemas.USERS)
    passes = read_parquet_stream(spark, paths.passes, schemas.PASSES)
    run_available_now(
        figures.topline(users, _read_trip_stream(spark, folder), passes, store)
    )
    return store.current().read(TOPLINE)


def stream_signup_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily signup funnel for each home market."""
    store = Store.scratch(spark, "funnel")
    users = read_parquet_stream(spark, Locations.in_folder(folder).users, schemas.USERS)
    run_available_now(
        figures.signup_funnel(users, Curated.in_folder(spark, folder).markets, store)
    )
    return store.current().read(figures.SIGNUP_FUNNEL)


def stream_feedback_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return low ratings joined to the start location of the rated trip."""
    store = Store.scratch(spark, "complaints")
    markets = Curated.in_folder(spark, folder).markets
    feedback = read_parquet_stream(
        spark, Locations.in_folder(folder).feedback, schemas.FEEDBACK
    )
    run_available_now(
        complaints.match_complaints(
            feedback, _read_trip_stream(spark, folder), markets, store
        )
    )
    return store.current().read(complaints.MATCHED_COMPLAINTS)


def _read_trip_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_stream(spark, Locations.in_folder(folder).trips, schemas.TRIPS)

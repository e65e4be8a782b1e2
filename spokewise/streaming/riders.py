"""Streaming jobs that maintain per-rider lifecycle segment and session tables from incoming trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokewise.curation.trips import REPORTING_YEAR
from spokewise.functions.labels import lifecycle_segment
from spokewise.functions.measures import amount_paid
from spokewise.functions.periods import minute_index, shift_time
from spokewise.operators.joins import join_null_safe
from spokewise.operators.reshape import union_by_name
from spokewise.plans.landing import land_trips
from spokewise.plans.merging import (
    KeyedTable,
    partition_by_id_range,
    partition_by_period,
)
from spokewise.session import cached
from spokewise.sources.store import Transaction, Store, Version
from spokewise.streaming.runner import build_store_writer

RIDER_RECENCY = KeyedTable(
    "rider_recency", ("user_id",), partition_by_id_range("user_id")
)
RIDE_SESSIONS = KeyedTable(
    "ride_sessions",
    ("user_id", "session_start"),
    partition_by_period("session_start", "week"),
)

SESSION_GAP_MINUTES = 60


def rider_recency(
    raw_trips: DataFrame, users: DataFrame, store: Store, year: int = REPORTING_YEAR
) -> DataStreamWriter:
    """Upsert each rider's trip count, latest trip and its lifecycle segment into ``RIDER_RECENCY``."""

    def process_batch(txn: Transaction, trips: DataFrame) -> None:
        new_trips = land_trips(txn, trips, year=year)
        rides = new_trips.select("user_id", "trip_time", F.lit(1).alias("trips"))
        if txn.has(RIDER_RECENCY.table):
            existing_state = RIDER_RECENCY.look_up(
                txn, new_trips.select("user_id").distinct()
            )
            rides = union_by_name(rides, _get_rides_from_state(existing_state))
        riders = join_null_safe(
            _compute_rider_recency(rides),
            users.select("user_id", "join_date"),
            ["user_id"],
            "left",
        )
        updated_state = riders.withColumn(
            "time_since_join", F.datediff("day", "join_date")
        ).select(
            "user_id",
            "trips",
            "last_trip_time",
            "time_since_join",
            "time_since_last_trip",
            lifecycle_segment().alias("trip_type"),
        )
        RIDER_RECENCY.upsert(txn, updated_state)

    return build_store_writer(store, process_batch, trips=raw_trips)


def _get_rides_from_state(rider_state: DataFrame) -> DataFrame:
    """Rebuild the minimal history recency needs: the latest trip, plus all others dated to the previous trip's day."""
    latest_trip = F.struct(
        F.col("last_trip_time").alias("trip_time"), F.lit(1).cast("long").alias("trips")
    )
    previous_trip_time = shift_time(
        "last_trip_time", days=-F.col("time_since_last_trip")
    )
    earlier_trips = F.struct(
        previous_trip_time.alias("trip_time"), (F.col("trips") - 1).alias("trips")
    )
    return rider_state.select(
        "user_id", F.inline(F.array(latest_trip, earlier_trips))
    ).filter(F.col("trips") > 0)


def _compute_rider_recency(rides: DataFrame) -> DataFrame:
    """Compute each rider's trip count, latest trip and the gap before it, aggregating by day before windowing."""
    latest_first_window = Window.partitionBy("user_id").orderBy(F.desc("day"))
    gap_days = F.when(F.col("that_day") > 1, 0).otherwise(
        F.datediff("day", F.lead("day").over(latest_first_window))
    )
    return (
        rides.groupBy("user_id", F.to_date("trip_time").alias("day"))
        .agg(
            F.max("trip_time").alias("last_trip_time"), F.sum("trips").alias("that_day")
        )
        .withColumn("gap", gap_days)
        .groupBy("user_id")
        .agg(
            F.sum("that_day").alias("trips"),
            F.max("day").alias("day"),
            F.max("last_trip_time").alias("last_trip_time"),
            F.max_by("gap", "day").alias("time_since_last_trip"),
        )
    )


def ride_sessions(
    raw_trips: DataFrame,
    store: Store,
    year: int = REPORTING_YEAR,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataStreamWriter:
    """Sessionize each rider's trips into ``RIDE_SESSIONS``, grouping those that start at most ``gap_minutes`` apart.

    Stored sessions near a rider's new trips are recomputed, so a late-arriving trip can merge two sessions.
    """

    def process_batch(txn: Transaction, trips: DataFrame) -> None:
        new_trips = land_trips(
            txn, trips.filter(F.col("user_id").isNotNull()), year=year
        )
        # Trips in the same gap-sized time bucket share a session, so pre-aggregate to bound the rows per rider.
        time_bucket = F.floor(minute_index("trip_time") / gap_minutes)
        intervals = new_trips.groupBy("user_id", time_bucket.alias("slot")).agg(
            F.min("trip_time").alias("session_start"),
            F.max("trip_time").alias("session_end"),
            F.count("*").alias("trips"),
            F.sum(amount_paid()).alias("collected"),
        )
        if not txn.has(RIDE_SESSIONS.table):
            RIDE_SESSIONS.upsert(txn, _merge_intervals(intervals, gap_minutes))
            return
        time_bounds = new_trips.groupBy("user_id").agg(
            shift_time(F.min("trip_time"), minutes=-gap_minutes).alias("since"),
            shift_time(F.max("trip_time"), minutes=gap_minutes).alias("until"),
        )
        overlaps_bounds = (F.col("session_end") >= F.col("since")) & (
            F.col("session_start") <= F.col("until")
        )
        affected_sessions = join_null_safe(
            RIDE_SESSIONS.read(txn),
            time_bounds,
            ["user_id"],
            "left_semi",
            where=overlaps_bounds,
        )
        with cached(affected_sessions), cached(
            _merge_intervals(union_by_name(intervals, affected_sessions), gap_minutes)
        ) as merged_sessions:
            RIDE_SESSIONS.swap(txn, removed=affected_sessions, added=merged_sessions)

    return build_store_writer(store, process_batch, trips=raw_trips)


def read_ride_sessions(version: Version) -> DataFrame:
    """Read all sessions, including those that are still open."""
    return RIDE_SESSIONS.read(version).withColumn(
        "collected", F.col("collected").cast("double")
    )


def _merge_intervals(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each rider's time intervals that overlap or are at most ``gap_minutes`` apart."""
    rider_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        rider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("session_start") <= shift_time(
        max_previous_end, minutes=gap_minutes
    )
    return (
        intervals.withColumn(
            "opening", F.when(continues_session, None).otherwise(F.col("session_start"))
        )
        .withColumn("session_start", F.max("opening").over(rider_window))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in ("trips", "collected")]
        )
    )

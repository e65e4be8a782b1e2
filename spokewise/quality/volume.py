"""Detect drops and spikes in daily trip volume per market, such as those caused by missing extracts or outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.joins import scalar_aggregate
from spokewise.operators.reshape import fill_calendar

MIN_TRIPS_FOR_ALERT = 20
ALERT_FACTOR = 2


def trip_volume_alerts(
    trips: DataFrame,
    trip_log: DataFrame | None = None,
    min_trips: int = MIN_TRIPS_FOR_ALERT,
    factor: float = ALERT_FACTOR,
) -> DataFrame:
    """Compare daily trips per market with a baseline, ``usual_trips``: the same-weekday median of the prior four weeks.

    A day is a 'drop' or a 'spike' if it deviates by more than ``factor`` times, and 'unrated' if it has less than four
    weeks of history or a baseline below ``min_trips``. Every series ends the day before the latest trip date, which is
    incomplete. ``trip_log`` optionally provides the same trips before deduplication, where that date is cheaper to compute.
    """
    daily_counts = trips.groupBy("market", F.col("trip_date").alias("ride_date")).agg(
        F.count("*").alias("trips")
    )
    last_complete_day = scalar_aggregate(
        trips if trip_log is None else trip_log, F.date_sub(F.max("trip_date"), 1)
    )
    market_window = Window.partitionBy("market").orderBy("ride_date")
    lagged_counts = [
        F.lag("trips", 7 * weeks).over(market_window) for weeks in range(1, 5)
    ]
    trip_count = F.col("trips")
    baseline = F.col("usual_trips")
    state = (
        F.when(baseline.isNull() | (baseline < min_trips), "unrated")
        .when(trip_count * factor < baseline, "drop")
        .when(trip_count > baseline * factor, "spike")
        .otherwise("normal")
    )
    return (
        fill_calendar(daily_counts, ["market"], "ride_date", "day", last_complete_day)
        .withColumn(
            "usual_trips",
            (sum(lagged_counts) - F.least(*lagged_counts) - F.greatest(*lagged_counts))
            / 2,
        )
        .withColumn("volume_state", state)
    )

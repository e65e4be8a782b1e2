"""The curated trips table, built in steps so that a report computes only the columns it needs.

A trip is a distinct raw row in the reporting year. Extracts overlap, so identical rows are deduplicated;
all versions of an order restated with different amounts are kept.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.curation.markets import attach_market
from spokewise.functions.labels import payment_type
from spokewise.functions.periods import (
    floor_period,
    in_year,
    iso_weekday,
    start_of_day,
    shift_time,
)
from spokewise.operators.joins import join_null_safe
from spokewise.operators.partitions import (
    SLICE_COLUMN,
    make_day_slicer,
    days_between_slices,
    spread,
    profile_skew,
    preaggregate_hot_keys,
)
from spokewise.operators.reshape import union_by_name
from spokewise.operators.windows import with_previous_time
from spokewise.sources import schemas

REPORTING_YEAR = 2018
# Placeholder home city for trips by a known user whose city is null.
MISSING_CITY = "None"

# The raw columns under their curated names. Together they form the deduplication key.
DEDUP_COLUMNS = tuple(
    "trip_time" if name == "local_time" else name for name in schemas.TRIPS
)
CALENDAR_COLUMNS = (
    "start_hour",
    "start_day",
    "trip_iso_week",
    "trip_week",
    "trip_month",
    "trip_year",
    "trip_date",
)
HISTORY_COLUMNS = ("join_date", "user_city", "time_since_join", "time_since_last_trip")
OUTPUT_COLUMNS = (
    *DEDUP_COLUMNS,
    *CALENDAR_COLUMNS,
    "trip_payment_type",
    *HISTORY_COLUMNS,
    "market",
)
_TIE_BREAKERS = tuple(name for name in DEDUP_COLUMNS if name != "trip_time")


def tie_breaker_order() -> list[Column]:
    """Return the sort order for trips with the same start time: order id, then the other raw columns."""
    return [F.asc_nulls_last(name) for name in _TIE_BREAKERS]


def trip_order() -> list[Column]:
    """Return a deterministic total ordering of trips, independent of arrival order."""
    return [F.col("trip_time"), *tie_breaker_order()]


def trip_sort_key(through: str = _TIE_BREAKERS[-1]) -> Column:
    """Return ``trip_order``, up to and including column ``through``, as a struct for aggregates such as ``min_by``."""
    names = _TIE_BREAKERS[: _TIE_BREAKERS.index(through) + 1]
    return F.struct(
        "trip_time", *[field for name in names for field in (F.isnull(name), name)]
    )


def filter_trips_by_year(raw_trips: DataFrame, year: int = REPORTING_YEAR) -> DataFrame:
    """Filter raw trips to ``year`` and select ``DEDUP_COLUMNS``. Duplicates are kept."""
    return (
        raw_trips.filter(in_year("local_time", year))
        .select(*schemas.TRIPS)
        .toDF(*DEDUP_COLUMNS)
    )


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Add the row-level derived columns: ``CALENDAR_COLUMNS`` and ``trip_payment_type``."""
    trip_time = F.col("trip_time")
    return trips.withColumns(
        {
            "start_hour": F.hour(trip_time),
            "start_day": iso_weekday(trip_time),
            "trip_iso_week": F.weekofyear(trip_time),
            **{
                f"trip_{grain}": floor_period(trip_time, grain)
                for grain in ("week", "month", "year")
            },
            "trip_date": F.to_date(trip_time),
            "trip_payment_type": payment_type(),
        }
    )


def deduplicate_trips(raw_trips: DataFrame, year: int = REPORTING_YEAR) -> DataFrame:
    """Return the deduplicated trips for ``year``, without market or rider history."""
    return enrich_trips(filter_trips_by_year(raw_trips, year).distinct())


def get_trips_with_market(
    raw_trips: DataFrame, markets: DataFrame, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the deduplicated trips for ``year`` with their start market, but without rider history.

    The market is joined before the ``distinct`` so that a market filter can be pushed down to shrink the widest shuffle.
    """
    return enrich_trips(
        _join_market_and_deduplicate(filter_trips_by_year(raw_trips, year), markets)
    )


def _join_market_and_deduplicate(log: DataFrame, markets: DataFrame) -> DataFrame:
    return attach_market(log, markets, "start_city").distinct()


def with_previous_trip(
    trips: DataFrame, log: DataFrame | None = None, riders: DataFrame | None = None
) -> DataFrame:
    """Add ``previous_time``, the start of the user's previous trip in any market, and the columns of ``riders``.

    ``log`` optionally provides the same trips before deduplication, which are cheaper to rescan.
    """
    trip_keys = (trips if log is None else log).select(
        "user_id", "trip_time", "order_id"
    )
    return with_previous_time(
        trips,
        "user_id",
        "trip_time",
        tie_breaker_order(),
        attributes=riders,
        outline=trip_keys,
    )


def select_rider_details(users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the rider attributes for trips: ``user_id``, ``join_date``, ``user_city`` and the columns in ``keep``."""
    return users.select(
        "user_id",
        "join_date",
        F.coalesce("user_city", F.lit(MISSING_CITY)).alias("user_city"),
        *keep,
    )


def with_rider_history(
    trips: DataFrame,
    users: DataFrame,
    log: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``HISTORY_COLUMNS``: the rider's signup date and city, and the days since signup and the previous trip.

    If ``trips`` holds only recent trips, pass the rest as ``earlier``. Only its latest time per rider is shuffled.
    """
    if earlier is not None:
        last_trips = earlier.groupBy("user_id").agg(
            F.max("trip_time").alias("trip_time"), F.lit(1).alias("_earlier")
        )
        timeline = with_rider_history(
            union_by_name(trips, last_trips), users, trips if log is None else log
        )
        return timeline.filter(F.isnull("_earlier")).drop("_earlier")
    trip_date = F.to_date("trip_time")
    previous_date = F.to_date("previous_time")
    return with_previous_trip(trips, log, select_rider_details(users)).withColumns(
        {
            "time_since_join": F.datediff(trip_date, "join_date"),
            "time_since_last_trip": F.datediff(trip_date, previous_date),
        }
    )


def rider_days(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Count trips by rider, date and start market, with each group's first-trip days since signup and previous trip.

    Trips in different markets always differ in ``start_city``, so the sort key needs no later columns.
    """
    previous_date = F.lag("trip_date").over(
        Window.partitionBy("user_id").orderBy("first")
    )
    daily_trips = (
        trips.groupBy("user_id", "trip_date", "market")
        .agg(
            F.count("*").alias("trips"),
            F.min(trip_sort_key(through="start_city")).alias("first"),
        )
        .withColumn("time_since_last_trip", F.datediff("trip_date", previous_date))
        .drop("first")
    )
    joined = join_null_safe(
        daily_trips, users.select("user_id", "join_date"), ["user_id"], "left"
    )
    return joined.withColumn("time_since_join", F.datediff("trip_date", "join_date"))


def clean_trips(
    raw_trips: DataFrame,
    users: DataFrame,
    markets: DataFrame,
    year: int = REPORTING_YEAR,
    since: date | None = None,
) -> DataFrame:
    """Build the curated trips table, optionally from ``since`` onward. ``market`` is where the trip started."""
    earlier = None
    if since is not None:
        is_earlier = F.col("local_time") < start_of_day(since)
        raw_trips, earlier = raw_trips.filter(~is_earlier), filter_trips_by_year(
            raw_trips.filter(is_earlier), year
        )
    log = filter_trips_by_year(raw_trips, year)
    return enrich_trips(
        with_rider_history(
            _join_market_and_deduplicate(log, markets), users, log, earlier
        )
    ).select(*OUTPUT_COLUMNS)


def clean_trips_partitioned_by_day(
    raw_trips: DataFrame,
    users: DataFrame,
    markets: DataFrame,
    year: int = REPORTING_YEAR,
    keep: Sequence[str] = (),
    fanout: int = 1,
) -> DataFrame:
    """Return the rows of ``clean_trips``, partitioned by day for writing. Eagerly counts and samples the extracts.

    Full rows are shuffled once, by slice (a day, or part of a skewed day). Rider history is computed from ids and days
    alone and included in the same shuffle as header rows, whose null timestamps sort before each rider's trips.

    The ``users`` columns in ``keep`` are added to each trip, and partitions are sized for ``fanout`` copies of it.
    """
    log = filter_trips_by_year(raw_trips, year)
    trip_keys = log.select("user_id", "trip_time", "order_id")
    row_count, max_daily_rows, hot_keys = profile_skew(
        trip_keys, trip_keys.columns, [F.to_date("trip_time")]
    )
    add_slice = make_day_slicer(
        trip_keys, "trip_time", "user_id", max_daily_rows, fanout
    )
    preaggregated = preaggregate_hot_keys(
        log, trip_keys.columns, lambda df: df.distinct(), row_count, hot_keys
    )
    partitioned = spread(
        union_by_name(
            add_slice(preaggregated),
            _build_slice_headers(add_slice(trip_keys), users, keep),
        ),
        [SLICE_COLUMN],
        2 * row_count * fanout,
    )

    window = (
        Window.partitionBy("user_id", SLICE_COLUMN)
        .orderBy(*trip_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header_cols = {
        name: F.first(name).over(window)
        for name in ("join_date", "user_city", *keep, "_gap")
    }
    trips = (
        partitioned.withColumns(
            {
                **header_cols,
                "_place": F.row_number().over(window),
                "_first_copy": F.rank().over(window),
            }
        )
        .filter((F.col("_place") > 1) & (F.col("_place") == F.col("_first_copy")))
        .withColumn("time_since_join", F.datediff(F.to_date("trip_time"), "join_date"))
        .withColumn(
            "time_since_last_trip",
            F.when(F.col("_place") == 2, F.col("_gap")).otherwise(0),
        )
    )
    return enrich_trips(attach_market(trips, markets, "start_city")).select(
        *OUTPUT_COLUMNS, *keep
    )


def explode_clock_offsets(
    trips: DataFrame, offset_hours: Sequence[int], index_col: str
) -> DataFrame:
    """Emit one row per trip and account clock offset, indexed by ``index_col``. Requires the rider's ``createtime``."""
    join_dates = F.array(
        *[F.to_date(shift_time("createtime", hours=-hours)) for hours in offset_hours]
    )
    exploded = trips.drop("join_date").select(
        "*", F.posexplode(join_dates).alias(index_col, "join_date")
    )
    return exploded.withColumn(
        "time_since_join", F.datediff("trip_date", "join_date")
    ).select(*OUTPUT_COLUMNS, index_col)


def _build_slice_headers(
    sliced_trips: DataFrame, users: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Build one row per rider and active slice, with rider attributes and ``_gap``, the days since their prior slice."""
    user_slices = sliced_trips.groupBy("user_id").agg(
        F.sort_array(F.collect_set(SLICE_COLUMN)).alias("_slices")
    )
    riders = join_null_safe(
        user_slices, select_rider_details(users, keep), ["user_id"], "left"
    )
    gap_days = days_between_slices(
        F.col(SLICE_COLUMN), F.get("_slices", F.col("_at") - 1)
    )
    exploded = riders.select("*", F.posexplode("_slices").alias("_at", SLICE_COLUMN))
    return exploded.select(
        "user_id", SLICE_COLUMN, "join_date", "user_city", *keep, gap_days.alias("_gap")
    )

"""Headline KPIs: downloads, trips and revenue for the current week compared with earlier weeks.

Each source is measured relative to its own anchor (its latest timestamp), so comparisons remain
valid when a source arrives late. A week-to-date range ends at the anchor's weekday and time in that week.

Ranges are inclusive at both ends, so a full week includes the first instant of the next week; for pass
sales, which have date granularity, that is all of Monday. An anchor timestamp of exactly Monday 00:00 is
not extended to a full week. With ``half_open``, a full week always covers exactly its own seven days.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from spokewise.functions.formats import format_count, format_dollars, format_timestamp
from spokewise.functions.measures import amount_paid, sum_dollars, sum_or_zero
from spokewise.functions.periods import (
    ceil_week,
    floor_period,
    next_monday,
    shift_time,
    weeks_between,
)
from spokewise.operators.joins import scalar_aggregate
from spokewise.operators.ranking import filter_since
from spokewise.operators.reshape import union_by_name


class Week(NamedTuple):
    """A week-to-date or full-week range, ``prior_weeks`` weeks before the anchor's week."""

    prior_weeks: int = 0
    full_week: bool = False


WEEK_TO_DATE = Week(0)
PREVIOUS_WEEK_TO_DATE = Week(1)
PREVIOUS_WEEK = Week(1, full_week=True)
TIME_FRAMES = {"WTD": WEEK_TO_DATE, "PWTD": PREVIOUS_WEEK_TO_DATE, "PW": PREVIOUS_WEEK}


def filter_recent_weeks(df: DataFrame, time_col: str, weeks: int) -> DataFrame:
    """Filter to the rows needed for a lookback of ``weeks`` weeks and add the latest ``time_col`` as ``anchor``.

    The cutoff is a plain scalar subquery, which Spark pushes down to the scan, even through a ``distinct``.
    """
    lookback_days = 7 * (weeks + 1)
    cutoff = scalar_aggregate(
        df,
        shift_time(F.max(time_col), days=-lookback_days).cast(
            df.schema[time_col].dataType
        ),
    )
    return filter_since(df, time_col, cutoff).withColumn(
        "anchor", shift_time(cutoff, days=lookback_days)
    )


def filter_week(
    df: DataFrame, time_col: str, week: Week = WEEK_TO_DATE, half_open: bool = False
) -> DataFrame:
    """Return the rows whose ``time_col`` (a timestamp or date column) falls within ``week``."""
    week_ranges_df = _explode_week_ranges(
        _add_anchor(df, time_col, week.prior_weeks), half_open
    )
    return week_ranges_df.filter(_matches_week(week)).select(*df.columns)


def kpi_downloads(
    users: DataFrame, week: Week = WEEK_TO_DATE, half_open: bool = False
) -> DataFrame:
    """Return a single row with the ``downloads`` count for ``week``."""
    return filter_week(users, "download_date", week, half_open).agg(
        F.count("*").alias("downloads")
    )


def kpi_trips(
    trips: DataFrame, week: Week = WEEK_TO_DATE, half_open: bool = False
) -> DataFrame:
    """Return a single row with the ``trips`` count for ``week``."""
    return filter_week(trips, "trip_time", week, half_open).agg(
        F.count("*").alias("trips")
    )


def kpi_revenue(
    trips: DataFrame,
    passes: DataFrame,
    week: Week = WEEK_TO_DATE,
    half_open: bool = False,
) -> DataFrame:
    """Return a single row with the total ``revenue`` from trips and pass sales for ``week``."""
    return union_by_name(
        filter_week(trips, "trip_time", week, half_open).select(
            amount_paid().alias("money")
        ),
        filter_week(passes, "pay_date", week, half_open).select("money"),
    ).agg(sum_dollars("money").alias("revenue"))


def kpi_history(
    users: DataFrame,
    trips: DataFrame,
    passes: DataFrame,
    weeks: int | None = None,
    half_open: bool = False,
) -> DataFrame:
    """Compute week-to-date and full-week downloads, trips and revenue for each week up to ``weeks`` weeks back.

    If ``weeks`` is None, the history goes back to the first trip. All ranges are computed in one pass per source.
    """
    if weeks is None:
        week_span = weeks_between(F.max("trip_time"), F.min("trip_time"))
        week_spine = trips.agg(F.sequence(F.lit(0), week_span).alias("all")).select(
            F.explode("all").alias("prior_weeks")
        )
    else:
        week_spine = trips.sparkSession.range(0, weeks + 1, 1, 1).select(
            F.col("id").cast("int").alias("prior_weeks")
        )

    def build_events(df: DataFrame, time_col: str, **measures: Column) -> DataFrame:
        return (
            _add_anchor(df, time_col, weeks)
            .withColumns(measures)
            .select("anchor", "moment", "by_day", *measures)
        )

    events_df = union_by_name(
        build_events(users, "download_date", downloads=F.lit(1)),
        build_events(trips, "trip_time", trips=F.lit(1), revenue=amount_paid()),
        build_events(passes, "pay_date", revenue=F.col("money")),
    )
    week_spine = week_spine.select(
        "*",
        F.explode(F.lit([False, True])).alias("full_week"),
        F.lit(True).alias("listed"),
    )
    return (
        union_by_name(week_spine, _explode_week_ranges(events_df, half_open))
        .groupBy(*Week._fields)
        .agg(
            sum_or_zero("downloads").alias("downloads"),
            sum_or_zero("trips").alias("trips"),
            sum_dollars("revenue").alias("revenue"),
            F.max("listed").alias("listed"),
        )
        .filter("listed")
        .drop("listed")
    )


def topline(
    users: DataFrame, trips: DataFrame, passes: DataFrame, half_open: bool = False
) -> DataFrame:
    """Compute the nine headline KPIs across all markets: three measures for each of the ``TIME_FRAMES``."""
    time_frame = F.coalesce(
        *[F.when(_matches_week(week), name) for name, week in TIME_FRAMES.items()]
    )
    measures = [
        F.col(name).cast("double").alias(name.capitalize())
        for name in ("downloads", "trips", "revenue")
    ]
    return (
        kpi_history(users, trips, passes, weeks=1, half_open=half_open)
        .select(time_frame.alias("time_frame"), *measures)
        .filter(F.col("time_frame").isNotNull())
        .unpivot("time_frame", None, "measure", "value")
    )


def topline_value(topline_df: DataFrame, measure: str, time_frame: str) -> DataFrame:
    """Return a single row with one KPI ``value`` from the saved ``topline`` output, or 0 if there is no match."""
    is_match = (F.col("measure") == measure) & (F.col("time_frame") == time_frame)
    return topline_df.agg(sum_or_zero("value", is_match).alias("value"))


def last_updated(trips: DataFrame) -> DataFrame:
    """Return a single row with the latest trip timestamp, as an indicator of data freshness."""
    return trips.agg(F.max("trip_time").alias("last_updated"))


def topline_tiles(topline_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Add display labels to the ``topline`` KPIs and append a tenth tile for ``last_updated``."""
    label = F.when(F.col("measure") == "Revenue", format_dollars("value")).otherwise(
        format_count("value")
    )
    return union_by_name(
        topline_df.select("measure", "time_frame", "value", label.alias("label")),
        last_updated(trips).select(
            F.lit("Last Updated").alias("measure"),
            F.lit("ALL").alias("time_frame"),
            format_timestamp("last_updated").alias("label"),
        ),
    )


def _add_anchor(df: DataFrame, time_col: str, weeks: int | None) -> DataFrame:
    """Add ``moment`` (``time_col`` as a timestamp), the source's ``anchor`` and a ``by_day`` flag for date columns."""
    df = df.filter(F.col(time_col).isNotNull())
    event_time = F.col(time_col).cast("timestamp_ntz")
    df = (
        df.withColumn("anchor", scalar_aggregate(df, F.max(event_time)))
        if weeks is None
        else filter_recent_weeks(df, time_col, weeks)
    )
    return df.withColumns(
        {
            "moment": event_time,
            "by_day": F.lit(df.schema[time_col].dataType == DateType()),
        }
    )


def _explode_week_ranges(anchored_df: DataFrame, half_open: bool) -> DataFrame:
    """Emit each row once per ``Week`` range containing it: its own week (to date or full) or the previous full week."""
    weeks_before_anchor = weeks_between("anchor", "moment")
    candidates = [
        F.struct(
            (weeks_before_anchor + offset).alias("prior_weeks"),
            F.lit(full_week).alias("full_week"),
        )
        for offset, full_week in ((0, False), (0, True), (1, True))
    ]
    event_time = F.col("moment")
    shifted_anchor = shift_time("anchor", days=F.col("prior_weeks") * -7)
    if half_open:
        in_full_week = event_time < next_monday(shifted_anchor)
    else:
        in_full_week = event_time <= F.when(
            F.col("by_day"), next_monday(shifted_anchor)
        ).otherwise(ceil_week(shifted_anchor))
    within_upper_bound = F.when(F.col("full_week"), in_full_week).otherwise(
        event_time <= shifted_anchor
    )
    exploded_df = anchored_df.select("*", F.inline(F.array(*candidates)))
    return exploded_df.filter(
        (event_time >= floor_period(shifted_anchor, "week")) & within_upper_bound
    )


def _matches_week(week: Week) -> Column:
    return (F.col("prior_weeks") == week.prior_weeks) & (
        F.col("full_week") == week.full_week
    )

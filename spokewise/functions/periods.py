"""Calendar arithmetic on dates and timezone-naive timestamps. Weeks start on Monday."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column

GRAINS = ("day", "week", "month", "year")


def validate_grain(grain: str) -> str:
    """Return ``grain``, or raise if it is not one of ``GRAINS``."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose one of {', '.join(GRAINS)}")
    return grain


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for 00:00 on ``day``."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def in_year(time: ColumnOrName, year: int) -> Column:
    """Check whether ``time`` is in ``year``, using a range filter to allow Parquet predicate pushdown."""
    time = as_column(time)
    return (time >= start_of_day(date(year, 1, 1))) & (
        time < start_of_day(date(year + 1, 1, 1))
    )


def floor_period(time: ColumnOrName, grain: str) -> Column:
    """Truncate ``time`` to the start date of its day, week, month or year."""
    day = F.to_date(time)
    return day if validate_grain(grain) == "day" else F.trunc(day, grain)


def explode_periods(time: ColumnOrName, grains: Iterable[str] = GRAINS) -> Column:
    """Generate one row of ``grain`` and ``time_dimension`` for every grain."""
    periods = [
        F.struct(F.lit(g).alias("grain"), floor_period(time, g).alias("time_dimension"))
        for g in grains
    ]
    return F.inline(F.array(*periods))


def next_monday(time: ColumnOrName) -> Column:
    """Return the start date of the week following ``time``."""
    return F.next_day(F.to_date(time), "Mon")


def ceil_week(time: ColumnOrName) -> Column:
    """Return the first Monday 00:00 at or after the timestamp ``time``."""
    return next_monday(as_column(time) - F.expr("INTERVAL 1 MICROSECOND")).cast(
        "timestamp_ntz"
    )


def shift_time(
    time: ColumnOrName,
    days: Column | int = 0,
    hours: Column | int = 0,
    minutes: Column | int = 0,
) -> Column:
    """Add an interval to ``time`` using wall-clock arithmetic. Dates are treated as midnight."""
    return as_column(time).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(days), F.lit(hours), F.lit(minutes)
    )


def floor_hour(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the hour."""
    return shift_time(F.to_date(time), hours=F.hour(time))


def minute_index(time: ColumnOrName) -> Column:
    """Return a sortable minute index: the number of whole minutes from ``date.min`` to ``time``."""
    return (
        (as_column(time) - start_of_day(date.min)).cast("interval minute").cast("long")
    )


def seconds_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def iso_weekday(time: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(time) + 1


def weeks_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar weeks from the week of ``start`` to the week of ``end``."""
    return (
        F.datediff(floor_period(end, "week"), floor_period(start, "week")) / 7
    ).cast("int")


def months_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, using only their year and month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)

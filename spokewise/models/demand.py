"""Forecast daily trips per market as a recency-weighted linear trend with multiplicative day-of-week seasonality.

Both components have closed-form solutions based on weighted sums, so a few aggregations fit all markets at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import null_to_zero, safe_divide
from spokewise.operators.joins import scalar_aggregate
from spokewise.operators.reshape import fill_calendar
from spokewise.operators.windows import group_total

HORIZON_DAYS = 14
# Half-life of the exponential decay applied to each day's weight in the fit.
HALF_LIFE_DAYS = 28
# Strength, in trips per weekday, of the prior that shrinks each market's seasonality toward the pooled estimate.
SEASONALITY_PRIOR_TRIPS = 200
# Ridge penalty added to the date variance (in days squared) so that a short history cannot produce a steep trend.
TREND_PRIOR = 50


def backtest_demand(trips: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the latest ``horizon_days`` complete days and return their forecasts alongside the actuals.

    ``naive_trips`` is the seasonal naive baseline: the trip count on the same weekday of the last training week.
    """
    return _forecast(trips, horizon_days, days_withheld=horizon_days)


def forecast_demand(trips: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast trips for the ``horizon_days`` days after the latest complete day."""
    return _forecast(trips, horizon_days, days_withheld=0).drop(
        "actual_trips", "naive_trips"
    )


def _forecast(trips: DataFrame, horizon_days: int, days_withheld: int) -> DataFrame:
    """Forecast from all complete days except the last ``days_withheld``. The latest date is treated as incomplete."""
    end_date = scalar_aggregate(
        trips, F.date_add(F.max("trip_date"), horizon_days - days_withheld - 1)
    )
    daily_counts = (
        trips.filter(F.col("market").isNotNull())
        .groupBy("market", F.col("trip_date").alias("ride_date"))
        .agg(F.count("*").alias("actual_trips"))
    )
    days_ahead = F.col("ahead")
    series = (
        fill_calendar(
            daily_counts, ["market"], "ride_date", "day", end_date
        ).withColumns(
            {
                "ahead": F.datediff("ride_date", end_date) + horizon_days,
                "weekday": F.weekday("ride_date"),
            }
        )
        # Days in the forecast horizon get a null weight, which excludes them from the fit.
        .withColumn(
            "weight", F.when(days_ahead <= 0, F.pow(2.0, days_ahead / HALF_LIFE_DAYS))
        )
    )
    last_week_trips = F.when(days_ahead.between(-6, 0), F.col("actual_trips"))
    return (
        _with_trend(_with_weekday_factor(series))
        .withColumn(
            "naive_trips",
            null_to_zero(group_total(last_week_trips, ["market", "weekday"])),
        )
        .filter((days_ahead > 0) & F.col("trend").isNotNull())
        .withColumn(
            "forecast_trips", F.greatest(F.col("trend") * F.col("factor"), F.lit(0.0))
        )
        .select("market", "ride_date", "actual_trips", "naive_trips", "forecast_trips")
    )


def _weighted_mean(value: Column, group_cols: list[str], weight: Column) -> Column:
    return safe_divide(
        group_total(value * weight, group_cols), group_total(weight, group_cols)
    )


def _with_weekday_factor(series: DataFrame) -> DataFrame:
    """Add ``factor``, the seasonal index of each weekday's trips relative to the market mean."""
    weight = F.col("weight")
    actual = F.col("actual_trips") * weight
    expected = F.col("mean") * weight
    pooled = (null_to_zero(group_total(actual, ["weekday"])) + 1) / (
        null_to_zero(group_total(expected, ["weekday"])) + 1
    )
    market_actual, market_expected = (
        null_to_zero(group_total(value, ["market", "weekday"]))
        for value in (actual, expected)
    )
    return (
        series.withColumn(
            "mean", _weighted_mean(F.col("actual_trips"), ["market"], weight)
        )
        .withColumn("pooled", pooled)
        .withColumn(
            "factor",
            (market_actual + F.col("pooled") * SEASONALITY_PRIOR_TRIPS)
            / (market_expected + SEASONALITY_PRIOR_TRIPS),
        )
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add ``trend``, a weighted least-squares line fitted to each market's seasonally adjusted trips."""
    x = F.col("ahead")
    y = F.col("actual_trips") / F.col("factor")
    mean_x, mean_y, mean_xx, mean_xy = (
        _weighted_mean(value, ["market"], F.col("weight") * F.col("factor"))
        for value in (x, y, x * x, x * y)
    )
    slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x * mean_x + TREND_PRIOR)
    return series.withColumn("trend", mean_y + slope * (x - mean_x))

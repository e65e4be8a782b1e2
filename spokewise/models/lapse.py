"""Predict which recently active riders will lapse (take no trips for 28 days), to target win-back coupons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.labels import LAPSE_DAYS
from spokewise.models import logistic
from spokewise.operators.joins import scalar_aggregate
from spokewise.session import stash


def build_rider_snapshots(
    trips: DataFrame, users: DataFrame, days_back: list[int]
) -> DataFrame:
    """Build point-in-time snapshots of recently active riders at cutoffs ``days_back`` days before the latest trip.

    The ``lapsed`` label is true if the rider took no trips in the 28 days after the cutoff. Features use a fixed
    eight-week lookback window ending on the cutoff, so they are comparable across cutoffs. Activity is measured
    in distinct ride days, so duplicate rows do not affect the result.
    """
    ride_days = (
        trips.filter(F.col("user_id").isNotNull())
        .groupBy(
            "user_id",
            F.datediff(scalar_aggregate(trips, F.max("trip_date")), "trip_date").alias(
                "before_latest"
            ),
        )
        .agg(
            F.max(F.col("trip_payment_type") == "Pass").alias("with_pass"),
            F.max("trip_date").alias("trip_date"),
        )
    )
    days_before_cutoff = F.col("before_latest") - F.col("days_back")
    is_recent = days_before_cutoff.between(0, LAPSE_DAYS - 1)
    return (
        ride_days.withColumn("days_back", F.explode(F.lit(days_back)))
        .filter(days_before_cutoff.between(-LAPSE_DAYS, 2 * LAPSE_DAYS - 1))
        .groupBy("user_id", "days_back")
        .agg(
            F.max(F.date_add("trip_date", days_before_cutoff)).alias("cutoff"),
            F.min(F.when(is_recent, days_before_cutoff)).alias("idle_days"),
            (F.min(days_before_cutoff) >= 0).alias("lapsed"),
            F.count_if(is_recent).alias("recent"),
            F.count_if(days_before_cutoff >= LAPSE_DAYS).alias("earlier"),
            F.max(days_before_cutoff).alias("longest_ago"),
            F.avg(F.when(is_recent, F.col("with_pass").cast("int"))).alias(
                "pass_share"
            ),
        )
        .filter(F.col("recent") > 0)
        .join(users.select("user_id", "join_date"), "user_id", "left")
    )


def predict_lapse_risk(
    trips: DataFrame, users: DataFrame, model_dir: str, days_back: int = LAPSE_DAYS
) -> DataFrame:
    """Predict each recently active rider's lapse ``risk`` as of a cutoff ``days_back`` days before the latest trip.

    The model is trained on a snapshot from 28 days earlier, whose labels are fully observed by the scoring cutoff. The
    default runs a backtest in which ``lapsed`` is the true label. With a smaller ``days_back``, ``lapsed`` is null
    where the outcome is not yet known.
    """
    features = _feature_columns()
    snapshots = stash(
        build_rider_snapshots(
            trips, users, [days_back, days_back + LAPSE_DAYS]
        ).withColumns(features)
    )
    is_scoring_row = F.col("days_back") == days_back
    logistic.train(
        snapshots.filter(~is_scoring_row), list(features), "lapsed", model_dir
    )
    predictions = logistic.score(
        snapshots.filter(is_scoring_row), list(features), model_dir, "risk"
    )
    label = (
        F.col("lapsed") if days_back >= LAPSE_DAYS else F.nullif("lapsed", F.lit(True))
    )
    return predictions.select("user_id", "idle_days", label.alias("lapsed"), "risk")


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions over the ``build_rider_snapshots`` columns, each at roughly unit scale."""
    idle_days = F.col("idle_days")
    ride_days = F.col("recent") + F.col("earlier")
    # Smooth the rate by adding a week to the active span, so that a single ride day does not imply daily riding.
    ride_rate = ride_days / (F.col("longest_ago") - idle_days + 7)
    tenure = F.datediff("cutoff", "join_date")
    return {
        "idleness": idle_days / LAPSE_DAYS,
        "log_idle": F.log1p(idle_days),
        "log_recent": F.log("recent"),
        "log_earlier": F.log1p("earlier"),
        "log_days_missed": F.log1p(idle_days * ride_rate),
        "one_day_only": ride_days == 1,
        "pass_share": F.col("pass_share"),
        "newness": F.when(tenure >= 0, F.exp(-tenure / LAPSE_DAYS)),
    }

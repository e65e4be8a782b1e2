"""Predict whether a one-week free trial will convert to a paid pass, as of the end of the trial."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.curation.passes import PASS_TYPES
from spokewise.functions.measures import sum_or_zero
from spokewise.models import logistic
from spokewise.reports.subscriptions import (
    aggregate_subscriptions,
    is_converted,
    is_trial,
)
from spokewise.session import stash

TRIAL_DAYS = 7
# Trials before TEST_FROM form the training set. Those on or after RECENT_FROM are too recent to have an outcome.
TEST_FROM = date(2018, 6, 1)
RECENT_FROM = date(2018, 8, 1)
FEATURES = ("log_trips", "share_of_days", "has_card", *PASS_TYPES)


def build_trial_features(
    passes: DataFrame, trips: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each trial with its conversion label and its features as of the seventh day.

    Each trial is exploded into its seven dates so that it can be matched to the user's trips with an equi-join.
    """
    trial_columns = ["user_id", "pass_type", "day_start", "converted"]
    join_keys = ["user_id", "trip_date"]
    trials = (
        aggregate_subscriptions(passes)
        .filter(is_trial())
        .dropna(subset=["user_id", "day_start"])
    )
    dates = F.array(*[F.date_add("day_start", offset) for offset in range(TRIAL_DAYS)])
    exploded = trials.withColumns(
        {"converted": is_converted(), "trip_date": F.explode(dates)}
    )
    trial_days = stash(exploded.select(*trial_columns, "trip_date"))
    ride_days = (
        trips.join(trial_days, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("trips"))
    )
    return (
        trial_days.join(ride_days, join_keys, "left")
        .groupBy(*trial_columns)
        .agg(
            sum_or_zero("trips").alias("trial_trips"),
            (F.count("trips") / TRIAL_DAYS).alias("share_of_days"),
        )
        .join(
            users.select(
                "user_id", (F.col("has_cc") == 1).cast("double").alias("has_card")
            ),
            "user_id",
            "left",
        )
        .withColumn("log_trips", F.log1p("trial_trips"))
        .withColumns({name: F.col("pass_type") == name for name in PASS_TYPES})
    )


def predict_trial_conversion(
    passes: DataFrame,
    trips: DataFrame,
    users: DataFrame,
    model_folder: str,
    test_from: date = TEST_FROM,
    recent_from: date = RECENT_FROM,
) -> DataFrame:
    """Predict every trial's conversion ``probability``, training only on trials started before ``test_from``."""
    start = F.col("day_start")
    split = (
        F.when(start < test_from, "train")
        .when(start < recent_from, "test")
        .otherwise("recent")
    )
    trials = stash(
        build_trial_features(passes, trips, users).withColumn("split_name", split)
    )
    logistic.train(
        trials.filter(F.col("split_name") == "train"),
        FEATURES,
        "converted",
        model_folder,
        prior=4.0,
    )
    scored = logistic.score(trials, FEATURES, model_folder, "probability")
    return scored.select(
        "user_id",
        "pass_type",
        "day_start",
        "split_name",
        "trial_trips",
        "converted",
        "probability",
    )

"""Estimate the incremental trips and revenue caused by each coupon campaign.

Coupons are not randomly assigned, so redeemers are matched to controls by coarsened exact matching: riders
from the same home market who rode about as often in the same week without a coupon, with the same new-rider
status and pass use, and a similar trip count in the previous four weeks. The effect is the
difference-in-differences between those four weeks and the four weeks after, or as many of them as have
elapsed. The estimate assumes there are no unobserved confounders and excludes the week of the redemption
itself.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.labels import has_coupon
from spokewise.functions.measures import (
    amount_paid,
    sum_dollars,
    null_to_zero,
    sum_or_zero,
)
from spokewise.functions.periods import weeks_between
from spokewise.operators.joins import join_null_safe, scalar_aggregate
from spokewise.operators.reshape import union_by_name
from spokewise.operators.windows import group_total
from spokewise.session import stash

WINDOW_WEEKS = 4
# Riders are hashed into this many independent groups; the between-group variance gives the standard errors.
NUM_RANDOM_GROUPS = 128
OUTCOMES = ("trips", "revenue")
STRATUM_COLUMNS = ["market", "trip_week", "is_new", "on_pass", "habit", "pace"]


def estimate_coupon_uplift(
    trips: DataFrame, users: DataFrame, window_weeks: int = WINDOW_WEEKS
) -> DataFrame:
    """Estimate each coupon's incremental trips and revenue, per matched redeemer and in total, alongside its cost.

    A redeemer is counted in the week they first used the coupon. They are ``unobserved`` unless the table covers the
    pre-period and at least one week after, and ``unmatched`` if their stratum has no controls. ``matched_cost``,
    ``extra_trips`` and ``extra_revenue`` all cover the same matched riders, and ``estimate_status`` explains a missing
    estimate. Standard errors are clustered by rider, since a rider may serve as a control in many weeks.
    """
    rider_trips = trips.filter(F.col("user_id").isNotNull())
    rider_weeks = stash(_build_rider_weeks(rider_trips, users, window_weeks))
    redeemers = (
        rider_trips.filter(has_coupon())
        .groupBy("user_id", "coupon_name")
        .agg(
            F.min("trip_week").alias("trip_week"), F.sum("coupon_amount").alias("cost")
        )
        .join(rider_weeks, ["user_id", "trip_week"], "left")
    )
    controls = rider_weeks.filter(~F.col("used_coupon"))
    baselines = controls.groupBy(*STRATUM_COLUMNS).agg(
        F.count("*").alias("controls"), *_aggregate_outcomes(F.avg, "usual_{}")
    )
    residuals = {
        outcome: F.col(outcome) - F.col(f"usual_{outcome}") for outcome in OUTCOMES
    }
    redeemers = stash(
        join_null_safe(redeemers, baselines, STRATUM_COLUMNS, "left").withColumns(
            residuals
        )
    )
    controls = join_null_safe(controls, baselines, STRATUM_COLUMNS).withColumns(
        residuals
    )

    is_matched = F.col("controls").isNotNull()
    is_observed = F.col("passed").isNotNull()
    status = F.when(F.bool_or(is_matched), "estimated").when(
        F.bool_or(is_observed), "no comparable riders"
    )
    estimates = redeemers.groupBy("coupon_name").agg(
        F.count("*").alias("redeemers"),
        F.count_if(is_matched).alias("matched_redeemers"),
        F.count_if(is_observed & ~is_matched).alias("unmatched_redeemers"),
        F.count_if(~is_observed).alias("unobserved_redeemers"),
        status.otherwise("weeks before or after are missing").alias("estimate_status"),
        sum_dollars("cost").alias("coupon_cost"),
        sum_dollars("cost", is_matched).alias("matched_cost"),
        *_aggregate_outcomes(F.sum, "extra_{}"),
        *_aggregate_outcomes(F.avg, "extra_{}_per_rider"),
    )
    return estimates.join(
        _estimate_standard_errors(redeemers.filter(is_matched), controls),
        "coupon_name",
        "left",
    )


def _aggregate_outcomes(
    agg_func: Callable[[str], Column], alias_template: str = "{}"
) -> list[Column]:
    return [
        agg_func(outcome).alias(alias_template.format(outcome)) for outcome in OUTCOMES
    ]


def _estimate_standard_errors(matched: DataFrame, controls: DataFrame) -> DataFrame:
    """Estimate standard errors by the random group method, from each group's influence as redeemers and as controls.

    Both inputs hold each outcome as a residual from the stratum's control mean.
    """
    group = F.pmod(F.xxhash64("user_id"), NUM_RANDOM_GROUPS).alias("group")
    contributions = controls.groupBy(*STRATUM_COLUMNS, group).agg(
        *_aggregate_outcomes(lambda outcome: F.sum(F.col(outcome) / F.col("controls")))
    )
    control_terms = join_null_safe(
        matched.groupBy("coupon_name", *STRATUM_COLUMNS).count(),
        contributions,
        STRATUM_COLUMNS,
    ).select(
        "coupon_name",
        "group",
        *_aggregate_outcomes(lambda outcome: -F.col("count") * F.col(outcome)),
    )
    redeemer_terms = matched.select(
        "coupon_name", group, F.lit(1).alias("riders"), *OUTCOMES
    )
    terms = union_by_name(redeemer_terms, control_terms)
    groups = terms.groupBy("coupon_name", "group").agg(
        sum_or_zero("riders").alias("riders"), *_aggregate_outcomes(F.sum)
    )

    def influence(outcome: str) -> Column:
        total_riders = group_total("riders", ["coupon_name"])
        return (
            F.col(outcome)
            - F.col("riders") * group_total(outcome, ["coupon_name"]) / total_riders
        ) / total_riders

    def standard_error(outcome: str) -> Column:
        num_redeemer_groups = F.count_if(F.col("riders") > 0)
        return F.sqrt(
            F.try_divide(num_redeemer_groups, num_redeemer_groups - 1)
            * F.sum(F.col(outcome) ** 2)
        )

    influences = groups.select("coupon_name", "riders", *_aggregate_outcomes(influence))
    return influences.groupBy("coupon_name").agg(
        *_aggregate_outcomes(standard_error, "{}_standard_error")
    )


def _build_rider_weeks(
    trips: DataFrame, users: DataFrame, window_weeks: int
) -> DataFrame:
    """Return one row per rider and active week, with its ``STRATUM_COLUMNS`` and each outcome's pre-to-post change."""
    days, week = 7 * window_weeks, F.col("trip_week")
    rider_window = Window.partitionBy("user_id").orderBy(F.unix_date(week))
    last_complete_week = scalar_aggregate(trips, F.date_sub(F.max(week), 7))

    def rolling_sum(column: str, start: int, end: int) -> Column:
        return null_to_zero(
            F.sum(column).over(rider_window.rangeBetween(start, end))
        ).cast("double")

    return (
        trips.groupBy("user_id", week)
        .agg(
            F.count("*").alias("trips"),
            F.sum(amount_paid()).alias("revenue"),
            (F.count_if(has_coupon()) > 0).alias("used_coupon"),
            F.bool_or(F.col("trip_payment_type") == "Pass").alias("on_pass"),
        )
        .withColumn(
            "passed", F.least(F.datediff(last_complete_week, week) / days, F.lit(1.0))
        )
        .filter(F.col("passed") >= 0)
        .select(
            "user_id",
            week,
            "used_coupon",
            "on_pass",
            "passed",
            F.floor(F.log2(rolling_sum("trips", -days, -1) + 1)).alias("habit"),
            F.floor(F.log2("trips") * 2).alias("pace"),
            *[
                (
                    rolling_sum(outcome, 1, days)
                    - rolling_sum(outcome, -days, -1) * F.col("passed")
                ).alias(outcome)
                for outcome in OUTCOMES
            ],
        )
        .filter(
            (F.col("passed") > 0)
            & (week >= scalar_aggregate(trips, F.date_add(F.min(week), days)))
        )
        .join(users.select("user_id", "market", "join_date"), "user_id", "left")
        .withColumn("is_new", weeks_between(week, "join_date") < window_weeks)
    )

"""Measure the lift of randomized coupon offers against a holdout group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import amount_paid, sum_dollars, sum_or_zero

OUTCOME_METRICS = ("trips", "revenue")


def estimate_offer_lift(offers: DataFrame, trips: DataFrame) -> DataFrame:
    """Estimate each coupon's incremental trips and revenue during the offer's validity period.

    This is an intent-to-treat estimate: all offered accounts are included whether or not they redeemed, so the groups
    differ only by random assignment and the totals cover the same accounts as ``coupon_cost``. Assignments are
    deduplicated per account and coupon, keeping the earliest period. Rows with nulls or with a period that ends before
    it starts are dropped. Estimates are null if either the treatment or the control group is empty.
    """
    assignments = (
        offers.dropna()
        .filter(F.col("valid_from") <= F.col("valid_to"))
        .groupBy("user_id", "coupon_id")
        .agg(F.min(F.struct("valid_from", "valid_to", "offered")).alias("first"))
        .select("user_id", "coupon_id", "first.*")
    )
    daily_totals = trips.groupBy(
        F.col("user_id").alias("rider"), "trip_date", F.col("coupon_id").alias("used")
    ).agg(
        F.count("*").alias("trips"),
        F.sum(amount_paid()).alias("revenue"),
        F.sum("coupon_amount").alias("cost"),
    )
    in_period = F.col("trip_date").between(F.col("valid_from"), F.col("valid_to"))
    join_condition = (F.col("rider") == F.col("user_id")) & in_period
    is_redemption = F.col("used") == F.col("coupon_id")
    is_offered = F.col("offered")
    return (
        assignments.join(daily_totals, join_condition, "left")
        .groupBy("user_id", "coupon_id", "offered")
        .agg(
            *[
                sum_or_zero(metric).cast("double").alias(metric)
                for metric in OUTCOME_METRICS
            ],
            sum_or_zero("cost", is_redemption).alias("cost"),
            F.bool_or(is_redemption).alias("redeemed"),
        )
        .groupBy("coupon_id")
        .agg(
            F.count_if(is_offered).alias("offered_accounts"),
            F.count_if(~is_offered).alias("held_out_accounts"),
            F.count_if(is_offered & F.col("redeemed")).alias("redeemers"),
            sum_dollars("cost", is_offered).alias("coupon_cost"),
            *[
                column
                for metric in OUTCOME_METRICS
                for column in _difference_of_means(metric)
            ],
        )
    )


def _difference_of_means(metric: str) -> list[Column]:
    treatment, control = (
        F.when(F.col("offered") == arm, F.col(metric)) for arm in (True, False)
    )
    lift = F.avg(treatment) - F.avg(control)
    variance = sum(
        F.try_divide(F.var_samp(arm), F.count(arm)) for arm in (treatment, control)
    )
    return [
        lift.alias(f"extra_{metric}_per_account"),
        F.sqrt(variance).alias(f"{metric}_standard_error"),
        (lift * F.count(treatment)).alias(f"extra_{metric}"),
    ]

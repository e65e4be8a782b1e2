"""Pass sales reports. A subscription groups all pass records with the same user, pass type and renewal flag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.curation.passes import FREE_PERIOD, PAID_PERIOD
from spokewise.functions.labels import RENEWAL_STATUSES, decode, yes_no
from spokewise.functions.measures import distinct_count, sum_dollars, safe_divide
from spokewise.operators.windows import group_total
from spokewise.reports.scope import PERIOD_COLUMN, WEEKLY, Scope

SUBSCRIPTION_KEYS = ("user_id", "pass_type", "auto_renew")
AMOUNT_COLUMNS = ("revenue", "price", "discount_price")


def is_converted() -> Column:
    """Return whether a subscription has at least one paid period."""
    return F.col("paid_passes") > 0


def is_trial() -> Column:
    """Return whether a subscription auto-renews and includes a free week."""
    return (F.col("auto_renew") == "Yes") & (F.col("free_week") == "Yes")


def aggregate_subscriptions(passes: DataFrame) -> DataFrame:
    """Aggregate ``passes`` to one row per subscription, keeping exact amounts and the user's city and market if present.

    ``current_status`` uses the highest status code, so a cancellation takes precedence over any later record.
    """
    location_cols = [name for name in ("user_city", "market") if name in passes.columns]
    period_count = distinct_count("create_time")
    return passes.groupBy("user_id", *location_cols, "pass_type", "auto_renew").agg(
        period_count.alias("passes"),
        decode(F.max("autorenew_status"), RENEWAL_STATUSES).alias("current_status"),
        F.min("start_date").alias("day_start"),
        *[
            F.min(f"start_{grain}").alias(f"{grain}_start")
            for grain in ("week", "month", "year")
        ],
        F.sum("money").alias("revenue"),
        F.max("price").alias("price"),
        F.max("discount_price").alias("discount_price"),
        yes_no(F.min("freeweek") == FREE_PERIOD).alias("free_week"),
        F.count_if(F.col("freeweek") == PAID_PERIOD).alias("paid_passes"),
        period_count.alias("pay_periods"),
    )


def pass_subscriptions(passes: DataFrame) -> DataFrame:
    """Return ``aggregate_subscriptions`` with amounts cast to double for presentation."""
    return aggregate_subscriptions(passes).withColumns(
        {name: F.col(name).cast("double") for name in AMOUNT_COLUMNS}
    )


def pass_sales(passes: DataFrame, scope: Scope = WEEKLY) -> DataFrame:
    """Aggregate subscriptions by pass type and start period. Renewals are attributed to that initial period."""
    return (
        scope.apply(aggregate_subscriptions(passes), "day_start")
        .groupBy(*scope.keys, "pass_type")
        .agg(
            F.count("*").alias("passes"),
            F.count_if(is_converted()).alias("converted"),
            distinct_count("user_id").alias("users"),
            sum_dollars("revenue").alias("revenue"),
            sum_dollars("price").alias("full_price"),
            sum_dollars("discount_price").alias("discounted_price"),
        )
    )


def trial_conversion(passes: DataFrame, scope: Scope = WEEKLY) -> DataFrame:
    """Compute trial-to-paid conversion by start period. Trials still in progress count as not converted."""
    return (
        scope.apply(aggregate_subscriptions(passes).filter(is_trial()), "day_start")
        .groupBy(*scope.keys)
        .agg(
            F.count("*").alias("passes"), F.count_if(is_converted()).alias("converted")
        )
        .withColumn("non_converts", F.col("passes") - F.col("converted"))
        .withColumn("conversion_rate", safe_divide("converted", "passes"))
    )


def subscription_status_mix(passes: DataFrame) -> DataFrame:
    """Break down the subscriptions of each start month and pass type by period count and renewal status."""
    status_cols = ["auto_renew", "free_week", "pay_periods", "current_status"]
    return (
        aggregate_subscriptions(passes)
        .groupBy(F.col("month_start").alias(PERIOD_COLUMN), "pass_type", *status_cols)
        .agg(
            F.count("*").alias("subscriptions"), sum_dollars("revenue").alias("revenue")
        )
        .withColumn(
            "cohort_share",
            safe_divide(
                "subscriptions",
                group_total("subscriptions", [PERIOD_COLUMN, "pass_type"]),
            ),
        )
    )


def pass_revenue_received(passes: DataFrame) -> DataFrame:
    """Sum pass revenue by payment week. Payments after a subscription's first payment date count as renewals."""
    daily_payments = passes.groupBy(
        *SUBSCRIPTION_KEYS, "market", "pay_date", "pay_week"
    ).agg(
        F.count_if(F.col("money") > 0).alias("payments"), F.sum("money").alias("money")
    )
    first_pay_date = F.min(F.when(F.col("payments") > 0, F.col("pay_date"))).over(
        Window.partitionBy(*SUBSCRIPTION_KEYS)
    )
    return (
        daily_payments.withColumn("renewal", F.col("pay_date") > first_pay_date)
        .groupBy("market", "pay_week", "pass_type")
        .agg(
            F.sum("payments").alias("payments"),
            sum_dollars("money").alias("revenue"),
            sum_dollars("money", where=F.col("renewal")).alias("renewal_revenue"),
        )
    )

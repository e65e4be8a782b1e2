"""Trip value and collected revenue reports. Pass sales are reported in ``subscriptions``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import amount_paid, sum_or_zero
from spokewise.reports.scope import WEEKLY, Scope

REVENUE_PARTS = ("coupons", "pass", "free", "collected")


def sum_revenue_parts() -> list[Column]:
    """Return exact sum expressions for discounts, pass ride list price, free ride list price and collected revenue."""
    payment_type = F.col("trip_payment_type")
    return [
        sum_or_zero("coupon_amount").alias("coupons"),
        sum_or_zero("price", where=payment_type == "Pass").alias("pass"),
        sum_or_zero("price", where=payment_type == "Free").alias("free"),
        sum_or_zero(amount_paid()).alias("collected"),
    ]


def revenue_by_period(trips: DataFrame, scope: Scope = WEEKLY) -> DataFrame:
    """Aggregate trips by period using ``sum_revenue_parts``, with one column per revenue component."""
    totals_df = (
        scope.apply(trips, "trip_date").groupBy(*scope.keys).agg(*sum_revenue_parts())
    )
    return totals_df.withColumns(
        {name: F.col(name).cast("double") for name in REVENUE_PARTS}
    )


def revenue_breakdown(trips: DataFrame, scope: Scope = WEEKLY) -> DataFrame:
    """Unpivot ``revenue_by_period`` to long format for a stacked chart."""
    return revenue_by_period(trips, scope).unpivot(
        scope.keys, list(REVENUE_PARTS), "payment_type", "revenue"
    )

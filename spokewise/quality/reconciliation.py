"""Reconciliation checks across the source tables and the market lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.curation.trips import DEDUP_COLUMNS, REPORTING_YEAR
from spokewise.functions.measures import amount_paid, null_to_zero, sum_or_zero
from spokewise.operators.joins import join_null_safe
from spokewise.operators.reshape import union_by_name
from spokewise.sources import schemas


def unmapped_cities(
    users: DataFrame, trips: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return cities missing from the market lookup, with the number of users and trips this excludes from charts.

    ``suggested_market`` is the market of a lookup city that matches after trimming and lowercasing.
    """
    normalized_city = F.lower(F.trim("city")).alias("spelling")
    suggestions = markets.groupBy(normalized_city).agg(
        F.min("market").alias("suggested_market")
    )
    return (
        union_by_name(
            users.select(F.col("user_city").alias("city"), F.lit(1).alias("users")),
            trips.select(F.col("start_city").alias("city"), F.lit(1).alias("trips")),
        )
        .filter(F.col("city").isNotNull())
        .join(markets, "city", "left_anti")
        .groupBy("city")
        .agg(
            sum_or_zero("users").alias("users"),
            sum_or_zero("trips").alias("trips"),
            normalized_city,
        )
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def conflicting_orders(trips: DataFrame) -> DataFrame:
    """Return orders counted more than once because of conflicting versions, with the raw columns that differ.

    ``trips`` may contain duplicates. Counting rows per order ID narrows the comparison to a few candidates.
    A shuffle hash join selects their rows, so the other trips are neither sorted nor held in memory.
    """

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    changed = [
        F.when(has_conflict(name), raw)
        for name, raw in zip(DEDUP_COLUMNS, schemas.TRIPS)
        if name != "order_id"
    ]
    agg_funcs = {"min": F.min, "max": F.max, "sum": F.sum}
    orders = trips.select(*DEDUP_COLUMNS).filter(F.col("order_id").isNotNull())
    duplicate_ids = (
        orders.groupBy("order_id").count().filter(F.col("count") > 1).select("order_id")
    )
    return (
        join_null_safe(
            orders, duplicate_ids.hint("shuffle_hash"), ["order_id"], "left_semi"
        )
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(",", *changed).alias("changed_columns"),
            *[
                func(amount_paid()).cast("double").alias(f"collected_{name}")
                for name, func in agg_funcs.items()
            ],
        )
        .filter(F.col("versions") > 1)
    )


def user_summary_mismatches(
    users: DataFrame, trips: DataFrame, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return users whose trip summary columns, which feed the funnel, do not match the trips table.

    Users who joined outside ``year`` are skipped, since the table does not contain all their trips.
    """
    has_user_id = F.col("user_id").isNotNull()
    reported = users.filter(has_user_id).select(
        "user_id",
        "join_date",
        F.col("total_trips").cast("long").alias("stated_trips"),
        F.col("first_trip").alias("stated_first"),
        F.col("last_trip").alias("stated_last"),
    )
    observed = (
        trips.filter(has_user_id)
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("seen_trips"),
            F.min("trip_date").alias("seen_first"),
            F.max("trip_date").alias("seen_last"),
        )
    )

    def values_match(metric: str) -> Column:
        return F.col(f"stated_{metric}").eqNullSafe(F.col(f"seen_{metric}"))

    is_unknown_user = F.isnull("stated_trips")
    issue = (
        F.when(is_unknown_user, "unknown_user")
        .when(~values_match("trips"), "count_differs")
        .when(~(values_match("first") & values_match("last")), "dates_differ")
    )
    metric_cols = [
        f"{prefix}_{metric}"
        for metric in ("trips", "first", "last")
        for prefix in ("stated", "seen")
    ]
    return (
        reported.join(observed, "user_id", "full")
        .withColumn("seen_trips", null_to_zero("seen_trips"))
        .filter((is_unknown_user | (F.year("join_date") == year)) & issue.isNotNull())
        .select("user_id", issue.alias("issue"), *metric_cols)
    )

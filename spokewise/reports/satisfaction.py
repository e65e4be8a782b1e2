"""Rider satisfaction reports: feedback grades and issue tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.curation.trips import trip_sort_key
from spokewise.functions.labels import NULL_TEXT
from spokewise.functions.measures import (
    COMPLAINT_GRADES,
    distinct_count,
    grade_or_null,
    safe_divide,
)
from spokewise.functions.periods import floor_period
from spokewise.operators.joins import join_null_safe


def feedback_by_trip_market(feedback: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate monthly grades by the rated trip's start market and payment type.

    Orders are deduplicated to their first version. Ratings with no matching order get the payment type 'unmatched'.
    """
    order_ratings = feedback.groupBy(
        F.col("orderno").alias("order_id"),
        floor_period("feedback_time", "month").alias("feedback_month"),
    ).agg(
        F.count("*").alias("responses"),
        F.count(grade_or_null()).alias("graded"),
        F.sum(grade_or_null()).alias("points"),
        F.count_if(F.col("grade").isin(*COMPLAINT_GRADES)).alias("complaints"),
    )
    # When the set of rated orders is small enough to broadcast, Spark pushes the semi-join below the aggregate.
    rated_trips = (
        trips.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min_by(F.struct("market", "trip_payment_type"), trip_sort_key()).alias(
                "first"
            )
        )
        .join(
            feedback.select(F.col("orderno").alias("order_id")).distinct(),
            "order_id",
            "left_semi",
        )
    )
    return (
        order_ratings.join(
            rated_trips.select("order_id", "first.*"), "order_id", "left"
        )
        .fillna({"trip_payment_type": "unmatched"})
        .groupBy("market", "trip_payment_type", "feedback_month")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("graded").alias("graded"),
            safe_divide(F.sum("points"), F.sum("graded")).alias("mean_grade"),
            safe_divide(F.sum("complaints"), F.sum("graded")).alias("low_share"),
        )
    )


def parse_selected_tags() -> Column:
    """Parse ``feedback_options`` into an array of distinct, trimmed, lowercase tags."""
    raw_tags = F.split(F.nullif("feedback_options", F.lit(NULL_TEXT)), ",")
    return F.array_remove(
        F.array_distinct(F.transform(raw_tags, lambda tag: F.lower(F.trim(tag)))), ""
    )


def feedback_issue_tags(feedback: DataFrame) -> DataFrame:
    """Count each issue tag by home market and month, with its share of all ratings in that market and month.

    Tags are trimmed, lowercased and counted once per rating.
    """
    group_keys = ["market", "feedback_month"]
    feedback_with_month = feedback.withColumn(
        "feedback_month", floor_period("feedback_date", "month")
    )
    tag_mentions = (
        feedback_with_month.withColumn("tag", F.explode(parse_selected_tags()))
        .groupBy(*group_keys, "tag")
        .agg(
            F.count("*").alias("mentions"),
            distinct_count("user_id").alias("users"),
            F.avg(grade_or_null()).alias("mean_grade"),
        )
    )
    rating_counts = feedback_with_month.groupBy(*group_keys).agg(
        F.count("*").alias("ratings")
    )
    tag_shares = join_null_safe(tag_mentions, rating_counts, group_keys).withColumn(
        "mention_share", safe_divide("mentions", "ratings")
    )
    return tag_shares.drop("ratings")

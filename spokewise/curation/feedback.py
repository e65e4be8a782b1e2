"""The curated feedback table: one row per ride rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.curation.users import join_home_market


def enrich_feedback(raw_feedback: DataFrame) -> DataFrame:
    """Add ``feedback_date`` to each rating. Text is left unchanged and duplicates are kept."""
    return raw_feedback.select(
        "id",
        F.col("userid").alias("user_id"),
        "orderno",
        "grade",
        "feedback_options",
        "feedback_comment",
        F.to_date("feedback_time").alias("feedback_date"),
        "feedback_time",
    )


def clean_feedback(raw_feedback: DataFrame, users: DataFrame) -> DataFrame:
    """Build the curated feedback table, where ``market`` is the author's home market."""
    return join_home_market(enrich_feedback(raw_feedback), users)

"""The city-to-market lookup used to segment reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_market_map(sheet: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained sheet to one row per city to prevent join fan-out.

    Incomplete rows are dropped. A city listed with several markets gets the first in code point order
    and a ``market_count`` above 1.
    """
    return (
        sheet.dropna(subset=["city", "market"])
        .groupBy("city")
        .agg(
            F.min("market").alias("market"),
            F.count_distinct("market").alias("market_count"),
            F.count("*").alias("listed_rows"),
        )
    )


def find_market_conflicts(markets: DataFrame) -> DataFrame:
    """The cities of a cleaned lookup that the sheet lists with several markets."""
    return markets.filter(F.col("market_count") > 1)


def attach_market(
    df: DataFrame, markets: DataFrame, city_col: str, unknown: str | None = None
) -> DataFrame:
    """Add ``market`` by joining the cleaned lookup on ``city_col``, using ``unknown`` for unmatched cities.

    No join hint is used: Spark broadcasts the lookup based on the sheet's file size, and falls back
    to a shuffle join if the sheet ever exceeds the session's broadcast threshold.
    """
    lookup = markets.select(F.col("city").alias("_city"), "market")
    joined = df.join(lookup, F.col(city_col) == F.col("_city"), "left").drop("_city")
    return joined if unknown is None else joined.fillna({"market": unknown})

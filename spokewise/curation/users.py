"""The curated users table: one row per account, with cohort dates and funnel flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.curation.markets import attach_market
from spokewise.functions.labels import flag
from spokewise.functions.measures import null_to_zero
from spokewise.functions.periods import floor_period, shift_time
from spokewise.operators.joins import join_null_safe
from spokewise.operators.ranking import first_per_key
from spokewise.sources import schemas

# The account system's clock runs this many hours ahead of the riders' local time.
CLOCK_OFFSET_HOURS = 12
# Account states that indicate a completed registration.
REGISTERED_STATES = (1, 2, 11)
# Deduplication sorts each account's records by these columns, descending with nulls last, and keeps the first.
TIE_BREAKER_COLUMNS = tuple(name for name in schemas.USERS if name != "userid")


def get_latest_records(raw_users: DataFrame) -> DataFrame:
    """Return the most recently created record for each account. Null ids are treated as one account."""
    return first_per_key(
        raw_users, ["userid"], [F.desc_nulls_last(name) for name in TIE_BREAKER_COLUMNS]
    )


def enrich_accounts(
    records: DataFrame,
    clock_ahead_hours: int = CLOCK_OFFSET_HOURS,
    registered_states: Sequence[int] = REGISTERED_STATES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive cohort dates and funnel flags from account records, and append the columns in ``keep``.

    The trip flags are based on the extract's own trip summary, not the trips table.
    """
    download_time = shift_time("createtime", hours=-clock_ahead_hours)
    total_trips = null_to_zero("total_trips")
    return records.select(
        F.col("userid").alias("user_id"),
        "user_city",
        F.to_date("first_trip").alias("first_trip"),
        F.to_date("last_trip").alias("last_trip"),
        total_trips.alias("total_trips"),
        download_time.alias("download_date"),
        F.to_date(download_time).alias("join_date"),
        *[
            floor_period(download_time, grain).alias(f"start_{grain}")
            for grain in ("week", "month", "year")
        ],
        flag(total_trips > 1).alias("has_multiple_trips"),
        flag(total_trips > 0).alias("has_trip"),
        F.col("is_bind_card").alias("has_cc"),
        flag(F.col("state").isin(*registered_states)).alias("has_registered"),
        F.lit(1).alias("has_downloaded"),
        *keep,
    )


def latest_downloads(records: DataFrame) -> DataFrame:
    """Return each user's latest ``download_date`` from enriched records. Needs no tie-breaking, so avoids a sort."""
    return records.groupBy("user_id").agg(F.max("download_date").alias("download_date"))


def clean_users(
    raw_users: DataFrame,
    markets: DataFrame,
    clock_ahead_hours: int = CLOCK_OFFSET_HOURS,
    registered_states: Sequence[int] = REGISTERED_STATES,
) -> DataFrame:
    """Build the curated users table, where ``market`` is the user's home market."""
    accounts = enrich_accounts(
        get_latest_records(raw_users), clock_ahead_hours, registered_states
    )
    return attach_market(accounts, markets, "user_city")


def join_home_market(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_city`` and home ``market`` by joining on ``user_id``. Both are null for unknown users."""
    return join_null_safe(
        df, users.select("user_id", "user_city", "market"), ["user_id"], "left"
    )

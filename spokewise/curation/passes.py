"""The curated passes table: one row per period of a known pass product, including renewals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.curation.users import join_home_market
from spokewise.functions.labels import pass_type, unsigned_id, yes_no
from spokewise.functions.measures import null_to_zero
from spokewise.functions.periods import floor_period

# Pass products included in reports.
PASS_TYPES = (
    "Monthly Pass",
    "Monthly Pass:Campus Pass",
    "2-day Pass",
    "Quarterly Pass",
    "Semester Pass",
    "Yearly Pass",
    "Group Pass",
)
# Source system codes: auto_type for an auto-renewing pass, and freeweek for free and paid periods.
AUTO_RENEW_FLAG = 1
FREE_PERIOD, PAID_PERIOD = 1, 2


def enrich_passes(
    raw_passes: DataFrame, pass_types: Sequence[str] = PASS_TYPES
) -> DataFrame:
    """Filter to ``pass_types``, repair user ids, and derive dates and labels. Duplicates are kept."""
    return raw_passes.select(
        unsigned_id("user_id").alias("user_id"),
        F.to_date("start_time").alias("start_date"),
        F.to_date("end_time").alias("end_date"),
        "create_time",
        F.to_date("payment_time").alias("pay_date"),
        *[
            floor_period("payment_time", grain).alias(f"pay_{grain}")
            for grain in ("week", "month")
        ],
        "freeweek",
        "status",
        pass_type().alias("pass_type"),
        yes_no(F.col("auto_type") == AUTO_RENEW_FLAG).alias("auto_renew"),
        "title",
        "content",
        *[
            null_to_zero(name).alias(name)
            for name in ("price", "discount_price", "money")
        ],
        null_to_zero("arw_status").alias("autorenew_status"),
        F.col("arw_policy_id").alias("autorenew_policy"),
        *[
            floor_period("start_time", grain).alias(f"start_{grain}")
            for grain in ("week", "month", "year")
        ],
    ).filter(F.col("pass_type").isin(*pass_types))


def clean_passes(
    raw_passes: DataFrame, users: DataFrame, pass_types: Sequence[str] = PASS_TYPES
) -> DataFrame:
    """Build the curated passes table, where ``market`` is the buyer's home market."""
    passes = enrich_passes(raw_passes, pass_types)
    detail_cols = [name for name in passes.columns if name != "user_id"]
    return join_home_market(passes, users).select(
        "user_id", "user_city", *detail_cols, "market"
    )

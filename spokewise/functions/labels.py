"""Business labels for source system codes, and classification rules for trips and passes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column

# Payment methods for which the rider pays nothing at the time of the ride.
UNPAID_METHODS = {0: "Free", 4: "Pass"}
# Payment types in chart stacking order.
PAYMENT_TYPES = ("not captured", "Free", "Pass", "Pay")
# Status codes of auto-renewing passes.
RENEWAL_STATUSES = {0: "Undefined", 1: "Current", 3: "Payment Failed", 4: "Cancelled"}
# The pass variant that is reported as a separate product.
CAMPUS_VARIANT = "Campus Pass"
# The source system's placeholder for a missing value in a text column.
NULL_TEXT = "NULL"
# A rider is new for NEW_RIDER_DAYS after joining, and lapses after LAPSE_DAYS without a trip.
NEW_RIDER_DAYS = 7
LAPSE_DAYS = 28


def decode(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Map ``code`` to its label, or null if it is not in ``labels``."""
    code = as_column(code)
    return F.coalesce(*[F.when(code == key, label) for key, label in labels.items()])


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def yes_no(condition: Column) -> Column:
    """Map ``condition`` to 'Yes' or 'No', preserving nulls."""
    return F.when(condition, "Yes").when(~condition, "No")


def position_in(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the 1-based display position of ``value`` in ``levels``, or null if it is not listed."""
    value = as_column(value)
    return F.coalesce(
        *[F.when(value == level, position) for position, level in enumerate(levels, 1)]
    )


def payment_type(method: ColumnOrName = "payment_method") -> Column:
    """Classify a trip's payment method as one of ``PAYMENT_TYPES``."""
    return F.coalesce(
        decode(method, UNPAID_METHODS),
        F.when(F.isnull(method), "not captured").otherwise("Pay"),
    )


def lifecycle_segment(
    new_days: int = NEW_RIDER_DAYS, lapse_days: int = LAPSE_DAYS
) -> Column:
    """Derive the rider's lifecycle segment at trip time from ``time_since_join`` and ``time_since_last_trip``."""
    tenure = F.col("time_since_join")
    recency = F.col("time_since_last_trip")
    return (
        F.when(tenure <= new_days, "New User")
        .when(recency <= lapse_days, "Returning User")
        .when(recency.isNotNull(), "Lapsed User")
        .when(tenure.isNotNull(), "First Time User")
        .otherwise("Other")
    )


def pass_type(
    title: ColumnOrName = "title", content: ColumnOrName = "content"
) -> Column:
    """Return the product name of a pass, or null if its title or content is missing."""
    is_campus = as_column(content) == CAMPUS_VARIANT
    suffix = F.when(is_campus, f":{CAMPUS_VARIANT}").when(~is_campus, "")
    return F.concat(F.btrim(title, F.lit(" \t\r\n")), suffix)


def has_coupon(name: ColumnOrName = "coupon_name") -> Column:
    """Check whether a trip has a coupon. A null name yields null, so filters drop the row."""
    return as_column(name) != NULL_TEXT


def unsigned_id(identifier: ColumnOrName) -> Column:
    """Remove a spurious minus sign from an ID. Return null for the minimum integer, whose negation overflows."""
    identifier = as_column(identifier)
    return F.when(identifier < 0, F.try_subtract(F.lit(0), identifier)).otherwise(
        identifier
    )

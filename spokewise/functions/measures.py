"""Aggregates and ratios. Monetary amounts are summed as decimals, so totals do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column

WORST_GRADE, BEST_GRADE = 1, 5
COMPLAINT_GRADES = (1, 2)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def amount_paid() -> Column:
    """Return the sum of a trip's wallet, credit and direct payments."""
    return (
        null_to_zero("balance")
        + null_to_zero("credit_balance")
        + null_to_zero("receipts")
    )


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    return null_to_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def sum_dollars(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum monetary amounts exactly with ``sum_or_zero``, then cast to double for presentation."""
    return sum_or_zero(value, where).cast("double")


def to_decimal(value: ColumnOrName) -> Column:
    """Cast a count or a ``sum_dollars`` result to decimal so it can be summed exactly."""
    return as_column(value).cast("decimal(28,2)")


def distinct_count(value: ColumnOrName) -> Column:
    """Return the exact distinct count, treating null as a value."""
    return F.count_distinct(value) + null_to_zero(F.max(F.isnull(value).cast("int")))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def grade_or_null() -> Column:
    """Return a rating's grade, or null if it is out of range, meaning the rider skipped it."""
    grade = F.col("grade")
    return F.when(grade.between(WORST_GRADE, BEST_GRADE), grade)

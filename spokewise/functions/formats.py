"""Display formatting for metrics, independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column


def format_count(value: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. '12,345'."""
    return F.format_number(value, 0)


def format_dollars(value: ColumnOrName) -> Column:
    """Format a dollar amount, e.g. '$1,234.50' or '$-3.00'."""
    return F.concat(F.lit("$"), F.format_number(value, 2))


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as a percentage, e.g. '12.5%'."""
    return F.concat(F.format_number(as_column(fraction) * 100, 1), F.lit("%"))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp without fractional seconds, e.g. '2018-08-15 14:59:30'."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)

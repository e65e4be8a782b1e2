"""Filter predicates for dashboard selectors."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column

FilterValue = str | re.Pattern[str] | None

WILDCARD = "*"

# Python regex flags mapped to their Java inline equivalents.
_INLINE_FLAGS = {
    re.IGNORECASE: "i",
    re.MULTILINE: "m",
    re.DOTALL: "s",
    re.VERBOSE: "x",
    re.UNICODE: "U",
}


def matches(col: ColumnOrName, filter_value: FilterValue) -> Column:
    """Return a case-sensitive predicate that tests ``col`` against ``filter_value``.

    ``WILDCARD`` matches any non-null value. Other strings match as literal substrings, so
    'York' matches 'New York' and brackets in a name need no escaping. A compiled pattern is
    applied as a regex search, with its flags. ``None`` matches everything, including nulls.
    """
    col = as_column(col)
    if filter_value is None:
        return F.lit(True)
    if isinstance(filter_value, re.Pattern):
        flags = "".join(
            f"(?{letter})"
            for flag, letter in _INLINE_FLAGS.items()
            if filter_value.flags & flag
        )
        return col.rlike(flags + filter_value.pattern)
    return col.isNotNull() if filter_value == WILDCARD else col.contains(filter_value)

"""Strict parsing of text fields. Malformed values become null instead of failing the job.

Spark's built-in casts are lenient: they accept '1e3' as an amount and '2018' as a timestamp. Each
field is therefore validated against the declared format of the extracts before casting.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column
from spokewise.functions.measures import null_to_zero
from spokewise.functions.periods import shift_time

# Field values that are treated as null.
NULL_VALUES = ("", "NA")

_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_ZONE = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _NUMBER,
    "decimal": _NUMBER,
    "timestamp_ntz": f"{_DATE} {_TIME}",
}
# Patterns for the contents of a quoted RFC 4180 field, and for a whole field with its leading comma.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf',((?:[ \t]*+"{_QUOTED_TEXT}")?[^,]*+)'


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into a variable-length array of fields, preserving quotes."""
    record = as_column(record)
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD))
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def field_text(field: Column) -> Column:
    """Unquote a field from ``split_fields`` and trim surrounding spaces and tabs."""
    padding = F.lit(" \t")
    text = F.btrim(field, padding)
    return F.when(
        text.startswith('"'),
        F.btrim(F.regexp_replace(text, r'\A"|"(")|"\z', "$1"), padding),
    ).otherwise(text)


def is_plain_record(record: ColumnOrName) -> Column:
    """Check that a record has no quotes or padding, in which case ``field_text`` can be skipped."""
    delimited = F.concat(F.lit(","), record, F.lit(","))
    return ~reduce(
        or_, [delimited.contains(marker) for marker in ('"', "\t", " ,", ", ")]
    )


def parse_value(text: ColumnOrName, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``. Timestamps must be 'yyyy-MM-dd HH:mm:ss'."""
    text = as_column(text)
    if sql_type == "string":
        return F.when(~text.isin(*NULL_VALUES), text)
    return F.when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[sql_type.partition('(')[0]]}\z"),
        text.try_cast(sql_type),
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or second-precision datetime as a timestamp, converting to UTC if it has an offset."""
    text = as_column(text)
    local_ts = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    hours, minutes = (
        F.concat(F.substring(text, 20, 1), F.substring(text, pos, 2)).try_cast("int")
        for pos in (21, 24)
    )
    offset = null_to_zero(F.when(F.length(text) > 20, hours * 60 + minutes))
    return F.when(
        text.rlike(rf"\A{_DATE}(?:[T ]{_TIME}(?:{_ZONE})?)?\z"),
        shift_time(local_ts, minutes=-offset),
    )

"""Column expressions shared by the text operators. All of them run in the JVM."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace nulls in ``text`` with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_hashes(text: ColumnOrName, pattern: str) -> Column:
    """Return a 64-bit hash of each match of ``pattern`` in the lowercased text, in order."""
    return F.transform(
        F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(pattern), 0),
        lambda word: F.xxhash64(word),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), func)[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def pack_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in extra_cols.items()]
    )


def unpack_columns(packed_df: DataFrame, new_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append ``new_cols``, replacing any of the same name."""
    passthrough_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    columns = {name: F.col("row")[name] for name in passthrough_cols} | dict(new_cols)
    return packed_df.select(*[value.alias(name) for name, value in columns.items()])

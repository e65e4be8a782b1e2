"""Filter options for the dashboard's selectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.ranking import with_dense_rank
from spokewise.operators.reshape import union_by_name


def dimension_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` as ``choice``, ranked in code point order."""
    return with_dense_rank(
        df.select(F.col(column).alias("choice")).dropna().distinct(),
        "choice_order",
        ["choice"],
    )


def selector_values(users: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the ``dimension_values`` for all four selectors, scanning each table once."""
    choices_df = union_by_name(
        _unpivot_selector_choices(users, home_market="market"),
        _unpivot_selector_choices(
            trips,
            trip_market="market",
            payment_type="trip_payment_type",
            coupon="coupon_name",
        ),
    )
    return with_dense_rank(
        choices_df.dropna().distinct(), "choice_order", ["choice"], by=["selector"]
    )


def _unpivot_selector_choices(df: DataFrame, **selector_cols: str) -> DataFrame:
    return (
        df.select(*selector_cols.values())
        .toDF(*selector_cols)
        .unpivot([], None, "selector", "choice")
    )

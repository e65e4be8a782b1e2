"""Conversion funnel from app download to registration to first ride, by signup period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.curation.trips import REPORTING_YEAR
from spokewise.functions.choices import WILDCARD
from spokewise.functions.measures import safe_divide
from spokewise.functions.periods import explode_periods, in_year
from spokewise.operators.joins import scalar_aggregate
from spokewise.operators.reshape import union_by_name
from spokewise.reports.scope import PERIOD_COLUMN, WEEKLY, Scope
from spokewise.session import checkpoint

# Maps each funnel stage to the flag column marking users who reached it.
STAGES = {
    "downloads": "has_downloaded",
    "registrations": "has_registered",
    "first_trip": "has_trip",
    "multiple_trips": "has_multiple_trips",
}
QUICK_START_DAYS = 3


def conversion_funnel(
    users: DataFrame, scope: Scope = WEEKLY, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute stage counts and conversion rates per signup period for users who downloaded the app in ``year``.

    Users can ride without registering, so rates with registrations as the denominator may exceed 1.
    """
    return _add_conversion_rates(_count_funnel_stages(users, scope, year))


def funnel_all_selections(users: DataFrame, year: int = REPORTING_YEAR) -> DataFrame:
    """Compute ``conversion_funnel`` for every market selection and grain by rolling up daily counts per market."""
    daily = checkpoint(
        _count_funnel_stages(users, Scope("day", by_market=True), year=None)
    )
    count_cols = [
        name for name in daily.columns if name not in ("market", PERIOD_COLUMN)
    ]
    return _add_conversion_rates(
        daily.filter(F.year(PERIOD_COLUMN) == year)
        .join(_map_markets_to_selections(daily.select("market").distinct()), "market")
        .select("market_choice", explode_periods(PERIOD_COLUMN), *count_cols)
        .groupBy("market_choice", "grain", PERIOD_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def _count_funnel_stages(users: DataFrame, scope: Scope, year: int | None) -> DataFrame:
    days_to_first_trip = F.datediff("first_trip", "join_date")
    return (
        scope.apply(
            users if year is None else users.filter(in_year("download_date", year)),
            "join_date",
        )
        .groupBy(*scope.keys)
        .agg(
            *[F.sum(flag_col).alias(stage) for stage, flag_col in STAGES.items()],
            F.count_if(days_to_first_trip == 0).alias("same_day_riders"),
            F.count_if(days_to_first_trip <= QUICK_START_DAYS).alias("quick_riders"),
        )
    )


def _add_conversion_rates(stage_counts: DataFrame) -> DataFrame:
    return stage_counts.withColumns(
        {
            "same_day_conversion": safe_divide("same_day_riders", "registrations"),
            "three_day_conversion": safe_divide("quick_riders", "registrations"),
            "overall_conversion": safe_divide("registrations", "downloads"),
            "ride_conversion": safe_divide("first_trip", "registrations"),
        }
    ).drop("same_day_riders", "quick_riders")


def _map_markets_to_selections(markets: DataFrame) -> DataFrame:
    """Map each market to the wildcard and to every market name that is a substring of its own.

    Each name is exploded into all substrings with the length of some market name, so matching becomes an equi-join.
    """
    market_names = markets.filter(F.col("market") != WILDCARD).toDF("market_choice")
    name_lengths = scalar_aggregate(
        market_names, F.collect_set(F.length("market_choice"))
    )
    max_offset = F.length("market") - F.col("length")
    substring_matches = (
        markets.withColumn("lengths", name_lengths)
        .withColumn("length", F.explode("lengths"))
        .filter(max_offset >= 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), max_offset + 1)))
        .select("market", F.substr("market", "start", "length").alias("market_choice"))
        .join(market_names, "market_choice", "left_semi")
        .distinct()
    )
    return union_by_name(
        substring_matches, markets.withColumn("market_choice", F.lit(WILDCARD))
    )

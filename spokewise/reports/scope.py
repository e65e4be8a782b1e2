"""Report parameters: time grain, market filter and report-specific options."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from spokewise.functions.choices import WILDCARD, FilterValue, matches
from spokewise.functions.periods import validate_grain, floor_period

PERIOD_COLUMN = "time_dimension"


@dataclass(frozen=True)
class Scope:
    """The time grain, market filter and grouping of a report.

    The default is used for charts: weekly, aggregated across all mapped markets. ``per_market`` is used
    for downloads: unfiltered, with one series per market, including rows with a null market.
    """

    grain: str = "week"
    market: FilterValue = WILDCARD
    by_market: bool = False

    def __post_init__(self) -> None:
        validate_grain(self.grain)

    @classmethod
    def per_market(cls, grain: str = "week") -> Self:
        return cls(grain, market=None, by_market=True)

    @property
    def series(self) -> list[str]:
        """The columns that identify each time series in the report."""
        return ["market"] if self.by_market else []

    @property
    def keys(self) -> list[str]:
        """The grouping keys: the series columns plus the period column."""
        return [*self.series, PERIOD_COLUMN]

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected markets."""
        return df.filter(matches("market", self.market))

    def apply(self, df: DataFrame, day: str) -> DataFrame:
        """Filter to the selected markets and add the column ``day``, truncated to the grain, as ``time_dimension``."""
        return self.select(df).withColumn(PERIOD_COLUMN, floor_period(day, self.grain))


@dataclass(frozen=True)
class Options:
    """Options that apply to individual reports.

    ``coupon`` and ``payment_type`` filter the heat map points. ``zero_bucket`` adds a separate bucket for users with
    no trips to the trip distribution, and ``keep_gaps`` retains periods without signups in the active users report.
    """

    coupon: FilterValue = WILDCARD
    payment_type: FilterValue = WILDCARD
    zero_bucket: bool = False
    keep_gaps: bool = False


DEFAULT_OPTIONS = Options()
WEEKLY = Scope()
WEEKLY_PER_MARKET = Scope.per_market()

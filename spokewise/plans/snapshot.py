"""The five snapshot tables that all reports read, and the curation rules used to build them."""

from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.curation.rules import Rules
from spokewise.functions.measures import to_decimal, distinct_count, sum_dollars
from spokewise.functions.periods import floor_period
from spokewise.operators.ranking import filter_since
from spokewise.operators.reshape import union_by_name
from spokewise.reports.headline import topline
from spokewise.sources.store import (
    VARIANT_COLUMN,
    Transaction,
    StagedWrite,
    Store,
    Table,
    Version,
    stage_variants,
)

USERS = Table("users")
TRIPS = Table("trips", partition_by="trip_month")
PASSES = Table("passes")
FEEDBACK = Table("feedback")
TOPLINE = Table("topline")
_FILE_SORT_COLUMNS = ("trip_month", "trip_time")

# The column summed to produce each table's control total.
CONTROL_COLUMNS = {
    "users": "total_trips",
    "trips": "price",
    "passes": "money",
    "feedback": "grade",
    "topline": "value",
}


@dataclass(frozen=True)
class Snapshot:
    """The curated tables, topline metrics and rules of one refresh, plus the months that contain trips."""

    users: DataFrame
    trips: DataFrame
    passes: DataFrame
    feedback: DataFrame
    topline: DataFrame
    rules: Rules
    months: tuple[date, ...]

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the latest committed snapshot. It is unaffected by refreshes that commit while it is in use."""
        version = store.current()
        tables = [
            version.read(table) for table in (USERS, TRIPS, PASSES, FEEDBACK, TOPLINE)
        ]
        return cls(
            *tables,
            load_rules(version),
            tuple(map(date.fromisoformat, version.partitions(TRIPS))),
        )

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CONTROL_COLUMNS}

    def latest_trips(
        self, predicate: Column, count: int = 1, grain: str = "month"
    ) -> DataFrame:
        """Return all trips in the fewest recent months that contain ``count`` trips matching ``predicate``.

        The range extends back to the start of a ``grain`` period. Months are scanned newest first to skip older ones.
        """
        for month in reversed(self.months):
            count -= self.trips.filter(
                (F.col("trip_month") == month) & predicate
            ).count()
            if count <= 0:
                return filter_since(
                    self.trips, "trip_date", floor_period(F.lit(month), grain)
                )
        return self.trips

    def summary(self) -> DataFrame:
        """Return row, user and unmapped counts and a control total per table, for comparing refreshes."""

        def summarize_table(name: str, df: DataFrame) -> DataFrame:
            counts = [
                distinct_count("user_id").alias("user_count"),
                F.count_if(F.isnull("market")).alias("no_market"),
            ]
            return df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                *(counts if "user_id" in df.columns else []),
                sum_dollars(to_decimal(CONTROL_COLUMNS[name])).alias("total"),
            )

        return union_by_name(
            *[summarize_table(name, df) for name, df in self.tables.items()]
        )


def load_rules(version: Version) -> Rules:
    """Load the rules used to build the saved tables, or the defaults if none were saved."""
    return Rules(**version.notes.get("rules", {}))


def save_rules(draft: Transaction, rules: Rules) -> None:
    draft.notes["rules"] = asdict(rules)


def save_trips(
    draft: Transaction, trips: DataFrame, replaced: Collection[str] | None = None
) -> DataFrame:
    """Overwrite the ``replaced`` months (default: all) with trips rebalanced by day and sorted by time within files."""
    return save_prepartitioned_trips(
        draft, trips.hint("rebalance", "trip_date"), replaced
    )


def save_prepartitioned_trips(
    draft: Transaction,
    trips: DataFrame | StagedWrite,
    replaced: Collection[str] | None = None,
) -> DataFrame:
    """Save trips that are already partitioned by day or staged, like ``save_trips`` but without a shuffle."""
    sorted_trips = (
        trips
        if isinstance(trips, StagedWrite)
        else trips.sortWithinPartitions(*_FILE_SORT_COLUMNS)
    )
    return draft.replace(TRIPS, sorted_trips, replaced)


def stage_prepartitioned_trips(trips: DataFrame, count: int) -> list[StagedWrite]:
    """Stage ``count`` variants of day-partitioned trips, each for ``save_prepartitioned_trips`` in a separate store."""
    return stage_variants(
        TRIPS, trips.sortWithinPartitions(VARIANT_COLUMN, *_FILE_SORT_COLUMNS), count
    )


def read_prepartitioned_trips(version: Version, months: Collection[str]) -> DataFrame:
    """Read the trips in ``months`` so they can be rewritten without a shuffle. Each task reads from only one month."""
    return union_by_name(
        version.read(TRIPS, ()), *[version.read(TRIPS, [month]) for month in months]
    )


def update_topline(draft: Transaction) -> None:
    """Recompute the topline metrics from the transaction's tables, if all required tables exist.

    The metrics look back two weeks from the latest trip, so only the last two month partitions are needed.
    """
    if all(map(draft.has, (USERS, TRIPS, PASSES))):
        trips = draft.read(TRIPS, draft.partitions(TRIPS)[-2:])
        draft.replace(
            TOPLINE,
            topline(
                draft.read(USERS),
                trips,
                draft.read(PASSES),
                load_rules(draft).half_open,
            ),
        )

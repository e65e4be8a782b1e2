"""Snapshot revisions: compare snapshots built under different rules and apply a corrected market sheet."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.curation.markets import attach_market, clean_market_map
from spokewise.functions.labels import NEW_RIDER_DAYS
from spokewise.functions.measures import to_decimal, distinct_count, sum_dollars
from spokewise.functions.periods import floor_period
from spokewise.operators.reshape import union_by_name
from spokewise.plans.refresh import report_market_conflicts
from spokewise.plans.snapshot import (
    FEEDBACK,
    PASSES,
    TRIPS,
    USERS,
    Snapshot,
    read_prepartitioned_trips,
    save_prepartitioned_trips,
)
from spokewise.quality.reconciliation import unmapped_cities
from spokewise.reports.scope import PERIOD_COLUMN, WEEKLY_PER_MARKET
from spokewise.reports.usage import recency_segments
from spokewise.session import run_concurrently, stash
from spokewise.sources.store import Transaction, Store, Table, get_partition_values

# The city column that each table uses as its join key to the market map.
MARKET_CITY_COLUMNS = {
    USERS: "user_city",
    TRIPS: "start_city",
    PASSES: "user_city",
    FEEDBACK: "user_city",
}
MARKET_MOVES = Table("market_moves")


def diff_weekly_metrics(current: Snapshot, proposed: Snapshot) -> DataFrame:
    """Diff weekly downloads, registrations, pass revenue and new-user trips per market. Missing values count as 0."""
    snapshots = {"current_value": current, "proposed_value": proposed}
    return (
        union_by_name(
            *[
                _build_weekly_metrics(snapshot, value_column)
                for value_column, snapshot in snapshots.items()
            ]
        )
        .groupBy("market", "week_start", "measure")
        .agg(
            *[
                sum_dollars(value_column).alias(value_column)
                for value_column in snapshots
            ]
        )
        .filter(F.col("current_value") != F.col("proposed_value"))
    )


def _build_weekly_metrics(snapshot: Snapshot, value_column: str) -> DataFrame:
    """Return long-format rows whose ``value_column`` sums to each market's weekly metrics."""
    # A rider who is new on their first trip of a week takes that week's last trip at most six days later.
    early_trips = snapshot.trips.filter(F.col("time_since_join") <= NEW_RIDER_DAYS + 6)
    new_users = recency_segments(early_trips, WEEKLY_PER_MARKET).filter(
        F.col("trip_type") == "New User"
    )
    metric_sources = {
        "downloads": (snapshot.users, "join_date", "has_downloaded"),
        "registrations": (snapshot.users, "join_date", "has_registered"),
        "pass_revenue": (snapshot.passes, "pay_date", "money"),
        "new_user_trips": (new_users, PERIOD_COLUMN, "trips"),
    }
    metric_dfs = [
        df.select(
            "market",
            floor_period(date_column, "week"),
            F.lit(measure),
            to_decimal(source_column),
        )
        for measure, (df, date_column, source_column) in metric_sources.items()
    ]
    return union_by_name(
        *[df.toDF("market", "week_start", "measure", value_column) for df in metric_dfs]
    ).dropna(subset="week_start")


def correct_market_sheet(
    snapshot: Snapshot, market_sheet: DataFrame, market_renames: Mapping[str, str]
) -> DataFrame:
    """Add the snapshot's misspelled cities to the market sheet and apply ``market_renames``.

    Conflicts are resolved first, so renaming cannot change which of a city's markets takes precedence.
    """
    markets = clean_market_map(market_sheet)
    unmapped = unmapped_cities(
        snapshot.users, snapshot.trips, markets
    ).withColumnRenamed("suggested_market", "market")
    city_markets = union_by_name(markets, unmapped).select("city", "market").dropna()
    return city_markets.replace(dict(market_renames), subset="market")


def remap_markets(store: Store, market_sheet: DataFrame) -> DataFrame:
    """Reassign the saved snapshot's markets from ``market_sheet`` as a refresh would, without reading the extracts.

    Only tables and months with reassigned rows are rewritten, all in one commit. Returns row and user counts
    by table, old market and new market, which are also saved to ``MARKET_MOVES``.
    """
    with store.commit() as draft:
        markets = stash(clean_market_map(market_sheet))
        report_market_conflicts(draft, markets)
        jobs = {
            table.name: partial(_remap_table, draft, table, markets)
            for table in MARKET_CITY_COLUMNS
        }
        remap_counts = draft.replace(
            MARKET_MOVES, union_by_name(*run_concurrently(store.spark, jobs).values())
        )
        _validate_saved_markets(draft, remap_counts)
    return remap_counts


def _remap_table(draft: Transaction, table: Table, markets: DataFrame) -> DataFrame:
    def reassign_market(df: DataFrame) -> DataFrame:
        return attach_market(
            df.withColumnRenamed("market", "old_market"),
            markets,
            MARKET_CITY_COLUMNS[table],
        )

    remapped = reassign_market(draft.read(table))
    changed_rows = remapped.filter(~F.col("market").eqNullSafe(F.col("old_market")))
    if table == TRIPS:
        months = get_partition_values(changed_rows, TRIPS)
        save_prepartitioned_trips(
            draft,
            reassign_market(read_prepartitioned_trips(draft, months)).drop(
                "old_market"
            ),
            months,
        )
    elif not changed_rows.isEmpty():
        draft.replace(table, remapped.drop("old_market"))
    grouped = remapped.groupBy(
        F.lit(table.name).alias("table_name"),
        "old_market",
        F.col("market").alias("new_market"),
    )
    return grouped.agg(
        F.count("*").alias("row_count"), distinct_count("user_id").alias("user_count")
    )


def _validate_saved_markets(draft: Transaction, remap_counts: DataFrame) -> None:
    """Read the tables back and abort the commit unless their row counts per market match ``remap_counts``."""
    negated_counts = [
        draft.read(table)
        .select(F.lit(table.name), "market", F.lit(-1))
        .toDF("table_name", "new_market", "row_count")
        for table in MARKET_CITY_COLUMNS
    ]
    count_diffs = (
        union_by_name(remap_counts, *negated_counts)
        .groupBy("table_name", "new_market")
        .agg(F.sum("row_count").alias("missing"))
    )
    if mismatch := count_diffs.filter(F.col("missing") != 0).first():
        raise RuntimeError(f"the remapped tables do not match their report: {mismatch}")

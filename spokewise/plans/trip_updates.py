"""Merge late-arriving and restated trips into saved tables without a full refresh."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.curation.markets import attach_market
from spokewise.curation.trips import (
    OUTPUT_COLUMNS,
    HISTORY_COLUMNS,
    DEDUP_COLUMNS,
    REPORTING_YEAR,
    clean_trips,
    clean_trips_partitioned_by_day,
    enrich_trips,
    filter_trips_by_year,
    with_rider_history,
)
from spokewise.functions.measures import amount_paid, null_to_zero
from spokewise.functions.periods import start_of_day
from spokewise.operators.joins import (
    join_null_safe,
    split_by_bloom_filter,
    without_keys,
)
from spokewise.operators.reshape import distinct_except, union_by_name
from spokewise.plans.landing import (
    collect_distinct_dates,
    land_trips,
    read_trips_for_dates,
)
from spokewise.plans.merging import KeyedTable, partition_by_period
from spokewise.plans.snapshot import (
    TRIPS,
    read_prepartitioned_trips,
    save_prepartitioned_trips,
    save_rules,
    save_trips,
    load_rules,
    update_topline,
)
from spokewise.session import stash
from spokewise.sources.store import Transaction, get_partition_values

WEEKLY_METRICS = KeyedTable(
    "weekly_figures", ("market", "trip_week"), partition_by_period("trip_week", "month")
)


def merge_trips(
    draft: Transaction,
    raw_trips: DataFrame,
    users: DataFrame,
    markets: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """Merge an extract into the curated trips table, and return the saved table with each row's ``merge_action``.

    New trips are 'inserted' and duplicates are skipped. A late-arriving trip reduces ``time_since_last_trip`` for
    the next trip, which is then 'updated'. All other rows are 'unchanged'. Only months with an updated trip are
    rewritten, and each action's rows are written to separate files, so labeling them needs no join.

    ``year`` sets the reporting year of a new table. For an existing table, a different year raises ``ValueError``.
    """
    year = _resolve_reporting_year(draft, year)
    if not draft.has(TRIPS):
        trips_by_action = {
            "inserted": save_prepartitioned_trips(
                draft, clean_trips_partitioned_by_day(raw_trips, users, markets, year)
            )
        }
    else:
        incoming = filter_trips_by_year(raw_trips, year)
        deduplicated = distinct_except(
            incoming,
            read_trips_for_dates(
                draft, TRIPS, collect_distinct_dates(incoming, "trip_time")
            ),
        )
        new_trips = stash(attach_market(deduplicated, markets, "start_city"))
        changes = stash(_find_changed_trips(new_trips, draft.read(TRIPS), users))
        inserted = enrich_trips(changes.filter(F.isnull("was_saved")))
        updated = stash(enrich_trips(changes.filter("was_saved")))
        months = get_partition_values(updated, TRIPS)
        save_prepartitioned_trips(
            draft,
            without_keys(
                read_prepartitioned_trips(draft, months), updated, DEDUP_COLUMNS
            ),
            months,
        )
        trips_by_action = {
            "unchanged": draft.read(TRIPS),
            "updated": save_trips(draft, updated.select(*OUTPUT_COLUMNS), replaced=()),
            "inserted": save_trips(
                draft, inserted.select(*OUTPUT_COLUMNS), replaced=()
            ),
        }
    update_topline(draft)
    return union_by_name(
        *[
            df.withColumn("merge_action", F.lit(action))
            for action, df in trips_by_action.items()
        ]
    )


def _resolve_reporting_year(draft: Transaction, year: int | None) -> int:
    """Return the reporting year, validating ``year`` against an existing table or saving it for a new one."""
    rules = load_rules(draft)
    if year not in (None, rules.year):
        if draft.has(TRIPS):
            raise ValueError(f"the saved trips are those of {rules.year}, not {year}")
        save_rules(draft, replace(rules, year=year))
    return year or rules.year


def _find_changed_trips(
    new_trips: DataFrame, saved_trips: DataFrame, users: DataFrame
) -> DataFrame:
    """Return ``new_trips`` with rider history, plus saved trips (flagged ``was_saved``) whose gap changed.

    Only a rider's first trip of each day can change, and only from the date of their earliest new trip onward.
    These are found by user ID and trip time to avoid shuffling the other rows at full width. The same scan finds
    each rider's last trip day before that date.
    """
    gap = F.col("time_since_last_trip")
    keys = ["user_id", "trip_time"]
    first_new_dates = new_trips.groupBy("user_id").agg(
        F.to_date(F.min("trip_time")).alias("since")
    )
    first_daily_trips = saved_trips.filter(~gap.eqNullSafe(0))
    trip_keys = stash(
        join_null_safe(first_daily_trips.select(*keys), first_new_dates, ["user_id"])
        .withColumn("is_later", F.to_date("trip_time") >= F.col("since"))
        .groupBy("user_id", "is_later", F.when(F.col("is_later"), F.col("trip_time")))
        .agg(F.max("trip_time").alias("trip_time"))
        .select(*keys, "is_later")
    )
    affected_keys = trip_keys.filter("is_later")
    candidates, _ = split_by_bloom_filter(first_daily_trips, affected_keys, keys)
    affected_trips = join_null_safe(candidates, affected_keys, keys, "left_semi")
    tracking_columns = [F.lit(True).alias("was_saved"), gap.alias("saved_gap")]
    timeline = union_by_name(
        new_trips, affected_trips.select(*new_trips.columns, *tracking_columns)
    )
    # Each rider has at most one saved trip per day here, so only new trips can make a timeline long enough to split.
    recomputed = with_rider_history(
        timeline, users, log=new_trips, earlier=trip_keys.filter("NOT is_later")
    )
    is_changed = F.isnull("was_saved") | ~gap.eqNullSafe(F.col("saved_gap"))
    return recomputed.filter(is_changed).select(
        *new_trips.columns, *HISTORY_COLUMNS, "was_saved"
    )


def backfill_month(
    draft: Transaction,
    raw_trips: DataFrame,
    users: DataFrame,
    markets: DataFrame,
    month: date,
) -> None:
    """Rebuild the partition containing the date ``month`` from all extracts, leaving other partitions untouched.

    Only that month's rows are deduplicated and shuffled in full. Earlier rows contribute only their timestamps.
    Raises ``ValueError`` if the month is outside the table's reporting year.
    """
    month_start = month.replace(day=1)
    year = _resolve_reporting_year(draft, month.year)
    trips_to_month_end = raw_trips.filter(
        F.col("local_time") < start_of_day(month_start) + F.expr("INTERVAL 1 MONTH")
    )
    save_trips(
        draft,
        clean_trips(trips_to_month_end, users, markets, year, since=month_start),
        [month_start.isoformat()],
    )
    update_topline(draft)


def restate_weekly_revenue(
    draft: Transaction,
    raw_trips: DataFrame,
    markets: DataFrame,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Add an extract's new trips to ``WEEKLY_METRICS`` and return the changed metrics with before and after values."""
    new_trips = land_trips(draft, raw_trips, markets, year)
    deltas = new_trips.groupBy(*WEEKLY_METRICS.keys).agg(
        F.count("*").alias("trips"), F.sum(amount_paid()).alias("collected")
    )

    def sum_metrics(new: Column, old: Column) -> Column:
        total_collected = (new["collected"] + old["collected"]).cast(
            deltas.schema["collected"].dataType
        )
        return new.withField("trips", new["trips"] + old["trips"]).withField(
            "collected", total_collected
        )

    return WEEKLY_METRICS.upsert(draft, deltas, sum_metrics).select(
        "new.market",
        "new.trip_week",
        null_to_zero("old.trips").alias("trips_before"),
        F.col("new.trips").alias("trips_after"),
        null_to_zero("old.collected").cast("double").alias("collected_before"),
        F.col("new.collected").cast("double").alias("collected_after"),
        F.when(F.isnull("old"), "new").otherwise("restated").alias("change_kind"),
    )

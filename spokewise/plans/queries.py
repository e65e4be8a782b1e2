"""End-to-end batch jobs that run on a delivery folder, each using a new store in the shared folder.

Incremental jobs replay the folder's deliveries in order: the earlier deliveries first, then the latest.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.curation.passes import PASS_TYPES, clean_passes
from spokewise.curation.rules import DEFAULT_RULES, Rules
from spokewise.curation.tables import Curated
from spokewise.curation.trips import clean_trips
from spokewise.functions.labels import NULL_TEXT
from spokewise.functions.measures import (
    amount_paid,
    distinct_count,
    sum_dollars,
    sum_or_zero,
)
from spokewise.functions.periods import start_of_day
from spokewise.operators.joins import join_null_safe
from spokewise.plans import (
    dashboard,
    exports,
    refresh,
    revisions,
    trip_updates,
    upserts,
)
from spokewise.plans.merging import get_merge_actions
from spokewise.plans.snapshot import TRIPS
from spokewise.reports.scope import Options
from spokewise.session import run_concurrently, stash
from spokewise.sources.csv_records import read_staged_records
from spokewise.sources.extracts import Locations, ParquetExtracts
from spokewise.sources.store import Store

# Account records with an app visit on or after this date belong to the second user delivery.
SECOND_USER_DELIVERY = date(2018, 7, 1)
BACKFILL_MONTH = date(2018, 6, 1)
PROPOSED_RULES = Rules(
    clock_ahead_hours=15,
    registered_states=(1, 2),
    pass_types=(*PASS_TYPES, "Yearly Pass:Campus Pass"),
)
MERGED_MARKETS = {"Miami Campuses": "Miami"}


def refresh_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and clean the extracts, save the snapshot, then read back and summarize its five tables."""
    extracts = ParquetExtracts(spark, Locations.in_folder(folder))
    return refresh.refresh_snapshot(
        extracts, Store.scratch(spark, "snapshot")
    ).summary()


def refresh_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and summarize the snapshot from the folder's CSV records."""
    records = read_staged_records(spark, folder)
    market_sheet = ParquetExtracts.in_folder(spark, folder).market_sheet()
    return refresh.refresh_from_csv(
        records, market_sheet, Store.scratch(spark, "snapshot")
    ).summary()


def build_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Save a snapshot, publish all dashboard datasets from it, then read back and summarize them."""
    snapshot = refresh.refresh_snapshot(
        ParquetExtracts.in_folder(spark, folder), Store.scratch(spark, "snapshot")
    )
    dashboard_store = Store.scratch(spark, "dashboard")
    dashboard.save_datasets(dashboard.build_dashboard(snapshot), dashboard_store)
    return dashboard.summarize_datasets(dashboard_store)


def export_reports_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the nine weekly reports as CSV, then read back and summarize them."""
    tables = Curated.in_folder(spark, folder)
    store = Store.scratch(spark, "downloads")
    users = stash(tables.users)
    trips = stash(
        clean_trips(tables.extracts.trips(), users, tables.markets).select(
            *exports.TRIP_COLUMNS
        )
    )
    exports.export_reports(
        users, trips, clean_passes(tables.extracts.passes(), users), store
    )
    return exports.summarize_exports(store)


def publish_ordered_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sorted exports and number their records in file order. The map covers paid rides without a coupon."""
    snapshot = refresh.refresh_snapshot(
        ParquetExtracts.in_folder(spark, folder), Store.scratch(spark, "snapshot")
    )
    store = Store.scratch(spark, "downloads")
    exports.publish_sorted_exports(
        snapshot, store, options=Options(coupon=NULL_TEXT, payment_type="Pay")
    )
    return exports.read_in_file_order(store).select(
        *(
            "report",
            "record_no",
            "market",
            "time_dimension",
            "trip_payment_type",
            "coupon_name",
            "trip_type",
        ),
        *(
            "order_id",
            "trip_time",
            F.coalesce("total_trips", "total_coupons").alias("total"),
        ),
    )


def rule_change_impact(
    spark: SparkSession, folder: str, proposed: Rules = PROPOSED_RULES
) -> DataFrame:
    """Save snapshots under the default and proposed rules, and return the weekly metrics that differ."""
    extracts = ParquetExtracts.in_folder(spark, folder)
    variants = {"current": DEFAULT_RULES, "proposed": proposed}
    with refresh.shared_trips(extracts, variants) as trips:
        jobs = {
            name: partial(
                refresh.refresh_snapshot,
                extracts,
                Store.scratch(spark, name),
                rules,
                trips.get(name),
            )
            for name, rules in variants.items()
        }
        return revisions.diff_weekly_metrics(**run_concurrently(spark, jobs))


def remap_snapshot_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Save a snapshot, add misspelled cities to its market sheet, merge two markets, and report the reassignments."""
    extracts = ParquetExtracts.in_folder(spark, folder)
    store = Store.scratch(spark, "snapshot")
    snapshot = refresh.refresh_snapshot(extracts, store)
    return revisions.remap_markets(
        store,
        revisions.correct_market_sheet(
            snapshot, extracts.market_sheet(), MERGED_MARKETS
        ),
    )


def upsert_users(
    spark: SparkSession, folder: str, second_delivery: date = SECOND_USER_DELIVERY
) -> DataFrame:
    """Upsert two user deliveries and return the users table with each row's merge action from the second."""
    tables = Curated.in_folder(spark, folder)
    store = Store.scratch(spark, "users")
    raw_users = tables.extracts.users()
    is_second_delivery = F.coalesce(
        F.col("lasttime") >= start_of_day(second_delivery), F.lit(False)
    )
    for delivery in (
        raw_users.filter(~is_second_delivery),
        raw_users.filter(is_second_delivery),
    ):
        with store.commit() as draft:
            changes = upserts.upsert_users(draft, delivery, tables.markets)
    actions = get_merge_actions(changes).select("user_id", "merge_action")
    users = join_null_safe(
        upserts.read_users(store.current()), actions, ["user_id"], "left"
    )
    return users.fillna({"merge_action": "unchanged"})


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all trip extracts and return the current version of each order."""
    store = Store.scratch(spark, "orders")
    for delivery in _split_trips_by_latest_extract(spark, folder):
        with store.commit() as draft:
            upserts.upsert_orders(draft, delivery)
    return upserts.read_orders(store.current())


def merge_trip_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all trip extracts and return the trips table with each row's merge action from the latest extract."""
    tables = Curated.in_folder(spark, folder)
    store = Store.scratch(spark, "trips")
    for delivery in _split_trips_by_latest_extract(spark, folder):
        with store.commit() as draft:
            merged_trips = trip_updates.merge_trips(
                draft, delivery, tables.accounts, tables.markets
            )
    return merged_trips.select(
        "order_id",
        "user_id",
        "trip_time",
        "market",
        "trip_payment_type",
        "receipts",
        "time_since_join",
        "time_since_last_trip",
        "merge_action",
    )


def backfill_trip_month(
    spark: SparkSession, folder: str, month: date = BACKFILL_MONTH
) -> DataFrame:
    """Load trips from the earlier extracts, backfill ``month`` from all extracts, and return monthly metrics."""
    tables = Curated.in_folder(spark, folder)
    store = Store.scratch(spark, "trips")
    earlier_extracts, _ = _split_trips_by_latest_extract(spark, folder)
    with store.commit() as draft:
        trip_updates.merge_trips(
            draft, earlier_extracts, tables.accounts, tables.markets
        )
    with store.commit() as draft:
        trip_updates.backfill_month(
            draft, tables.extracts.trips(), tables.accounts, tables.markets, month
        )
    saved_trips = store.current().read(TRIPS)
    return saved_trips.groupBy("trip_month").agg(
        F.count("*").alias("trips"),
        distinct_count("user_id").alias("riders"),
        sum_dollars(amount_paid()).alias("collected"),
        sum_or_zero("time_since_last_trip").alias("gap_days"),
        (F.col("trip_month") == month.replace(day=1)).alias("rebuilt"),
    )


def restate_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly metrics per market that the latest extract added or restated."""
    markets = Curated.in_folder(spark, folder).markets
    store = Store.scratch(spark, "weekly")
    for delivery in _split_trips_by_latest_extract(spark, folder):
        with store.commit() as draft:
            changed_metrics = trip_updates.restate_weekly_revenue(
                draft, delivery, markets
            )
    return changed_metrics


def _split_trips_by_latest_extract(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    trips = ParquetExtracts.in_folder(spark, folder).numbered_trips()
    (latest_extract,) = trips.agg(F.max("extract_no")).first()
    return trips.filter(F.col("extract_no") < latest_extract), trips.filter(
        F.col("extract_no") == latest_extract
    )

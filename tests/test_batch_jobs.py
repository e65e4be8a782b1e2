"""Tests for batch job outputs, failure recovery, idempotency and order independence."""

import csv
import logging
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from spokewise.curation.tables import Curated
from spokewise.definitions import render_sql
from spokewise.plans import exports, refresh, revisions, trip_updates, upserts
from spokewise.plans.dashboard import build_dashboard
from spokewise.plans.snapshot import TRIPS, Snapshot
from spokewise.quality import accounting
from spokewise.reports import usage
from spokewise.reports.scope import Scope
from spokewise.sources.extracts import DataFrameExtracts, Locations, ParquetExtracts
from spokewise.sources.schemas import SchemaError
from spokewise.sources.store import Store
from tests.building import (
    parse_timestamp,
    make_curated,
    parse_date,
    make_trip,
    make_user,
    values,
)
from tests.comparing import assert_tables_equal, connect_duckdb
from tests.plans import NO_COALESCE_CONF, settings


@pytest.fixture(scope="module")
def tables(spark, awkward_folder) -> Curated:
    return Curated.in_folder(spark, awkward_folder)


@pytest.fixture(scope="module")
def defined(awkward_folder):
    return (
        lambda name: connect_duckdb(awkward_folder)
        .sql(render_sql(name))
        .to_arrow_table()
    )


@pytest.fixture(scope="module")
def snapshot(spark, tables) -> Snapshot:
    return refresh.refresh_snapshot(
        tables.extracts, Store.scratch(spark, "test-snapshot")
    )


def replace_trips(tables: Curated, raw_trips) -> DataFrameExtracts:
    source = tables.extracts
    return DataFrameExtracts(
        source.users(),
        raw_trips,
        source.passes(),
        source.feedback(),
        source.market_sheet(),
    )


def get_trip_extracts(tables: Curated, *extract_numbers: int):
    return tables.extracts.numbered_trips().filter(
        F.col("extract_no").isin(*extract_numbers)
    )


def test_snapshot_matches_reference_rows_and_types(snapshot, defined):
    for name, df in snapshot.tables.items():
        assert_tables_equal(df, defined(name if name == "topline" else f"clean_{name}"))


def test_interrupted_refresh_keeps_previous_snapshot_and_retry_succeeds(
    store, tables, snapshot, caplog
):
    previous_summary = (
        refresh.refresh_snapshot(
            replace_trips(tables, get_trip_extracts(tables, 1)), store
        )
        .summary()
        .toArrow()
    )
    with patch.object(
        refresh, "update_topline", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        refresh.refresh_snapshot(tables.extracts, store)
    assert_tables_equal(Snapshot.load(store).summary(), previous_summary)

    duplicated_trips = (
        tables.extracts.trips().union(tables.extracts.trips()).repartition(3)
    )
    with caplog.at_level(logging.WARNING):
        assert_tables_equal(
            refresh.refresh_snapshot(
                replace_trips(tables, duplicated_trips), store
            ).trips,
            snapshot.trips,
        )
    assert "1 cities are listed with several markets" in caplog.text
    assert values(
        store.current().read(refresh.MARKET_CONFLICTS), "city", "market_count"
    ) == [("Brae", 2)]


def test_identical_rules_produce_empty_metrics_diff(snapshot):
    assert revisions.diff_weekly_metrics(snapshot, snapshot).isEmpty()


def test_remap_markets_matches_full_refresh_and_is_idempotent(store, tables, snapshot):
    source = replace_trips(tables, tables.extracts.trips())
    sheet = tables.extracts.market_sheet()
    refresh.refresh_snapshot(
        replace(source, sheet=sheet.filter("city = 'Calder'").replace("York", "Kent")),
        store,
    )
    market_changes = revisions.remap_markets(store, sheet)
    assert ("Kent", "York") in values(market_changes, "old_market", "new_market")
    for name, df in Snapshot.load(store).tables.items():
        assert_tables_equal(df, snapshot.tables[name])
    folders = store.current().folders(TRIPS)
    assert (
        revisions.remap_markets(store, sheet)
        .filter("old_market IS DISTINCT FROM new_market")
        .isEmpty()
    )
    assert store.current().folders(TRIPS) == folders


def test_published_exports_are_sorted_across_files(spark, store, snapshot):
    with settings(spark, NO_COALESCE_CONF):
        csv_paths = sorted(
            Path(
                exports.publish_sorted_exports(snapshot, store)["trip_mix_by_market"]
            ).glob("*.csv")
        )
    totals = []
    for path in csv_paths:
        with path.open(newline="", encoding="utf-8") as file:
            totals += [int(row["total_trips"]) for row in csv.DictReader(file)]
    assert len(csv_paths) > 1
    assert totals == sorted(totals, reverse=True) != sorted(totals)


def test_schema_mismatch_fails_refresh_before_writing(spark, store, awkward_folder):
    paths = Locations.in_folder(awkward_folder)
    with pytest.raises(SchemaError, match="orderno should be bigint but is missing"):
        refresh.refresh_snapshot(
            ParquetExtracts(spark, replace(paths, feedback=paths.users)), store
        )
    assert not Path(store.root).exists()


def test_dashboard_applies_and_validates_market_and_grain(snapshot):
    datasets = build_dashboard(snapshot, "York", "month")
    assert len(datasets) == 14
    assert_tables_equal(
        datasets["trip_mix"], usage.trip_mix(snapshot.trips, Scope("month", "York"))
    )
    for market, grain in [
        (None, "week"),
        ("", "week"),
        ("Atlantis", "week"),
        ("*", "hour"),
    ]:
        with pytest.raises(ValueError):
            build_dashboard(snapshot, market, grain)


def test_export_overwrites_previous_output_with_standard_csv(store, snapshot):
    name = "trip_mix_by_market"
    inputs = (snapshot.users, snapshot.trips, snapshot.passes)
    exports.export_reports(*inputs, store, [name], "week")
    folder = exports.export_reports(*inputs, store, [name], "year")[name]
    report = usage.trip_mix(snapshot.trips, Scope.per_market("year"))
    exported_rows = []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            exported_rows += [
                (row["market"], int(row["trips"])) for row in csv.DictReader(file)
            ]
    assert sorted(exported_rows) == values(report.fillna("NA"), "market", "trips")
    with pytest.raises(ValueError, match="unknown reports"):
        exports.export_reports(*inputs, store, ["everything"])


def test_dropped_rows_are_quarantined_with_their_outcome(spark, store):
    curated = make_curated(
        spark,
        users=[make_user(1, "01-01"), make_user(1, "01-02"), make_user(1, "01-02")],
        trips=[make_trip(1, "2017-05-05")] * 3 + [make_trip(1, "05-05")],
    )
    accounting.reconcile_row_counts(curated.extracts, store)
    users, trips = (
        store.current().read(accounting.get_quarantine_table(name))
        for name in ("users", "trips")
    )
    assert values(users, "createtime", "outcome") == [
        (parse_timestamp(f"01-0{n} 12:00"), "superseded") for n in (1, 2)
    ]
    assert values(trips, "outcome", "copies") == [("other_year", 1), ("repeat", 2)]


def test_upsert_users_is_order_independent_and_idempotent(store, tables, defined):
    raw_users = tables.extracts.users()
    for bucket in (2, 0, 1, 0):
        with store.commit() as txn:
            changes = upserts.upsert_users(
                txn, raw_users.filter(F.pmod(F.hash("*"), 3) == bucket), tables.markets
            )
    assert changes.isEmpty()
    assert_tables_equal(upserts.read_users(store.current()), defined("clean_users"))


def test_upsert_orders_is_order_independent_and_idempotent(store, tables, defined):
    for extract_number in (5, 1, 2, 1):
        with store.commit() as txn:
            changes = upserts.upsert_orders(
                txn, get_trip_extracts(tables, extract_number)
            )
    assert changes.isEmpty()
    assert_tables_equal(upserts.read_orders(store.current()), defined("upsert_orders"))
    parquet_orders = store.spark.read.parquet(
        *store.current().folders(upserts.ORDERS.table)
    )
    assert_tables_equal(parquet_orders, defined("upsert_orders"))
    null_key_rows = store.current().read(upserts.ROWS_WITHOUT_ORDER_ID)
    assert_tables_equal(
        null_key_rows, get_trip_extracts(tables, 1, 2, 5).filter("order_id IS NULL")
    )


def test_incremental_merge_matches_full_refresh(store, tables, snapshot):
    users = refresh.refresh_snapshot(
        replace_trips(tables, get_trip_extracts(tables, 5)), store
    ).users
    for extract_numbers in ((1, 2), (2,)):
        with store.commit() as txn:
            merged = trip_updates.merge_trips(
                txn, get_trip_extracts(tables, *extract_numbers), users, tables.markets
            )
    assert set(values(merged, "merge_action")) == {"unchanged"}
    assert_tables_equal(merged.drop("merge_action"), snapshot.trips)
    assert_tables_equal(Snapshot.load(store).trips, snapshot.trips)
    assert_tables_equal(Snapshot.load(store).topline, snapshot.topline)


def test_repeated_backfill_overwrites_only_target_month_partition(
    store, tables, snapshot
):
    with store.commit() as txn:
        trip_updates.merge_trips(
            txn, get_trip_extracts(tables, 1), snapshot.users, tables.markets
        )
    folders_before = set(store.current().folders(TRIPS))
    for _ in range(2):
        with store.commit() as txn:
            trip_updates.backfill_month(
                txn,
                tables.extracts.trips(),
                snapshot.users,
                tables.markets,
                parse_date("07-15"),
            )
    assert {
        Path(folder).name
        for folder in folders_before ^ set(store.current().folders(TRIPS))
    } == {"trip_month=2018-07-01"}
    assert_tables_equal(
        store.current().read(TRIPS, ["2018-07-01"]),
        snapshot.trips.filter("trip_month = '2018-07-01'"),
    )


def test_restate_weekly_revenue_matches_reference_and_is_idempotent(
    store, tables, defined
):
    for extract_numbers in ((2, 5), (1,), (5,)):
        with store.commit() as txn:
            changes = trip_updates.restate_weekly_revenue(
                txn, get_trip_extracts(tables, *extract_numbers), tables.markets
            )
    assert changes.isEmpty()
    weekly_metrics = trip_updates.WEEKLY_METRICS.read(store.current())
    assert_tables_equal(
        weekly_metrics.selectExpr(
            "market", "trip_week AS time_dimension", "double(collected) AS collected"
        ),
        defined("revenue_breakdown_by_market").select(
            ["market", "time_dimension", "collected"]
        ),
    )

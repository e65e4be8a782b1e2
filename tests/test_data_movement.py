"""Tests for how often the batch jobs shuffle full trip rows. All trip data is synthetic."""

import pytest
from pyspark.sql import functions as F

from spokewise.catalog import QUERIES
from spokewise.curation.tables import Curated
from spokewise.curation.trips import clean_trips_partitioned_by_day
from spokewise.definitions import render_sql
from spokewise.operators import joins, partitions
from spokewise.plans import refresh, revisions, trip_updates, upserts
from spokewise.plans.snapshot import Snapshot
from spokewise.quality import accounting
from spokewise.quality.reconciliation import conflicting_orders
from tests.building import make_trip, make_user, values, write_tables
from tests.comparing import assert_tables_equal, connect_duckdb
from tests.plans import settings, count_shuffle_records, shuffled_by_writes

TRIP_COUNT = 900
# Only full trip rows include this column.
PAYLOAD_COLUMN = "coupon_amount"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Curated:
    """Build tables from a large initial extract and a second with a duplicate, a restated order and a late trip."""
    trips = [
        make_trip(
            n % 100,
            f"03-{1 + n // 100 * 3:02d} 09:00",
            order_id=n,
            start_city="Calder",
            extract_no=1,
        )
        for n in range(TRIP_COUNT)
    ]
    incremental_trips = [
        trips[0],
        trips[1] | {"receipts": 2},
        make_trip(2, "03-23 09:00", order_id=TRIP_COUNT),
    ]
    rows_by_table = {
        "raw_trips": trips + [row | {"extract_no": 2} for row in incremental_trips],
        "raw_users": [make_user(n, "02-20") for n in range(100)],
        "market_map": [{"city": "Calder", "market": "York"}],
    }
    return Curated.in_folder(
        spark, write_tables(tmp_path_factory.mktemp("movement"), rows_by_table)
    )


@pytest.fixture
def large_tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def tiny_tasks(monkeypatch):
    for name, value in {
        "ROWS_PER_TASK": 100,
        "ROWS_PER_SLICE": 3,
        "CROWD_ROWS": 2,
        "DRAWS_PER_CROWD": 2,
    }.items():
        monkeypatch.setattr(partitions, name, value)


def get_trip_extract(tables: Curated, extract_number: int):
    return tables.extracts.numbered_trips().filter(
        F.col("extract_no") == extract_number
    )


def assert_matches_reference_sql(spark, folder: str, query_name: str) -> None:
    assert_tables_equal(
        QUERIES[query_name](spark, folder),
        connect_duckdb(folder).sql(render_sql(query_name)).to_arrow_table(),
    )


def test_refresh_shuffles_full_trip_rows_once(store, tables):
    with shuffled_by_writes(PAYLOAD_COLUMN) as shuffle_counts:
        refresh.refresh_snapshot(tables.extracts, store)
    user_day_count = tables.trip_log.select("user_id", "trip_date").distinct().count()
    assert shuffle_counts == [tables.trip_log.count() + user_day_count]


def test_splitting_skewed_days_and_early_deduplication_preserve_trips(
    spark, awkward_folder, tiny_tasks
):
    curated = Curated.in_folder(spark, awkward_folder)
    assert_tables_equal(
        clean_trips_partitioned_by_day(
            curated.extracts.trips(), curated.users, curated.markets
        ),
        curated.trips,
    )


@pytest.mark.parametrize(("second", "rider"), [("id", "7"), ("0", "id")])
def test_skewed_rider_or_timestamp_is_split_into_even_slices(
    spark, monkeypatch, second, rider
):
    monkeypatch.setattr(partitions, "ROWS_PER_SLICE", 100)
    df = spark.range(1000).selectExpr(
        f"timestamp_seconds({second}) AS time", f"{rider} AS rider"
    )
    slice_counts = (
        partitions.make_day_slicer(df, "time", "rider", 1000)(df)
        .groupBy(partitions.SLICE_COLUMN)
        .count()
    )
    assert slice_counts.agg(F.count("*"), F.max("count")).first() == (10, 100)


def test_hot_key_is_preaggregated_before_repartitioning(spark):
    df = spark.range(450_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    assert (
        partitions.preaggregate_hot_keys(
            df, ["key"], lambda hot_rows: hot_rows.distinct(), 450_000
        ).count()
        == 300_001
    )


def test_week_starting_on_last_new_user_day_counts_all_trips(spark, tmp_path):
    rows_by_table = {
        "raw_users": [make_user(n, f"02-{n:02d}") for n in range(1, 29)]
        + [make_user(30 + n, f"03-0{n}") for n in range(1, 6)],
        "raw_trips": [
            make_trip(n, time, extract_no=1)
            for n in range(36)
            for time in ("03-05 09:00", "03-11 09:00")
        ],
    }
    assert_matches_reference_sql(
        spark, write_tables(tmp_path, rows_by_table), "rule_change_impact"
    )


def test_conflict_check_reshuffles_only_duplicate_order_ids(tables, large_tables):
    *reshuffle_counts, full_shuffle_count = sorted(
        count_shuffle_records(conflicting_orders(tables.trip_log), PAYLOAD_COLUMN)
    )
    assert full_shuffle_count == tables.trip_log.count()
    assert reshuffle_counts == [3]


def test_merge_shuffles_only_potentially_affected_trips(store, tables, large_tables):
    markets = F.broadcast(tables.markets)
    with store.commit() as txn:
        trip_updates.merge_trips(
            txn, get_trip_extract(tables, 1), tables.accounts, markets
        )
    with store.commit() as txn, shuffled_by_writes(PAYLOAD_COLUMN) as shuffle_counts:
        merged = trip_updates.merge_trips(
            txn, get_trip_extract(tables, 2), tables.accounts, markets
        )
    assert 0 < sum(shuffle_counts) < TRIP_COUNT / 10
    assert_tables_equal(merged.drop("merge_action"), tables.trips)


def test_saturated_bloom_filter_does_not_lose_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    df = spark.range(300).selectExpr("nullif(id % 150, 0) AS key")
    excluded_keys = df.filter("key IS NULL OR key < 50").selectExpr("int(key) AS key")
    assert_tables_equal(
        joins.without_keys(df, excluded_keys, ["key"]), df.filter("key >= 50")
    )
    assert (
        joins.prefilter_by_key_hash(df, excluded_keys, ["key"])
        .filter("key IS NULL OR key < 50")
        .count()
        == 100
    )


def test_remap_markets_does_not_shuffle_full_trip_rows(store, tables):
    refresh.refresh_snapshot(tables.extracts, store)
    with shuffled_by_writes(PAYLOAD_COLUMN) as shuffle_counts:
        revisions.remap_markets(
            store, tables.extracts.market_sheet().replace("York", "Kent")
        )
    assert shuffle_counts == []
    assert set(values(Snapshot.load(store).trips, "market")) == {None, "Kent"}


def test_initial_load_and_upsert_shuffle_each_order_once(store, tables, large_tables):
    for extract_number in (1, 2):
        with store.commit() as txn, shuffled_by_writes(
            PAYLOAD_COLUMN
        ) as shuffle_counts:
            upserts.upsert_orders(txn, get_trip_extract(tables, extract_number))
        assert TRIP_COUNT <= sum(shuffle_counts) < 1.1 * TRIP_COUNT


def test_hot_key_preaggregation_keeps_latest_order_versions(
    spark, awkward_folder, tiny_tasks
):
    assert_matches_reference_sql(spark, awkward_folder, "upsert_orders")


def test_duplicates_are_counted_in_partitions_of_bounded_size(tables, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 30)
    trips = accounting.classify_row_outcomes(tables.extracts)["trips"]
    assert max(values(trips.groupBy(F.spark_partition_id()).count(), "count")) <= 60


def test_hot_key_preaggregation_preserves_row_counts(spark, awkward_folder, tiny_tasks):
    assert_matches_reference_sql(spark, awkward_folder, "refresh_row_accounting")

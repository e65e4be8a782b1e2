"""Test how many times the batch jobs scan their inputs. All test data is synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from spokewise.curation.rules import DEFAULT_RULES, Rules
from spokewise.curation.tables import Curated
from spokewise.curation.trips import clean_trips_partitioned_by_day
from spokewise.operators import partitions
from spokewise.plans import merging, queries, refresh, trip_updates, upserts
from spokewise.plans.snapshot import TRIPS, save_prepartitioned_trips
from spokewise.sources import schemas
from spokewise.sources.extracts import ParquetExtracts
from spokewise.sources.store import Store
from tests.building import make_df, make_trip, make_user, values, write_tables
from tests.comparing import assert_tables_equal
from tests.plans import track_rows_read, get_executed_plan, plans_of_writes
from tests.test_data_movement import assert_matches_reference_sql, get_trip_extract


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write two extracts with duplicates, null IDs and times, a rider with no account, and late and updated trips."""
    riders = (1, 2, 3, None)
    first_extract = [
        make_trip(
            rider,
            f"{day} {hour}:00",
            order_id=100 * rider_idx + 10 * day_idx + hour % 2,
            receipts=5,
            start_city="Calder",
        )
        for rider_idx, rider in enumerate(riders)
        for day_idx, day in enumerate(("03-01", "03-05", "03-20", "04-10"))
        for hour in (10, 11)
    ]
    first_extract += [
        first_extract[0],
        make_trip(1, None, order_id=900),
        make_trip(2, "03-02"),
        make_trip(None, None),
    ]
    late_trips = [
        make_trip(1, "03-10", order_id=901),
        make_trip(2, "02-25", order_id=902),
        make_trip(None, "03-20 09:00"),
    ]
    second_extract = [
        first_extract[1],
        first_extract[20] | {"receipts": 1},
        make_trip(2, "03-02"),
        *late_trips,
        *late_trips,
    ]
    rows_by_table = {
        "raw_trips": [
            row | {"extract_no": extract_no}
            for extract_no, rows in ((1, first_extract), (2, second_extract))
            for row in rows
        ],
        "raw_users": [
            make_user(1, "02-20"),
            make_user(1, "02-22"),
            make_user(None, "02-26", state=11),
            {"userid": 2},
        ],
        "market_map": [{"city": "Calder", "market": "York"}],
    }
    return write_tables(tmp_path_factory.mktemp("reads"), rows_by_table)


@pytest.fixture(scope="module")
def tables(spark, folder) -> Curated:
    return Curated.in_folder(spark, folder)


def test_profile_skew_finds_sizes_and_hot_keys_in_one_scan(spark):
    df, rows_read = track_rows_read(
        spark.range(450_000).selectExpr(
            "if(id % 3 > 0, id, null) AS key", "id % 3 > 0 AS part"
        )
    )
    profile = partitions.profile_skew(df, ["key"], [F.col("part")])
    assert rows_read.value == 450_000
    assert (profile.size, profile.largest_group) == pytest.approx(
        (450_000, 300_000), rel=0.001
    )
    assert len(profile.crowds) == 1
    assert partitions.profile_skew(df.limit(0), ["key"]) == (0, 0, [])


def test_partition_boundary_sampling_is_skipped_without_skewed_days(
    tables, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_SLICE", 20)
    raw_trips, rows_read = track_rows_read(tables.extracts.trips())
    trips = clean_trips_partitioned_by_day(
        raw_trips, tables.accounts, tables.markets
    ).toArrow()
    assert rows_read.value == 3 * tables.extracts.trips().count()
    assert_tables_equal(tables.trips, trips)


def test_merge_scans_stored_trips_twice_to_recompute_gaps(store, tables):
    for extract_no in (1, 2):
        with store.commit() as draft, plans_of_writes() as plans:
            trip_updates.merge_trips(
                draft,
                get_trip_extract(tables, extract_no),
                tables.accounts,
                tables.markets,
            )
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "/trips/write=" in line
    ]
    # Two additional scans find overlapping rows, and two rewrite the only month partition whose gaps change.
    assert len(scans) == 6


def test_merge_recomputes_gaps_with_nulls_duplicates_and_ties(spark, folder):
    assert_matches_reference_sql(spark, folder, "merge_trip_extracts")


def test_rule_comparison_cleans_trips_and_accounts_once(spark, folder, tables):
    source = tables.extracts
    (raw_trips, trips_read), (raw_users, users_read) = track_rows_read(
        source.trips()
    ), track_rows_read(source.users())
    with patch.multiple(
        ParquetExtracts, trips=lambda _: raw_trips, users=lambda _: raw_users
    ):
        assert_matches_reference_sql(spark, folder, "rule_change_impact")
    assert (trips_read.value, users_read.value) == (
        3 * source.trips().count(),
        source.users().count(),
    )


def test_shared_trips_are_saved_correctly_for_each_rule_variant(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_SLICE", 8)
    variants = {
        "now": DEFAULT_RULES,
        "same": DEFAULT_RULES,
        "behind": Rules(clock_ahead_hours=-40),
    }
    with refresh.shared_trips(tables.extracts, variants) as trips_by_variant:
        for name, rules in variants.items():
            store = Store.scratch(spark, name)
            with store.commit() as draft:
                save_prepartitioned_trips(draft, trips_by_variant[name])
            actual, expected = (
                store.current().read(TRIPS),
                Curated(tables.extracts, rules).trips,
            )
            assert actual.dtypes == expected.dtypes
            assert_tables_equal(actual, expected)
            parquet_df = spark.read.parquet(*store.current().folders(TRIPS))
            assert parquet_df.columns == expected.drop("trip_month").columns


def test_rule_comparison_handles_empty_input(spark, empty_folder):
    assert queries.rule_change_impact(spark, empty_folder).isEmpty()


def test_rules_for_different_years_do_not_share_trips(tables):
    with refresh.shared_trips(
        tables.extracts, {"now": DEFAULT_RULES, "before": Rules(year=2017)}
    ) as trips_by_variant:
        assert trips_by_variant == {}


def test_aggregate_per_key_counts_and_samples_in_one_scan(spark):
    df, rows_read = track_rows_read(
        spark.range(60_000).selectExpr("nullif(id % 50000, 0) AS key", "id")
    )
    assert (
        partitions.aggregate_per_key(df, ["key"], [F.max("id").alias("id")]).count()
        == 50_000
    )
    assert rows_read.value == 2 * 60_000


def test_upsert_skips_key_lookup_in_insert_only_partitions(spark, store):
    high_order_id = 1 << 16
    for extract_no, order_ids in (
        (1, [1, 2, high_order_id]),
        (2, [2, high_order_id + 1]),
    ):
        extract_df = make_df(
            spark,
            schemas.NUMBERED_TRIPS,
            [{"order_id": n, "extract_no": extract_no} for n in order_ids],
        )
        with store.commit() as draft, patch.object(
            merging, "without_keys", wraps=merging.without_keys
        ) as without_keys_spy:
            upserts.upsert_orders(draft, extract_df)
    assert values(without_keys_spy.call_args.args[0], "order_id") == [1, 2]
    actual = values(
        upserts.read_orders(store.current()), "order_id", "extract_no", "first_extract"
    )
    assert actual == [
        (1, 1, 1),
        (2, 2, 1),
        (high_order_id, 1, 1),
        (high_order_id + 1, 2, 2),
    ]


def test_upsert_does_not_repeat_version_comparison_per_column(store, tables):
    for extract_no in (1, 2):
        with store.commit() as draft:
            changes = upserts.upsert_orders(draft, get_trip_extract(tables, extract_no))
    # One comparison detects whether the order changed, and the other builds the output row.
    assert get_executed_plan(changes).count(" > ") == 2


def test_upsert_keeps_latest_versions_with_nulls_and_duplicates(spark, folder):
    assert_matches_reference_sql(spark, folder, "upsert_orders")

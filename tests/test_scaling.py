"""Test the physical plan properties that determine cost on a large cluster."""

import re
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokewise.catalog import QUERIES
from spokewise.curation.tables import Curated
from spokewise.curation.users import join_home_market
from spokewise.operators import joins
from spokewise.plans.refresh import refresh_snapshot
from spokewise.reports.coupons import coupon_riders
from spokewise.reports.headline import kpi_trips, topline
from spokewise.reports.heatmaps import recent_trip_points
from spokewise.sources.store import Store
from tests.building import parse_date
from tests.comparing import assert_tables_equal
from tests.plans import get_executed_plan, settings

# Only the market lookup table is below this broadcast threshold, as on a cluster where every other table is large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "8k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan(spark, large_folder):
    with settings(spark, LARGE_TABLE_CONF):
        yield lambda name: get_executed_plan(QUERIES[name](spark, large_folder))


def get_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_curated_trips_are_shuffled_twice_and_never_by_user_alone(plan):
    main_branch = plan("clean_trips").partition("FileScan")[0]
    rider_keys, dedup_keys = get_shuffle_keys(main_branch)
    assert rider_keys == "_id, _no_id, _slice"
    assert "coupon_amount" in dedup_keys


def test_curated_trips_have_no_single_task_stage(plan):
    assert "TakeOrderedAndProject" not in plan("clean_trips")


def test_trip_user_join_scans_trips_once(plan):
    assert len(re.findall(r"FileScan .*raw_trips", plan("join_trip_users"))) == 1


def test_coupon_usage_filters_trips_to_redeemers_with_semi_join(plan):
    assert "LeftSemi" in plan("coupon_usage_by_market")
    assert "FullOuter" not in plan("coupon_usage_by_market")


def test_year_filter_is_pushed_down_and_market_lookup_is_broadcast(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(local_time,2018-01-01", plan("trip_mix")
    )
    assert "SortMergeJoin" not in plan("trip_mix")


@pytest.mark.parametrize("name", ["cohort_retention", "activity_projection"])
def test_rider_counts_skip_trip_deduplication(plan, name):
    assert "coupon_amount" not in plan(name)


def test_headline_kpis_scan_only_recent_weeks(plan):
    assert re.search(
        r"FileScan .*DataFilters: .*local_time#\d+ >= (Reused)?Subquery",
        plan("kpi_trips"),
    )


def test_latest_record_selection_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("clean_users"))


@pytest.fixture(scope="module")
def snapshot(spark, sample_folder):
    return refresh_snapshot(
        Curated.in_folder(spark, sample_folder).extracts,
        Store.scratch(spark, "test-snapshot"),
    )


@pytest.mark.parametrize(
    "report", [topline, kpi_trips, coupon_riders, recent_trip_points]
)
def test_recent_trip_reports_prune_month_partitions(spark, snapshot, report):
    tables = (
        [snapshot.users, snapshot.trips, snapshot.passes]
        if report is topline
        else [snapshot.trips]
    )
    with settings(spark, LARGE_TABLE_CONF):
        partition_filters = re.findall(
            r"FileScan .*PartitionFilters: \[(.*?)\], PushedFilters",
            get_executed_plan(report(*tables)),
        )
    assert any(
        re.search(r"trip_month#\d+ >= ", filters) for filters in partition_filters
    )


def test_latest_trips_skips_older_month_partitions(snapshot):
    def get_min_trip_date(*args):
        return (
            snapshot.latest_trips(F.lit(True), *args).agg(F.min("trip_date")).first()[0]
        )

    august_count = snapshot.trips.filter("trip_month = '2018-08-01'").count()
    actual = [
        get_min_trip_date(august_count),
        get_min_trip_date(august_count + 1),
        get_min_trip_date(1, "week"),
    ]
    assert actual == [parse_date("08-01"), parse_date("07-01"), parse_date("07-30")]


def test_trip_files_are_sorted_by_time_and_no_day_spans_multiple_files(snapshot):
    paths = [urlsplit(uri).path for uri in snapshot.trips.inputFiles()]
    times_per_file = [
        pq.ParquetFile(path).read()["trip_time"].to_pylist() for path in paths
    ]
    assert all(times == sorted(times) for times in times_per_file)
    days_per_file = [{time.date() for time in times} for times in times_per_file]
    assert sum(map(len, days_per_file)) == len(set().union(*days_per_file))


def test_hot_user_id_triggers_aqe_skew_join(spark, sample_folder):
    user_id = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    passes = spark.range(0, 90_000, 1, 8).select(
        user_id.alias("user_id"), F.sha2(F.col("id").cast("string"), 256)
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, LARGE_TABLE_CONF | skew_join_conf):
        joined = join_home_market(passes, Curated.in_folder(spark, sample_folder).users)
        assert len(joined.collect()) == 90_000
        assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize(
    "name", ["read_passes_csv", "recent_heatmaps_by_market", "parking_hubs"]
)
def test_results_are_unchanged_when_broadcast_is_disabled(
    spark, awkward_folder, monkeypatch, name
):
    expected = QUERIES[name](spark, awkward_folder).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_tables_equal(QUERIES[name](spark, awkward_folder), expected)

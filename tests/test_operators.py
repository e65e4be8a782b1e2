"""Test DataFrame operators against brute-force implementations and check how they handle key skew."""

import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.functions.periods import start_of_day
from spokewise.operators.components import (
    find_connected_components,
    find_grid_components,
)
from spokewise.operators.joins import broadcast_if_small, join_null_safe
from spokewise.operators.kmeans import GroupedKMeans
from spokewise.operators.ranking import latest_with_ties, with_dense_rank
from spokewise.operators.reshape import fill_calendar
from spokewise.operators.windows import with_previous_time
from tests.building import parse_timestamp, parse_date, make_df, values
from tests.comparing import assert_tables_equal
from tests.plans import NO_COALESCE_CONF, get_executed_plan, settings


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: about half share one key, and many have tied timestamps."""
    choice = random.Random(3).choice
    rows = [
        {
            "id": event_id,
            "key": choice([7, choice([None, 0, -1, *range(100, 160)])]),
            "time": parse_timestamp("03-10")
            + timedelta(seconds=choice(range(0, 200_000, 97))),
        }
        for event_id in range(4000)
    ]
    return make_df(spark, {"id": "int", "key": "bigint", "time": "timestamp_ntz"}, rows)


def test_previous_time_matches_window_lag(spark, events):
    rows = [{"key": key, "name": f"#{key}"} for key in (None, 7, 100, 999)]
    names = make_df(spark, {"key": "bigint", "name": "string"}, rows)
    lagged = events.withColumn(
        "previous_time",
        F.lag("time").over(Window.partitionBy("key").orderBy("time", "id")),
    )
    expected = join_null_safe(lagged, names, ["key"], "left")
    actual = with_previous_time(
        events, "key", "time", ["id"], attributes=names, outline=events.union(events)
    )
    assert_tables_equal(actual.select(*expected.columns), expected)


def test_previous_time_distributes_hot_key_across_partitions(spark, events):
    with settings(spark, NO_COALESCE_CONF):
        lagged = with_previous_time(events, "key", "time", ["id"])
        partition_sizes = values(
            lagged.groupBy(F.spark_partition_id()).agg(
                F.count("previous_time").alias("rows")
            ),
            "rows",
        )
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_previous_time_distributes_five_minute_burst_across_partitions(spark):
    in_burst = F.col("id") % 3 == 0
    seconds = F.when(in_burst, F.pmod(F.hash("id"), 300)).otherwise(F.col("id") * 100)
    time = start_of_day(parse_date("03-10")) + F.make_dt_interval(secs=seconds)
    key = F.when(in_burst, 7).otherwise(F.col("id") % 5000)
    df = spark.range(60_000).select("id", key.alias("key"), time.alias("time"))
    with settings(spark, NO_COALESCE_CONF):
        lagged = with_previous_time(df, "key", "time", ["id"])
        partition_sizes = values(
            lagged.groupBy(F.spark_partition_id()).agg(
                F.count("previous_time").alias("rows")
            ),
            "rows",
        )
    assert max(partition_sizes) < 1.4 * sum(partition_sizes) / 8
    window_lag = F.lag("time").over(Window.partitionBy("key").orderBy("time", "id"))
    assert_tables_equal(lagged, df.withColumn("previous_time", window_lag))


@pytest.mark.parametrize(
    ("count", "by"), [(1, []), (333, []), (5000, []), (25, ["key"])]
)
def test_latest_with_ties_matches_window_rank(events, count, by):
    rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc("time")))
    expected = (
        events.withColumn("rank", rank).filter(F.col("rank") <= count).drop("rank")
    )
    assert_tables_equal(latest_with_ties(events, "time", count, by), expected)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_range_partitioned_dense_rank_matches_single_window(spark, events, by):
    expected = events.withColumn(
        "place", F.dense_rank().over(Window.partitionBy(*by).orderBy("time"))
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_tables_equal(with_dense_rank(events, "place", ["time"], by), expected)


def test_broadcast_if_small_respects_row_limit(spark, events):
    keys = events.select("key").distinct()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join, shuffle_join = (
            events.join(broadcast_if_small(keys, max_rows), "key")
            for max_rows in (100, 10)
        )
        assert "BroadcastHashJoin" in get_executed_plan(broadcast_join)
        assert "Broadcast" not in get_executed_plan(shuffle_join)
        assert_tables_equal(broadcast_join, shuffle_join)


def test_broadcast_if_small_does_not_collect_oversized_rows(spark, monkeypatch):
    wide_df = spark.range(40).withColumn(
        "texts", F.array(F.repeat(F.col("id").cast("string"), 1 << 20))
    )
    monkeypatch.setattr(
        type(wide_df), "toArrow", lambda _: pytest.fail("the rows were fetched")
    )
    assert broadcast_if_small(wide_df) is wide_df


def test_fill_calendar_zero_fills_missing_periods_within_bounds(spark):
    rows = [
        {"month": parse_date(month), "n": n}
        for month, n in (("02-01", 1), ("04-01", 2), ("09-01", 3))
    ]
    series = make_df(spark, {"month": "date", "n": "int"}, rows)
    filled = fill_calendar(
        series,
        [],
        "month",
        "month",
        last=F.lit(parse_date("05-01")),
        first=F.lit(parse_date("01-01")),
    )
    assert [n for _, n in values(filled, "month", "n")] == [0, 1, 0, 2, 0]


def test_grid_components_span_tile_boundaries(spark):
    rng = random.Random(5)
    cells = {(rng.randrange(-30, 30), rng.randrange(-15, 15)) for _ in range(420)}
    roots = {}
    for root in sorted(cells, key=lambda cell: cell[::-1]):
        frontier = [root]
        while frontier:
            x, y = cell = frontier.pop()
            if cell in cells and cell not in roots:
                roots[cell] = root
                frontier += [
                    (x + dx, y + dy) for dx in range(-2, 3) for dy in range(-1, 2)
                ]
    grid = make_df(
        spark,
        {"cell_x": "bigint", "cell_y": "bigint"},
        [{"cell_x": x, "cell_y": y} for x, y in cells],
    )
    actual = values(
        find_grid_components(grid, reach_x=2, reach_y=1, tile_cells=4),
        "cell_x",
        "cell_y",
        "root_x",
        "root_y",
    )
    assert actual == sorted((*cell, *root) for cell, root in roots.items())


@pytest.mark.parametrize("links_at_once", [2, 100])
def test_path_graph_forms_one_connected_component(spark, links_at_once):
    nodes = random.Random(1).sample(range(24), 24)
    edges = make_df(
        spark,
        {"a": "bigint", "b": "bigint"},
        [{"a": a, "b": b} for a, b in pairwise(nodes)],
    )
    assert values(find_connected_components(edges, links_at_once), "node", "root") == [
        (node, 0) for node in range(1, 24)
    ]


def test_kmeans_converges_when_initial_grid_is_too_coarse(spark):
    rng = np.random.default_rng(0)
    groups = {
        "blobs": np.concatenate(
            [rng.normal(centroid, 0.1, (60, 2)) for centroid in (1, 4, 9)]
        ),
        "closer than any cell": 5 + rng.uniform(0, 1e-7, (50, 2)),
        "two points": np.array([[0.1, 0.7]] * 3 + [[0.3, 0.7]]),
    }
    rows = [
        {"name": name, "x": x, "y": y, "weight": 1}
        for name, points in groups.items()
        for x, y in points
    ]
    points = make_df(
        spark,
        {"name": "string", "x": "double", "y": "double", "weight": "bigint"},
        rows,
    )
    model = {
        row.name: row
        for row in GroupedKMeans("name", ["x", "y"], k=3)
        .fit(points, [F.lit(1.0)] * 2)
        .collect()
    }
    assert model["blobs"].weights == [60, 60, 60]
    assert (model["two points"].centres, model["two points"].weights) == (
        [[0.1, 0.7], [0.3, 0.7]],
        [3, 1],
    )
    assert len(model["closer than any cell"].weights) == 3
    assert sum(model["closer than any cell"].weights) == 50

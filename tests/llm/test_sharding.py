"""Test rendezvous sharding: key distribution, assignment stability and slot numbering."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokewise.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.plans import NO_COALESCE_CONF, get_executed_plan, settings

NUM_KEYS = 20_000


def count_shard_moves(spark, old_weights, new_weights) -> Counter:
    return Counter(
        map(
            tuple,
            spark.range(NUM_KEYS)
            .select(shard_for_key("id", old_weights), shard_for_key("id", new_weights))
            .collect(),
        )
    )


def assert_contiguous_slots(sharded_df) -> None:
    assignments = values(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_key_distribution_matches_weights(spark):
    weights = [1, 2, 0, 5]
    shares = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, weights, weights).items()
    }
    assert shares == pytest.approx({0: 1 / 8, 1: 2 / 8, 3: 5 / 8}, abs=0.012)


def test_adding_shard_moves_only_its_share_of_keys(spark):
    moves = {
        pair: count
        for pair, count in count_shard_moves(spark, [1] * 8, [1] * 9).items()
        if pair[0] != pair[1]
    }
    assert set(moves) == {(shard, 8) for shard in range(8)}
    assert sum(moves.values()) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_removing_shard_moves_only_its_keys(spark):
    assert {
        pair
        for pair in count_shard_moves(spark, [1, 1, 1], [1, 0, 1])
        if pair[0] != pair[1]
    } == {(1, 0), (1, 2)}


def test_assignments_are_independent_of_partitioning_and_row_order(spark):
    df = spark.range(3000).toDF("doc_id")
    assert "Python" not in get_executed_plan(assign_shards(df))
    assert_contiguous_slots(assign_shards(df))
    expected = values(assign_shards(df), "doc_id", "shard", "slot")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_df = df.orderBy(F.desc("doc_id")).repartition(5)
        assert (
            values(assign_shards(repartitioned_df), "doc_id", "shard", "slot")
            == expected
        )


def test_single_hot_key_is_numbered_across_all_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(spark.range(8000).withColumn("doc_id", F.lit(7)))
        sizes = values(
            sharded_df.groupBy(F.spark_partition_id()).agg(
                F.count("slot").alias("rows")
            ),
            "rows",
        )
    assert len(sizes) == 8
    assert max(sizes) < 2000


def test_duplicate_rows_get_contiguous_slots_across_partitions(spark):
    df = spark.range(9000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    )
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(df)
        assert_contiguous_slots(sharded_df)
        duplicates = [
            row
            for row in sharded_df.withColumn("task", F.spark_partition_id()).collect()
            if row.doc_id is None
        ]
    slots = sorted(row.slot for row in duplicates)
    assert slots == list(range(slots[0], slots[0] + 3000))
    assert max(Counter(row.task for row in duplicates).values()) < 1000


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    sharded_df = assign_shards(docs)
    assert_contiguous_slots(sharded_df)
    assert_extra_columns_preserved(sharded_df, docs, replaced=["shard", "slot"])
    assert sharded_df.count() == len(EDGE_CASE_ROWS)
    assert len(set(values(sharded_df, "doc_id", "shard"))) == len(
        {row[0] for row in EDGE_CASE_ROWS}
    )
    assert assign_shards(make_documents(spark, [])).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        write_shards(
            assign_shards(spark.range(500).toDF("doc_id"), [1, 1]), f"{tmp_path}/out"
        )
    files = sorted(Path(f"{tmp_path}/out/shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1
    assert slots == list(range(len(slots)))


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", weights)

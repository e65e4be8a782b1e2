"""Test Pfair source mixing against a slot-by-slot reference scheduler."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from spokewise.llm.mixing import compute_damped_weights, mix_sources, schedule_sources
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_edge_case_documents,
)
from tests.plans import NO_COALESCE_CONF, get_executed_plan, settings


def make_corpus(spark, source_counts: dict, length_fn=lambda: 0):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "x" * length_fn(), source) for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def compute_reference_schedule(weights: dict, block_counts: dict) -> list[tuple]:
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    allocated, schedule = Counter(), []
    while True:
        windows = [
            (math.ceil((allocated[name] + 1) / w), name, allocated[name] // w)
            for name, w in shares.items()
        ]
        deadline, source, release = min(
            window for window in windows if window[2] <= len(schedule)
        )
        if allocated[source] == block_counts[source]:
            return schedule
        schedule.append((len(schedule), source, allocated[source], release, deadline))
        allocated[source] += 1


@pytest.mark.parametrize(
    "weights", [{"a": 7, "b": 3, "c": 1}, {"big": 12, **dict.fromkeys("uvwxyz", 1)}]
)
def test_schedule_is_earliest_deadline_first_with_lag_below_one_block(spark, weights):
    block_counts = dict.fromkeys(weights, 100)
    scheduled_df = schedule_sources(
        make_corpus(spark, block_counts), weights, block_size=1
    )
    assert "Python" not in get_executed_plan(scheduled_df)
    schedule = values(
        scheduled_df.filter("in_mix"), "slot", "source", "block", "release", "deadline"
    )
    assert schedule == compute_reference_schedule(weights, block_counts)
    allocated = Counter()
    for slot, source, _, release, deadline in schedule:
        allocated[source] += 1
        assert release <= slot < deadline
        cycles = Fraction(slot + 1, sum(weights.values()))
        assert all(
            abs(allocated[name] - cycles * weight) < 1
            for name, weight in weights.items()
        )


def test_pieces_fill_blocks_and_sum_to_document_sizes(spark):
    rng = random.Random(0)
    docs = make_corpus(spark, {"a": 60, "b": 60}, lambda: rng.choice([0, 7, 99, 450]))
    pieces = schedule_sources(docs, {"a": 1, "b": 1}, block_size=100).collect()
    block_bytes, doc_bytes = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.slot, piece.block_offset)):
        assert (piece.block_offset, piece.piece_start) == (
            block_bytes[piece.slot],
            doc_bytes[piece.doc_id],
        )
        block_bytes[piece.slot] += piece.piece_size
        doc_bytes[piece.doc_id] += piece.piece_size
    assert doc_bytes == {row.doc_id: len(row.text) + 1 for row in docs.collect()}
    assert sum(size != 100 for size in block_bytes.values()) <= 2


def test_mix_matches_target_shares_and_pools_unlisted_sources(spark):
    docs = make_corpus(
        spark, {"hot": 900, "rare": 50, "unnamed": 60, None: 60, "unwanted": 10}
    )
    counts = Counter(
        values(
            mix_sources(
                docs, {"hot": 4, "rare": 2, None: 2, "unwanted": 0}, block_size=5
            ),
            "source",
        )
    )
    assert (
        counts["hot"],
        counts["rare"],
        counts["unnamed"] + counts[None],
        counts["unwanted"],
    ) == (105, 50, 50, 0)


def test_mix_selects_documents_scheduled_as_in_mix(spark):
    rng = random.Random(1)
    docs = make_corpus(spark, {"a": 150, "b": 40}, lambda: rng.randrange(300))
    weights = {"a": 3, "b": 2}
    expected_ids = values(
        schedule_sources(docs, weights, 100, seed=5).filter(
            "in_mix AND piece_start = 0"
        ),
        "doc_id",
    )
    assert values(mix_sources(docs, weights, 100, seed=5), "doc_id") == expected_ids


def test_mix_returns_documents_in_schedule_order(spark):
    rng = random.Random(2)
    docs = make_corpus(spark, {"a": 150, "b": 40}, lambda: rng.randrange(300))
    weights = {"a": 3, "b": 2}
    first_pieces_df = schedule_sources(docs, weights, 400).filter(
        "in_mix AND piece_start = 0"
    )
    expected_ids = [
        doc_id
        for *_, doc_id in values(first_pieces_df, "slot", "block_offset", "doc_id")
    ]
    with settings(spark, NO_COALESCE_CONF):
        assert [
            row.doc_id for row in mix_sources(docs, weights, 400).collect()
        ] == expected_ids


def test_mix_ends_at_first_slot_of_empty_weighted_source(spark):
    assert (
        mix_sources(
            make_corpus(spark, {"a": 9}), {"a": 3, "missing": 1}, block_size=1
        ).count()
        == 3
    )


def test_damping_only_reduces_weights_of_large_sources(spark):
    docs = make_corpus(spark, {"hot": 1600, "a": 195, "b": 195, "tiny": 5, None: 5})
    weights = dict(compute_damped_weights(docs, exponent=0.0, block_size=1).collect())
    assert weights == {"hot": 400, "a": 195, "b": 195, "tiny": 5, None: 5}


def test_hot_source_is_damped_and_many_small_sources_get_individual_deadlines(spark):
    small_sources = {f"small {i}": 2 for i in range(1000)}
    docs = make_corpus(spark, {"hot": 1000, **small_sources})
    weights = {"hot": math.ceil(math.sqrt(1000 * 3000 / 1001)), **small_sources}
    assert Counter(values(mix_sources(docs, block_size=1), "source")) == {
        **weights,
        "hot": weights["hot"] + 1,
    }
    scheduled_df = schedule_sources(
        docs, compute_damped_weights(docs, block_size=1), block_size=1
    )
    schedule = values(
        scheduled_df.filter("in_mix"), "slot", "source", "block", "release", "deadline"
    )
    assert [row[0] for row in schedule] == list(range(sum(weights.values()) + 1))
    for slot, source, block, release, deadline in schedule:
        share = Fraction(weights[source], len(schedule) - 1)
        assert (
            block // share
            == release
            <= slot
            < deadline
            == math.ceil((block + 1) / share)
        )


def test_tiny_rare_and_null_sources_are_scheduled_and_retained(spark):
    undamped_counts = {**{f"even {i}": 350 for i in range(19)}, "rare": 1, None: 1}
    docs = make_corpus(spark, {"hot": 3348, **undamped_counts}, lambda: 99)
    pieces = schedule_sources(docs, compute_damped_weights(docs)).collect()
    assert all(
        piece.slot is not None and piece.release <= piece.slot < piece.deadline
        for piece in pieces
    )
    assert {piece.source for piece in pieces if not piece.in_mix} == {"hot"}
    counts = Counter(values(mix_sources(docs), "source"))
    assert counts.pop("hot") < 3348 / 2
    assert counts == undamped_counts


def test_long_cycle_from_weights_dataframe_is_earliest_deadline_first(spark):
    weights = {
        "a": 6007,
        "b": 2003,
        "c": 2003,
        "d": 701,
        "e": 97,
        "f": 13,
        "g": 3,
        "h": 2,
        "i": 1,
        "j": 1,
    }
    block_counts = {**weights, "a": 7000}
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight long"
    )
    with settings(spark, NO_COALESCE_CONF):
        scheduled_df = schedule_sources(
            make_corpus(spark, block_counts), weights_df, block_size=1
        )
    schedule = values(
        scheduled_df.filter("in_mix"), "slot", "source", "block", "release", "deadline"
    )
    assert schedule == compute_reference_schedule(weights, block_counts)


def test_single_source_is_scheduled_across_all_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        scheduled_df = schedule_sources(make_corpus(spark, {"hot": 4000}), {"hot": 1})
        sizes = values(
            scheduled_df.groupBy(F.spark_partition_id()).agg(
                F.count("slot").alias("rows")
            ),
            "rows",
        )
    assert len(sizes) == 8
    assert max(sizes) < 1000


def test_documents_tied_on_id_and_size_are_scheduled_across_partitions(spark):
    docs = make_corpus(spark, {"hot": 3000}, lambda: 2).withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    with settings(spark, NO_COALESCE_CONF):
        scheduled_df = schedule_sources(docs, {"hot": 1}, block_size=3).withColumn(
            "task", F.spark_partition_id()
        )
        slots, partition_ids = zip(*values(scheduled_df, "slot", "task"))
    assert list(slots) == list(range(3000))
    assert max(Counter(partition_ids).values()) < 1000


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    scheduled_df = schedule_sources(docs, compute_damped_weights(docs))
    assert scheduled_df.filter("piece_start = 0").count() == len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(scheduled_df, docs, replaced=["block", "slot"])
    mixed_df = mix_sources(docs, {None: 1})
    assert (mixed_df.count(), mixed_df.columns) == (len(EDGE_CASE_ROWS), docs.columns)
    empty_df = make_corpus(spark, {})
    assert schedule_sources(empty_df, compute_damped_weights(empty_df)).collect() == []


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0.5}, {"a": -1, "b": 2}, {"a": 10_000, "b": 1}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        schedule_sources(make_corpus(spark, {}), weights)

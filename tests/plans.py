"""Test helpers for inspecting physical plans and simulating large-cluster conditions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffle_records(df: DataFrame, column: str) -> list[int]:
    """Execute ``df`` and return the number of records written by each shuffle whose schema contains ``column``."""

    def walk_plan(node) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if (
            node_type == "ShuffleExchangeExec"
            and column in node.schema().catalogString()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        elif node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        elif (
            node_type == "InMemoryTableScanExec"
            and (cached_plan := node.relation().cachedPlan()).id() not in seen_plan_ids
        ):
            seen_plan_ids.add(cached_plan.id())
            yield from walk_plan(cached_plan)
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    seen_plan_ids, df = set(), df.select("*")
    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


@contextmanager
def shuffled_by_writes(column: str) -> Iterator[list[int]]:
    """Capture ``count_shuffle_records`` results for every DataFrame written within the context."""
    counts = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer: DataFrameWriter, df: DataFrame) -> None:
        counts.extend(count_shuffle_records(df, column))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", init_spy):
        yield counts


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def plans_of_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer: DataFrameWriter, df: DataFrame) -> None:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            plans.append(get_executed_plan(df.select("*")))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", init_spy):
        yield plans


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read

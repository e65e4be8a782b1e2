"""Distributed earliest-deadline-first (EDF) scheduling for jobs that take one slot each.

Assigning each slot to the highest-priority released job is equivalent to assigning each job, in priority order, the
first free slot at or after its release. The set of slots used by the top-priority jobs is independent of their order:
it is every slot at which one of them is pending, which running totals identify. Jobs are therefore recursively
partitioned by priority, each partition with its own slots, until partitions are small enough to schedule sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.columns import integer_divide
from spokewise.session import stash

PART_SIZE = 256
FAN_OUT = 16
SEGMENT_SIZE = 1_024


def schedule_by_priority(jobs_df: DataFrame, priority_cols: Sequence[str]) -> DataFrame:
    """Add a 0-based ``slot`` column, assigning each slot to the released job that sorts first by ``priority_cols``.

    ``priority_cols`` must form a unique key, and the ``release`` values must leave no slot idle before the last job.
    """
    ranked_df, n_jobs = _rank_jobs(jobs_df, priority_cols)
    slots_df = jobs_df.sparkSession.range(n_jobs).select(
        F.lit(0).cast("long").alias("part"), F.col("id").alias("slot")
    )
    part_size = PART_SIZE
    while part_size < n_jobs:
        part_size *= FAN_OUT
    while part_size > PART_SIZE:
        slots_df = stash(_subdivide_parts(ranked_df, slots_df, part_size))
        part_size //= FAN_OUT

    def assign_slot(assigned_slots: Column, job: Column) -> Column:
        free_slots = F.filter(
            F.array_except("slots", assigned_slots), lambda slot: slot >= job["release"]
        )
        return F.array_append(assigned_slots, F.array_min(free_slots))

    job = F.struct("rank", *jobs_df.columns).alias("job")
    parts_df = (
        ranked_df.select(integer_divide(F.col("rank"), PART_SIZE).alias("part"), job)
        .unionByName(slots_df, allowMissingColumns=True)
        .groupBy("part")
        .agg(
            F.sort_array(F.collect_list("job")).alias("job"),
            F.collect_list("slot").alias("slots"),
        )
        .withColumn(
            "slot", F.aggregate("job", F.array().cast("array<long>"), assign_slot)
        )
    )
    return (
        parts_df.select(F.inline(F.arrays_zip("job", "slot")))
        .select("job.*", "slot")
        .drop("rank")
    )


def _rank_jobs(
    jobs_df: DataFrame, priority_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the jobs with a 0-based ``rank``, and the job count. Collects one row per Spark partition."""
    position_cols = {
        "task": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id(),
    }
    sorted_df = stash(jobs_df.orderBy(*priority_cols).withColumns(position_cols))
    offsets, n_jobs = {}, 0
    for task, min_id, n_rows in sorted(
        sorted_df.groupBy("task").agg(F.min("rank"), F.count("*")).collect()
    ):
        offsets[task] = n_jobs - min_id
        n_jobs += n_rows
    offset_array = F.array(
        *[
            F.lit(offsets.get(task, 0)).cast("long")
            for task in range(max(offsets, default=0) + 1)
        ]
    )
    return (
        sorted_df.withColumn("rank", F.col("rank") + offset_array[F.col("task")]).drop(
            "task"
        ),
        n_jobs,
    )


def _subdivide_parts(
    ranked_df: DataFrame, slots_df: DataFrame, part_size: int
) -> DataFrame:
    """Distribute the slots of each ``part`` of ``part_size`` ranks among its ``FAN_OUT`` child partitions.

    For each split point, the balance is the number of released jobs ranked before it, minus the elapsed slots. When
    the balance reaches a new minimum, none of those jobs is pending, so that slot belongs after the split. Balances
    are running totals within time segments (``stretch``), offset by the totals of earlier segments.
    """
    splits = range(FAN_OUT - 1)
    segment_keys = ["part", "stretch"]
    releases_df = ranked_df.select(
        integer_divide(F.col("rank"), part_size).alias("part"),
        F.col("release").alias("slot"),
        integer_divide(F.col("rank") % part_size, part_size // FAN_OUT).alias("child"),
    )
    is_slot = F.col("child").isNull()
    deltas = [
        F.sum(F.when(is_slot, -1).otherwise((F.col("child") <= n).cast("int"))).alias(
            f"step{n}"
        )
        for n in splits
    ]
    slot_window = Window.partitionBy(*segment_keys).orderBy("slot")
    segment_window = Window.partitionBy("part").orderBy("stretch")
    prior_slots, prior_segments = (
        w.rowsBetween(Window.unboundedPreceding, -1)
        for w in (slot_window, segment_window)
    )
    balances_df = stash(
        releases_df.unionByName(slots_df, allowMissingColumns=True)
        .groupBy("part", "slot")
        .agg(F.max(is_slot).alias("owned"), *deltas)
        .withColumn("stretch", integer_divide(F.col("slot"), SEGMENT_SIZE))
        .withColumns(
            {f"balance{n}": F.sum(f"step{n}").over(slot_window) for n in splits}
        )
        .withColumns(
            {f"low{n}": F.min(f"balance{n}").over(prior_slots) for n in splits}
        )
    )
    totals = [F.sum(f"step{n}").alias(f"total{n}") for n in splits]
    segment_mins = [F.min(f"balance{n}").alias(f"dip{n}") for n in splits]
    prior_mins = [
        F.least(
            F.min(F.col(f"shift{n}") + F.col(f"dip{n}")).over(prior_segments), F.lit(0)
        )
        for n in splits
    ]
    segments_df = (
        balances_df.groupBy(*segment_keys)
        .agg(*totals, *segment_mins)
        .withColumns(
            {
                f"shift{n}": F.sum(f"total{n}").over(segment_window)
                - F.col(f"total{n}")
                for n in splits
            }
        )
        .select(
            *segment_keys,
            *[
                (prior_mins[n] - F.col(f"shift{n}")).alias(f"old_low{n}")
                for n in splits
            ],
        )
    )
    child_idx = sum(
        (F.col(f"balance{n}") < F.least(f"low{n}", f"old_low{n}")).cast("int")
        for n in splits
    )
    owned_slots_df = balances_df.filter("owned").join(segments_df, segment_keys)
    return owned_slots_df.select(
        (F.col("part") * FAN_OUT + child_idx).alias("part"), "slot"
    )

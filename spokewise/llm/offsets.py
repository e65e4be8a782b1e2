"""Per-group row offsets via a distributed prefix sum, without moving an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName
from spokewise.operators.joins import scalar_aggregate
from spokewise.operators.windows import running_total
from spokewise.session import checkpoint, stash

RANGES_PER_PARTITION = 8


def with_offsets(df: DataFrame, group_col: str) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` per ``group_col`` (must be non-null), ordered by ``draw``.

    ``draw`` is a 64-bit hash, and tied rows are placed consecutively. Its leading bits split each group into
    equal-width ranges, so no sampling is needed and ranges are stable across task retries. Sizes are summed within each
    range and shifted by the totals of preceding ranges. The number of ranges does not affect the result.

    Ties can skew a range, and hashing cannot separate them. Rows in a skewed range are salted by position and
    checkpointed so that the salts are stable across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_keys = [group_col, "range"]
    salted_keys = [group_col, "range", "draw", "lot"]
    total_size = F.sum("size").alias("size")
    row_count = F.count("*").alias("rows")

    def add_offsets(
        subset: DataFrame, base_offsets: DataFrame, keys: list[str]
    ) -> DataFrame:
        offset = F.col("shift") + _preceding_size_sum(keys, "draw")
        return subset.join(base_offsets.hint("shuffle_hash"), keys).select(
            *df.columns, offset.alias("offset")
        )

    bucketed = df.withColumn(
        "range",
        F.shiftright("draw", 64 - (RANGES_PER_PARTITION * num_partitions).bit_length()),
    )
    range_stats = stash(
        bucketed.groupBy(*range_keys)
        .agg(total_size, row_count)
        .withColumn("shift", _preceding_size_sum([group_col], "range"))
    )
    range_offsets = range_stats.select(*range_keys, "shift")
    # Fewer than 2 * num_partitions ranges can pass this filter, which bounds the broadcast size.
    is_skewed = F.col("rows") > scalar_aggregate(range_stats, F.sum("rows")) / (
        2 * num_partitions
    )
    skewed_ranges = F.broadcast(
        range_stats.filter(is_skewed).select(*range_keys, F.col("shift").alias("start"))
    )

    salt = F.monotonically_increasing_id() % (RANGES_PER_PARTITION * num_partitions)
    salted = checkpoint(
        bucketed.join(skewed_ranges, range_keys).withColumn("lot", salt)
    )
    salt_base_offset = F.col("start") + _preceding_size_sum(
        range_keys, F.struct("draw", "lot")
    )
    salt_offsets = (
        salted.groupBy(*salted_keys, "start")
        .agg(total_size)
        .select(*salted_keys, salt_base_offset.alias("shift"))
    )
    non_skewed = bucketed.join(skewed_ranges, range_keys, "left_anti")
    return add_offsets(non_skewed, range_offsets, range_keys).union(
        add_offsets(salted, salt_offsets, salted_keys)
    )


def _preceding_size_sum(partition_by: Sequence[str], order_by: ColumnOrName) -> Column:
    return running_total("size", partition_by, order_by) - F.col("size")

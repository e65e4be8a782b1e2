"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each key is scored against every shard and assigned to the highest-scoring one. A score depends only on the key, the
shard index and the shard weight. Adding a shard or increasing its weight therefore only moves records into that shard,
and setting its weight to 0 only moves that shard's records.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column
from spokewise.llm.columns import pack_columns, unpack_columns
from spokewise.llm.offsets import with_offsets

DEFAULT_SHARD_WEIGHTS = (1.0,) * 8

_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b(?!:))")


def shard_for_key(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the zero-based shard index for ``key``. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_str = as_column(key).cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key_str, shard), 12) + 0.5) / float(
            1 << 52
        )
        return F.struct((weight / -F.log(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float] = DEFAULT_SHARD_WEIGHTS, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row index within the shard in a deterministic pseudo-random order.

    All rows are preserved, and empty input returns no rows. Rows with the same key, including null, share a shard;
    duplicate rows get consecutive slots. Slots are ordered by a hash of the whole row, and numbering stays distributed
    across tasks even if all rows share one key or are identical. Existing ``shard`` or ``slot`` columns are replaced.
    """
    packed = pack_columns(df, shard=shard_for_key(key, weights), size=F.lit(1))
    hashable_cols = [
        F.col("row")[name]
        for name, dtype in df.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    numbered = with_offsets(
        packed.withColumn("draw", F.xxhash64(*hashable_cols)), "shard"
    )
    return unpack_columns(numbered, {"shard": F.col("shard"), "slot": F.col("offset")})


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet to a new ``folder``, partitioned by shard. A shard's files, read by name, are in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)

"""Mix sources to target weights using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block ``j`` of a source with
share ``w`` is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned to
the released block with the earliest deadline. This meets all deadlines, so in every prefix of the stream each source
deviates from its target share by less than one block.

Weights are integers, so the schedule is periodic with a cycle length equal to their sum. Only one cycle is computed,
distributed across tasks; the slot of every block in the corpus is then derived arithmetically.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spokewise.llm.columns import (
    null_to_empty,
    pack_columns,
    integer_divide,
    unpack_columns,
)
from spokewise.llm.deadlines import SEGMENT_SIZE, schedule_by_priority
from spokewise.llm.offsets import with_offsets
from spokewise.operators.joins import scalar_aggregate
from spokewise.session import stash

BLOCK_SIZE = 16_384
MAX_CYCLE_LENGTH = 10_000

Weights = Mapping[str | None, int] | DataFrame


def text_size() -> Column:
    """Return a document's size in the stream: the UTF-8 byte length of its text plus one for a separator."""
    return F.octet_length(null_to_empty("text")).cast("long") + 1


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size``, the only columns needed for scheduling."""
    return stash(docs.select("doc_id", "source", text_size().alias("size")))


def compute_damped_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute a ``weight`` per ``source`` that downweights large sources and includes small ones in full.

    A source up to the average size is weighted by its full size; for a larger one, its ratio to the average is raised
    to ``exponent``. Null is treated as a regular source. The weight is the resulting target size in blocks, rounded
    up. When scheduled with the same ``block_size``, an undamped source is therefore fully included in the mix, however
    small it is. Empty input returns no rows.
    """
    _validate_block_size(block_size)
    sizes = stash(
        docs.groupBy(F.col("source").cast("string").alias("source")).agg(
            F.sum(_resolve_size(size)).alias("held")
        )
    )
    source_size = F.col("held")
    avg_size = scalar_aggregate(sizes, F.avg("held"))
    target_size = F.when(source_size <= avg_size, source_size).otherwise(
        F.least(source_size, F.ceil(avg_size * (source_size / avg_size) ** exponent))
    )
    return sizes.select("source", _block_count(target_size, block_size).alias("weight"))


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Split documents at block boundaries and return one row per piece, with its block's slot in the mixed stream.

    ``weights`` maps ``source`` values to integers; the key ``None`` covers all unlisted sources and null as one group.
    It can also be a DataFrame of ``source`` and ``weight`` with any number of sources, where null matches only null.
    ``size`` is the document size expression, ``text_size`` by default; null or less than 1 is treated as 1.

    The input columns are followed by ``piece_start`` and ``piece_size`` within the document, ``block`` within the
    source, ``block_offset`` within the block, ``release``, ``deadline``, ``slot`` and ``in_mix``. The mix ends at the
    first slot whose source is exhausted; until then the slots are contiguous, and only a source's last block can be
    partial. Later blocks keep their slots but have ``in_mix`` set to false. Documents from a source with no weight
    have a null slot. Deadline ties are broken by source name. Duplicate rows are scheduled separately, ``doc_id`` may
    be null, and empty input returns no rows.
    """
    _validate_block_size(block_size)
    quotas, cycle_length = _compute_quotas(docs.sparkSession, weights)
    packed = pack_columns(
        docs,
        lane=_source_key(weights),
        size=_resolve_size(size),
        draw=_shuffle_key(_resolve_size(size), seed),
    )
    cycle = stash(_build_cycle_schedule(quotas, cycle_length))

    start = F.col("offset")
    end = F.col("offset") + F.col("size")
    blocks = F.sequence(
        integer_divide(start, block_size), integer_divide(end - 1, block_size)
    )
    pieces = _with_slots(
        with_offsets(packed, "lane").withColumn("block", F.explode(blocks)),
        quotas,
        cycle,
        cycle_length,
    )

    sizes = packed.select("lane", "size").unionByName(
        quotas.select("lane", F.lit(0).alias("size"))
    )
    first_missing_blocks = sizes.groupBy("lane").agg(
        _block_count(F.sum("size"), block_size).alias("block")
    )
    end_slot = (
        _with_slots(first_missing_blocks, quotas, cycle, cycle_length)
        .agg(F.min("slot"))
        .first()[0]
    )

    block_start = F.col("block") * block_size
    piece_start = F.greatest(start, block_start)
    schedule_cols = {
        "piece_start": piece_start - start,
        "piece_size": F.least(end, block_start + block_size) - piece_start,
        "block": F.col("block"),
        "block_offset": piece_start - block_start,
        "release": _release_slot(F.col("block"), F.col("quota"), cycle_length),
        "deadline": _deadline_slot(F.col("block"), F.col("quota"), cycle_length),
        "slot": F.col("slot"),
        "in_mix": F.coalesce(F.col("slot") < end_slot, F.lit(False)),
    }
    return unpack_columns(pieces, schedule_cols)


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` that start inside the mix, unchanged. Weights default to ``compute_damped_weights``.

    Documents are not split, and are ordered by their starting slot and offset in the stream. Only ids and sizes are
    scheduled; the texts are then joined to their positions and sorted. Duplicate rows are kept or dropped together.
    Rows are given unique ids and materialized first, so that the sort can distribute duplicates across tasks.
    """
    doc_sizes = compute_document_sizes(docs)
    size = F.col("size")
    weights = (
        compute_damped_weights(doc_sizes, size=size, block_size=block_size)
        if weights is None
        else weights
    )
    first_pieces = schedule_sources(doc_sizes, weights, block_size, size, seed).filter(
        "in_mix AND piece_start = 0"
    )
    by_document = first_pieces.groupBy(
        _source_key(weights).alias("lane"), _shuffle_key(size, seed).alias("draw")
    )
    positions = stash(
        by_document.agg(
            F.min(F.col("slot") * block_size + F.col("block_offset")).alias("place")
        )
    )
    selected_docs = pack_columns(
        docs, lane=_source_key(weights), draw=_shuffle_key(text_size(), seed)
    ).join(positions, ["lane", "draw"])
    numbered = stash(
        selected_docs.select(
            "row", "place", F.monotonically_increasing_id().alias("number")
        )
    )
    return unpack_columns(numbered.orderBy("place", "number"), {})


def _source_key(weights: Weights) -> Column:
    """Return the non-null scheduling key for a row's source. Keys sort by source name, with ``None`` last."""
    source = F.col("source").cast("string")
    if not isinstance(weights, DataFrame):
        source = F.when(
            source.isin([name for name in weights if name is not None]), source
        )
    return F.coalesce(F.concat(F.lit("named "), source), F.lit("unnamed"))


def _shuffle_key(size: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", size)


def _resolve_size(size: Column | None) -> Column:
    return text_size() if size is None else F.greatest(size.cast("long"), F.lit(1))


def _validate_block_size(block_size: int) -> None:
    if block_size < 1:
        raise ValueError("block_size must be at least 1")


def _block_count(total_size: Column, block_size: int) -> Column:
    return integer_divide(total_size + block_size - 1, block_size)


def _reduce_weights(weights: Mapping[str | None, int]) -> list[tuple[str | None, int]]:
    if not any(weights.values()) or not all(
        isinstance(weight, int) and weight >= 0 for weight in weights.values()
    ):
        raise ValueError(
            "weights must be whole numbers from 0, and one must be positive"
        )
    divisor = math.gcd(*weights.values())
    if sum(weights.values()) // divisor > MAX_CYCLE_LENGTH:
        raise ValueError(
            f"weights in lowest terms must add up to at most {MAX_CYCLE_LENGTH}; give larger ones as a table"
        )
    return [(source, weight // divisor) for source, weight in weights.items()]


def _compute_quotas(spark: SparkSession, weights: Weights) -> tuple[DataFrame, int]:
    """Return the per-cycle block ``quota`` of each source key (``lane``) with positive weight, and the cycle length."""
    if not isinstance(weights, DataFrame):
        rows = [
            F.struct(F.lit(name).cast("string"), F.lit(weight))
            for name, weight in _reduce_weights(weights)
        ]
        weights = (
            spark.range(1, numPartitions=1)
            .select(F.inline(F.array(*rows)))
            .toDF("source", "weight")
        )
    min_weight, cycle_length = weights.agg(
        F.min(F.coalesce("weight", F.lit(-1))), F.sum("weight")
    ).first()
    if (
        not isinstance(weights.schema["weight"].dataType, IntegralType)
        or (min_weight or 0) < 0
        or cycle_length == 0
    ):
        raise ValueError(
            "weights must be whole numbers from 0, and one must be positive"
        )
    quotas = (
        weights.filter("weight > 0")
        .groupBy(_source_key(weights).alias("lane"))
        .agg(F.sum("weight").alias("quota"))
    )
    return stash(quotas), cycle_length or 0


def _release_slot(block: Column, quota: Column, cycle_length: int) -> Column:
    return integer_divide(block.cast("decimal(19, 0)") * cycle_length, quota)


def _deadline_slot(block: Column, quota: Column, cycle_length: int) -> Column:
    return integer_divide(
        (block.cast("decimal(19, 0)") + 1) * cycle_length + quota - 1, quota
    )


def _build_cycle_schedule(quotas: DataFrame, cycle_length: int) -> DataFrame:
    """Assign each block (``turn``) of each source (``lane``) a cycle slot (``phase``), earliest deadline first."""
    quota = F.col("quota")
    segment_start = F.col("first")
    turn = F.col("turn")
    cycle_blocks = (
        quotas.withColumn(
            "first", F.explode(F.sequence(F.lit(0), quota - 1, F.lit(SEGMENT_SIZE)))
        )
        .repartition("lane", "first")
        .select(
            "lane",
            "quota",
            F.explode(
                F.sequence(
                    segment_start, F.least(segment_start + SEGMENT_SIZE, quota) - 1
                )
            ).alias("turn"),
        )
        .withColumns(
            {
                "release": _release_slot(turn, quota, cycle_length),
                "deadline": _deadline_slot(turn, quota, cycle_length),
            }
        )
    )
    return schedule_by_priority(cycle_blocks, ["deadline", "lane"]).select(
        "lane", "turn", F.col("slot").alias("phase")
    )


def _with_slots(
    blocks: DataFrame, quotas: DataFrame, cycle: DataFrame, cycle_length: int
) -> DataFrame:
    """Add ``quota`` and ``slot`` based on ``lane`` and ``block``. Both are null for a source with no weight."""
    return (
        blocks.join(quotas, "lane", "left")
        .withColumn("turn", F.col("block") % F.col("quota"))
        .join(
            F.broadcast(cycle) if cycle_length <= MAX_CYCLE_LENGTH else cycle,
            ["lane", "turn"],
            "left",
        )
        .withColumn(
            "slot",
            integer_divide(F.col("block"), F.col("quota")) * cycle_length
            + F.col("phase"),
        )
    )

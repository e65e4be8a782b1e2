"""Jaccard similarity self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen 2018).

1. Identical texts are deduplicated into one shingle set, which is represented by a MinHash signature.
2. Each run partitions the sets into buckets by shared sampled tokens and recursively splits large buckets. Recursion
   stops at small buckets, whose signatures are compared pairwise, and at dense ones, which splitting would not shrink.
3. Runs are repeated until the recall for the observed recursion depths meets the target.
4. Each connected component of candidates forms a neighbourhood, which is verified exactly on the full texts. Each
   text is therefore fetched once, regardless of how many runs found it.
5. A large neighbourhood gets a centre: the shingles present in most of its members. Members store only their
   differences from the centre and are compared in tiles of bounded size.

No step emits all pairs of a group: tasks return link counts and spanning forests. The members close to a centre (the
core) are provably all linked, so their links are counted without comparison. Every other member is compared with the
whole neighbourhood, in tiles distributed across the cluster. Deduplication needs only the duplicate classes, so it
skips pairs that are already connected through a few pivots.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.measures import sum_or_zero
from spokewise.llm import chosen_paths
from spokewise.llm.arrays import batch_slices
from spokewise.llm.bloom import apply_bloom_filter
from spokewise.llm.chosen_paths import LEVELS_PER_SPLIT, SIGNATURE_TOKENS, JoinSettings
from spokewise.llm.columns import null_to_empty, pack_columns
from spokewise.llm.texts import to_list_array, apply_text_udf, hash_shingles
from spokewise.operators.components import find_connected_components
from spokewise.operators.in_task import label_components_by_edges
from spokewise.operators.ranking import first_per_key
from spokewise.operators.reshape import union_by_name
from spokewise.session import stash

# A bucket is dense if its mean pairwise similarity is at least this fraction of the threshold.
DENSE_FRACTION = 0.75
# The depth assumed when planning the first runs, and the split limit after which a large bucket is treated as dense.
EXPECTED_DEPTH = 3 * LEVELS_PER_SPLIT
MAX_SPLITS = 10

_SKETCH_BITS = 64
_MEMBER_BATCH_SIZE = 10_000


def similarity_join(docs: DataFrame, settings: JoinSettings | None = None) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    Two rows are linked if the Jaccard similarity of their lower-cased word shingles meets the threshold. ``n_links``
    counts a row's links, including exact duplicates. ``class_id`` is the lowest id in the row's connected component.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts are duplicates of each other.
    Repeated rows also count as duplicates. Rows are matched by text, so ids may be null or non-unique; a class with
    only null ids has a null id. Other columns are ignored. Texts are identified by a 64-bit hash.
    """
    doc_keys, classes = _compute_duplicate_classes(
        docs, settings or JoinSettings(), _count_all_links
    )
    return doc_keys.join(classes, "key").select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Keep exactly one unmodified row per ``similarity_join`` class: the one with the lowest id, nulls last."""
    _, classes = _compute_duplicate_classes(
        docs, settings or JoinSettings(), _connect_via_pivots
    )
    packed = pack_columns(docs, key=_text_hash(), doc_id=F.col("doc_id"))
    distinct_docs = first_per_key(packed, ["key"], [F.col("doc_id").asc_nulls_last()])
    return distinct_docs.join(classes.filter("leads_class"), "key", "left_semi").select(
        "row.*"
    )


def _text_hash() -> Column:
    return F.xxhash64(null_to_empty("text"))


def _compute_duplicate_classes(
    docs: DataFrame,
    settings: JoinSettings,
    verify: Callable[[DataFrame, JoinSettings], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text hash (``key``), and each key's ``class_id``, ``n_links`` and ``leads_class`` flag."""
    signatures = stash(_compute_signatures(docs, settings))
    sets = stash(
        signatures.groupBy("key", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    members = _build_neighbourhoods(docs, sets, _generate_candidates(sets, settings))
    verified = stash(verify(_diff_against_centres(members, settings), settings))
    link_counts = verified.groupBy("key").agg(F.sum("links").alias("links"))
    roots = find_connected_components(verified.select("key", "root")).toDF(
        "key", "root"
    )
    class_members = stash(
        sets.join(link_counts, "key", "left")
        .join(roots, "key", "left")
        .select(
            "key",
            "doc_id",
            F.coalesce("root", "key").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    leaders = class_members.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("leader")
    )
    classes = class_members.join(leaders.hint("rebalance"), "root").select(
        "key",
        "n_links",
        F.col("leader.doc_id").alias("class_id"),
        (F.col("leader.key") == F.col("key")).alias("leads_class"),
    )
    return signatures.select("doc_id", "key"), classes


def _compute_signatures(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    def compute_minhash(texts: list[str]) -> pa.Array:
        counts, tokens = chosen_paths.compute_minhash_signatures(
            texts, settings.shingle_words
        )
        return pa.StructArray.from_arrays(
            [counts, [row.tobytes() for row in tokens]], ["n_shingles", "signature"]
        )

    signature = apply_text_udf(
        compute_minhash, "struct<n_shingles: long, signature: binary>", "text"
    )
    return docs.select(
        "doc_id", _text_hash().alias("key"), signature.alias("set")
    ).select("doc_id", "key", "set.*")


def _decode_signatures(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
        -1, SIGNATURE_TOKENS
    )


def _generate_candidates(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return candidate edges (``key``, ``peer``) connecting all sets that any run considers similar."""
    depths: list[int] = []
    leaves = []
    while runs := settings.further_runs(depths, max([EXPECTED_DEPTH, *depths])):
        leaves_by_split = _split_recursively(
            sets, range(len(depths), len(depths) + runs), settings
        )
        depths += [LEVELS_PER_SPLIT * len(leaves_by_split)] * runs
        leaves += leaves_by_split
    leaves = union_by_name(*leaves)
    is_small = F.col("size") <= settings.bucket_texts
    dense_bucket_edges = leaves.filter(~is_small).select(
        "key", F.col("leader").alias("peer")
    )
    return union_by_name(
        _compare_within_buckets(leaves.filter(is_small), sets, settings),
        dense_bucket_edges,
    )


def _split_recursively(
    sets: DataFrame, runs: range, settings: JoinSettings
) -> list[DataFrame]:
    """Return the members of the leaf buckets for the given runs, as one DataFrame per split.

    A ``bucket`` id is derived from its members' keys, so a bucket reached by several paths is compared only once.
    """
    leaves = []
    pending = sets.withColumn("paths", F.lit(list(runs)))
    while True:
        paths = _expand_paths(pending, settings)
        buckets = (
            paths.groupBy("path")
            .agg(
                F.count("*").alias("size"),
                F.bit_xor("key").alias("bucket"),
                F.min("key").alias("leader"),
            )
            .filter(F.col("size") > 1)
            .transform(stash)
        )
        members = stash(
            apply_bloom_filter(paths, buckets, "path").join(buckets, "path")
        )
        is_large = F.col("size") > settings.bucket_texts
        sparse_buckets = (
            members.filter(is_large)
            .groupBy("path")
            .agg(_mean_similarity().alias("similarity"))
            .filter(F.col("similarity") < DENSE_FRACTION * settings.threshold)
            .transform(stash)
        )
        if len(leaves) + 1 == MAX_SPLITS or sparse_buckets.isEmpty():
            return [*leaves, members]
        leaves.append(members.join(sparse_buckets, "path", "left_anti"))
        paths_to_split = members.filter(is_large).join(
            sparse_buckets, "path", "left_semi"
        )
        pending = stash(
            sets.join(
                paths_to_split.groupBy("key").agg(
                    F.collect_list("path").alias("paths")
                ),
                "key",
            )
        )


def _expand_paths(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Expand each set's ``paths`` into one row per descendant: ``key``, ``path`` and a 1-bit MinHash ``sketch``."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _decode_signatures(batch["signature"])
            paths = batch["paths"]
            sketches = (
                np.packbits(tokens[:, :_SKETCH_BITS] & 1, axis=1).view("<i8").ravel()
            )
            rows = pc.list_parent_indices(paths).to_numpy()
            paths = paths.flatten().to_numpy().astype(np.uint64)
            rows, paths = chosen_paths.extend_paths(
                rows, paths, tokens, settings.threshold
            )
            keys = batch["key"].to_numpy()
            yield pa.record_batch(
                {
                    "key": keys[rows],
                    "path": paths.view(np.int64),
                    "sketch": sketches[rows],
                }
            )

    return sets.select("key", "signature", "paths").mapInArrow(
        expand_batches, "key long, path long, sketch long"
    )


def _mean_similarity() -> Column:
    """Estimate a group's mean pairwise similarity from the number of ones at each sketch bit."""
    size = F.count("*").cast("double")
    bit_counts = F.expr(
        f"array({', '.join(f'sum(getbit(sketch, {bit}))' for bit in range(_SKETCH_BITS))})"
    )
    mismatches = F.aggregate(
        bit_counts, F.lit(0.0), lambda acc, count: acc + count * (size - count)
    )
    # Correct for collisions: different tokens have the same bit half of the time.
    return 1 - 2 * mismatches / (_SKETCH_BITS * size * (size - 1) / 2)


def _compare_within_buckets(
    members: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """A spanning forest of the pairs within small buckets whose signatures are close."""
    min_agreement = settings.least_agreement

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["sets"]).to_numpy()
            for rows in batch_slices(sizes, _MEMBER_BATCH_SIZE):
                keys, signatures = batch["sets"][rows].flatten().flatten()
                left, right = chosen_paths.find_candidate_pairs(
                    sizes[rows], _decode_signatures(signatures), min_agreement
                )
                keys, node_ids = np.unique(keys.to_numpy(), return_inverse=True)
                peers = keys[
                    label_components_by_edges(
                        len(keys), node_ids[left], node_ids[right]
                    )
                ]
                yield pa.record_batch(
                    {"key": keys[keys != peers], "peer": peers[keys != peers]}
                )

    return (
        members.groupBy("key")
        .agg(F.collect_set("bucket").alias("buckets"))
        .join(sets, "key")
        .select(
            F.explode("buckets").alias("bucket"),
            F.struct("key", "signature").alias("set"),
        )
        .groupBy("bucket")
        .agg(F.collect_list("set").alias("sets"))
        .mapInArrow(find_edges, "key long, peer long")
    )


def _build_neighbourhoods(
    docs: DataFrame, sets: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each set in the candidate graph with its ``text`` and its connected component id, ``hood``."""
    members = (
        find_connected_components(candidates)
        .select(F.explode(F.array("node", "root")), "root")
        .toDF("key", "hood")
    )
    texts = docs.select(
        _text_hash().alias("key"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return stash(
        apply_bloom_filter(texts, members, "key")
        .dropDuplicates(["key"])
        .join(members.dropDuplicates(["key"]), "key")
        .join(sets.select("key", "copies", "n_shingles"), "key")
    )


def _shingle_hashes(settings: JoinSettings) -> Column:
    def hash_batch(texts: list[str]) -> pa.Array:
        rows, hashes = hash_shingles(texts, settings.shingle_words)
        return to_list_array(len(texts), rows, hashes.view(np.int64))

    return apply_text_udf(hash_batch, "array<long>", "text")


def _compute_centres(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the ``centre`` of each neighbourhood larger than a block. A centre is under twice the mean set size."""
    large_neighbourhoods = stash(
        members.groupBy("hood")
        .agg(F.count("*").alias("members"), F.sum("n_shingles").alias("held"))
        .filter(
            (F.col("members") > settings.block_texts)
            | (F.col("held") > settings.block_shingles)
        )
    )
    return stash(
        members.join(large_neighbourhoods, "hood")
        .select(
            "hood",
            "members",
            F.explode_outer(F.array_distinct(_shingle_hashes(settings))).alias(
                "shingle"
            ),
        )
        .groupBy("hood", "members", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("members"))
        .groupBy("hood")
        .agg(F.collect_list("shingle").alias("centre"))
    )


def _diff_against_centres(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Replace each member's text with its ``differences`` from the centre, if any, and add an ``in_core`` flag.

    The intersection of two members is at least the centre minus their missing shingles, and their union is at most
    the centre plus their added shingles. A member is in the core if this lower bound on Jaccard similarity meets the
    threshold against another member with the same number of missing and added shingles.
    """
    centre_size = F.size("centre")
    n_missing = F.size("lacking")
    n_added = F.size("added")
    return stash(
        members.join(_compute_centres(members, settings), "hood", "left")
        .withColumns(
            {
                "centre": F.coalesce("centre", F.array().cast("array<long>")),
                "own": _shingle_hashes(settings),
            }
        )
        .withColumns(
            {
                "lacking": F.array_except("centre", "own"),
                "added": F.array_except("own", "centre"),
            }
        )
        .select(
            *("hood", "key", "copies"),
            F.concat("lacking", "added").alias("differences"),
            (n_missing + n_added).alias("n_differences"),
            (centre_size - n_missing + n_added).alias("n_shingles"),
            (
                (centre_size - 2 * n_missing) / (centre_size + 2 * n_added)
                >= settings.threshold
            ).alias("in_core"),
        )
    )


def _count_all_links(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Count the links within each core, and find all other links by exact comparison."""
    core_members = members.filter("in_core").select("hood", "key", "copies")
    core_stats = core_members.groupBy("hood").agg(
        F.sum("copies").alias("rows"), F.min("key").alias("root")
    )
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    core_links = core_members.join(core_stats.hint("rebalance"), "hood").select(
        "key", link_count, "root"
    )
    return union_by_name(
        core_links,
        _compare(
            _with_block_counts(
                members.withColumn("active", ~F.col("in_core")), settings
            ),
            settings,
        ),
    )


def _connect_via_pivots(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Use pivots to prune comparisons, giving exact classes but incomplete link counts.

    All members are compared with one block of pivots. Members connected to the highest-degree pivot need no comparison
    with each other, so a large group of near-duplicates takes linear time. The remaining members are then compared
    with all others.
    """
    blocked = _with_block_counts(members.withColumn("active", F.lit(True)), settings)
    stride = F.col("leading")
    members = blocked.withColumns(
        {
            "active": F.pmod("key", stride) == 0,
            "leading": F.lit(1),
            "trailing": stride - 1,
        }
    )
    pivot_links = stash(_compare(members, settings))
    anchored = pivot_links.filter("anchored").select("key", "anchored")
    non_pivots = stash(
        members.filter(~F.col("active"))
        .drop("leading", "trailing")
        .join(anchored, "key", "left")
    )
    non_pivots = _with_block_counts(
        non_pivots.withColumn("active", F.isnull("anchored")), settings
    )
    return union_by_name(pivot_links, _compare(non_pivots, settings))


def _with_block_counts(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add each neighbourhood's block counts: ``leading`` for its ``active`` members and ``trailing`` for the rest."""

    def count_blocks(condition: Column) -> Column:
        blocks_by_size = (
            sum_or_zero("n_differences", condition) / settings.block_shingles
        )
        return F.ceil(
            F.greatest(F.count_if(condition) / settings.block_texts, blocks_by_size)
        )

    active = F.col("active")
    counts = members.groupBy("hood").agg(
        count_blocks(active).alias("leading"), count_blocks(~active).alias("trailing")
    )
    # Rebalance to separate the join from the aggregation, so a large neighbourhood can be split across tasks.
    return members.join(counts.hint("rebalance"), "hood")


def _compare(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compare ``active`` members with their whole neighbourhood by exact Jaccard similarity, in tiles of two blocks.

    Each tile returns its linked members with ``links`` (the number of rows they link to in that tile), ``root`` (their
    component's root) and ``anchored`` (whether they are connected to the highest-degree member of the first block).
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        keys = tile["key"].to_numpy()
        in_first = pc.equal(tile["block"], tile["first"]).to_numpy()
        differences = tile["differences"].combine_chunks()
        rows = pc.list_parent_indices(differences).to_numpy()
        hashes = differences.flatten().to_numpy()
        adjacency = chosen_paths.compute_exact_adjacency(
            rows, hashes, tile["n_shingles"].to_numpy(), settings.threshold
        )
        roots = label_components_by_edges(len(keys), *np.nonzero(np.triu(adjacency)))
        hub = ((adjacency & in_first).sum(axis=1) * in_first).argmax()
        # Count pairs within a block only in its diagonal tile, to avoid double counting.
        edges = (
            adjacency
            if tile["first"][0] == tile["second"][0]
            else adjacency & (in_first[:, None] != in_first)
        )
        result = {
            "key": keys,
            "links": edges @ tile["copies"].to_numpy(),
            "root": keys[roots],
            "anchored": (roots == roots[hub]) & in_first[hub],
        }
        return pa.table(result).filter(adjacency.any(axis=1))

    active = F.col("active")
    leading = F.col("leading")
    trailing = F.col("trailing")
    key_hash = F.xxhash64("key")
    first = F.least("block", "facing")
    second = F.greatest("block", "facing")
    return (
        members.filter(leading > 0)
        .withColumn(
            "block",
            F.when(active, F.pmod(key_hash, leading)).otherwise(
                leading + F.pmod(key_hash, trailing)
            ),
        )
        .withColumn(
            "facing",
            F.explode(
                F.sequence(
                    F.lit(0), leading + F.when(active, trailing).otherwise(0) - 1
                )
            ),
        )
        .withColumns({"first": first, "second": second})
        .select(
            "hood",
            "first",
            "second",
            "block",
            "key",
            "copies",
            "n_shingles",
            "differences",
        )
        .transform(_distribute_tiles)
        .groupBy("task", "hood", "first", "second")
        .applyInArrow(compare_tile, "key long, links long, root long, anchored boolean")
    )


def _distribute_tiles(tiles: DataFrame) -> DataFrame:
    """Assign each neighbourhood's tiles to partitions round-robin, since hash partitioning would cause skew."""
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_index = F.shiftright(F.col("second") * (F.col("second") + 1), 1) + F.col(
        "first"
    )
    assigned = tiles.withColumn(
        "task",
        F.pmod(F.pmod("hood", n_partitions) + tile_index, n_partitions).cast("int"),
    )
    return assigned.repartitionById(n_partitions, "task")

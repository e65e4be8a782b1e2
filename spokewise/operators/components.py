"""Connected components of grid cells.

The grid is partitioned into tiles, each small enough to label in one task. Only the local components that meet
at tile borders form a graph, which is then contracted with iterative joins until it converges.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.in_task import label_components_by_offsets, iter_star_forests
from spokewise.operators.joins import join_null_safe
from spokewise.operators.reshape import union_by_name
from spokewise.session import checkpoint, stash

TILE_CELLS = 1024
EDGE_BATCH_SIZE = 1_000_000

# A cell's node ID is (cell_y << 32) + cell_x + 2**31, so IDs sort by row and then by column.
_ROW_STRIDE = 1 << 32
_X_BIAS = 1 << 31


def find_grid_components(
    cells: DataFrame, reach_x: int, reach_y: int, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Add ``root_x`` and ``root_y``, the minimum cell (by row, then column) in each cell's connected component.

    ``cells`` has one row per ``cell_x`` and ``cell_y``, both within 32 bits. Two cells are adjacent if they are at
    most ``reach_x`` columns and ``reach_y`` rows apart.
    """
    if tile_cells < max(reach_x, reach_y, 1):
        raise ValueError("tiles must be at least as wide as the reach")
    nodes = checkpoint(
        cells.withColumn(
            "node",
            F.col("cell_y").cast("long") * _ROW_STRIDE + F.col("cell_x") + _X_BIAS,
        )
    )
    tile_components = checkpoint(
        _find_tile_components(nodes, reach_x, reach_y, tile_cells)
    )

    # A cell near a border belongs to up to four tiles, so it connects their local components.
    memberships = tile_components.groupBy("node").agg(
        F.min("piece").alias("piece"), F.collect_set("piece").alias("pieces")
    )
    roots = find_connected_components(
        memberships.select("piece", F.explode("pieces"))
    ).toDF("piece", "root")
    root = F.coalesce("root", "piece")
    return join_null_safe(
        nodes.join(memberships, "node"), roots, ["piece"], "left"
    ).select(
        *cells.columns,
        (F.pmod(root, _ROW_STRIDE) - _X_BIAS).alias("root_x"),
        F.shiftright(root, 32).alias("root_y"),
    )


def find_connected_components(
    input_edges: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each non-root ``node`` in the edge list with its ``root``, the minimum node ID in its component.

    ``input_edges`` has two columns of node IDs. Each task first contracts its edges locally, ``batch_size`` at a
    time. The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    then alternate until each component is a star.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, peers in iter_star_forests(
            (np.column_stack(batch.columns) for batch in batches), batch_size
        ):
            yield pa.record_batch({"node": nodes, "peer": peers})

    staged = stash(
        input_edges.select(*[F.col(name).cast("long") for name in input_edges.columns])
    )
    edges = stash(
        staged.coalesce(1 + staged.count() // batch_size).mapInArrow(
            contract_edges, "node long, peer long"
        )
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return union_by_name(edges, edges.toDF("peer", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("peer").alias("lowest"))
    )
    return degrees.where(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _add_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("peer"), "node").alias("lowest")
    )
    return join_null_safe(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _add_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("peer") > F.col("node")
    )
    return larger_neighbours.select("peer", "lowest").toDF("node", "peer").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_edges = (
        _add_min_neighbour(edges)
        .select(F.explode(F.array("node", "peer")), "lowest")
        .toDF("node", "peer")
    )
    return new_edges.where(F.col("node") != F.col("peer")).distinct()


def _find_tile_components(
    nodes: DataFrame, reach_x: int, reach_y: int, tile_cells: int
) -> DataFrame:
    """Return one row per ``node`` and tile containing it, with ``piece``, the minimum node ID in its local component.

    Tiles overlap by the reach on their lower sides, so any two adjacent cells share a tile.
    """
    offsets = [
        dy * _ROW_STRIDE + dx
        for dy in range(reach_y + 1)
        for dx in range(-reach_x, reach_x + 1)
        if dy or dx > 0
    ]

    def label_tile(tile: pd.DataFrame) -> pd.DataFrame:
        node_ids = np.sort(tile["node"].to_numpy())
        return pd.DataFrame(
            {"node": node_ids, "piece": label_components_by_offsets(node_ids, offsets)}
        )

    def explode_tiles(axis: str, reach: int) -> Column:
        return F.explode(
            F.sequence(
                F.floor(F.col(axis) / tile_cells),
                F.floor((F.col(axis) + reach) / tile_cells),
            )
        )

    return (
        nodes.withColumn("tile_x", explode_tiles("cell_x", reach_x))
        .select("node", "tile_x", explode_tiles("cell_y", reach_y).alias("tile_y"))
        .groupBy("tile_x", "tile_y")
        .applyInPandas(label_tile, "node long, piece long")
    )

"""K-means for many groups at once, such as every city, where one group may hold most of the points.

MLlib fits one model per call. Here all groups share each pass over the points:

1. Each group is condensed onto the finest grid that leaves it a few thousand weighted cells at most.
2. A task per group clusters those cells, which gives centres close to the final ones.
3. Lloyd passes over all points, as ordinary aggregations, move the centres until every group has settled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.in_task import fit_weighted_kmeans
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.reshape import union_by_name
from spokewise.session import stash

SUMMARY_CELLS = 2048
GRID_LEVELS = 10
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class GroupedKMeans:
    """Clusters points that have a non-null ``group`` column, double ``axes`` and a ``weight``.

    A group gets ``k`` centres, or one per distinct point if it has fewer. It has settled when no centre is
    without points and moving each to the mean of its points would lower the summed squared distance by at
    most ``tolerance``. ``widest_cell`` must be coarse enough to cover a group with a few thousand cells.
    """

    group: str
    axes: Sequence[str]
    k: int
    tolerance: float = 0.002
    widest_cell: float = 4.0
    seed: int = 0

    def fit(self, points: DataFrame, scales: Sequence[Column]) -> DataFrame:
        """One row per group: ``scales``, its ``centres`` in ascending order, and the ``weights`` nearest to each.

        ``scales`` has an aggregate for each axis, by which differences along it are multiplied. ``points`` are
        read several times, so they should be saved.
        """
        scaling = points.groupBy(self.group).agg(F.array(*scales).alias("scales"))
        moving = self._starting_centres(points, scaling)
        settled = []
        for _ in range(MAX_ITERATIONS):
            outcome = stash(self._lloyd_pass(points, moving))
            settled.append(
                outcome.where("settled").select(
                    self.group, "scales", "centres", "weights"
                )
            )
            moving = outcome.where(~F.col("settled")).select(
                self.group, "scales", F.col("moved").alias("centres")
            )
            if moving.isEmpty():
                return union_by_name(*settled)
        raise RuntimeError(
            f"k-means did not settle in {MAX_ITERATIONS} passes; raise the tolerance"
        )

    def assign(self, points: DataFrame, model: DataFrame) -> DataFrame:
        """Add the model's columns, the ``nearest`` centre (the lower of tied ones) and its ``squared_distance``."""
        point = [F.col(axis) for axis in self.axes]
        return (
            points.join(broadcast_if_small(model), self.group)
            .withColumn(
                "distances",
                F.transform(
                    "centres", lambda centre: self._squared_distance(point, centre)
                ),
            )
            .withColumn("squared_distance", F.array_min("distances"))
            .withColumn(
                "nearest",
                F.array_position("distances", F.col("squared_distance")).cast("int")
                - 1,
            )
            .drop("distances")
        )

    def _squared_distance(
        self, one: Column | Sequence[Column], other: Column
    ) -> Column:
        gaps = [
            (one[at] - other[at]) * F.col("scales")[at] for at in range(len(self.axes))
        ]
        return reduce(add, [gap * gap for gap in gaps])

    def _shared(self, values: Column) -> Column:
        """An array that all points of a cluster have, taken by element so that the aggregate can use a hash table."""
        return F.array(*[F.max(values[at]) for at in range(len(self.axes))])

    def _mean(self) -> Column:
        """The weighted mean of some points; exactly the point itself if they are all equal."""
        means = [
            F.sum(F.col(axis) * F.col("weight")) / F.sum("weight") for axis in self.axes
        ]
        return F.array(
            *[
                F.least(F.greatest(mean, F.min(axis)), F.max(axis))
                for mean, axis in zip(means, self.axes)
            ]
        )

    def _starting_centres(self, points: DataFrame, scaling: DataFrame) -> DataFrame:
        group, k, seed = self.group, self.k, self.seed

        def cluster_cells(cells: pd.DataFrame) -> pd.DataFrame:
            cells = cells.sort_values("cell")
            means = np.stack(cells["mean"])
            weights = cells["weight"].to_numpy(float)
            centres = fit_weighted_kmeans(
                means, weights, cells["scales"].iloc[0], k, seed
            )
            return cells.iloc[:1][[group, "scales"]].assign(
                centres=[sorted(centres.tolist())]
            )

        schema = scaling.withColumn("centres", F.array("scales")).schema.toNullable()
        return (
            self._grid_summary(points)
            .join(scaling, group)
            .groupBy(group)
            .applyInPandas(cluster_cells, schema)
        )

    def _grid_summary(self, points: DataFrame) -> DataFrame:
        """The ``mean`` and ``weight`` of each cell, on the finest grid that a group's ``SUMMARY_CELLS`` allow."""
        shrink = 4 if len(self.axes) <= 2 else 2
        widths = [self.widest_cell / shrink**level for level in range(GRID_LEVELS)]
        cell = F.xxhash64(
            *[F.floor(F.col(axis) / F.col("width")) for axis in self.axes]
        )
        grids = (
            points.withColumn("width", F.explode(F.lit(widths)))
            .groupBy(self.group, "width")
            .agg(
                (F.approx_count_distinct(cell, rsd=0.1) <= SUMMARY_CELLS).alias("fits")
            )
            .groupBy(self.group)
            .agg(
                F.min(
                    F.when(F.col("fits"), F.col("width")).otherwise(self.widest_cell)
                ).alias("width")
            )
        )
        return (
            points.join(broadcast_if_small(grids), self.group)
            .groupBy(self.group, cell.alias("cell"))
            .agg(self._mean().alias("mean"), F.sum("weight").alias("weight"))
        )

    def _lloyd_pass(self, points: DataFrame, model: DataFrame) -> DataFrame:
        """Each group's centres that have points, whether they have ``settled``, and where they would be ``moved``.

        A group that is short of centres gains them at the farthest points of its costliest clusters.
        """
        centre = F.col("centres")[F.col("nearest")]
        groups = (
            self.assign(points, model)
            .groupBy(self.group, "nearest")
            .agg(
                self._shared(F.col("scales")).alias("scales"),
                self._shared(centre).alias("centre"),
                F.sum("weight").alias("weight"),
                self._mean().alias("mean"),
                F.sum(F.col("weight") * F.col("squared_distance")).alias("cost"),
                F.array(
                    *[F.max_by(axis, "squared_distance") for axis in self.axes]
                ).alias("farthest"),
            )
            .groupBy(self.group, "scales")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("centre", "weight", "mean"))
                ).alias("clusters"),
                F.collect_list(
                    F.when(F.col("cost") > 0, F.struct("cost", "farthest"))
                ).alias("spread"),
                F.sum("cost").alias("cost"),
                F.sum(
                    F.col("weight")
                    * self._squared_distance(F.col("mean"), F.col("centre"))
                ).alias("saving"),
            )
        )
        missing = self.k - F.size("clusters")
        gained = F.slice(F.sort_array("spread", asc=False)["farthest"], 1, missing)
        is_still = (missing == 0) & (F.col("saving") <= F.col("cost") * self.tolerance)
        return groups.select(
            self.group,
            "scales",
            F.col("clusters.centre").alias("centres"),
            F.col("clusters.weight").alias("weights"),
            (is_still | (F.col("cost") == 0)).alias("settled"),
            F.sort_array(F.array_union("clusters.mean", gained)).alias("moved"),
        )

"""Approximations from mergeable, bounded-size sketches, for metrics that are expensive to compute exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.curation.trips import with_previous_trip
from spokewise.functions.periods import explode_periods, seconds_between
from spokewise.plans.merging import KeyedTable, partition_by_period
from spokewise.reports.scope import PERIOD_COLUMN
from spokewise.sources.store import Transaction

RIDER_SKETCHES = KeyedTable(
    "rider_sketches", ("market", "trip_date"), partition_by_period("trip_date", "month")
)

# A HyperLogLog sketch with 2**14 registers takes 16 KiB at most and has a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14
GAP_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters per market, an account's count is off by at most 0.1% of the market's trips.
MAX_TRACKED_ACCOUNTS = 3_000


def update_rider_sketches(txn: Transaction, trips: DataFrame) -> None:
    """Upsert the riders in ``trips`` into each market's daily sketch. Overlapping extracts are not double-counted."""
    rider_trips = trips.filter(F.col("user_id").isNotNull())
    sketches = rider_trips.groupBy(*RIDER_SKETCHES.keys).agg(
        F.hll_sketch_agg("user_id", SKETCH_LG_CONFIG_K).alias("sketch")
    )

    def merge_sketches(new: Column, old: Column) -> Column:
        return new.withField("sketch", F.hll_union(new["sketch"], old["sketch"]))

    RIDER_SKETCHES.upsert(txn, sketches, merge_sketches)


def approx_active_riders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct riders at every grain, per market and across all markets, using only ``RIDER_SKETCHES``."""
    return (
        sketches.select("market", "sketch", explode_periods("trip_date"))
        .withColumn("all_markets", F.explode(F.lit([False, True])))
        .groupBy(
            "grain",
            PERIOD_COLUMN,
            "all_markets",
            F.when(~F.col("all_markets"), F.col("market")).alias("market"),
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("riders"))
    )


def approx_ride_gap_quantiles(
    trips: DataFrame, trip_log: DataFrame | None = None
) -> DataFrame:
    """Estimate quantiles of the time between a rider's trips, by the market and month of the later trip.

    ``trip_log`` is passed through to ``with_previous_trip``.
    """
    gap = seconds_between("trip_time", "previous_time")
    quantiles = F.percentile_approx(
        gap, list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_previous_trip(trips.filter(F.col("user_id").isNotNull()), trip_log)
        .filter(F.col("previous_time").isNotNull())
        .groupBy("market", "trip_month")
        .agg(
            F.count("*").alias("gaps"),
            *[quantiles[i].alias(name) for i, name in enumerate(GAP_QUANTILES)],
        )
    )


def approx_heavy_accounts(trips: DataFrame, share: float = 0.0075) -> DataFrame:
    """Find accounts estimated to take at least ``share`` of a market's trips, using a frequent-items sketch per market.

    With the default, every account with at least 1% is returned and none below 0.5% is.
    """
    if not 1 / MAX_TRACKED_ACCOUNTS < share <= 1:
        raise ValueError(f"share must be above 1/{MAX_TRACKED_ACCOUNTS} and at most 1")
    top_k = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(int(1 / share) + 1),
        F.lit(MAX_TRACKED_ACCOUNTS),
    )
    return (
        trips.filter(F.col("user_id").isNotNull())
        .groupBy("market")
        .agg(F.count("*").alias("market_trips"), top_k.alias("leaders"))
        .select("market", F.inline("leaders").alias("user_id", "trips"), "market_trips")
        .filter(F.col("trips") >= F.col("market_trips") * share)
    )

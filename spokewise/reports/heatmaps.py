"""Trip start location reports: recent points, grid density and zones of busy cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.choices import WILDCARD, FilterValue, matches
from spokewise.functions.geo import CELL_METRES, has_valid_start, start_grid_cell
from spokewise.operators.components import find_grid_components
from spokewise.operators.joins import join_null_safe
from spokewise.operators.ranking import latest_with_ties

# The map's default market and the number of recent trips it displays.
DEFAULT_MARKET = "Miami"
RECENT_TRIP_LIMIT = 10_000
BUSY_CELL_MIN_TRIPS = 5


def recent_trip_points(
    trips: DataFrame,
    market: FilterValue = DEFAULT_MARKET,
    coupon: FilterValue = WILDCARD,
    payment_type: FilterValue = WILDCARD,
    count: int = RECENT_TRIP_LIMIT,
) -> DataFrame:
    """Return the start points of the market's latest ``count`` trips, including ties.

    The coupon and payment type filters are applied after the limit, so they never bring in older trips.
    """
    return (
        latest_with_ties(trips.filter(matches("market", market)), "trip_time", count)
        .filter(
            matches("coupon_name", coupon) & matches("trip_payment_type", payment_type)
        )
        .select(
            "order_id",
            "trip_time",
            "startlat",
            "startlng",
            "trip_payment_type",
            "coupon_name",
        )
    )


def trip_density_grid(points: DataFrame, cell_metres: float = CELL_METRES) -> DataFrame:
    """Count trips per grid cell. Accepts the full trips table or the output of ``recent_trip_points``."""
    return (
        points.filter(has_valid_start())
        .groupBy(*start_grid_cell(cell_metres))
        .agg(F.count("*").alias("trips"))
    )


def recent_heatmaps_by_market(
    trips: DataFrame, coupon: FilterValue = WILDCARD, count: int = RECENT_TRIP_LIMIT
) -> DataFrame:
    """Compute grid density by payment type for the latest ``count`` trips of every market in a single query."""
    return (
        latest_with_ties(
            trips.filter(matches("market", WILDCARD)), "trip_time", count, by=["market"]
        )
        .filter(matches("coupon_name", coupon) & has_valid_start())
        .groupBy("market", "trip_payment_type", *start_grid_cell())
        .agg(F.count("*").alias("trips"), F.max("trip_time").alias("latest_trip"))
    )


def hot_zones(density_df: DataFrame, min_trips: int = BUSY_CELL_MIN_TRIPS) -> DataFrame:
    """Assign each ``trip_density_grid`` cell with at least ``min_trips`` trips to a zone (connected component).

    Grid rows are offset from each other, so cells within two columns and one row count as adjacent. A zone
    is identified by its southernmost cell, with ties broken by the westernmost.
    """
    busy_cells = density_df.filter(F.col("trips") >= min_trips)
    cell_zones = find_grid_components(
        busy_cells, reach_x=2, reach_y=1
    ).withColumnsRenamed({"root_x": "zone_x", "root_y": "zone_y"})
    zone_totals = cell_zones.groupBy("zone_x", "zone_y").agg(
        F.count("*").alias("zone_cells"), F.sum("trips").alias("zone_trips")
    )
    return join_null_safe(cell_zones, zone_totals, ["zone_x", "zone_y"])

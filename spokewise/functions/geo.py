"""Trip start coordinate validation and square grid binning for heat maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_DEGREE = 111_320
CELL_METRES = 25


def has_valid_start() -> Column:
    """Check that a trip's start coordinates are in range and not (0, 0), which indicates no GPS fix."""
    lat, lng = F.col("startlat"), F.col("startlng")
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def start_grid_cell(cell_metres: float = CELL_METRES) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` grid indices of a trip's start location.

    Each grid row is scaled by the cosine of its own latitude, so cells stay square everywhere.
    """
    cell_degrees = cell_metres / METRES_PER_DEGREE
    cell_y = F.floor(F.col("startlat") / cell_degrees)
    cell_x = F.floor(
        F.col("startlng")
        * F.cos(F.radians((cell_y + 0.5) * cell_degrees))
        / cell_degrees
    )
    return [cell_x.alias("cell_x"), cell_y.alias("cell_y")]

"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0


def has_fix() -> Column:
    """Check that a reading has valid coordinates. Trackers send (0, 0) without a GPS fix."""
    return expr("""
        gps_lat BETWEEN -90 AND 90 AND gps_lon BETWEEN -180 AND 180
        AND (gps_lat <> 0 OR gps_lon <> 0)
    """)


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_lat`` and ``cell_lon`` indices of the grid cell containing a reading."""
    return [
        floor(col(f"gps_{axis}") * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in km between two coordinates given in degrees."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    half_chord = sqrt(lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term)
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))

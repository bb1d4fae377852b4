"""Geospatial functions for a spherical Earth. Coordinates are columns in degrees, given by name."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonetrail.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
ANTIPODE_KM = math.pi * EARTH_RADIUS_KM


def is_valid_position(lat: str, lon: str) -> Column:
    """Check whether both coordinates are in range; false for null and NaN."""
    return F.expr(f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180) IS TRUE")


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance between valid positions; null if any coordinate is null."""
    haversine = f"""
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)
    """
    # Clamp to 1: floating-point error can exceed it at the antipode, making asin return NaN.
    distance = f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))"
    return F.expr(f"if({lat1} + {lon1} + {lat2} + {lon2} IS NULL, NULL, {distance})")


def unit_vector(lat: str, lon: str) -> dict[str, Column]:
    """Convert to a unit vector (``x``, ``y``, ``z``), safe to average across the antimeridian."""
    return {
        "x": F.expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"sin(radians({lat}))"),
    }


def vector_to_lat_lon(
    x: ColumnOrName, y: ColumnOrName, z: ColumnOrName
) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any magnitude to latitude and longitude."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))

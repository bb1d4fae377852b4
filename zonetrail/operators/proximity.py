"""Distance joins implemented as equi-joins on spatial grid cells.

The grid consists of latitude bands, each divided into as many roughly square cells as fit. Rows on
one side of the join are assigned to their containing cell. Rows on the other are replicated to
every cell that intersects the bounding box of their search circle, so each pair within the radius
matches exactly once, including at the poles and across the antimeridian.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetrail.functions.geo import KM_PER_DEGREE, haversine_km
from zonetrail.operators.skew import tiled_join

CELL_COLUMNS = ("_band", "_column")

# Pad every search radius so floating-point error cannot drop pairs at a cell boundary.
_MARGIN_DEGREES = 1e-7


def distance_join(
    left: DataFrame,
    right: DataFrame,
    max_km: float,
    key: Sequence[str] = (),
    wanted: Column | None = None,
) -> DataFrame:
    """Join rows that match on ``key`` and are at most ``max_km`` apart, adding ``distance_km``.

    ``left`` needs ``lat`` and ``lon`` columns; ``right`` needs ``other_lat`` and ``other_lon``.
    The optional ``wanted`` predicate filters pairs before their distance is computed.
    """
    cell_km = F.lit(cell_size_km(max_km))
    search_cells = explode_covering_cells(left, "lat", "lon", F.lit(max_km), cell_km)
    candidate_cells = with_grid_cell(right, "other_lat", "other_lon", cell_km)
    return (
        tiled_join(search_cells, candidate_cells, [*key, *CELL_COLUMNS])
        .filter(
            is_within_distance(max_km)
            if wanted is None
            else wanted & is_within_distance(max_km)
        )
        .drop(*CELL_COLUMNS)
        .withColumn("distance_km", haversine_km("lat", "lon", "other_lat", "other_lon"))
    )


def is_within_distance(max_km: float) -> Column:
    """Check whether a row's two points are within ``max_km``, with a cheap latitude prefilter."""
    close_in_latitude = F.abs(F.col("lat") - F.col("other_lat")) <= _reach(
        F.lit(max_km)
    )
    return close_in_latitude & (
        haversine_km("lat", "lon", "other_lat", "other_lon") <= max_km
    )


def cell_size_km(radius_km: float) -> float:
    """Return the cell size at which a search circle overlaps about four cells (minimum 1 m)."""
    return max(2.0 * radius_km, 0.001)


def with_grid_cell(rows: DataFrame, lat: str, lon: str, cell_km: Column) -> DataFrame:
    """Add ``CELL_COLUMNS`` identifying the grid cell that contains each point."""
    band_height = cell_km / KM_PER_DEGREE
    num_columns = _columns_in_band(band_height)
    return rows.withColumn("_band", _band(F.col(lat), band_height)).withColumn(
        "_column", F.pmod(_column(F.col(lon), num_columns), num_columns)
    )


def explode_covering_cells(
    rows: DataFrame, lat: str, lon: str, radius_km: Column, cell_km: Column
) -> DataFrame:
    """Replicate each row to every cell its search circle may overlap, adding ``CELL_COLUMNS``."""
    band_height = cell_km / KM_PER_DEGREE
    radius_deg = _reach(radius_km)
    south = _band(F.greatest(F.col(lat) - radius_deg, F.lit(-90.0)), band_height)
    north = _band(F.least(F.col(lat) + radius_deg, F.lit(90.0)), band_height)
    half_width_rad = F.asin(
        F.least(F.sin(F.radians(radius_deg)) / F.cos(F.radians(lat)), F.lit(1.0))
    )
    # A circle containing a pole spans all longitudes.
    half_width = F.when(F.abs(lat) + radius_deg >= 90, 180.0).otherwise(
        F.degrees(half_width_rad)
    )

    num_columns = F.col("_columns")
    west = _column(F.col(lon) - F.col("_half_width"), num_columns)
    east = _column(F.col(lon) + F.col("_half_width"), num_columns)
    return (
        rows.withColumn("_half_width", half_width)
        .withColumn("_band", F.explode(F.sequence(south, north)))
        .withColumn("_columns", _columns_in_band(band_height))
        .withColumn(
            "_column",
            F.explode(F.sequence(west, F.least(east, west + num_columns - 1))),
        )
        .select(*rows.columns, "_band", F.pmod("_column", num_columns).alias("_column"))
    )


def _reach(radius_km: Column) -> Column:
    return radius_km / KM_PER_DEGREE + _MARGIN_DEGREES


def _band(lat: Column, band_height: Column) -> Column:
    return F.floor((lat + 90) / band_height)


def _columns_in_band(band_height: Column) -> Column:
    centre_lat = (F.col("_band") + 0.5) * band_height - 90
    return F.greatest(
        F.floor(F.cos(F.radians(centre_lat)) * 360 / band_height), F.lit(1)
    )


def _column(lon: Column, num_columns: Column) -> Column:
    return F.floor((lon + 180) / 360 * num_columns)

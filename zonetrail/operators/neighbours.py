"""Exact k-nearest-neighbour search whose cost does not grow with point density."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetrail.functions.geo import haversine_km
from zonetrail.operators.proximity import (
    CELL_COLUMNS,
    explode_covering_cells,
    with_grid_cell,
)
from zonetrail.operators.ranking import top_per_group
from zonetrail.operators.skew import salted_join, get_shuffle_partitions, tiled_join
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

# Cell size starts at one metre and grows by a constant factor per grid level.
_FINEST_CELL_KM = 0.001
_LEVEL_FACTOR = 4

_CURVE_STEPS = 2**30


def find_nearest_neighbours(
    points: DataFrame, count: int, max_km: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` nearest neighbours of each ``id`` at ``lat``, ``lon``.

    Ties are broken by lowest id. Points with identical coordinates share a single search, and only
    their lowest ids are kept as candidates. Each location gets a search radius guaranteed to
    contain enough points, capped at ``max_km``, and uses a grid with cells of about that size. If
    ``group_cols`` is given, neighbours must match on those columns.
    """
    points = materialise(points)
    wanted = count + 1
    location_key = [*group_cols, "lat", "lon"]
    candidates = materialise(top_per_group(points, location_key, ["id"], wanted))

    max_level = math.ceil(math.log(max(2 * max_km / _FINEST_CELL_KM, 1), _LEVEL_FACTOR))
    diameter = F.greatest(2 * F.col("radius_km") / _FINEST_CELL_KM, F.lit(1.0))
    level = F.least(
        F.ceil(F.log(float(_LEVEL_FACTOR), diameter)), F.lit(max_level)
    ).cast("int")
    cell_km = F.pow(_LEVEL_FACTOR, "level") * _FINEST_CELL_KM

    locations, levels = materialise_and_aggregate(
        _compute_search_radii(candidates, wanted, max_km, group_cols).withColumn(
            "level", level
        ),
        F.collect_set("level"),
    )
    search_cells = explode_covering_cells(
        locations, "lat", "lon", F.col("radius_km"), cell_km
    )
    candidates_by_level = (
        candidates.select("id", *location_key)
        .toDF("neighbour_id", *group_cols, "other_lat", "other_lon")
        .withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
    )
    candidate_cells = with_grid_cell(
        candidates_by_level, "other_lat", "other_lon", cell_km
    )
    within_radius = (
        tiled_join(search_cells, candidate_cells, [*group_cols, "level", *CELL_COLUMNS])
        .withColumn("distance_km", haversine_km("lat", "lon", "other_lat", "other_lon"))
        .filter(F.col("distance_km") <= F.col("radius_km"))
        .select(*location_key, "neighbour_id", "distance_km")
    )
    order_cols = ["distance_km", "neighbour_id"]
    location_neighbours = top_per_group(
        within_radius, location_key, order_cols, wanted
    ).drop("rank")
    neighbours = salted_join(points, location_neighbours, location_key).filter(
        F.col("id") != F.col("neighbour_id")
    )
    nearest = top_per_group(neighbours, [*group_cols, "id"], order_cols, count)
    return nearest.select(*group_cols, "id", "rank", *reversed(order_cols))


def _compute_search_radii(
    candidates: DataFrame, wanted: int, max_km: float, group_cols: Sequence[str]
) -> DataFrame:
    """Compute a ``radius_km`` per location covering ``wanted`` candidates, capped at ``max_km``.

    Any ``wanted`` candidates give an upper bound. Adjacent ones on a Z-order curve give a tight
    bound, and the curve can be range-partitioned evenly regardless of point density.
    """
    location_key = [*group_cols, "lat", "lon"]
    partition_window = Window.partitionBy("stretch", *group_cols)
    sliding_window = partition_window.orderBy("curve", "id").rowsBetween(
        -wanted, wanted
    )
    distances = F.sort_array(
        F.collect_list(haversine_km("lat", "lon", "other.lat", "other.lon"))
    )
    return (
        candidates.withColumn("curve", _z_order())
        .repartitionByRange(get_shuffle_partitions(candidates), *group_cols, "curve")
        .withColumn("stretch", F.spark_partition_id())
        .withColumn(
            "beside", F.collect_list(F.struct("lat", "lon")).over(sliding_window)
        )
        .filter(F.col("rank") == 1)
        .select("stretch", *location_key, F.explode("beside").alias("other"))
        .groupBy("stretch", *location_key)
        .agg(F.least(F.get(distances, wanted - 1), F.lit(max_km)).alias("radius_km"))
        .drop("stretch")
    )


def _z_order() -> Column:
    def spread_bits(degrees: Column) -> Column:
        # Parsing a binary string as base 4 interleaves its bits with zeros.
        return F.conv(F.bin(F.floor(degrees / 360 * _CURVE_STEPS)), 4, 10).cast("long")

    return 2 * spread_bits(F.col("lat") + 90) + spread_bits(F.col("lon") + 180)

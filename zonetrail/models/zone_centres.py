"""Zone centres learned from message positions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.functions.geo import vector_to_lat_lon, unit_vector
from zonetrail.operators.nearest import SiteIndex
from zonetrail.operators.zoning import ZoneMap
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import (
    materialise,
    materialise_and_aggregate,
    new_scratch_path,
)
from zonetrail.sources.writers import publish

# For training, messages are aggregated into grid cells about a kilometre wide.
CELLS_PER_DEGREE = 100
_CELL_KM = 1.0


def learned_zone_centres(
    messages: DataFrame, zones: ZoneMap, output_path: str, iterations: int = 5
) -> DataFrame:
    """Move city centres towards the geometric medians of their messages and publish the result.

    Uses spherical k-medians, which reduces the mean distance and is less sensitive to outliers
    than k-means. The result is evaluated on all individual messages. If it fits worse than the
    original city coordinates, those are used instead. Centres with no messages are dropped.
    """
    points, baseline_km = materialise_and_aggregate(
        messages.select("lat", "lon", "distance_km"), F.sum("distance_km")
    )
    cells = materialise(
        points.groupBy(
            *(F.floor(F.col(axis) * CELLS_PER_DEGREE) for axis in ("lat", "lon"))
        )
        .agg(
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.count("*").alias("weight"),
        )
        .select("lat", "lon", "weight")
    )
    centres = cities = zones.cities.select("id", "lat", "lng")
    for _ in range(iterations):
        centres = materialise(_run_weiszfeld_step(cells, centres))

    total_km = F.sum(F.col("messages") * F.col("mean_km"))
    centre_stats, fitted_km = materialise_and_aggregate(
        _evaluate_centres(points, centres), total_km
    )
    if fitted_km and fitted_km > baseline_km:
        centre_stats = _evaluate_centres(points, cities)
    # An unpartitioned window is safe here: there is at most one row per city.
    centre_id = F.row_number().over(Window.orderBy("id")).alias("centre_id")
    return publish(
        centre_stats.select(centre_id, "lat", "lng", "messages", "mean_km"), output_path
    )


def _run_weiszfeld_step(cells: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each cell to its nearest centre and run one step of Weiszfeld's algorithm."""
    inverse_distance_weight = F.col("weight") / F.greatest(
        "nearest.distance_km", F.lit(_CELL_KM / 2)
    )
    lat, lng = vector_to_lat_lon(
        *(
            F.sum(axis * inverse_distance_weight)
            for axis in unit_vector("lat", "lon").values()
        )
    )
    assigned = SiteIndex(centres).with_nearest(cells, "nearest")
    return assigned.groupBy("nearest.id").agg(lat.alias("lat"), lng.alias("lng"))


def _evaluate_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    return (
        SiteIndex(centres)
        .with_nearest(points, "nearest")
        .groupBy("nearest.id")
        .agg(
            F.count("*").alias("messages"),
            F.avg("nearest.distance_km").alias("mean_km"),
        )
        .join(centres, "id")
    )


def query_learned_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn zone centres that fit the messages better than the listed city coordinates."""
    inputs = Inputs(spark, data_dir)
    return learned_zone_centres(
        inputs.messages, inputs.zones, new_scratch_path(spark, "centres")
    )

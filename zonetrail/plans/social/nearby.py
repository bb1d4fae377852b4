"""Proximity queries on users' last known positions."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.operators.events import is_canonical_pair
from zonetrail.operators.neighbours import find_nearest_neighbours
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.friends import (
    FRIEND_RADIUS_KM,
    get_last_positions,
    join_users_within_distance,
)
from zonetrail.sources.scratch import materialise

NEARBY_KM = 1.0


def find_nearby_pairs(positions: DataFrame, max_km: float = NEARBY_KM) -> DataFrame:
    """Find user pairs (lower id first) whose last positions are at most ``max_km`` apart."""
    positions = materialise(positions)
    return join_users_within_distance(
        positions, positions, max_km, wanted=is_canonical_pair()
    )


def find_nearest_users(
    positions: DataFrame, count: int = 5, max_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Find each user's ``count`` nearest neighbours within ``max_km``, by last known position."""
    points = positions.select("user_id", "act_lat", "act_lng").toDF("id", "lat", "lon")
    return find_nearest_neighbours(points, count, max_km).withColumnRenamed(
        "id", "user_id"
    )


def query_nearby_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of users last seen within 1 km of each other."""
    return find_nearby_pairs(get_last_positions(Inputs(spark, data_dir).messages))


def query_nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five nearest neighbours within 30 km, by last known position."""
    return find_nearest_users(get_last_positions(Inputs(spark, data_dir).messages))

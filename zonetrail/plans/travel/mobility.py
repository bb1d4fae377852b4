"""Per-user mobility metrics, impossible travel detection and activity centres."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.functions.clock import SECONDS_PER_HOUR, seconds_between
from zonetrail.functions.geo import haversine_km
from zonetrail.operators.geomedian import compute_geometric_medians
from zonetrail.operators.zoning import with_previous_message
from zonetrail.plans.inputs import Inputs

# The maximum plausible travel speed, and the distance up to which a hop may be positioning error.
MAX_SPEED_KMH = 1000.0
POSITION_ERROR_KM = 30.0


def with_hops(messages: DataFrame) -> DataFrame:
    """Return timestamped messages with ``hop_km`` and ``gap_seconds`` added.

    Both are measured from the user's previous message, if any.
    """
    return with_previous_message(
        messages, "message_id", "ts", "lat", "lon"
    ).withColumns(
        {
            "hop_km": haversine_km("previous.lat", "previous.lon", "lat", "lon"),
            "gap_seconds": seconds_between("previous.ts", "ts"),
        }
    )


def is_impossible_hop() -> Column:
    """Return a predicate for ``with_hops`` rows whose hop is too long for the elapsed time."""
    reachable_km = F.col("gap_seconds") * MAX_SPEED_KMH / SECONDS_PER_HOUR
    return F.col("hop_km") > F.greatest(reachable_km, F.lit(POSITION_ERROR_KM))


def detect_impossible_travel(messages: DataFrame) -> DataFrame:
    """Find messages that imply an impossible travel speed since the sender's previous message."""
    return (
        with_hops(messages)
        .filter(is_impossible_hop())
        .select(
            "message_id",
            "user_id",
            "ts",
            F.col("previous.message_id").alias("previous_message_id"),
            F.col("hop_km").alias("distance_km"),
            "gap_seconds",
        )
    )


def compute_user_mobility(messages: DataFrame) -> DataFrame:
    """Compute each user's total distance, longest hop, main zone and zone entropy in bits."""
    hop_km = F.coalesce("hop_km", F.lit(0.0))
    zone_share = F.col("sent") / F.col("total")
    return (
        with_hops(messages)
        .groupBy("user_id", "zone_id")
        .agg(
            F.count("*").alias("sent"),
            F.sum(hop_km).alias("km"),
            F.max(hop_km).alias("longest"),
        )
        .withColumn("total", F.sum("sent").over(Window.partitionBy("user_id")))
        .groupBy("user_id")
        .agg(
            F.sum("sent").alias("messages"),
            F.count("*").alias("zones"),
            F.sum("km").alias("path_km"),
            F.max("longest").alias("longest_hop_km"),
            F.min(F.struct(-F.col("sent"), "zone_id"))["zone_id"].alias("main_zone_id"),
            F.sum(zone_share * F.log2(1 / zone_share)).alias("zone_entropy"),
        )
    )


def compute_user_activity_centres(messages: DataFrame) -> DataFrame:
    """Compute each user's geometric median position, which is robust to trips and outliers."""
    medians = compute_geometric_medians(
        messages.filter(F.isnotnull("user_id")), "user_id"
    )
    return medians.withColumnRenamed("points", "messages")


def query_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hops between a user's consecutive messages that imply an impossible speed."""
    return detect_impossible_travel(Inputs(spark, data_dir).messages)


def query_user_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance and zone diversity metrics for each user."""
    return compute_user_mobility(Inputs(spark, data_dir).messages)


def query_user_activity_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity centre and their mean distance from it."""
    return compute_user_activity_centres(Inputs(spark, data_dir).messages)

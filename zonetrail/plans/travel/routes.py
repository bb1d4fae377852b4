"""Travel between zones, aggregated over all users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.functions.clock import SECONDS_PER_HOUR, month_of, seconds_between
from zonetrail.operators.ranking import exact_median
from zonetrail.operators.zoning import TIMELINE_ORDER, with_previous_message
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import materialise


def compute_city_travel_flows(messages: DataFrame) -> DataFrame:
    """Count zone transitions by month and direction, with the median hours between messages."""
    flow_key = ["month", "from_zone_id", "to_zone_id"]
    transitions = materialise(
        _find_zone_transitions(messages)
        .withColumn("month", month_of("ts"))
        .select(*flow_key, "user_id", "gap_hours")
    )
    medians = exact_median(transitions, flow_key, "gap_hours").withColumnRenamed(
        "median", "median_gap_hours"
    )
    return (
        transitions.groupBy(*flow_key)
        .agg(
            F.count("*").alias("moves"), F.count_distinct("user_id").alias("travellers")
        )
        .join(medians, flow_key)
    )


def compute_travel_routes(messages: DataFrame) -> DataFrame:
    """Count routes of three consecutive zones, with each third zone's share given the first two."""
    first_leg_window = Window.partitionBy("first_zone_id", "second_zone_id")
    return (
        with_previous_message(_find_zone_transitions(messages), "from_zone_id")
        .filter(F.isnotnull("previous"))
        .groupBy(
            F.col("previous.from_zone_id").alias("first_zone_id"),
            F.col("from_zone_id").alias("second_zone_id"),
            F.col("to_zone_id").alias("third_zone_id"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("user_id").alias("travellers"),
        )
        .withColumn(
            "onward_share",
            F.col("occurrences") / F.sum("occurrences").over(first_leg_window),
        )
    )


def _find_zone_transitions(messages: DataFrame) -> DataFrame:
    """Find messages whose zone differs from that of the user's previous message."""
    return (
        with_previous_message(messages, "zone_id", "ts")
        .filter(F.col("zone_id") != F.col("previous.zone_id"))
        .select(
            "user_id",
            *TIMELINE_ORDER,
            F.col("previous.zone_id").alias("from_zone_id"),
            F.col("zone_id").alias("to_zone_id"),
            (seconds_between("previous.ts", "ts") / SECONDS_PER_HOUR).alias(
                "gap_hours"
            ),
        )
    )


def query_city_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly origin-destination table of travel between zones."""
    return compute_city_travel_flows(Inputs(spark, data_dir).brief_messages)


def query_travel_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-zone routes and the distribution of destinations after each first leg."""
    return compute_travel_routes(Inputs(spark, data_dir).brief_messages)

"""Audience metrics per zone: retention, top channels, message flows, residents and visitors.

Events are pre-aggregated to a few rows per user before any join on the user ID.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.functions.clock import day_of, month_of, week_of
from zonetrail.operators.events import subscriptions
from zonetrail.operators.ranking import top_per_group
from zonetrail.operators.skew import salted_join
from zonetrail.operators.zoning import (
    ZoneMap,
    get_latest_zones,
    observation_struct,
    filter_timeline_rows,
)
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.users import get_home_cities


def compute_zone_retention(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the zone and week of a user's first message.

    A user is active in a week if they have any timestamped event in it, regardless of location.
    """
    cohorts = (
        filter_timeline_rows(messages)
        .groupBy("user_id")
        .agg(F.min(observation_struct()).alias("first"))
        .select("user_id", "first.zone_id", week_of("first.ts").alias("cohort_week"))
    )
    active_weeks = (
        filter_timeline_rows(events)
        .select("user_id", week_of("ts").alias("week"))
        .distinct()
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_users = F.max("count").over(Window.partitionBy("zone_id", "cohort_week"))
    return (
        active_weeks.join(cohorts, "user_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy("zone_id", "cohort_week", weeks_since.alias("weeks_since"))
        .count()
        .withColumns({"cohort_users": cohort_users, "active_users": F.col("count")})
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
        .drop("count")
    )


def get_zone_top_channels(
    events: DataFrame, messages: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each zone's top channels by subscriber count and its share of their subscribers."""
    user_zones = get_latest_zones(messages).select("user_id", "zone_id")
    total_subscribers = F.sum("subscribers").over(Window.partitionBy("channel_id"))
    subscriber_counts = (
        salted_join(subscriptions(events), user_zones, ["user_id"], "left")
        .groupBy("zone_id", "channel_id")
        .agg(F.count("*").alias("subscribers"))
        .withColumn("local_share", F.col("subscribers") / total_subscribers)
        .filter(F.isnotnull("zone_id"))
    )
    top_channels = top_per_group(
        subscriber_counts, ["zone_id"], [F.desc("subscribers"), "channel_id"], top_n
    )
    return top_channels.select(
        "zone_id", "rank", "channel_id", "subscribers", "local_share"
    )


def compute_zone_message_flows(messages: DataFrame) -> DataFrame:
    """Count monthly direct messages by origin zone and the recipient's latest zone."""
    recipient_zones = get_latest_zones(messages).select(
        F.col("user_id").alias("message_to"), F.col("zone_id").alias("to_zone_id")
    )
    return (
        filter_timeline_rows(messages)
        .filter(F.col("user_id") != F.col("message_to"))
        .withColumnRenamed("zone_id", "from_zone_id")
        .groupBy(month_of("ts").alias("month"), "from_zone_id", "message_to")
        .agg(
            F.count("*").alias("messages"), F.count_distinct("user_id").alias("senders")
        )
        .join(recipient_zones, "message_to", "left")
        .groupBy("month", "from_zone_id", "to_zone_id")
        .agg(F.sum("messages").alias("messages"), F.sum("senders").alias("user_pairs"))
    )


def count_residents_and_visitors(messages: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count each zone's monthly senders as residents, visitors or users with no known home city."""
    active_days = (
        filter_timeline_rows(messages)
        .groupBy(month_of("ts").alias("month"), "zone_id", "user_id")
        # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
        .agg(
            F.bit_count(F.bit_or(F.pow(2, F.day(day_of("ts"))).cast("long"))).alias(
                "days"
            )
        )
        .join(get_home_cities(messages, zones), "user_id", "left")
    )
    is_visitor = F.col("home_city") != F.col("city")
    return (
        zones.describe(active_days, "city")
        .groupBy("month", "zone_id")
        .agg(
            F.count_if(~is_visitor).alias("residents"),
            F.count_if(is_visitor).alias("visitors"),
            F.count_if(F.isnull("home_city")).alias("unknown_home"),
            F.sum(F.when(is_visitor, F.col("days")).otherwise(0)).alias("visitor_days"),
        )
    )


def query_zone_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for weekly cohorts of first-time senders in each zone."""
    inputs = Inputs(spark, data_dir)
    return compute_zone_retention(inputs.events, inputs.brief_messages)


def query_zone_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's top five channels and their share of local subscribers."""
    inputs = Inputs(spark, data_dir)
    return get_zone_top_channels(inputs.events, inputs.brief_messages)


def query_zone_message_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly direct-message traffic between zones."""
    return compute_zone_message_flows(Inputs(spark, data_dir).messages)


def query_residents_and_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sender counts per zone, split into residents, visitors and unknown."""
    inputs = Inputs(spark, data_dir)
    return count_residents_and_visitors(inputs.brief_messages, inputs.zones)

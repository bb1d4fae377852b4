"""Co-subscriber pairs and subscriber overlap between channels.

These queries enumerate pairs, so output size is quadratic in the size of the largest channel.
Tiled joins spread the work over many tasks. The friend mart does not depend on these results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.operators.events import (
    PAIR_KEY,
    symmetrise_pairs,
    contacts,
    subscriptions,
)
from zonetrail.operators.skew import salted_join, tiled_join
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import materialise


def channel_pairs(events: DataFrame) -> DataFrame:
    """Return co-subscriber pairs, in both directions, with their shared channel count."""
    return symmetrise_pairs(_find_co_subscriber_pairs(events))


def find_never_messaged_pairs(events: DataFrame) -> DataFrame:
    """Find co-subscriber pairs, in both directions, with no direct message between them."""
    co_subscribers = _find_co_subscriber_pairs(events).select(*PAIR_KEY)
    return symmetrise_pairs(
        co_subscribers.join(contacts(events), PAIR_KEY, "left_anti")
    )


def compute_channel_overlap(events: DataFrame) -> DataFrame:
    """Compute Jaccard similarity for channel pairs (lower id first) with common subscribers."""
    members = subscriptions(events)
    members_with_size = salted_join(
        members, members.groupBy("channel_id").count(), ["channel_id"]
    )
    members_with_size = materialise(
        members_with_size.select("user_id", "channel_id", "count")
    )
    union_size = F.col("left_users") + F.col("right_users") - F.col("shared_users")
    return (
        tiled_join(
            members_with_size.toDF("user_id", "channel_left", "left_users"),
            members_with_size.toDF("user_id", "channel_right", "right_users"),
            ["user_id"],
        )
        .filter(F.col("channel_left") < F.col("channel_right"))
        .groupBy("channel_left", "channel_right")
        .agg(
            F.count("*").alias("shared_users"),
            F.max("left_users").alias("left_users"),
            F.max("right_users").alias("right_users"),
        )
        .withColumn("jaccard", F.col("shared_users") / union_size)
    )


def _find_co_subscriber_pairs(events: DataFrame) -> DataFrame:
    members = materialise(subscriptions(events))
    left, right = (members.withColumnRenamed("user_id", name) for name in PAIR_KEY)
    return (
        tiled_join(left, right, ["channel_id"])
        .filter(F.col("user_left") < F.col("user_right"))
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("shared_channels"))
    )


def query_channel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of users who subscribe to a common channel."""
    return channel_pairs(Inputs(spark, data_dir).events)


def query_never_messaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-subscribers who have never messaged each other, regardless of distance."""
    return find_never_messaged_pairs(Inputs(spark, data_dir).events)


def query_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel pairs that share subscribers and so produce the same friend candidates."""
    return compute_channel_overlap(Inputs(spark, data_dir).events)

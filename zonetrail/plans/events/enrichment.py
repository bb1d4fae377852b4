"""Enrich events with their actor, timestamp and zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.functions.events import MESSAGE, REACTION, SUBSCRIPTION, has_type
from zonetrail.operators.sequences import with_running_max
from zonetrail.operators.skew import salted_join, find_skewed_window_keys
from zonetrail.operators.zoning import (
    get_latest_zones,
    observation_struct,
    filter_timeline_rows,
)
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import materialise


def attribute_events_to_zones(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Attribute typed non-message events to the zone of their actor's latest located message.

    That message may be later than the event. If there is none, the zone is null.
    """
    non_message_events = events.filter(~has_type(MESSAGE)).select(
        "user_id", "event_type", "ts"
    )
    latest_zones = get_latest_zones(messages).select("user_id", "zone_id")
    attributed = salted_join(non_message_events, latest_zones, ["user_id"], "left")
    return attributed.select("user_id", "event_type", "zone_id", "ts")


def all_events(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Union located messages, in their own zones, with ``attribute_events_to_zones`` output."""
    message_events = messages.select(
        "user_id", F.lit(MESSAGE).alias("event_type"), "zone_id", "ts"
    )
    return message_events.unionByName(attribute_events_to_zones(events, messages))


def get_first_actions(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each user's earliest ``all_events`` row, flagged as a new user if it is a message.

    Null timestamps sort first. On timestamp ties, messages sort before other events.
    """
    message_events = messages.withColumn("event_type", F.lit(MESSAGE))
    non_message_events = events.filter(~has_type(MESSAGE)).select(
        "user_id", "ts", "event_type"
    )
    is_other = ~has_type(MESSAGE)
    sort_key = F.struct(
        "ts", is_other.alias("is_other"), "message_id", "event_type", "zone_id"
    )
    return (
        message_events.unionByName(non_message_events, allowMissingColumns=True)
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(F.when(~is_other, observation_struct())).alias("latest"),
            F.count("*").alias("actions"),
        )
        .select(
            "user_id",
            "first.event_type",
            "first.ts",
            F.coalesce("first.zone_id", "latest.zone_id").alias("zone_id"),
            (~F.col("first.is_other")).alias("is_new_user"),
            "actions",
        )
    )


def attribute_events_to_zones_asof(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Attribute timestamped reactions and subscriptions to zones with an as-of join.

    Each event gets the zone of its actor's latest message at or before the event time.
    ``latest_zone_id`` is the zone in which the zone mart counts the event.
    """
    actions = filter_timeline_rows(events).filter(has_type(REACTION, SUBSCRIPTION))
    actions = actions.select("user_id", "event_type", "ts")
    observations = messages.select(
        "user_id", "ts", observation_struct().alias("seen")
    ).dropna(subset="user_id")
    if skewed_user_ids := find_skewed_window_keys(events, "user_id"):
        is_skewed = F.col("user_id").isin(skewed_user_ids)
        non_skewed = _asof_join_by_window(
            actions.filter(~is_skewed), observations.filter(~is_skewed)
        )
        attributed = non_skewed.unionByName(
            _asof_join_by_time_slice(
                actions.filter(is_skewed), observations.filter(is_skewed)
            )
        )
    else:
        attributed = _asof_join_by_window(actions, observations)
    return attributed.select(
        *actions.columns,
        "seen_then.zone_id",
        "seen_then.message_id",
        F.col("seen_last.zone_id").alias("latest_zone_id"),
    )


def _asof_join_by_window(actions: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the actor's as-of (``seen_then``) and latest (``seen_last``) observations.

    Requires a single shuffle by user.
    """
    user_window = Window.partitionBy("user_id")
    # A range frame includes all rows with the same timestamp.
    asof_window = user_window.orderBy("ts").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        actions.unionByName(observations, allowMissingColumns=True)
        .select(
            *actions.columns,
            F.max(F.when(F.isnotnull("ts"), F.col("seen")))
            .over(asof_window)
            .alias("seen_then"),
            F.max("seen").over(user_window).alias("seen_last"),
        )
        .filter(F.isnotnull("event_type"))
    )


def _asof_join_by_time_slice(actions: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the same result as ``_asof_join_by_window`` for a small set of skewed users.

    Actions with the same user and timestamp share a single lookup.
    """
    actions = materialise(actions)
    join_keys = ["user_id", "ts"]
    timeline = filter_timeline_rows(observations).unionByName(
        actions.select(*join_keys).distinct(), allowMissingColumns=True
    )
    is_action = F.isnull("seen")
    asof_observations = (
        with_running_max(
            timeline, "seen_then", F.col("seen"), "user_id", ["ts", is_action]
        )
        .filter(is_action)
        .drop("seen")
    )
    latest_observations = observations.groupBy("user_id").agg(
        F.max("seen").alias("seen_last")
    )
    return salted_join(actions, asof_observations, join_keys).join(
        F.broadcast(latest_observations), "user_id", "left"
    )


def query_normalise_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the log, with common actor and timestamp columns for all event types."""
    return Inputs(spark, data_dir).events.drop("message_ts")


def query_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages with their nearest city and the distance to it."""
    inputs = Inputs(spark, data_dir)
    return inputs.zones.describe(inputs.messages, "city").select(
        "message_id",
        "user_id",
        "ts",
        "message_to",
        "message_channel_to",
        "lat",
        "lon",
        "zone_id",
        "city",
        "distance_km",
    )


def query_user_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone of each user's latest message, which their non-message events inherit."""
    return get_latest_zones(Inputs(spark, data_dir).brief_messages).select(
        "user_id", "zone_id"
    )


def query_zone_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reactions, subscriptions and other non-message events with their attributed zone."""
    inputs = Inputs(spark, data_dir)
    return attribute_events_to_zones(inputs.events, inputs.brief_messages)


def query_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with the zone in which the zone mart counts it."""
    inputs = Inputs(spark, data_dir)
    return all_events(inputs.events, inputs.brief_messages)


def query_first_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first action and whether they count as a new user in its zone."""
    inputs = Inputs(spark, data_dir)
    return get_first_actions(inputs.events, inputs.brief_messages)


def query_zone_attribution_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reactions and subscriptions with the user's zone as of the event time."""
    inputs = Inputs(spark, data_dir)
    return attribute_events_to_zones_asof(inputs.events, inputs.brief_messages)

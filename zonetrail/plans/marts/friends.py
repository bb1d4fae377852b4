"""Friend mart: nearby users who share a channel and have never messaged each other."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.clock import MART_TIME_ZONE, local_time, utc_literal
from zonetrail.operators.events import (
    PAIR_KEY,
    symmetrise_pairs,
    contacts,
    is_canonical_pair,
    subscriptions,
)
from zonetrail.operators.proximity import distance_join
from zonetrail.operators.skew import salted_join
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import materialise

FRIEND_RADIUS_KM = 30.0


def friend_mart(
    events: DataFrame,
    messages: DataFrame,
    max_km: float = FRIEND_RADIUS_KM,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Build friend suggestions in both directions, stamped with ``processed_at`` (default: now).

    ``zone_id`` is the two users' shared zone, or null if they are in different zones.
    """
    pairs = find_friend_pairs(events, get_last_positions(messages), max_km)
    return format_friend_mart(symmetrise_pairs(pairs), processed_at)


def find_friend_pairs(
    events: DataFrame, positions: DataFrame, max_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Return suggested friend pairs, lower id first.

    Each pair has its ``shared`` channel count, ``distance_km`` and ``zone_id``.
    """
    candidates = find_nearby_co_members(
        subscriptions(events), "channel_id", positions, max_km
    )
    return candidates.join(contacts(events), PAIR_KEY, "left_anti")


def find_nearby_co_members(
    members: DataFrame, group_col: str, positions: DataFrame, max_km: float
) -> DataFrame:
    """Return nearby pairs of co-members, lower id first, with their ``shared`` group count.

    Positions are attached first so that the self-join is keyed on group and grid cell. This avoids
    pairing distant members of a large group.
    """
    located = materialise(salted_join(members, positions.drop("act_ts"), ["user_id"]))
    return (
        join_users_within_distance(
            located, located, max_km, group_col, wanted=is_canonical_pair()
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("shared"),
            F.min("distance_km").alias("distance_km"),
            F.min("zone_id").alias("zone_id"),
        )
    )


def join_users_within_distance(
    left: DataFrame, right: DataFrame, max_km: float, *join_keys: str, wanted: Column
) -> DataFrame:
    """Join users on ``join_keys`` within ``max_km``, keeping the pairs that satisfy ``wanted``.

    Both inputs need the user, coordinate and zone columns of ``get_last_positions``.
    """

    def select_as(df: DataFrame, *aliases: str) -> DataFrame:
        return df.select("user_id", "act_lat", "act_lng", "zone_id", *join_keys).toDF(
            *aliases, *join_keys
        )

    pairs = distance_join(
        select_as(left, "user_left", "lat", "lon", "zone_id"),
        select_as(right, "user_right", "other_lat", "other_lon", "other_zone_id"),
        max_km,
        join_keys,
        wanted,
    )
    common_zone = F.when(F.col("zone_id") == F.col("other_zone_id"), F.col("zone_id"))
    return pairs.select(*PAIR_KEY, "distance_km", common_zone.alias("zone_id"))


def format_friend_mart(pairs: DataFrame, processed_at: datetime | None) -> DataFrame:
    """Project pairs with a ``zone_id`` to the published mart schema."""
    processed_ts = utc_literal(processed_at)
    return pairs.select(
        *PAIR_KEY,
        processed_ts.alias("processed_dttm"),
        "zone_id",
        local_time(processed_ts, F.lit(MART_TIME_ZONE)).alias("local_time"),
    )


def get_last_positions(messages: DataFrame) -> DataFrame:
    """Return the position and timestamp of each user's latest geolocated direct message."""
    return get_latest_position_reports(extract_position_reports(messages)).drop(
        "message_id"
    )


def extract_position_reports(messages: DataFrame) -> DataFrame:
    """Select geolocated direct messages and rename their columns to the position schema."""
    direct = messages.filter(F.isnotnull("user_id") & F.isnotnull("message_to"))
    return direct.withColumnsRenamed(
        {"lat": "act_lat", "lon": "act_lng", "message_ts": "act_ts"}
    )


def get_latest_position_reports(reports: DataFrame) -> DataFrame:
    """Return each user's latest report. Null timestamps sort first; the highest id breaks ties."""
    latest = F.max(F.struct("act_ts", "message_id", "act_lat", "act_lng", "zone_id"))
    return (
        reports.groupBy("user_id")
        .agg(latest.alias("latest"))
        .select("user_id", "latest.*")
        .select("user_id", "message_id", "act_lat", "act_lng", "zone_id", "act_ts")
    )


def query_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last known position, as used for friend suggestions."""
    return get_last_positions(Inputs(spark, data_dir).messages)

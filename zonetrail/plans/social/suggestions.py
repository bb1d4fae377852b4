"""User-facing friend suggestions: top-ranked co-subscribers and friends of friends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.operators.events import (
    PAIR_KEY,
    symmetrise_pairs,
    contacts,
    find_mutual_contacts,
    subscriptions,
)
from zonetrail.operators.frames import union_all
from zonetrail.operators.neighbours import find_nearest_neighbours
from zonetrail.operators.pairs import find_shared_items
from zonetrail.operators.ranking import top_per_group
from zonetrail.operators.skew import salted_join, tiled_join
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.friends import (
    FRIEND_RADIUS_KM,
    get_last_positions,
    find_nearby_co_members,
    join_users_within_distance,
)
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

# Channels above this size use nearest-neighbour search instead of enumerating pairs.
# The threshold does not affect the results.
CROWDED_MEMBERS = 2_000


def get_top_friend_suggestions(
    events: DataFrame,
    positions: DataFrame,
    count: int = 10,
    max_km: float = FRIEND_RADIUS_KM,
) -> DataFrame:
    """Return each user's top friend mart pairs, by most shared channels, then shortest distance.

    Pairs are fully enumerated only if they share a small channel or two large ones. Any other
    pair shares exactly one large channel, so it can rank in a user's top ``count`` only if it is
    among their nearest non-contacts in that channel.
    """
    members = materialise(subscriptions(events))
    channel_sizes = members.groupBy("channel_id").count()
    large_channels, large_channel_count = materialise_and_aggregate(
        channel_sizes.filter(F.col("count") > CROWDED_MEMBERS), F.count("*")
    )
    small_channel_members = salted_join(
        members, large_channels, ["channel_id"], "left_anti"
    )
    existing_contacts = symmetrise_pairs(contacts(events))
    if large_channel_count:
        positions = materialise(positions)
        existing_contacts = materialise(existing_contacts)
    pairs = symmetrise_pairs(
        find_nearby_co_members(small_channel_members, "channel_id", positions, max_km)
    )
    if large_channel_count:
        large_channel_members = materialise(
            salted_join(members, large_channels, ["channel_id"], "left_semi")
        )
        multi_channel_pairs = symmetrise_pairs(
            find_nearby_co_members(
                _generate_channel_pairs(large_channel_members), "two", positions, max_km
            )
        )
        nearest_pairs = _find_nearest_non_contacts(
            large_channel_members, positions, existing_contacts, count, max_km
        )
        pairs = _with_shared_channels(
            [pairs, multi_channel_pairs, nearest_pairs], members
        )
    sort_order = [F.desc("shared"), "distance_km", "user_right"]
    return top_per_group(
        pairs.join(existing_contacts, PAIR_KEY, "left_anti"),
        ["user_left"],
        sort_order,
        count,
    ).select(
        "user_left",
        "rank",
        "user_right",
        F.col("shared").alias("shared_channels"),
        "distance_km",
    )


def _generate_channel_pairs(members: DataFrame) -> DataFrame:
    """Return one row per ``user_id`` and pair of their channels, stored in the ``two`` struct."""
    joined = tiled_join(
        members, members.withColumnRenamed("channel_id", "other"), ["user_id"]
    )
    channel_pair = F.struct("channel_id", "other").alias("two")
    return joined.filter("channel_id < other").select("user_id", channel_pair)


def _find_nearest_non_contacts(
    members: DataFrame,
    positions: DataFrame,
    existing_contacts: DataFrame,
    count: int,
    max_km: float,
) -> DataFrame:
    """Return a superset of each user's ``count`` nearest non-contacts in each channel.

    The search fetches ``2 * count`` neighbours. It falls back to a distance join against the whole
    channel only for users with more than ``count`` existing contacts among those neighbours.
    """
    member_positions = materialise(salted_join(members, positions, ["user_id"]))
    points = member_positions.withColumnsRenamed(
        {"user_id": "id", "act_lat": "lat", "act_lng": "lon"}
    )
    nearest_pairs = find_nearest_neighbours(
        points, 2 * count, max_km, ["channel_id"]
    ).drop("rank")
    nearest_pairs = materialise(
        nearest_pairs.toDF("channel_id", *PAIR_KEY, "distance_km")
    )
    contact_counts = (
        nearest_pairs.join(existing_contacts, PAIR_KEY, "left_semi")
        .groupBy("channel_id", "user_left")
        .count()
    )
    fallback_keys = contact_counts.filter(F.col("count") > count).withColumnRenamed(
        "user_left", "user_id"
    )
    fallback_members = materialise(
        member_positions.join(fallback_keys, ["channel_id", "user_id"], "left_semi")
    )
    is_different_user = F.col("user_left") != F.col("user_right")
    fallback_pairs = join_users_within_distance(
        fallback_members,
        member_positions,
        max_km,
        "channel_id",
        wanted=is_different_user,
    )
    return nearest_pairs.unionByName(fallback_pairs, allowMissingColumns=True)


def _with_shared_channels(candidates: list[DataFrame], members: DataFrame) -> DataFrame:
    all_candidates = union_all(df.select(*PAIR_KEY, "distance_km") for df in candidates)
    pairs = materialise(
        all_candidates.groupBy(*PAIR_KEY).agg(F.min("distance_km").alias("distance_km"))
    )
    shared_channels = find_shared_items(pairs, members, "channel_id")
    return shared_channels.groupBy(*pairs.columns).agg(F.count("*").alias("shared"))


def suggest_by_mutual_contacts(
    events: DataFrame, positions: DataFrame, max_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """Return pairs of nearby non-contacts, in both directions, that share a mutual contact."""
    contact_edges = symmetrise_pairs(find_mutual_contacts(events)).toDF(
        "user_id", "contact_id"
    )
    non_contact_pairs = find_nearby_co_members(
        contact_edges, "contact_id", positions, max_km
    ).join(contacts(events), PAIR_KEY, "left_anti")
    return symmetrise_pairs(
        non_contact_pairs.select(
            *PAIR_KEY, F.col("shared").alias("common_contacts"), "distance_km"
        )
    )


def query_top_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friend suggestions for each user."""
    inputs = Inputs(spark, data_dir)
    return get_top_friend_suggestions(
        inputs.events, get_last_positions(inputs.messages)
    )


def query_mutual_contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friends of friends who are within 30 km and have never messaged each other."""
    inputs = Inputs(spark, data_dir)
    return suggest_by_mutual_contacts(
        inputs.events, get_last_positions(inputs.messages)
    )

"""Backtest of friend suggestions: how often co-subscribers become contacts, by distance."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.concurrency import run_concurrently
from zonetrail.functions.geo import haversine_km
from zonetrail.operators.events import PAIR_KEY, contacts, subscriptions
from zonetrail.operators.frames import union_all
from zonetrail.operators.pairs import find_shared_items, join_pair_users
from zonetrail.operators.skew import salted_join, tiled_join
from zonetrail.operators.zoning import ZoneMap, located_messages
from zonetrail.plans.inputs import HOLDOUT_START, Inputs
from zonetrail.plans.marts.friends import (
    FRIEND_RADIUS_KM,
    get_last_positions,
    find_nearby_co_members,
)
from zonetrail.plans.social.nearby import NEARBY_KM
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

# Above this many channels, a user's pairs are enumerated rather than counted by equivalence class.
BUSY_USER_CHANNELS = 100


def backtest_suggestions(events: DataFrame, zones: ZoneMap, cutoff: date) -> DataFrame:
    """Compute conversion per distance band for co-subscribers with no contact before ``cutoff``.

    A pair converts if it has a direct message on or after ``cutoff``. Band totals are sums of
    signed counts: all pairs start as ``farther`` or ``unknown``, nearby pairs are reassigned to
    their bands, and existing contacts are subtracted. This only requires enumerating nearby pairs
    and pairs with at least one direct message.
    """
    is_history = F.col("date") < cutoff
    history = events.filter(is_history)
    members, positions = run_concurrently(
        events.sparkSession,
        lambda: materialise(subscriptions(history)),
        lambda: materialise(get_last_positions(located_messages(history, zones))),
    )
    prior_contacts = contacts(history).withColumn("is_new", F.lit(False))
    holdout_contacts = contacts(events.filter(~is_history)).withColumn(
        "is_new", F.lit(True)
    )
    all_contacts = (
        prior_contacts.unionByName(holdout_contacts)
        .groupBy(*PAIR_KEY)
        .agg(F.min("is_new").alias("is_new"))
    )
    pair_counts, nearby_pairs, co_subscriber_contacts = run_concurrently(
        events.sparkSession,
        lambda: _count_co_subscriber_pairs(members, positions),
        lambda: find_nearby_co_members(
            members, "channel_id", positions, FRIEND_RADIUS_KM
        ),
        lambda: find_shared_items(all_contacts, members, "channel_id")
        .drop("channel_id")
        .distinct(),
    )
    contact_positions = join_pair_users(co_subscriber_contacts, positions, "left")
    distance_km = haversine_km(
        "left.act_lat", "left.act_lng", "right.act_lat", "right.act_lng"
    )
    is_new = F.col("is_new").cast("long")
    default_band = F.when(F.col("placed"), "farther").otherwise("unknown")
    stack_args = F.lit("farther"), F.lit(-1), _band(F.col("distance_km")), F.lit(1)
    band_deltas = F.stack(F.lit(2), *stack_args).alias("band", "sign")

    def select_band_counts(
        rows: DataFrame, band: Column, pairs: Column | int, converted: Column | int = 0
    ):
        return rows.select(band, F.lit(pairs), F.lit(converted)).toDF(
            "band", "pairs", "converted"
        )

    return (
        union_all(
            [
                select_band_counts(pair_counts, default_band, F.col("pairs")),
                select_band_counts(
                    nearby_pairs.select(band_deltas), F.col("band"), F.col("sign")
                ),
                select_band_counts(
                    contact_positions, _band(distance_km), is_new - 1, is_new
                ),
            ]
        )
        .groupBy("band")
        .agg(F.sum("pairs").alias("pairs"), F.sum("converted").alias("converted"))
        .filter(F.col("pairs") > 0)
        .withColumn("conversion_rate", F.col("converted") / F.col("pairs"))
    )


def _band(distance_km: Column) -> Column:
    return (
        F.when(distance_km <= NEARBY_KM, "within_1_km")
        .when(distance_km <= FRIEND_RADIUS_KM, "within_30_km")
        .when(distance_km.isNotNull(), "farther")
        .otherwise("unknown")
    )


def _count_co_subscriber_pairs(members: DataFrame, positions: DataFrame) -> DataFrame:
    """Count ``pairs`` sharing a channel, by whether both users have a position (``placed``).

    Counting by equivalence class is quadratic in a user's channel count, so the few heavy users
    are handled separately.
    """
    user_flags = (
        members.groupBy("user_id")
        .agg((F.count("*") > BUSY_USER_CHANNELS).alias("busy"))
        .join(
            positions.select("user_id", F.lit(True).alias("placed")), "user_id", "left"
        )
        .fillna({"placed": False})
    )
    channel_sizes = (
        members.groupBy("channel_id").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members_with_size = salted_join(members, channel_sizes, ["channel_id"])
    members, heavy_membership_count = materialise_and_aggregate(
        salted_join(members_with_size, user_flags, ["user_id"], weigh_by=members),
        F.count_if("busy"),
    )
    counts = _count_pairs_by_equivalence_class(members.filter("NOT busy"))
    return (
        counts.unionByName(_count_heavy_user_pairs(members))
        if heavy_membership_count
        else counts
    )


def _count_pairs_by_equivalence_class(members: DataFrame) -> DataFrame:
    """Count each pair once, in its largest shared channel.

    A channel contributes n(n - 1)/2 pairs, minus those that also share a larger channel. Members
    with the same larger channels form an equivalence class, and only classes with a larger
    channel in common are joined.
    """
    size_window = Window.partitionBy("user_id").orderBy(F.desc("size"), "channel_id")
    larger_channels = F.collect_list("channel_id").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    classes = materialise(
        members.withColumn("larger", larger_channels)
        .groupBy("channel_id", "larger")
        .agg(F.min("user_id"), F.count("*"), F.count_if("placed"))
        .toDF("channel_id", "larger", "class", "users", "placed")
    )
    count_columns = ("users", "placed")

    def count_pairs_within(count: Column) -> Column:
        return F.shiftright(count * (count - 1), 1)

    def count_pairs_between(name: str) -> Column:
        same_class_pairs = F.when(
            F.col("class") == F.col("other_class"), count_pairs_within(F.col(name))
        )
        return same_class_pairs.otherwise(F.col(name) * F.col(f"other_{name}"))

    channel_totals = classes.groupBy("channel_id").agg(
        *(count_pairs_within(F.sum(n)).alias(n) for n in count_columns)
    )
    exploded_classes = classes.withColumn("larger", F.explode("larger"))
    duplicate_corrections = (
        _paired(exploded_classes, exploded_classes, "channel_id", "larger")
        .filter("class <= other_class")
        .select(
            "channel_id",
            "class",
            "other_class",
            *((-count_pairs_between(n)).alias(n) for n in count_columns),
        )
        .distinct()
    )
    stack_args = (
        F.lit(True),
        F.col("placed"),
        F.lit(False),
        F.col("users") - F.col("placed"),
    )
    pair_counts = union_all(
        df.select(*count_columns) for df in (channel_totals, duplicate_corrections)
    )
    return pair_counts.select(F.stack(F.lit(2), *stack_args)).toDF("placed", "pairs")


def _count_heavy_user_pairs(members: DataFrame) -> DataFrame:
    return (
        _paired(members.filter("busy"), members, "channel_id")
        .filter("NOT other_busy OR user_id < other_user_id")
        .groupBy((F.col("placed") & F.col("other_placed")).alias("placed"))
        .agg(F.count_distinct("user_id", "other_user_id").alias("pairs"))
    )


def _paired(rows: DataFrame, other_rows: DataFrame, *key: str) -> DataFrame:
    rename_map = {
        name: f"other_{name}" for name in other_rows.columns if name not in key
    }
    return tiled_join(rows, other_rows.withColumnsRenamed(rename_map), key)


def query_suggestion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend suggestion backtest results by distance band."""
    inputs = Inputs(spark, data_dir)
    return backtest_suggestions(inputs.events, inputs.zones, HOLDOUT_START)

"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.clock import day_of, month_of, week_of
from zonetrail.operators.events import subscriptions
from zonetrail.operators.skew import salted_join, get_shuffle_partitions
from zonetrail.operators.zoning import filter_timeline_rows
from zonetrail.plans.events.enrichment import all_events
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import materialise, new_scratch_path
from zonetrail.sources.writers import publish

# HyperLogLog sketches with 2^13 registers use up to about 4 KB, with about 1.1% relative error.
SKETCH_BITS = 13
# Broadcast the sketches of this many of the largest channels (up to about 40 MB).
MAX_BROADCAST_SKETCHES = 10_000

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)


def store_daily_user_sketches(zoned_events: DataFrame, path: str) -> DataFrame:
    """Write one sketch of the users in ``all_events`` per zone and day, and read them back."""
    sketches = (
        filter_timeline_rows(zoned_events)
        .select("zone_id", day_of("ts").alias("day"), "user_id")
        .groupBy("zone_id", "day")
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )
    return publish(sketches, path)


def approx_zone_users(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct users per zone by merging daily sketches."""
    period_starts = {
        "week": week_of("day"),
        "month": month_of("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select(
            F.explode(periods).alias("period", "period_start"), "zone_id", "sketch"
        )
        .groupBy("period", "period_start", "zone_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))
    )


def approx_candidate_counts(events: DataFrame) -> DataFrame:
    """Estimate each user's co-subscriber count from the union of their channels' sketches.

    The union is computed once per distinct channel set, for the lowest user id with that set.
    """
    members = materialise(subscriptions(events))
    channel_set_hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "channel_id")) for seed in (0, 1)
    )
    agg_exprs = F.count("*").alias("channels"), F.array(*channel_set_hashes).alias(
        "set"
    )
    users = materialise(members.groupBy("user_id").agg(*agg_exprs))
    representatives = materialise(
        users.groupBy("set").agg(F.min("user_id").alias("user_id"))
    )
    estimates = _reach(
        salted_join(members, representatives, ["user_id"], "left_semi"), members
    )
    user_estimates = salted_join(
        users, representatives.join(estimates, "user_id").drop("user_id"), ["set"]
    )
    return user_estimates.select("user_id", "channels", "channel_mates")


def _reach(wanted: DataFrame, members: DataFrame) -> DataFrame:
    """Estimate ``channel_mates`` for the users in ``wanted``, a subset of ``members``.

    Sketch size grows with channel size, so large sketches are joined after the shuffle by user.
    """
    channel_sketches = materialise(
        members.groupBy("channel_id").agg(
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
        )
    )
    sketches_by_size = channel_sketches.orderBy(F.length("sketch").desc(), "channel_id")
    large_sketches = materialise(
        sketches_by_size.limit(MAX_BROADCAST_SKETCHES).toDF(
            "channel_id", "large_sketch"
        )
    )
    small_sketches = materialise(
        channel_sketches.join(F.broadcast(large_sketches), "channel_id", "left_anti")
    )
    large_channel_members, small_channel_members = (
        wanted.join(F.broadcast(large_sketches), "channel_id", how)
        for how in ("semi", "anti")
    )
    co_subscriber_count = (
        F.hll_sketch_estimate(F.hll_union_agg(F.coalesce("large_sketch", "sketch"))) - 1
    )
    return (
        salted_join(small_channel_members, small_sketches, ["channel_id"])
        .groupBy("user_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .unionByName(large_channel_members, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(wanted), "user_id")
        .join(F.broadcast(large_sketches), "channel_id", "left")
        .groupBy("user_id")
        .agg(F.greatest(co_subscriber_count, F.lit(0)).alias("channel_mates"))
    )


def approx_distance_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of message-to-city distance per zone."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("distance_km", probabilities, QUANTILE_ACCURACY)
    return messages.groupBy("zone_id").agg(
        F.count("*").alias("messages"),
        *(quantiles[index].alias(f"p{p}_km") for index, p in enumerate(PERCENTILES)),
    )


def query_approx_zone_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per zone and period from stored daily sketches."""
    inputs = Inputs(spark, data_dir)
    zoned_events = all_events(inputs.events, inputs.brief_messages)
    return approx_zone_users(
        store_daily_user_sketches(zoned_events, new_scratch_path(spark, "sketches"))
    )


def query_approx_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate co-subscribers per user to size friend suggestions without enumerating pairs."""
    return approx_candidate_counts(Inputs(spark, data_dir).events)


def query_approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the distance from each zone's messages to its centre."""
    return approx_distance_quantiles(Inputs(spark, data_dir).brief_messages)

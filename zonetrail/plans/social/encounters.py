"""Spatiotemporal matching of users who were in the same place at the same time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.clock import day_of, time_bucket
from zonetrail.operators.events import PAIR_KEY, contacts
from zonetrail.operators.proximity import (
    CELL_COLUMNS,
    cell_size_km,
    is_within_distance,
    explode_covering_cells,
    with_grid_cell,
)
from zonetrail.operators.skew import salted_join, tiled_join
from zonetrail.operators.zoning import filter_timeline_rows
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

# A (block, user) key with more messages than this is treated as a hot key.
FLOOD_MESSAGES = 100

# Blocking key for the self-join: a time bucket and a grid cell.
_BLOCK_KEY = ["slot", *CELL_COLUMNS]
_BLOCK_USER_KEY = [*_BLOCK_KEY, "other_user_id"]


def find_user_encounters(
    events: DataFrame, messages: DataFrame, max_km: float = 0.1, max_seconds: int = 600
) -> DataFrame:
    """Find user pairs (lower id first) with messages within ``max_km`` and ``max_seconds``.

    ``encounters`` counts matching message pairs. Each uses the timestamp of its earlier message.
    """
    points = materialise(
        filter_timeline_rows(messages).select("user_id", "ts", "lat", "lon")
    )
    ts = F.col("ts")
    other_ts = F.col("other_ts")
    max_gap = F.lit(timedelta(seconds=max_seconds))
    user = F.col("user_id")
    other_user = F.col("other_user_id")

    # Blocks span four times the time and distance limits, so a message probes about three of them.
    cell_km = F.lit(2 * cell_size_km(max_km))
    slot_seconds = max(4 * max_seconds, 1)
    slots = F.sequence(
        time_bucket(ts - max_gap, slot_seconds), time_bucket(ts, slot_seconds)
    )
    later = points.withColumn("slot", F.explode(slots))
    later = explode_covering_cells(later, "lat", "lon", F.lit(max_km), cell_km)
    earlier = points.withColumnsRenamed(
        {name: f"other_{name}" for name in points.columns}
    )
    earlier = earlier.withColumn("slot", time_bucket(other_ts, slot_seconds))
    earlier = with_grid_cell(earlier, "other_lat", "other_lon", cell_km)

    is_ordered = (other_ts < ts) | ((other_ts == ts) & (other_user < user))
    return (
        _join_within_blocks(later, earlier)
        .filter(
            (user != other_user)
            & is_ordered
            & (ts - other_ts <= max_gap)
            & is_within_distance(max_km)
        )
        .groupBy(
            F.least(user, other_user).alias("user_left"),
            F.greatest(user, other_user).alias("user_right"),
        )
        .agg(
            F.sum("alike").alias("encounters"),
            F.count_distinct(day_of(other_ts)).alias("encounter_days"),
            F.min(other_ts).alias("first_ts"),
        )
        .join(
            contacts(events).withColumn("are_contacts", F.lit(True)), PAIR_KEY, "left"
        )
        .fillna({"are_contacts": False})
    )


def _join_within_blocks(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Join messages on the blocking key. ``alike`` is the number of pairs each row represents.

    Messages under a hot (block, user) key are never joined with that user's own messages. Other
    users' messages are joined to the hot key first, and only then to its individual messages.
    """
    key_counts = earlier.groupBy(*_BLOCK_USER_KEY).count()
    hot_keys, hot_key_count = materialise_and_aggregate(
        key_counts.filter(F.col("count") > FLOOD_MESSAGES).drop("count"), F.count("*")
    )
    regular_messages = (
        salted_join(earlier, hot_keys, _BLOCK_USER_KEY, "left_anti")
        if hot_key_count
        else earlier
    )
    pairs = tiled_join(later, regular_messages, _BLOCK_KEY).withColumn(
        "alike", F.lit(1)
    )
    if not hot_key_count:
        return pairs

    hot_key_matches = materialise(
        tiled_join(later, hot_keys, _BLOCK_KEY)
        .filter(F.col("user_id") != F.col("other_user_id"))
        .groupBy(*later.columns, "other_user_id")
        .agg(F.count("*").alias("alike"))
    )
    hot_key_messages = salted_join(earlier, hot_keys, _BLOCK_USER_KEY, "left_semi")
    return pairs.unionByName(
        tiled_join(hot_key_matches, hot_key_messages, _BLOCK_USER_KEY)
    )


def query_user_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who were within 100 m and ten minutes of each other."""
    inputs = Inputs(spark, data_dir)
    return find_user_encounters(inputs.events, inputs.messages)

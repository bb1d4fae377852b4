"""Contact graph analytics: user influence, degrees of separation and zone inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.concurrency import run_concurrently
from zonetrail.operators.events import PAIR_KEY, direct_messages, find_mutual_contacts
from zonetrail.operators.graph import (
    page_rank,
    propagate_seed_labels,
    build_undirected_edges,
)
from zonetrail.operators.separation import compute_hop_distances
from zonetrail.operators.zoning import get_latest_zones
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.friends import find_friend_pairs, get_last_positions
from zonetrail.sources.scratch import materialise


def compute_user_influence(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank and in/out degree over distinct sender-recipient edges."""
    edges = (
        direct_messages(events)
        .select("user_id", "message_to")
        .distinct()
        .toDF("src", "dst")
    )
    ranked = page_rank(edges, iterations, damping).withColumnRenamed("id", "user_id")
    return ranked.select("user_id", "score", "in_degree", "out_degree")


def compute_suggestion_separation(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the hop distance, up to four, for each suggested friend pair (lower id first)."""
    suggestions, edges = run_concurrently(
        events.sparkSession,
        lambda: materialise(
            find_friend_pairs(events, get_last_positions(messages)).select(*PAIR_KEY)
        ),
        lambda: build_undirected_edges(find_mutual_contacts(events)),
    )
    return compute_hop_distances(suggestions, edges)


def infer_user_zones(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Infer zones for users with no geolocated message by a vote of their mutual contacts.

    Inferred zones propagate in later rounds. ``round_no`` is the hop distance to the nearest user
    with an observed zone.
    """
    known_zones = (
        get_latest_zones(messages).select("user_id", "zone_id").toDF("id", "label")
    )
    edges, seeds = run_concurrently(
        events.sparkSession,
        lambda: build_undirected_edges(find_mutual_contacts(events)),
        lambda: materialise(known_zones),
    )
    return propagate_seed_labels(edges, seeds).select(
        F.col("id").alias("user_id"),
        F.col("label").alias("zone_id"),
        F.col("wave").alias("round_no"),
        "votes",
    )


def query_user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank score in the direct-message graph."""
    return compute_user_influence(Inputs(spark, data_dir).events)


def query_suggestion_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each suggested friend pair is already connected within four hops."""
    inputs = Inputs(spark, data_dir)
    return compute_suggestion_separation(inputs.events, inputs.messages)


def query_zone_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zones inferred from contacts for users with no location data."""
    inputs = Inputs(spark, data_dir)
    return infer_user_zones(inputs.events, inputs.brief_messages)

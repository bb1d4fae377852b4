"""Find users with similar channel subscriptions by Jaccard similarity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.operators.events import PAIR_KEY, subscriptions
from zonetrail.operators.sequences import with_running_sum
from zonetrail.operators.skew import salted_join, tiled_join
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import materialise


def similar_subscribers(
    events: DataFrame, min_jaccard: float = 0.5, min_shared: int = 2
) -> DataFrame:
    """Return all user pairs, lower id first, whose channel sets meet both similarity thresholds.

    Uses prefix filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007).
    With each user's channels sorted by ascending frequency, similar users must share a channel in
    their prefixes, so only the prefixes are joined. Popular channels sort last, which keeps them
    out of candidate generation without losing any qualifying pair.
    """
    user_channels = materialise(subscriptions(events))
    ranked = materialise(_rank_by_rarity(user_channels))

    def select_prefix(overlap_ratio: float) -> DataFrame:
        min_overlap = F.greatest(
            _ceil_with_tolerance(F.col("size") * overlap_ratio), F.lit(min_shared)
        )
        prefix = ranked.filter(F.col("place") <= F.col("size") - min_overlap + 1)
        return prefix.select("channel_id", "user_id", "size")

    # The smaller set in a pair needs a higher overlap ratio, so its prefix can be shorter.
    smaller = select_prefix(2 * min_jaccard / (1 + min_jaccard))
    larger = select_prefix(min_jaccard).withColumnsRenamed(
        {"user_id": "other_id", "size": "other_size"}
    )
    size = F.col("size")
    other_size = F.col("other_size")
    candidates = materialise(
        tiled_join(smaller, larger, ["channel_id"])
        .filter(
            size.between(_ceil_with_tolerance(other_size * min_jaccard), other_size)
        )
        .filter((size < other_size) | (F.col("user_id") < F.col("other_id")))
        .select("user_id", "other_id", (size + other_size).alias("sizes"))
        .distinct()
    )
    overlap = F.col("shared_channels")
    ordered_ids = F.least("user_id", "other_id"), F.greatest("user_id", "other_id")
    return (
        tiled_join(candidates, user_channels, ["user_id"])
        .join(
            user_channels.toDF("other_id", "channel_id"),
            ["other_id", "channel_id"],
            "left_semi",
        )
        .groupBy(
            *(user_id.alias(name) for user_id, name in zip(ordered_ids, PAIR_KEY)),
            "sizes"
        )
        .agg(F.count("*").alias("shared_channels"))
        .select(
            *PAIR_KEY, overlap, (overlap / (F.col("sizes") - overlap)).alias("jaccard")
        )
        .filter((overlap >= min_shared) & (F.col("jaccard") >= min_jaccard))
    )


def _rank_by_rarity(user_channels: DataFrame) -> DataFrame:
    """Add each user's channel count (``size``) and a 1-based, rarest-first rank (``place``)."""
    subscriber_counts = user_channels.groupBy("channel_id").agg(
        F.count("*").alias("tier")
    )
    set_sizes = user_channels.groupBy("user_id").agg(F.count("*").alias("size"))
    with_counts = salted_join(user_channels, subscriber_counts, ["channel_id"])
    with_sizes = salted_join(
        with_counts, set_sizes, ["user_id"], weigh_by=user_channels
    )
    return with_running_sum(
        with_sizes, "place", F.lit(1), "user_id", ["tier", "channel_id"]
    )


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up to an integer, with a tolerance for floating-point error."""
    return F.ceil(value - 1e-6)


def query_approx_similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with at least two shared channels and Jaccard similarity of at least 0.5."""
    return similar_subscribers(Inputs(spark, data_dir).events)

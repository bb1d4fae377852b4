"""Lookups for a given set of user pairs that avoid generating any other pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.operators.skew import salted_join, tiled_join
from zonetrail.sources.scratch import materialise


def join_pair_users(
    pairs: DataFrame, users: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each pair to its two rows in ``users``, added as ``left`` and ``right`` structs."""
    joined = pairs
    for side in ("left", "right"):
        join_key = f"user_{side}"
        lookup = users.select(
            F.col("user_id").alias(join_key), F.struct("*").alias(side)
        )
        joined = salted_join(joined, lookup, [join_key], how, weigh_by=pairs)
    return joined.select(*pairs.columns, "left", "right")


def find_shared_items(
    pairs: DataFrame, user_items: DataFrame, item_col: str
) -> DataFrame:
    """Return one row per pair and item that both users have in ``user_items``.

    ``user_items`` must be distinct on ``user_id`` and ``item_col``. The smaller item set is looked
    up in the larger, so the cost of a pair is bounded by its smaller set even if it includes a hub.
    """
    lookup = user_items.select("user_id", item_col).toDF("other_user", item_col)
    candidates = expand_smaller_item_set(pairs, user_items, item_col)
    return candidates.join(lookup, lookup.columns, "left_semi").select(
        *pairs.columns, item_col
    )


def expand_smaller_item_set(
    pairs: DataFrame, user_items: DataFrame, item_col: str
) -> DataFrame:
    """Expand each pair to one row per item in its smaller set; ``other_user`` has the larger."""
    items = materialise(user_items.select("user_id", item_col))
    item_counts = items.groupBy("user_id").agg(F.count("*").alias("size"))
    sort_keys = [
        F.struct(f"{side}.size", f"{side}.user_id") for side in ("left", "right")
    ]
    oriented_pairs = materialise(
        join_pair_users(pairs, item_counts).select(
            *pairs.columns,
            F.least(*sort_keys)["user_id"].alias("user_id"),
            F.greatest(*sort_keys)["user_id"].alias("other_user"),
        )
    )
    return tiled_join(oriented_pairs, items, ["user_id"]).select(
        *pairs.columns, "other_user", item_col
    )

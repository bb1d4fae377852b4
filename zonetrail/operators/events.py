"""Event log flattening and extraction of user relationships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetrail.functions.events import (
    MESSAGE,
    SUBSCRIPTION,
    actor,
    event_time,
    has_type,
)
from zonetrail.functions.geo import is_valid_position

PAIR_KEY = ["user_left", "user_right"]


def normalise_events(raw_events: DataFrame) -> DataFrame:
    """Flatten each log row, deriving a single actor (``user_id``) and timestamp (``ts``).

    Both coordinates are set to null if the position is invalid. No rows are dropped.
    """
    has_valid_position = is_valid_position("lat", "lon")
    return raw_events.select(
        "date",
        "event_type",
        actor().alias("user_id"),
        event_time().alias("ts"),
        "event.message_id",
        "event.message_to",
        "event.message_channel_to",
        "event.subscription_channel",
        F.when(has_valid_position, F.col("lat")).alias("lat"),
        F.when(has_valid_position, F.col("lon")).alias("lon"),
        "event.message_ts",
    )


def subscriptions(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``channel_id`` pairs from subscription events."""
    return (
        events.filter(has_type(SUBSCRIPTION))
        .select("user_id", F.col("subscription_channel").alias("channel_id"))
        .filter(F.isnotnull("user_id") & F.isnotnull("channel_id"))
        .distinct()
    )


def direct_messages(events: DataFrame) -> DataFrame:
    """Return messages from one user to another, even if id, timestamp or position is null."""
    return events.filter(has_type(MESSAGE) & (F.col("user_id") != F.col("message_to")))


def get_direct_messages_by_pair(events: DataFrame) -> DataFrame:
    """Return direct messages with their pair key (lower id first) and a ``left_wrote`` flag."""
    return direct_messages(events).withColumns(
        {
            "user_left": F.least("user_id", "message_to"),
            "user_right": F.greatest("user_id", "message_to"),
            "left_wrote": F.col("user_id") < F.col("message_to"),
        }
    )


def contacts(events: DataFrame) -> DataFrame:
    """Return distinct user pairs, lower id first, with a direct message in either direction."""
    return get_direct_messages_by_pair(events).select(*PAIR_KEY).distinct()


def find_mutual_contacts(events: DataFrame) -> DataFrame:
    """Return distinct user pairs, lower id first, with direct messages in both directions."""
    return (
        get_direct_messages_by_pair(events)
        .groupBy(*PAIR_KEY)
        .agg((F.min("left_wrote") != F.max("left_wrote")).alias("mutual"))
        .filter("mutual")
        .select(*PAIR_KEY)
    )


def is_canonical_pair() -> Column:
    """Return a predicate for pairs with the lower id first, which also excludes self-pairs."""
    return F.col("user_left") < F.col("user_right")


def symmetrise_pairs(
    pairs: DataFrame, left: str = "user_left", right: str = "user_right"
) -> DataFrame:
    """Return each pair in both directions, in a single pass over the input."""
    swapped = F.struct(F.col(right).alias(left), F.col(left).alias(right))
    other_columns = [name for name in pairs.columns if name not in (left, right)]
    return pairs.select(
        F.inline(F.array(F.struct(left, right), swapped)), *other_columns
    )

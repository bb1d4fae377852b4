"""Column expressions that derive fields from the raw, nested event log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonetrail.sources.schemas import EVENT_FIELDS

MESSAGE = "message"
REACTION = "reaction"
SUBSCRIPTION = "subscription"
KNOWN_TYPES = (MESSAGE, REACTION, SUBSCRIPTION)


def has_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches a given type; null if the type is null."""
    return F.col("event_type").isin(*event_types)


def actor() -> Column:
    """Return the acting user's ID, whose source field depends on the event type."""
    return (
        F.when(has_type(REACTION), F.col("event.reaction_from"))
        .when(has_type(SUBSCRIPTION), F.col("event.user"))
        .otherwise(F.col("event.message_from"))
    )


def event_time() -> Column:
    """Return UTC time: ``datetime`` for posts, reactions and subscriptions, else ``message_ts``."""
    is_post = has_type(MESSAGE) & F.isnotnull("event.message_channel_to")
    is_public = is_post | has_type(REACTION, SUBSCRIPTION)
    return F.when(is_public, F.col("event.datetime")).otherwise(
        F.col("event.message_ts")
    )


def event_key() -> Column:
    """Return the deduplication key: a SHA-256 hash of every field except the partition date.

    Comparing 32-byte hashes keeps message bodies out of deduplication shuffles. Strings are
    length-prefixed, so different rows never serialise to the same value.
    """
    # Adding zero normalises -0.0 to 0.0.
    values = [F.col("lat") + 0.0, F.col("lon") + 0.0]
    values += [F.col(f"event.{name}") for name in EVENT_FIELDS if name != "message"]
    for string_col in ("event_type", "event.message"):
        values += [F.octet_length(string_col), F.col(string_col)]
    serialised = (F.coalesce(value.cast("string"), F.lit("")) for value in values)
    return F.unhex(F.sha2(F.concat_ws("|", *serialised), 256))

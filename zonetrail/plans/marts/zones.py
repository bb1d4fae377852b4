"""Zone mart: weekly and monthly messages, reactions, subscriptions and new users per zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetrail.functions.clock import month_of, week_of
from zonetrail.functions.columns import ColumnOrName
from zonetrail.functions.events import KNOWN_TYPES, MESSAGE, has_type
from zonetrail.operators.zoning import observation_struct

# The mart's grain: one cell per month, week and zone. Null is a valid value in all three columns.
CELL_KEY = ("month", "week", "zone_id")
MEASURES = (*KNOWN_TYPES, "user")
ZONE_MART_COUNT_COLUMNS = tuple(
    f"{period}_{name}" for period in ("week", "month") for name in MEASURES
)


def zone_mart(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one row per ``CELL_KEY`` that has a geolocated message or an event of another type.

    A message is attributed to its own zone, and any other event to the zone of its actor's latest
    message. A user counts as new at their first event, provided that it is a message.

    Events are pre-aggregated per user and cell before being partitioned by user alone. This reduces
    skewed keys (very active accounts and null actors) to a few rows each and avoids a join.
    """
    message_events = messages.select("user_id", "ts", "message_id", "zone_id")
    other_events = events.filter(~has_type(MESSAGE)).select(
        "user_id", "ts", "event_type"
    )
    is_message = has_type(MESSAGE)
    user_counts = (
        message_events.withColumn("event_type", F.lit(MESSAGE))
        .unionByName(other_events, allowMissingColumns=True)
        .groupBy("user_id", *period_columns("ts"), "zone_id")
        .agg(
            *(F.count_if(has_type(name)).alias(name) for name in KNOWN_TYPES),
            F.min(F.when(is_message, observation_struct())).alias("first_message"),
            F.max(F.when(is_message, observation_struct())).alias("last_message"),
            F.min(F.when(~is_message, F.struct("ts"))).alias("first_other"),
        )
    )
    user_window = Window.partitionBy("user_id")
    has_user_id = F.isnotnull("user_id")
    first_message = F.min("first_message").over(user_window)
    is_new_user = (F.col("first_message") == first_message) & is_first_event_message(
        first_message, F.min("first_other").over(user_window)
    )
    latest_zone = F.when(
        has_user_id, F.max("last_message").over(user_window)["zone_id"]
    )
    cell_counts = (
        user_counts.select(
            "month",
            "week",
            F.coalesce("zone_id", latest_zone).alias("zone_id"),
            *KNOWN_TYPES,
            F.when(has_user_id & is_new_user, 1).otherwise(0).alias("user"),
        )
        .groupBy(*CELL_KEY)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )
    return with_period_totals(cell_counts).select(*CELL_KEY, *ZONE_MART_COUNT_COLUMNS)


def period_columns(ts: ColumnOrName) -> list[Column]:
    """Return ``month`` and ``week`` columns with ``ts`` truncated to the start of each period."""
    return [
        month_of(ts).cast("timestamp_ntz").alias("month"),
        week_of(ts).cast("timestamp_ntz").alias("week"),
    ]


def is_first_event_message(first_message: Column, first_other: Column) -> Column:
    """Return whether a user's first event is a message.

    The arguments are the user's first message and first non-message event, as structs with a ``ts``
    field. Null timestamps sort first, and ties go to the message.
    """
    is_message_first = F.struct(first_message["ts"].alias("ts")) <= first_other
    return first_message.isNotNull() & (first_other.isNull() | is_message_first)


def with_period_totals(cell_counts: DataFrame) -> DataFrame:
    """Add weekly and monthly totals of ``MEASURES`` per zone.

    A week that spans two months has two rows, and both carry the totals for the full week.
    """
    totals = {
        f"{period}_{name}": F.sum(name).over(Window.partitionBy("zone_id", period))
        for period in ("week", "month")
        for name in MEASURES
    }
    return cell_counts.repartition("zone_id").withColumns(totals)

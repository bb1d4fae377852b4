"""Assign events to zones. A zone is the area nearest to one city in the city list."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetrail.functions.clock import local_time, usable_time_zone
from zonetrail.functions.columns import nulls_last_sort_fields
from zonetrail.functions.events import MESSAGE, has_type
from zonetrail.functions.geo import is_valid_position
from zonetrail.operators.nearest import SiteIndex
from zonetrail.operators.sequences import with_previous
from zonetrail.operators.skew import salted_join

TIMELINE_ORDER = ("ts", "message_id")

# Non-key columns of a located message, in deduplication sort order.
SLIM_VALUE_COLUMNS = ("distance_km", "zone_id", "ts", "user_id")
MESSAGE_VALUE_COLUMNS = (
    *SLIM_VALUE_COLUMNS,
    "message_to",
    "message_channel_to",
    "lat",
    "lon",
    "message_ts",
)
_NON_NULL_COLUMNS = ("distance_km", "zone_id", "lat", "lon")


class ZoneMap:
    """City lookup that is validated and sized once, and broadcast only if small enough."""

    def __init__(self, cities: DataFrame):
        self.cities = cities
        is_valid = (
            F.isnotnull("id") & F.isnotnull("city") & is_valid_position("lat", "lng")
        )
        error_message = F.concat(
            F.lit("unusable row in the city list: "), F.to_json(F.struct("*"))
        )
        validated_id = F.when(is_valid, F.col("id")).otherwise(
            F.raise_error(error_message)
        )
        self._index = SiteIndex(cities.withColumn("id", validated_id))

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the nearest city's ``zone_id`` and ``distance_km``. Needs valid ``lat``, ``lon``."""
        return self._index.with_nearest(points, "_city").select(
            *points.columns, F.col("_city.id").alias("zone_id"), "_city.distance_km"
        )

    def with_runner_up(self, points: DataFrame) -> DataFrame:
        """Add ``runner_up_km``, the distance to the second-nearest city, or null if none exists."""
        return self._index.with_nearest(points, "_city", rank=2).select(
            *points.columns, F.col("_city.distance_km").alias("runner_up_km")
        )

    def describe(self, df: DataFrame, *columns: str | Column) -> DataFrame:
        """Join the given city columns on ``zone_id``, replacing any columns with the same name."""
        city_lookup = self.cities.select(F.col("id").alias("zone_id"), *columns)
        df = df.drop(*city_lookup.columns[1:])
        if self._index.fits_broadcast:
            return df.join(F.broadcast(city_lookup), "zone_id", "left")
        return salted_join(df, city_lookup, ["zone_id"], "left")

    def with_local_time(self, df: DataFrame, *columns: str) -> DataFrame:
        """Like ``describe``, but also add ``ts`` as ``local_time`` (null for unknown time zones)."""
        return (
            self.describe(df, *columns, usable_time_zone("timezone").alias("_clock"))
            .withColumn("local_time", local_time("ts", F.col("_clock")))
            .drop("_clock")
        )


def located_messages(
    events: DataFrame, zones: ZoneMap, value_cols: Sequence[str] = MESSAGE_VALUE_COLUMNS
) -> DataFrame:
    """Assign messages to their nearest city and deduplicate by id. All marts share this table.

    Jobs that need only the sender, time and zone can pass ``SLIM_VALUE_COLUMNS``. This gives the
    same values for those columns and nearly halves the row width of the job's largest shuffle.
    """
    return (
        zones.locate(filter_locatable_messages(events))
        .groupBy("message_id")
        .agg(F.min(dedup_sort_key(value_cols)).alias("best"))
        .select("message_id", *(f"best.{name}" for name in value_cols))
    )


def filter_locatable_messages(events: DataFrame) -> DataFrame:
    """Keep message events that have an id and valid coordinates."""
    return events.filter(
        has_type(MESSAGE) & F.isnotnull("message_id") & F.isnotnull("lat")
    )


def dedup_sort_key(value_cols: Sequence[str] = MESSAGE_VALUE_COLUMNS) -> Column:
    """Build a struct of ``value_cols`` whose minimum selects the duplicate message to keep.

    The record closest to its city is kept. The remaining fields are deterministic tie-breakers.
    """
    fields = (
        [F.col(name)] if name in _NON_NULL_COLUMNS else nulls_last_sort_fields(name)
        for name in value_cols
    )
    return F.struct(*chain.from_iterable(fields))


def observation_struct() -> Column:
    """Build a struct for a located message that sorts by timestamp (nulls first), then by id."""
    return F.struct("ts", "message_id", "zone_id")


def get_latest_zones(messages: DataFrame) -> DataFrame:
    """Return the ``ts``, ``message_id`` and ``zone_id`` of each user's latest located message."""
    return (
        messages.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.max(observation_struct()).alias("latest"))
        .select("user_id", "latest.*")
    )


def filter_timeline_rows(messages: DataFrame) -> DataFrame:
    """Keep rows with the non-null ``user_id`` and ``ts`` required for a user timeline."""
    return messages.filter(F.isnotnull("user_id") & F.isnotnull("ts"))


def with_previous_message(messages: DataFrame, *lag_cols: str) -> DataFrame:
    """Add ``previous`` to timeline rows: ``lag_cols`` of the sender's prior message, or null."""
    return with_previous(
        filter_timeline_rows(messages), "user_id", TIMELINE_ORDER, lag_cols
    )

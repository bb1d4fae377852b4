"""The located messages table, updated incrementally from event batches and city lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.operators.zoning import (
    SLIM_VALUE_COLUMNS,
    ZoneMap,
    dedup_sort_key,
    filter_locatable_messages,
)
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.lake.city_file import get_accepted_cities, validate_city_lines
from zonetrail.sources.schemas import CITY_LIST_SCHEMA
from zonetrail.sources.scratch import materialise, new_scratch_path
from zonetrail.sources.stored_table import VersionedTable

_SCHEMA = """
    message_id long, user_id long, ts timestamp_ntz, message_to long, message_channel_to long,
    lat double, lon double, zone_id long, city string, distance_km double, message_ts timestamp_ntz
"""
_SLIM_SCHEMA = (
    "message_id long, user_id long, ts timestamp_ntz, zone_id long, distance_km double"
)

# An update is reported if it changes any of these columns.
_MESSAGE_COLUMNS = ("user_id", "ts", "message_to", "message_channel_to", "lat", "lon")
_ZONE_COLUMNS = ("zone_id", "city", "distance_km")


class StoredMessages:
    """Maintains deduplicated messages with their nearest city, and the ``cities`` table.

    The first batch stores the city list from ``zones``. Once ``rezone`` has updated it, the
    stored list takes precedence over the ``zones`` argument.
    """

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap | None = None):
        self.table = VersionedTable(
            spark, f"{root}/located_messages", _SCHEMA, ["message_id"]
        )
        self.cities = VersionedTable(
            spark, f"{root}/cities", CITY_LIST_SCHEMA.toDDL(), ["id"]
        )
        if zones is None and not self.cities.has(0):
            raise ValueError(f"{root} holds no located messages yet")
        self._zones = (
            ZoneMap(self.cities.read())
            if zones is None or self.cities.has(1)
            else zones
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Locate and upsert the batch's messages. Stored messages are not located again."""
        if not self.cities.has(0):
            self.cities.append(0, self._zones.cities)
        located = self._zones.describe(
            self._zones.locate(filter_locatable_messages(events)), "city"
        )
        dedup_agg = F.min(dedup_sort_key().withField("city", F.col("city")))
        self.table.upsert(batch_id, located, dedup_agg)

    def rezone(self, city_lines: DataFrame, batch_id: int) -> DataFrame:
        """Apply a new version of the city file and return its per-line validation report.

        Valid lines are upserted by id, so stored cities with missing or invalid lines are retained.
        Every message is then reassigned to its nearest city under a dedicated batch id.
        Deduplication is not rerun.
        """
        report = materialise(validate_city_lines(city_lines))
        current_cities = self.cities.read()
        incoming_cities = get_accepted_cities(report)
        merged_cities = materialise(
            current_cities.join(incoming_cities, "id", "left_anti").unionByName(
                incoming_cities
            )
        )
        zones = ZoneMap(merged_cities)
        stored_messages = self.table.read(batch_id - 1).select(
            "lat", "lon", F.struct("*").alias("was")
        )
        rezoned = zones.describe(zones.locate(stored_messages), "city")
        updates = rezoned.select("was.*", F.struct(*_ZONE_COLUMNS).alias("now"))
        self.table.update(
            batch_id, updates, {name: F.col("now")[name] for name in _ZONE_COLUMNS}
        )
        self.cities.revise(self.cities.latest() + 1, current_cities, merged_cities)
        self._zones = zones
        return report

    def read(self) -> DataFrame:
        """Return the messages as of the latest batch."""
        return self.table.read()

    def upserted(self, batch_id: int) -> DataFrame:
        """Return the messages inserted or updated by a batch, with their new values."""
        old, new = (
            F.struct(*(f"{side}.{name}" for name in _MESSAGE_COLUMNS))
            for side in ("old", "new")
        )
        changed = self.table.changes(batch_id).filter(old != new)
        return changed.select(
            "message_id",
            "change",
            "new.user_id",
            "new.ts",
            "new.zone_id",
            "new.distance_km",
        )

    def moved(self, batch_id: int) -> DataFrame:
        """Return the messages whose zone changed in a batch."""
        return (
            self.table.changes(batch_id)
            .filter(F.col("old.zone_id") != F.col("new.zone_id"))
            .select(
                "message_id",
                F.col("old.zone_id").alias("old_zone_id"),
                F.col("new.zone_id").alias("new_zone_id"),
                F.col("new.city").alias("new_city"),
                "new.distance_km",
            )
        )


class StoredSlimMessages:
    """Like ``StoredMessages``, but with only the columns that the user and zone marts need."""

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        self.table = VersionedTable(
            spark, f"{root}/brief_messages", _SLIM_SCHEMA, ["message_id"]
        )
        self._zones = zones

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Locate and upsert the batch's messages."""
        located = self._zones.locate(filter_locatable_messages(events))
        self.table.upsert(batch_id, located, F.min(dedup_sort_key(SLIM_VALUE_COLUMNS)))


def query_located_message_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log's located messages, upsert the new ones and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    messages = StoredMessages(spark, new_scratch_path(spark, "store"), inputs.zones)
    messages.apply(inputs.events, 0)
    messages.apply(inputs.new_events, 1)
    return messages.upserted(1)


def query_message_rezoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updated city file and return the stored messages whose zone changed."""
    inputs = Inputs(spark, data_dir)
    messages = StoredMessages(spark, new_scratch_path(spark, "store"), inputs.zones)
    messages.apply(inputs.events, 0)
    messages.rezone(inputs.city_lines, 1)
    return messages.moved(1)

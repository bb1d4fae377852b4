"""Streaming jobs that ingest and persist individual events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.concurrency import run_concurrently
from zonetrail.functions.events import actor
from zonetrail.functions.geo import is_valid_position
from zonetrail.operators.events import normalise_events
from zonetrail.operators.zoning import ZoneMap
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.lake.event_lake import BY_DAY, EventLake
from zonetrail.sources.schemas import EVENT_LOG_SCHEMA
from zonetrail.sources.scratch import new_scratch_path
from zonetrail.sources.stored_table import VersionedTable
from zonetrail.streaming.job import StreamJob

_TAGGED_EVENTS_SCHEMA = """
    event_type string, message_id long, user_id long, ts timestamp_ntz, zone_id long,
    distance_km double, local_time timestamp_ntz
"""


class EventIngest(StreamJob):
    """Writes full, deduplicated event records to a lake partitioned by event date.

    Duplicates land in the same partition regardless of arrival time, so the lake itself serves as
    the deduplication state, and a batch reads only the keys of the partitions it affects.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.lake = EventLake(spark, f"{root}/events", BY_DAY)

    def prepare(self, raw_events: DataFrame) -> DataFrame:
        return raw_events

    def apply(self, events: DataFrame, batch_id: int) -> None:
        self.lake.merge(events)

    def result(self) -> DataFrame:
        """Return event and distinct actor counts per day and event type."""
        return (
            self.lake.read()
            .groupBy("day", "event_type")
            .agg(
                F.count("*").alias("events"), F.count_distinct(actor()).alias("actors")
            )
        )


class CityTagging(StreamJob):
    """Enriches events with nearest city and local time, quarantining rows with no valid position."""

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        super().__init__(spark, root)
        self.tagged = VersionedTable(spark, f"{root}/tagged", _TAGGED_EVENTS_SCHEMA)
        self.quarantine = VersionedTable(
            spark, f"{root}/quarantine", EVENT_LOG_SCHEMA.toDDL()
        )
        self._zones = zones

    def prepare(self, raw_events: DataFrame) -> DataFrame:
        return raw_events

    def apply(self, events: DataFrame, batch_id: int) -> None:
        has_position = is_valid_position("lat", "lon")
        located_events = self._zones.locate(
            normalise_events(events.filter(has_position))
        )
        run_concurrently(
            self.spark,
            lambda: self.tagged.append(
                batch_id, self._zones.with_local_time(located_events)
            ),
            lambda: self.quarantine.append(batch_id, events.filter(~has_position)),
        )

    def result(self) -> DataFrame:
        return self.tagged.read()


def query_stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a deduplicated lake and return counts per day and event type."""
    job = EventIngest(spark, new_scratch_path(spark, "stream"))
    return job.replay(Inputs(spark, data_dir).log_path)


def query_stream_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and tag each event with its nearest city and local time."""
    inputs = Inputs(spark, data_dir)
    return CityTagging(spark, new_scratch_path(spark, "stream"), inputs.zones).replay(
        inputs.log_path
    )

"""Streaming jobs that track user positions and zone changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.clock import week_of
from zonetrail.operators.frames import matching
from zonetrail.operators.sequences import with_previous
from zonetrail.operators.zoning import (
    ZoneMap,
    filter_locatable_messages,
    observation_struct,
    filter_timeline_rows,
)
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.friends import extract_position_reports
from zonetrail.sources.scratch import new_scratch_path
from zonetrail.sources.stored_table import VersionedTable
from zonetrail.streaming.job import StreamJob

_POSITIONS_SCHEMA = """
    user_id long, message_id long, act_lat double, act_lng double, zone_id long,
    act_ts timestamp_ntz, distance_km double
"""

_SORT_COLUMNS = ["ts", "message_id", "zone_id"]
_OBSERVATION_SCHEMA = "user_id long, ts timestamp_ntz, message_id long, zone_id long"
_CHANGES_SCHEMA = f"{_OBSERVATION_SCHEMA}, previous_zone_id long, previous_ts timestamp_ntz, week date"


class LivePositions(StreamJob):
    """Tracks each user's last known position. Each copy of a direct message is a separate report."""

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        super().__init__(spark, root)
        self.positions = VersionedTable(
            spark, f"{root}/positions", _POSITIONS_SCHEMA, ["user_id"]
        )
        self._zones = zones

    def prepare(self, raw_events: DataFrame) -> DataFrame:
        return filter_locatable_messages(super().prepare(raw_events)).filter(
            F.isnotnull("message_to")
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        # Break ties between duplicates of a message by lowest distance, then latitude, then longitude.
        tiebreakers = (-F.col(name) for name in ("distance_km", "act_lat", "act_lng"))
        sort_key = F.struct("act_ts", "message_id", *tiebreakers)
        latest_position = F.max_by(F.struct(*self.positions.columns), sort_key)
        self.positions.upsert(
            batch_id,
            extract_position_reports(self._zones.locate(events)),
            latest_position,
        )

    def result(self) -> DataFrame:
        return self.positions.read().drop("distance_km")


class CityChanges(StreamJob):
    """Records each user's first observation and every subsequent zone change.

    For each user, a batch re-reads only the weeks with new observations. The user's other weeks are
    represented by their first and last observations, which is enough to detect changes across week
    boundaries. Those changes are stored separately, in the null ``week`` partition.
    """

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        super().__init__(spark, root)
        weekly_schema = f"{_OBSERVATION_SCHEMA}, week date"
        self.changes = VersionedTable(
            spark,
            f"{root}/city_changes",
            _CHANGES_SCHEMA,
            ["user_id", *_SORT_COLUMNS],
            folders=["week"],
        )
        self._sightings = VersionedTable(
            spark, f"{root}/sightings", weekly_schema, folders=["week"]
        )
        self._week_edges = VersionedTable(
            spark, f"{root}/week_edges", weekly_schema, bucket_by=["user_id"]
        )
        self._zones = zones

    def prepare(self, raw_events: DataFrame) -> DataFrame:
        messages = filter_timeline_rows(
            filter_locatable_messages(super().prepare(raw_events))
        )
        return messages.select("user_id", "ts", "message_id", "lat", "lon")

    def apply(self, events: DataFrame, batch_id: int) -> None:
        user_week_key = ["user_id", "week"]
        self._sightings.append(
            batch_id, self._zones.locate(events).withColumn("week", week_of("ts"))
        )
        self._week_edges.append(
            batch_id,
            self._sightings.added(batch_id)
            .groupBy(*user_week_key)
            .agg(
                F.array_distinct(
                    F.array(F.min(observation_struct()), F.max(observation_struct()))
                ).alias("edges")
            )
            .select(*user_week_key, F.inline("edges")),
        )
        new_week_bounds = self._week_edges.added(batch_id)
        timeline = (
            self._sightings.added(batch_id)
            .unionByName(
                self._sightings.lookup(new_week_bounds, user_week_key, batch_id - 1)
            )
            .unionByName(
                self._week_edges.lookup(new_week_bounds, ["user_id"], batch_id - 1)
            )
        )
        partition_week = F.when(week_of("previous.ts") == week_of("ts"), week_of("ts"))
        recomputed_changes = (
            with_previous(
                timeline.distinct(), "user_id", _SORT_COLUMNS, ["zone_id", "ts"]
            )
            .filter(~F.col("zone_id").eqNullSafe(F.col("previous.zone_id")))
            .select(
                "user_id",
                *_SORT_COLUMNS,
                "previous.zone_id",
                "previous.ts",
                partition_week,
            )
            .toDF(*self.changes.columns)
        )
        affected_weeks = new_week_bounds.withColumn(
            "week", F.explode(F.array("week", F.lit(None)))
        )
        stored_changes = self.changes.lookup(
            affected_weeks, user_week_key, batch_id - 1
        )
        self.changes.revise(
            batch_id,
            stored_changes,
            matching(recomputed_changes, affected_weeks, user_week_key),
        )

    def result(self) -> DataFrame:
        return self.changes.read().drop("week")


def query_stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table of each user's last known position."""
    inputs = Inputs(spark, data_dir)
    job = LivePositions(spark, new_scratch_path(spark, "stream"), inputs.zones)
    return job.replay(inputs.log_path)


def query_stream_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table of each user's first observation and zone changes."""
    inputs = Inputs(spark, data_dir)
    return CityChanges(spark, new_scratch_path(spark, "stream"), inputs.zones).replay(
        inputs.log_path
    )

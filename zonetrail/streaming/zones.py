"""Streaming aggregations per zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.concurrency import run_concurrently
from zonetrail.functions.clock import day_of, hour_of, week_of
from zonetrail.operators.frames import build_date_pruning_filter
from zonetrail.operators.zoning import ZoneMap, filter_locatable_messages
from zonetrail.plans.incremental.zones import StoredZoneMart
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import new_scratch_path
from zonetrail.sources.stored_table import VersionedTable
from zonetrail.streaming.job import StreamJob

# A row is late if its log date is more than this many days after its event date.
ALLOWED_DELAY_DAYS = 3

_HOUR_ZONE_KEY = ["hour_start", "zone_id", "week"]
_COUNT_COLUMNS = ("messages", "senders", "late_rows")
_HOURLY_COUNTS_SCHEMA = """
    hour_start timestamp_ntz, zone_id long, messages long, senders long, late_rows long, week date
"""
_COUNTED_IDS_SCHEMA = (
    "hour_start timestamp_ntz, zone_id long, counts_in string, id long, week date"
)
_LATE_ROWS_SCHEMA = """
    date date, user_id long, ts timestamp_ntz, message_id long, message_to long,
    message_channel_to long, lat double, lon double, hour_start timestamp_ntz, zone_id long,
    week date
"""


class HourlyZoneCounts(StreamJob):
    """Counts distinct messages and senders per hour and zone, routing late rows to ``late_rows``.

    The counts and previously counted IDs are partitioned by week. Each batch deduplicates its IDs
    against the partitions it affects, stores the new ones and increments the counts for those only.
    """

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        super().__init__(spark, root)
        self.counts = VersionedTable(
            spark,
            f"{root}/hourly_counts",
            _HOURLY_COUNTS_SCHEMA,
            _HOUR_ZONE_KEY,
            folders=["week"],
        )
        self.late_rows = VersionedTable(spark, f"{root}/late_rows", _LATE_ROWS_SCHEMA)
        self._counted = VersionedTable(
            spark, f"{root}/counted_ids", _COUNTED_IDS_SCHEMA, folders=["week"]
        )
        self._zones = zones

    def prepare(self, raw_events: DataFrame) -> DataFrame:
        return filter_locatable_messages(super().prepare(raw_events)).filter(
            F.isnotnull("ts")
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        is_late = F.datediff("date", day_of("ts")) > ALLOWED_DELAY_DAYS
        events = events.withColumns(
            {"hour_start": hour_of("ts"), "week": week_of("ts")}
        )
        run_concurrently(
            self.spark,
            lambda: self.late_rows.append(
                batch_id, self._zones.locate(events.filter(is_late))
            ),
            lambda: self._store_new_ids(events.filter(~is_late), batch_id),
        )
        new_late_rows = self.late_rows.added(batch_id).select(
            *_HOUR_ZONE_KEY, F.lit("late_rows").alias("counts_in")
        )
        increments = (
            self._counted.added(batch_id)
            .select(*new_late_rows.columns)
            .unionByName(new_late_rows)
            .withColumns(
                {
                    name: (F.col("counts_in") == name).cast("long")
                    for name in _COUNT_COLUMNS
                }
            )
        )
        self.counts.upsert(
            batch_id,
            increments,
            F.struct(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)),
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("week")

    def _store_new_ids(self, events: DataFrame, batch_id: int) -> None:
        unpivot_expr = F.stack(
            F.lit(2), F.lit("messages"), "message_id", F.lit("senders"), "user_id"
        )
        ids = self._zones.locate(events).select(
            *_HOUR_ZONE_KEY, unpivot_expr.alias("counts_in", "id")
        )
        stored_ids = self._counted.read(batch_id - 1).filter(
            build_date_pruning_filter(events, "week")
        )
        self._counted.append(
            batch_id, ids.dropna().distinct().join(stored_ids, ids.columns, "left_anti")
        )


class LiveZoneMart(StreamJob):
    """Updates the zone mart with each micro-batch."""

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        super().__init__(spark, root)
        self.mart = StoredZoneMart(spark, root, zones)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        self.mart.apply(events, batch_id)

    def result(self) -> DataFrame:
        return self.mart.read()


def query_stream_zone_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into hourly message and sender counts per zone."""
    inputs = Inputs(spark, data_dir)
    job = HourlyZoneCounts(spark, new_scratch_path(spark, "stream"), inputs.zones)
    return job.replay(inputs.log_path)


def query_stream_zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the zone mart."""
    inputs = Inputs(spark, data_dir)
    job = LiveZoneMart(spark, new_scratch_path(spark, "stream"), inputs.zones)
    return job.replay(inputs.log_path)

"""Incremental user mart. Each batch recomputes only the affected users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.clock import day_of
from zonetrail.operators.frames import matching, union_all
from zonetrail.operators.zoning import ZoneMap, observation_struct
from zonetrail.plans.incremental.messages import StoredSlimMessages
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.users import user_mart
from zonetrail.sources.scratch import materialise, new_scratch_path
from zonetrail.sources.stored_table import VersionedTable

_SCHEMA = """
    user_id long, act_city string, local_time timestamp_ntz, home_city string,
    travel_count long, travel_array array<string>
"""
_STAY_KEY = ["user_id", "day", "zone_id"]
_STAYS_SCHEMA = (
    "user_id long, day date, zone_id long, ts timestamp_ntz, message_id long"
)


class StoredUserMart:
    """Maintains the user mart in ``table``.

    Backed by two state tables: located messages and stays (each user's latest message per day and
    zone). The mart depends only on the stays.
    """

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        self.table = VersionedTable(spark, f"{root}/user_mart", _SCHEMA, ["user_id"])
        self._messages = StoredSlimMessages(spark, root, zones)
        self._stays = VersionedTable(
            spark, f"{root}/stays", _STAYS_SCHEMA, _STAY_KEY, bucket_by=["user_id"]
        )
        self._zones = zones

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Apply a batch of events and recompute the users whose stays changed.

        All their stays are read, because a late-arriving message can split a visit of any age.
        Even the most active user has at most one stay per day and city, which bounds the read.
        """
        self._messages.apply(events, batch_id)
        self._update_stays(batch_id)
        changed_stays = self._stays.added(batch_id).unionByName(
            self._stays.removed(batch_id)
        )
        self.table.revise(
            batch_id,
            before=self.table.lookup(changed_stays, ["user_id"], batch_id - 1),
            after=user_mart(
                self._stays.lookup(changed_stays, ["user_id"], batch_id), self._zones
            ),
        )

    def read(self) -> DataFrame:
        """Return the mart as of the latest batch."""
        return self.table.read()

    def with_changes(self, batch_id: int) -> DataFrame:
        """Return the mart as of a batch, with each row labelled inserted, updated or unchanged."""
        changes = self.table.changes(batch_id).select("user_id", "change")
        labelled = self.table.read(batch_id).join(changes, "user_id", "left")
        return labelled.withColumn("change", F.coalesce("change", F.lit("unchanged")))

    def _update_stays(self, batch_id: int) -> None:
        messages = self._messages.table
        added = messages.added(batch_id)
        removed = messages.removed(batch_id)
        before = materialise(
            self._stays.lookup(added.union(removed), ["user_id"], batch_id - 1)
        )
        # Reload a stay's messages only if its latest message was replaced.
        stale_stays = before.join(removed, "message_id", "left_semi")
        reloaded_messages = messages.lookup(
            stale_stays, ["user_id", "zone_id"], batch_id
        )
        reloaded_messages = matching(
            reloaded_messages.withColumn("day", day_of("ts")), stale_stays, _STAY_KEY
        )
        sources = (
            before.join(removed, "message_id", "left_anti"),
            added,
            reloaded_messages,
        )
        after = (
            union_all(
                df.select("user_id", "zone_id", "ts", "message_id") for df in sources
            )
            .filter(F.isnotnull("user_id"))
            .groupBy("user_id", day_of("ts").alias("day"), "zone_id")
            .agg(F.max(observation_struct()).alias("last"))
            .select(*_STAY_KEY, "last.ts", "last.message_id")
        )
        self._stays.revise(batch_id, before, after)


def query_user_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user mart from the log, apply the new events and return the updated mart."""
    inputs = Inputs(spark, data_dir)
    mart = StoredUserMart(spark, new_scratch_path(spark, "store"), inputs.zones)
    mart.apply(inputs.events, 0)
    mart.apply(inputs.new_events, 1)
    return mart.with_changes(1)

"""Incremental friend suggestions. Each batch recomputes only the pairs it can affect."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.concurrency import run_concurrently
from zonetrail.operators.events import (
    PAIR_KEY,
    symmetrise_pairs,
    contacts,
    subscriptions,
)
from zonetrail.operators.frames import union_all
from zonetrail.operators.skew import salted_join
from zonetrail.operators.zoning import ZoneMap
from zonetrail.plans.incremental.messages import StoredMessages
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.friends import (
    FRIEND_RADIUS_KM,
    get_latest_position_reports,
    extract_position_reports,
    format_friend_mart,
    join_users_within_distance,
)
from zonetrail.sources.scratch import materialise, new_scratch_path
from zonetrail.sources.stored_table import VersionedTable

_MART_SCHEMA = """
    user_left long, user_right long, processed_dttm timestamp_ntz, zone_id long,
    local_time timestamp_ntz
"""
_CHANGES_SCHEMA = (
    "user_left long, user_right long, change string, old_zone_id long, new_zone_id long"
)
_CONTACTS_SCHEMA = "user_left long, user_right long"
_POSITIONS_SCHEMA = """
    user_id long, message_id long, act_lat double, act_lng double, zone_id long,
    act_ts timestamp_ntz
"""


class StoredFriendMart:
    """Maintains the friend mart in ``table`` and its per-batch changes in ``change_feed``.

    Backed by four state tables: located messages, latest positions, subscriptions and contacts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: ZoneMap,
        max_km: float = FRIEND_RADIUS_KM,
    ):
        self.table = VersionedTable(
            spark,
            f"{root}/friend_mart",
            _MART_SCHEMA,
            PAIR_KEY,
            bucket_by=["user_left"],
        )
        self.change_feed = VersionedTable(
            spark, f"{root}/friend_mart_changes", _CHANGES_SCHEMA
        )
        self._messages = StoredMessages(spark, root, zones)
        self._positions = VersionedTable(
            spark, f"{root}/positions", _POSITIONS_SCHEMA, ["user_id"]
        )
        self._members = VersionedTable(
            spark, f"{root}/subscriptions", "user_id long, channel_id long"
        )
        self._contacts = VersionedTable(
            spark, f"{root}/contacts", _CONTACTS_SCHEMA, bucket_by=PAIR_KEY
        )
        self._max_km = max_km

    def apply(
        self, events: DataFrame, batch_id: int, processed_at: datetime | None = None
    ) -> None:
        """Apply a batch of events. Unchanged pairs keep their processing timestamp."""
        run_concurrently(
            events.sparkSession,
            lambda: self._update_positions(events, batch_id),
            lambda: self._members.append(batch_id, subscriptions(events)),
            lambda: self._contacts.append(batch_id, contacts(events)),
        )
        if self.table.has(batch_id):
            return
        if not self.change_feed.has(batch_id):
            self.change_feed.append(
                batch_id, symmetrise_pairs(self._changed_pairs(batch_id))
            )
        changes = self.change_feed.added(batch_id)
        upserts = changes.filter(F.col("change") != "withdrawn")
        self.table.revise(
            batch_id,
            before=self.table.lookup(changes, PAIR_KEY, batch_id - 1),
            after=format_friend_mart(
                upserts.withColumnRenamed("new_zone_id", "zone_id"), processed_at
            ),
        )

    def read(self) -> DataFrame:
        """Return the mart as of the latest batch."""
        return self.table.read()

    def _update_positions(self, events: DataFrame, batch_id: int) -> None:
        self._messages.apply(events, batch_id)
        messages = self._messages.table
        added = messages.added(batch_id)
        removed = messages.removed(batch_id)
        changed_messages = added.unionByName(removed)
        before = materialise(
            self._positions.lookup(changed_messages, ["user_id"], batch_id - 1)
        )
        # Reload a user's messages only if the source message of their position was replaced.
        stale_positions = before.join(removed, "message_id", "left_semi")
        reloaded_messages = messages.lookup(stale_positions, ["user_id"], batch_id)
        reports = extract_position_reports(added.unionByName(reloaded_messages))
        valid_positions = before.join(removed, "message_id", "left_anti")
        after = get_latest_position_reports(
            valid_positions.unionByName(reports.select(*valid_positions.columns))
        )
        self._positions.revise(batch_id, before, after)

    def _changed_pairs(self, batch_id: int) -> DataFrame:
        """Diff the old and new pairs (lower id first) of users who moved or subscribed.

        Any other pair can only be withdrawn, which happens on the first message between its users.
        """
        positions = self._positions
        members = self._members
        deltas = (
            positions.added(batch_id),
            positions.removed(batch_id),
            members.added(batch_id),
        )
        affected_users = materialise(
            union_all(df.select("user_id") for df in deltas).distinct()
        )
        affected_subscriptions = members.lookup(affected_users, ["user_id"], batch_id)
        co_subscribers = materialise(
            members.lookup(affected_subscriptions, ["channel_id"], batch_id).distinct()
        )
        flagged_positions = positions.lookup(
            co_subscribers, ["user_id"], batch_id
        ).join(affected_users.withColumn("touched", F.lit(True)), "user_id", "left")
        located_members = materialise(
            salted_join(co_subscribers, flagged_positions, ["user_id"])
        )
        users_differ = F.col("user_left") != F.col("user_right")
        nearby_pairs = materialise(
            join_users_within_distance(
                located_members.filter("touched"),
                located_members,
                self._max_km,
                "channel_id",
                wanted=users_differ,
            )
            .groupBy(
                F.least(*PAIR_KEY).alias("user_left"),
                F.greatest(*PAIR_KEY).alias("user_right"),
            )
            .agg(
                F.min("zone_id").alias("new_zone_id"), F.lit(True).alias("is_suggested")
            )
        )
        after = nearby_pairs.join(
            self._contacts.lookup(nearby_pairs, PAIR_KEY, batch_id),
            PAIR_KEY,
            "left_anti",
        )
        before = (
            self.table.lookup(
                affected_users.toDF("user_left"), ["user_left"], batch_id - 1
            )
            .unionByName(
                self.table.lookup(
                    self._contacts.added(batch_id), PAIR_KEY, batch_id - 1
                )
            )
            .groupBy(
                F.least(*PAIR_KEY).alias("user_left"),
                F.greatest(*PAIR_KEY).alias("user_right"),
            )
            .agg(
                F.min("zone_id").alias("old_zone_id"),
                F.lit(True).alias("was_suggested"),
            )
        )
        change_type = (
            F.when(F.isnull("was_suggested"), "added")
            .when(F.isnull("is_suggested"), "withdrawn")
            .when(~F.col("old_zone_id").eqNullSafe(F.col("new_zone_id")), "rezoned")
        )
        return (
            before.join(after, PAIR_KEY, "full")
            .withColumn("change", change_type)
            .dropna(subset="change")
        )


def query_friend_mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the friend mart and return the suggestions that new events add, withdraw or rezone."""
    inputs = Inputs(spark, data_dir)
    mart = StoredFriendMart(spark, new_scratch_path(spark, "store"), inputs.zones)
    mart.apply(inputs.events, 0)
    mart.apply(inputs.new_events, 1)
    return mart.change_feed.added(1)

"""Incremental zone mart, restated by applying each batch's signed count deltas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.concurrency import run_concurrently
from zonetrail.functions.events import MESSAGE, REACTION, SUBSCRIPTION, has_type
from zonetrail.operators.frames import union_all
from zonetrail.operators.zoning import ZoneMap, observation_struct
from zonetrail.plans.incremental.messages import StoredSlimMessages
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.zones import (
    CELL_KEY,
    MEASURES,
    ZONE_MART_COUNT_COLUMNS,
    period_columns,
    is_first_event_message,
    with_period_totals,
)
from zonetrail.sources.scratch import materialise, new_scratch_path
from zonetrail.sources.stored_table import VersionedTable

# ``events`` includes unknown types, which keep a cell in the mart but count towards no measure.
_CELL_COUNT_COLUMNS = (*MEASURES, "events")

_MART_SCHEMA = "month timestamp_ntz, week timestamp_ntz, zone_id long, " + ", ".join(
    f"`{name}` long" for name in (*ZONE_MART_COUNT_COLUMNS, *_CELL_COUNT_COLUMNS)
)
_EVENT_COUNTS_SCHEMA = """
    user_id long, month timestamp_ntz, week timestamp_ntz,
    reaction long, subscription long, events long, first_other struct<ts: timestamp_ntz>
"""
_OBSERVATION_TYPE = "struct<ts: timestamp_ntz, message_id: long, zone_id: long>"
_PROFILES_SCHEMA = f"""
    user_id long, first_message {_OBSERVATION_TYPE}, last_message {_OBSERVATION_TYPE},
    first_other struct<ts: timestamp_ntz>
"""


class StoredZoneMart:
    """Maintains the zone mart and its per-cell counts in ``table``.

    Backed by three state tables: located messages, non-message event counts per user and period,
    and profiles holding each user's first and last events.
    """

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        self.table = VersionedTable(spark, f"{root}/zone_mart", _MART_SCHEMA, CELL_KEY)
        self._messages = StoredSlimMessages(spark, root, zones)
        self._tallies = VersionedTable(
            spark, f"{root}/tallies", _EVENT_COUNTS_SCHEMA, bucket_by=["user_id"]
        )
        self._profiles = VersionedTable(
            spark, f"{root}/user_profiles", _PROFILES_SCHEMA, ["user_id"]
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Apply a batch of events. Past events of users whose zone is unchanged are not recounted."""
        run_concurrently(
            events.sparkSession,
            lambda: self._messages.apply(events, batch_id),
            lambda: self._tallies.append(batch_id, _count_non_message_events(events)),
        )
        self._update_profiles(batch_id)
        before = self.table.read(batch_id - 1)
        cells = (
            union_all(
                [
                    before.select(*CELL_KEY, *_CELL_COUNT_COLUMNS),
                    *self._corrections(batch_id),
                ]
            )
            .groupBy(*CELL_KEY)
            .agg(*(F.sum(name).alias(name) for name in _CELL_COUNT_COLUMNS))
            .filter(F.col("events") > 0)
        )
        self.table.revise(batch_id, before, with_period_totals(cells))

    def read(self) -> DataFrame:
        """Return the mart with only its published columns."""
        return self.table.read().select(*CELL_KEY, *ZONE_MART_COUNT_COLUMNS)

    def restated(self, batch_id: int) -> DataFrame:
        """Return the published rows a batch inserted, updated or deleted, with their new counts."""
        old, new = (
            F.struct(*(f"{side}.{c}" for c in ZONE_MART_COUNT_COLUMNS))
            for side in ("old", "new")
        )
        changed = self.table.changes(batch_id).filter(old != new)
        return changed.select(
            *CELL_KEY, "change", *(f"new.{name}" for name in ZONE_MART_COUNT_COLUMNS)
        )

    def _update_profiles(self, batch_id: int) -> None:
        messages = self._messages.table
        added = messages.added(batch_id)
        removed = messages.removed(batch_id)
        batch_first_events = self._tallies.added(batch_id).select(
            "user_id", "first_other"
        )
        affected_users = union_all(
            df.select("user_id") for df in (added, removed, batch_first_events)
        )
        before = materialise(
            self._profiles.lookup(affected_users, ["user_id"], batch_id - 1)
        )

        # Reload a user's messages only if their first or last message was replaced.
        boundary_messages = before.select(
            "user_id", F.inline(F.array("first_message", "last_message"))
        )
        stale_messages = boundary_messages.join(removed, "message_id", "left_semi")
        valid_messages = boundary_messages.join(
            removed, "message_id", "left_anti"
        ).filter(F.isnotnull("message_id"))
        candidates = union_all(
            df.select("user_id", observation_struct().alias("seen"))
            for df in (
                valid_messages,
                added,
                messages.lookup(stale_messages, ["user_id"], batch_id),
            )
        )
        first_non_message_events = batch_first_events.unionByName(
            before.select("user_id", "first_other")
        )
        after = (
            candidates.unionByName(first_non_message_events, allowMissingColumns=True)
            .filter(F.isnotnull("user_id"))
            .groupBy("user_id")
            .agg(
                F.min("seen").alias("first_message"),
                F.max("seen").alias("last_message"),
                F.min("first_other").alias("first_other"),
            )
        )
        self._profiles.revise(batch_id, before, after)

    def _corrections(self, batch_id: int) -> list[DataFrame]:
        """Return the signed per-cell count deltas between the previous batch and this one."""
        messages = self._messages.table
        profiles = self._profiles
        is_new_user = is_first_event_message(
            F.col("first_message"), F.col("first_other")
        )
        deltas = []
        for sign, changed_messages, changed_profiles in (
            (1, messages.added(batch_id), profiles.added(batch_id)),
            (-1, messages.removed(batch_id), profiles.removed(batch_id)),
        ):
            increment = F.lit(sign)
            first_messages = changed_profiles.filter(is_new_user).select(
                "first_message.*"
            )
            deltas.append(
                _select_cell_counts(
                    changed_messages,
                    period_columns("ts"),
                    message=increment,
                    events=increment,
                )
            )
            deltas.append(
                _select_cell_counts(
                    first_messages, period_columns("ts"), user=increment
                )
            )

        batch_counts = self._tallies.added(batch_id)
        actor_profiles = profiles.lookup(batch_counts, ["user_id"], batch_id)
        zoned_counts = batch_counts.join(
            actor_profiles.select("user_id", "last_message.zone_id"), "user_id", "left"
        )
        old_zone = F.col("old.last_message.zone_id")
        new_zone = F.col("new.last_message.zone_id")
        signed_zones = F.stack(F.lit(2), F.lit(-1), old_zone, F.lit(1), new_zone)
        zone_changes = (
            profiles.changes(batch_id)
            .filter(~old_zone.eqNullSafe(new_zone))
            .select("user_id", signed_zones.alias("sign", "zone_id"))
        )
        reattributed_counts = self._tallies.lookup(
            zone_changes, ["user_id"], batch_id - 1
        ).join(zone_changes, "user_id")
        signed_counts = {
            name: F.col(name) * F.col("sign")
            for name in (REACTION, SUBSCRIPTION, "events")
        }
        non_message_counts = zoned_counts.withColumn("sign", F.lit(1)).unionByName(
            reattributed_counts
        )
        return [
            *deltas,
            _select_cell_counts(non_message_counts, ["month", "week"], **signed_counts),
        ]


def _count_non_message_events(events: DataFrame) -> DataFrame:
    return (
        events.filter(~has_type(MESSAGE))
        .groupBy("user_id", *period_columns("ts"))
        .agg(
            *(
                F.count_if(has_type(name)).alias(name)
                for name in (REACTION, SUBSCRIPTION)
            ),
            F.count("*").alias("events"),
            F.min(F.struct("ts")).alias("first_other"),
        )
    )


def _select_cell_counts(
    rows: DataFrame, period_cols: list, **count_exprs: Column
) -> DataFrame:
    counts = (
        count_exprs.get(name, F.lit(0)).alias(name) for name in _CELL_COUNT_COLUMNS
    )
    return rows.select(*period_cols, "zone_id", *counts)


def query_zone_mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart from the log, apply the new events and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    mart = StoredZoneMart(spark, new_scratch_path(spark, "store"), inputs.zones)
    mart.apply(inputs.events, 0)
    mart.apply(inputs.new_events, 1)
    return mart.restated(1)

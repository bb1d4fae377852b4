"""Incremental sessionisation of user activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.concurrency import run_concurrently
from zonetrail.functions.clock import time_bucket
from zonetrail.functions.events import MESSAGE, has_type
from zonetrail.operators.skew import salted_join
from zonetrail.operators.zoning import filter_timeline_rows
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import materialise, new_scratch_path
from zonetrail.sources.stored_table import VersionedTable
from zonetrail.streaming.job import StreamJob

# A longer inactivity gap ends a session. Events are bucketed into time slots of the same length, so
# all events in a slot belong to one session, and a session's slots are contiguous.
SESSION_GAP_SECONDS = 1800

_USER_SLOT_KEY = ["user_id", "slot"]
_USER_MESSAGE_KEY = ["user_id", "message_id"]
_SESSION_KEY = ["user_id", "session_start"]
_SENT_MESSAGES_SCHEMA = "user_id long, message_id long, slot long"
_SESSIONS_SCHEMA = """
    user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long, messages long
"""


class UserSessions(StreamJob):
    """Maintains user sessions by merging each batch into the sessions it overlaps or extends.

    A session's messages are re-read only when a late row merges stored sessions, and never for the
    largest of them. The per-batch cost of a long-running session thus depends only on its new rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sessions = VersionedTable(
            spark,
            f"{root}/sessions",
            _SESSIONS_SCHEMA,
            _SESSION_KEY,
            bucket_by=["user_id"],
        )
        self._sent = VersionedTable(
            spark, f"{root}/sent", _SENT_MESSAGES_SCHEMA, bucket_by=_USER_MESSAGE_KEY
        )

    def prepare(self, raw_events: DataFrame) -> DataFrame:
        sent_message_id = F.when(has_type(MESSAGE), F.col("message_id")).alias(
            "message_id"
        )
        return filter_timeline_rows(super().prepare(raw_events)).select(
            "user_id", "ts", sent_message_id
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        new_activity = materialise(
            events.groupBy(
                *_USER_MESSAGE_KEY, time_bucket("ts", SESSION_GAP_SECONDS).alias("slot")
            ).agg(
                F.min("ts").alias("first"),
                F.max("ts").alias("last"),
                F.count("*").alias("events"),
            )
        )
        stored_sessions = self.sessions.lookup(new_activity, ["user_id"], batch_id - 1)
        session_parts, _ = run_concurrently(
            self.spark,
            lambda: materialise(_assign_session_parts(stored_sessions, new_activity)),
            lambda: self._sent.append(batch_id, new_activity.dropna()),
        )
        base_message_count = F.when(F.col("is_base"), F.col("messages")).otherwise(0)
        added_messages = self._gained_messages(
            session_parts, new_activity, batch_id
        ).withColumn("messages", F.lit(1))
        merged_sessions = (
            session_parts.withColumn("messages", base_message_count)
            .unionByName(added_messages, allowMissingColumns=True)
            .groupBy(*_SESSION_KEY)
            .agg(F.max("last"), F.sum("events"), F.sum("messages"))
        )
        replaced_sessions = session_parts.filter("is_stored").select(
            "user_id", "first", "last", "events", "messages"
        )
        columns = self.sessions.columns
        self.sessions.revise(
            batch_id, replaced_sessions.toDF(*columns), merged_sessions.toDF(*columns)
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _gained_messages(
        self, session_parts: DataFrame, new_activity: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return each session's distinct messages that are not already counted in its base."""
        slot_bounds = (
            time_bucket(bound, SESSION_GAP_SECONDS) for bound in ("first", "last")
        )
        slots = session_parts.withColumn("slot", F.explode(F.sequence(*slot_bounds)))

        def join_to_sessions(messages: DataFrame, condition: str) -> DataFrame:
            session_slots = (
                slots.filter(condition).select(*_SESSION_KEY, "slot").distinct()
            )
            session_messages = salted_join(messages, session_slots, _USER_SLOT_KEY)
            return session_messages.select(*_SESSION_KEY, "message_id").distinct()

        non_base_slots = slots.filter("is_stored AND NOT is_base AND messages > 0")
        candidates = materialise(
            new_activity.select(*self._sent.columns)
            .dropna()
            .unionByName(
                self._sent.lookup(non_base_slots, _USER_SLOT_KEY, batch_id - 1)
            )
        )
        base_messages = join_to_sessions(
            self._sent.lookup(candidates, _USER_MESSAGE_KEY, batch_id - 1), "is_base"
        )
        return join_to_sessions(candidates, "NOT is_base").join(
            base_messages, base_messages.columns, "left_anti"
        )


def _assign_session_parts(
    stored_sessions: DataFrame, new_activity: DataFrame
) -> DataFrame:
    """Assign an updated ``session_start`` to new slots and the stored sessions they merge with.

    The *base* of a session is its stored part with the most messages. The per-user window runs over
    rows pre-aggregated by slot or session rather than over individual events.
    """
    slots = new_activity.groupBy(*_USER_SLOT_KEY).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    inactivity_gap = F.col("first") - F.max("last").over(preceding_window)
    is_same_session = F.coalesce(
        inactivity_gap <= F.lit(timedelta(seconds=SESSION_GAP_SECONDS)), F.lit(False)
    )
    session_window = Window.partitionBy(*_SESSION_KEY)
    is_largest = (
        F.row_number().over(session_window.orderBy(F.desc("messages"), "first")) == 1
    )
    return (
        stored_sessions.withColumnsRenamed(
            {"session_start": "first", "session_end": "last"}
        )
        .unionByName(slots, allowMissingColumns=True)
        .withColumns(
            {
                "opened": F.when(~is_same_session, F.col("first")),
                "is_stored": F.isnull("slot"),
            }
        )
        .withColumn("session_start", F.max("opened").over(user_window))
        .withColumn("is_base", is_largest & F.col("is_stored"))
        .withColumn("untouched", F.every("is_stored").over(session_window))
        .filter("NOT untouched")
        .drop("slot", "opened", "untouched")
    )


def query_stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return each user's activity sessions."""
    job = UserSessions(spark, new_scratch_path(spark, "stream"))
    return job.replay(Inputs(spark, data_dir).log_path)

"""Streaming friend suggestion uptake, measured by the first messages between suggested users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.operators.events import (
    PAIR_KEY,
    get_direct_messages_by_pair,
    is_canonical_pair,
)
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.friends import find_friend_pairs, get_last_positions
from zonetrail.sources.scratch import new_scratch_path
from zonetrail.sources.stored_table import VersionedTable
from zonetrail.streaming.job import StreamJob

_SUGGESTIONS_SCHEMA = """
    user_left long, user_right long, left_wrote boolean, right_wrote boolean,
    first_message_ts timestamp_ntz
"""


class SuggestionUptake(StreamJob):
    """Tracks whether the users in each stored friend suggestion have messaged each other."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.suggestions = VersionedTable(
            spark, f"{root}/suggestions", _SUGGESTIONS_SCHEMA, PAIR_KEY
        )

    def store_suggestions(self, pairs: DataFrame) -> None:
        """Seed the pairs to track before the stream first starts. Subsequent calls are no-ops."""
        initial_values = {
            "left_wrote": F.lit(False),
            "right_wrote": F.lit(False),
            "first_message_ts": F.lit(None).cast("timestamp_ntz"),
        }
        self.suggestions.append(
            0, pairs.filter(is_canonical_pair()).withColumns(initial_values)
        )

    def prepare(self, raw_events: DataFrame) -> DataFrame:
        messages = get_direct_messages_by_pair(super().prepare(raw_events))
        updates = messages.select(*PAIR_KEY, "left_wrote", ~F.col("left_wrote"), "ts")
        return updates.toDF(*self.suggestions.columns)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        merge_expr = F.struct(
            F.max("left_wrote").alias("left_wrote"),
            F.max("right_wrote").alias("right_wrote"),
            F.min("first_message_ts").alias("first_message_ts"),
        )
        self.suggestions.upsert(batch_id + 1, events, merge_expr, insert=False)

    def result(self) -> DataFrame:
        left_wrote = F.col("left_wrote")
        right_wrote = F.col("right_wrote")
        status = (
            F.when(left_wrote & right_wrote, "mutual")
            .when(left_wrote | right_wrote, "one_way")
            .otherwise("open")
        )
        return self.suggestions.read().select(
            *PAIR_KEY, status.alias("status"), "first_message_ts"
        )


def query_stream_suggestion_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build friend suggestions from the existing log, then stream new events to track uptake."""
    inputs = Inputs(spark, data_dir)
    job = SuggestionUptake(spark, new_scratch_path(spark, "stream"))
    job.store_suggestions(
        find_friend_pairs(inputs.events, get_last_positions(inputs.messages))
    )
    return job.replay(inputs.new_log_path)

"""Find heavy-hitter accounts and channels in the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.events import MESSAGE, SUBSCRIPTION, has_type
from zonetrail.plans.inputs import Inputs


def dominant_keys(events: DataFrame, threshold_divisor: int = 500) -> DataFrame:
    """Return actors and channels with at least ``1 / threshold_divisor`` of the rows of their kind.

    Counts are exact. Map-side aggregation means a heavy key shuffles only one row per task, and a
    sketch would still need a second pass over the log to identify the keys.
    """
    keys_by_kind = {
        "actor": F.col("user_id"),
        "post_channel": F.when(has_type(MESSAGE), F.col("message_channel_to")),
        "subscribed_channel": F.when(
            has_type(SUBSCRIPTION), F.col("subscription_channel")
        ),
    }
    stack_args = [
        column for kind, key in keys_by_kind.items() for column in (F.lit(kind), key)
    ]
    key_counts = (
        events.select(
            F.stack(F.lit(len(keys_by_kind)), *stack_args).alias("kind", "key_id")
        )
        .filter(F.isnotnull("key_id"))
        .groupBy("kind", "key_id")
        .agg(F.count("*").alias("row_estimate"))
    )
    totals_by_kind = key_counts.groupBy("kind").agg(
        F.sum("row_estimate").alias("total_rows")
    )
    return key_counts.join(F.broadcast(totals_by_kind), "kind").filter(
        F.col("row_estimate") * threshold_divisor >= F.col("total_rows")
    )


def query_approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bots and broadcast channels: keys with at least 0.2% of the rows of their kind."""
    return dominant_keys(Inputs(spark, data_dir).events)

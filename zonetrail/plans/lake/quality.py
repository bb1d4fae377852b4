"""Data quality checks for the raw log: invalid rows, duplicates and late-arriving events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.concurrency import run_concurrently
from zonetrail.functions.clock import day_of
from zonetrail.functions.events import (
    KNOWN_TYPES,
    MESSAGE,
    REACTION,
    SUBSCRIPTION,
    actor,
    event_key,
    event_time,
    has_type,
)
from zonetrail.functions.geo import is_valid_position
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.readers import conform_to_schema
from zonetrail.sources.schemas import EVENT_LOG_SCHEMA
from zonetrail.sources.scratch import new_scratch_path
from zonetrail.sources.writers import publish


def validate_events(log: DataFrame, output_path: str) -> DataFrame:
    """Write valid rows to ``clean`` and invalid rows to ``quarantine``, and report the latter."""
    checked = conform_to_schema(log, EVENT_LOG_SCHEMA, "event log").withColumn(
        "faults", faults()
    )
    is_valid = F.size("faults") == 0
    _, quarantined = run_concurrently(
        log.sparkSession,
        lambda: publish(
            checked.filter(is_valid).drop("faults"), f"{output_path}/clean"
        ),
        lambda: publish(checked.filter(~is_valid), f"{output_path}/quarantine"),
    )
    return quarantined.select(
        "date",
        "event_type",
        actor().alias("user_id"),
        event_time().alias("ts"),
        "event.message_id",
        "faults",
    )


def faults() -> Column:
    """Return an array column with the names of the validation rules that a log row fails."""
    missing_id = F.isnull("event.message_id")
    missing_recipient = F.isnull("event.message_to") & F.isnull(
        "event.message_channel_to"
    )
    rules = {
        "unknown_type": F.isnull("event_type") | ~has_type(*KNOWN_TYPES),
        "no_actor": F.isnull(actor()),
        "no_time": F.isnull(event_time()),
        "no_message_id": has_type(MESSAGE) & missing_id,
        "bad_position": has_type(MESSAGE) & ~is_valid_position("lat", "lon"),
        "no_target": (has_type(MESSAGE) & missing_recipient)
        | (has_type(REACTION) & missing_id)
        | (has_type(SUBSCRIPTION) & F.isnull("event.subscription_channel")),
    }
    violations = (
        F.when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    )
    return F.array_remove(F.array(*violations), "")


def audit_daily_loads(log: DataFrame) -> DataFrame:
    """Count total, duplicate, late, early and null-timestamp rows per ingestion date.

    Duplicates are detected across the whole log. For each event, one row with the earliest
    ingestion date counts as the original.
    """
    delay_days = F.datediff("date", day_of(event_time()))
    daily_stats = log.groupBy("date").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_days > 0).alias("late_rows"),
        F.count_if(delay_days < 0).alias("early_rows"),
        F.count_if(delay_days.isNull()).alias("untimed_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    first_seen_counts = (
        log.groupBy(event_key())
        .agg(F.min("date").alias("date"))
        .groupBy("date")
        .agg(F.count("*").alias("originals"))
    )
    return daily_stats.join(first_seen_counts, "date", "left").select(
        "date",
        "row_count",
        (F.col("row_count") - F.coalesce("originals", F.lit(0))).alias("repeated_rows"),
        "late_rows",
        "early_rows",
        "untimed_rows",
        "max_delay_days",
    )


def query_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid log rows and return them with their rule violations."""
    return validate_events(
        Inputs(spark, data_dir).log, new_scratch_path(spark, "validated")
    )


def query_daily_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, duplicates and late arrivals for each daily load."""
    return audit_daily_loads(Inputs(spark, data_dir).log)

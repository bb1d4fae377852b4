"""Sample the raw log for trial runs. Sampling is opt-in for all other jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.events import actor
from zonetrail.operators.events import normalise_events
from zonetrail.plans.inputs import Inputs

TRIAL_FRACTION = 0.1
_USER_BUCKETS = 1000
_OUTPUT_COLUMNS = ("date", "event_type", "user_id", "ts", "message_id")


def sample_rows(
    log: DataFrame, fraction: float = TRIAL_FRACTION, seed: int = 0
) -> DataFrame:
    """Return a Bernoulli sample of rows, reproducible for the same seed and input files."""
    return log.sample(fraction=fraction, seed=seed)


def sample_users(log: DataFrame, fraction: float = TRIAL_FRACTION) -> DataFrame:
    """Sample a fraction of users, keeping all their rows to preserve visits and home cities.

    Users are bucketed by the MD5 hash of their id, so ``fraction`` has a granularity of 0.001 and
    the sample is deterministic across runs and systems. Rows without an actor are dropped.
    """
    hash_prefix = F.substring(F.md5(actor().cast("string")), 1, 8)
    bucket = F.conv(hash_prefix, 16, 10).cast("long") % _USER_BUCKETS
    return log.filter(bucket / _USER_BUCKETS < fraction)


def query_event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 10% sample of the log's rows."""
    return normalise_events(sample_rows(Inputs(spark, data_dir).log)).select(
        *_OUTPUT_COLUMNS
    )


def query_sample_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 10% sample of users."""
    return normalise_events(sample_users(Inputs(spark, data_dir).log)).select(
        *_OUTPUT_COLUMNS
    )

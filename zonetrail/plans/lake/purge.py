"""Purge accounts that moderators flagged as fake from the lake, so that no mart counts them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.functions.events import actor
from zonetrail.operators import frames
from zonetrail.operators.skew import salted_join
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.lake.event_lake import BY_DATE, EventLake
from zonetrail.sources.scratch import (
    materialise,
    materialise_and_aggregate,
    new_scratch_path,
)
from zonetrail.sources.writers import rebalance_by_partition


def find_fake_accounts(reviews: DataFrame) -> DataFrame:
    """Return each ``user_id`` whose latest ``fake`` or ``genuine`` verdict is ``fake``."""
    return (
        reviews.filter(
            F.isnotnull("user_id") & F.col("verdict").isin("fake", "genuine")
        )
        .groupBy("user_id")
        .agg(F.max_by("verdict", F.struct("date", "review_id")).alias("verdict"))
        .filter("verdict = 'fake'")
        .select("user_id")
    )


def purge_accounts(lake: EventLake, users: DataFrame) -> DataFrame:
    """Delete rows whose actor is in ``users`` and report deleted and retained counts per date.

    Messages that others sent to them are retained. Only affected date partitions are rewritten.
    The purge is idempotent, and rerunning it completes an interrupted one. For up to
    ``MAX_BROADCAST_KEYS`` users, a broadcast join avoids shuffling message bodies.
    """
    lake.finish_rewrite()
    users, user_count = materialise_and_aggregate(
        users.select("user_id").distinct(), F.count("*")
    )
    can_broadcast = user_count <= frames.MAX_BROADCAST_KEYS

    def join_users(rows: DataFrame, how: str) -> DataFrame:
        if can_broadcast:
            return rows.join(F.broadcast(users), "user_id", how)
        return salted_join(rows, users, ["user_id"], how)

    rows = lake.read().withColumn("user_id", actor())
    deleted = _count_by_date(join_users(rows, "left_semi"))
    deleted = materialise(deleted.toDF("date", "deleted_rows", "purged_users"))
    # Safe to collect: there is at most one row per date partition.
    if dates := [row.date for row in deleted.select("date").collect()]:
        remaining = join_users(rows.filter(F.col("date").isin(dates)), "left_anti")
        lake.rewrite(
            dates,
            remaining if can_broadcast else rebalance_by_partition(remaining, BY_DATE),
        )
    retained = _count_by_date(lake.read().withColumn("user_id", actor()))
    return deleted.join(
        retained.toDF("date", "kept_rows", "kept_users"), "date", "full"
    ).fillna(0)


def _count_by_date(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date").agg(F.count("*"), F.count_distinct("user_id"))


def query_account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both logs partitioned by date, purge fake accounts and report counts per date."""
    inputs = Inputs(spark, data_dir)
    lake = EventLake(spark, new_scratch_path(spark, "lake"), BY_DATE)
    lake.load(inputs.log.unionByName(inputs.watched_log))
    return purge_accounts(lake, find_fake_accounts(inputs.reviews))

"""Month-end snapshots of the user mart, preserving history that the daily overwrite discards."""

from collections.abc import Collection
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetrail.functions.columns import checksum
from zonetrail.operators.zoning import (
    SLIM_VALUE_COLUMNS,
    ZoneMap,
    dedup_sort_key,
    filter_locatable_messages,
)
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.marts.users import user_mart
from zonetrail.sources.files import Location
from zonetrail.sources.scratch import new_scratch_path
from zonetrail.sources.writers import (
    rebalance_by_partition,
    publish,
    replace_partitions,
)


def backfill_user_mart(
    events: DataFrame,
    zones: ZoneMap,
    output_path: str,
    force_dates: Collection[date] = (),
) -> DataFrame:
    """Backfill missing or stale month-end partitions and return all snapshots.

    Each completed partition has a marker with checksums of its source log rows and city list. A
    rerun therefore writes only missing partitions, those whose inputs have changed, and the month
    ends in ``force_dates``. Other partitions are left untouched.
    """
    spark = events.sparkSession
    root = Location(spark, output_path)
    cities_checksum = zones.cities.agg(checksum(zones.cities.columns)).first()[0]
    by_month = events.groupBy(F.last_day("date")).agg(checksum(events.columns))
    month_checksums = dict(sorted(by_month.collect()))
    if unknown := set(force_dates) - month_checksums.keys():
        raise ValueError(f"no month of the log ends on {min(unknown)}")
    running_totals = accumulate(map(int, month_checksums.values()))
    fingerprints = {
        end: f"{total} {cities_checksum}"
        for end, total in zip(month_checksums, running_totals)
    }
    markers = {end: root / f"snapshot_date={end}/_SOURCES" for end in month_checksums}
    pending = [
        end
        for end in month_checksums
        if end in force_dates or markers[end].read_text() != fingerprints[end]
    ]

    snapshots = build_user_mart_snapshots(events, zones, pending)
    if pending or not root.exists():
        replace_partitions(
            rebalance_by_partition(snapshots, ["snapshot_date"]),
            output_path,
            ["snapshot_date"],
        )
    for end in pending:
        # If the marker still exists, the partition was not overwritten: its snapshot is now empty.
        if markers[end].exists():
            publish(
                snapshots.drop("snapshot_date").limit(0),
                f"{output_path}/snapshot_date={end}",
            )
        markers[end].write_text(fingerprints[end])
    stored = (
        spark.read.schema(snapshots.schema)
        .parquet(output_path)
        .select(*snapshots.columns)
    )
    return stored.filter(F.col("snapshot_date").isin(*month_checksums))


def build_user_mart_snapshots(
    events: DataFrame, zones: ZoneMap, month_ends: list[date]
) -> DataFrame:
    """Build the user mart from rows ingested up to each of ``month_ends``, in one pass.

    Messages are geolocated once. The top-ranked duplicate ingested up to a given month represents
    the message until the next month in which another duplicate is ingested.
    """
    message_window = Window.partitionBy("message_id").orderBy("filed")
    dates = F.array(*map(F.lit, month_ends)).cast("array<date>")
    valid_from = F.col("filed")
    valid_to = F.col("refiled")
    valid_dates = F.filter(
        dates, lambda end: (end >= valid_from) & (valid_to.isNull() | (end < valid_to))
    )
    locatable = filter_locatable_messages(
        events.filter(F.col("date") <= F.array_max(dates))
    )
    messages = (
        zones.locate(locatable)
        .groupBy("message_id", F.last_day("date").alias("filed"))
        .agg(F.min(dedup_sort_key(SLIM_VALUE_COLUMNS)).alias("best"))
        .select(
            "message_id",
            "filed",
            F.min("best").over(message_window).alias("best"),
            F.lead("filed").over(message_window).alias("refiled"),
        )
        .select("message_id", "best.*", F.explode(valid_dates).alias("snapshot_date"))
    )
    return user_mart(messages, zones, key=("snapshot_date", "user_id"))


def query_user_mart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a month-end snapshot of the user mart for every month in the log."""
    inputs = Inputs(spark, data_dir)
    return backfill_user_mart(
        inputs.events, inputs.zones, new_scratch_path(spark, "snapshots")
    )

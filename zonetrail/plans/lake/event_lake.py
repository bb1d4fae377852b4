"""Event lake: the raw log stored as partitioned Parquet so that jobs can prune partitions."""

from collections.abc import Collection, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructType

from zonetrail.functions.clock import day_of
from zonetrail.functions.events import (
    KNOWN_TYPES,
    actor,
    event_key,
    event_time,
    has_type,
)
from zonetrail.operators.frames import collect_distinct_dates, union_all
from zonetrail.operators.ranking import top_per_group
from zonetrail.operators.skew import materialise_heavy_keys, find_heavy_keys
from zonetrail.plans.inputs import Inputs
from zonetrail.plans.lake.key_index import KeyIndex
from zonetrail.sources.files import Location, OwnedFolder
from zonetrail.sources.readers import conform_to_schema, read_date_partitions
from zonetrail.sources.schemas import EVENT_LOG_SCHEMA
from zonetrail.sources.scratch import new_scratch_path
from zonetrail.sources.writers import rebalance_by_partition, replace_partitions

# Partition layouts. ``date`` is the ingestion date and ``day`` is the event date.
BY_DATE_AND_KIND = ("date", "kind")
BY_DATE = ("date",)
BY_DAY = ("day",)

_STORAGE_SCHEMA = (
    StructType(list(EVENT_LOG_SCHEMA))
    .add("kind", StringType())
    .add("day", DateType())
    .add("event_key", BinaryType())
)


class EventLake:
    """Store of raw log rows with the derived columns ``kind``, ``day`` and ``event_key``.

    ``kind`` is the event type, or ``other`` for unknown types. Event keys do not compress, so only
    the ``BY_DAY`` layout stores them in the data files. Other layouts compute them on read and use
    a key index for merges.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Sequence[str] = BY_DATE_AND_KIND
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._layout = tuple(layout)
        self._index = KeyIndex(spark, f"{path}/_keys")
        self._pending = self._root / "_rewrite/_PENDING"

    def read(
        self,
        first: date | None = None,
        last: date | None = None,
        kind: str | None = None,
    ) -> DataFrame:
        """Read rows by optional inclusive date range and ``kind``, with partition pruning."""
        reader = self._spark.read.schema(_STORAGE_SCHEMA)
        rows = (
            reader.parquet(self._root.path)
            if self._root.exists()
            else reader.parquet().limit(0)
        )
        if first is not None:
            rows = rows.filter(F.col("date") >= first)
        if last is not None:
            rows = rows.filter(F.col("date") <= last)
        if kind is not None:
            rows = rows.filter(F.col("kind") == kind)
        return self._from_files(rows).select(*_STORAGE_SCHEMA.names)

    def load(self, log: DataFrame) -> None:
        """Overwrite the date partitions present in ``log``, without deduplicating."""
        self.finish_rewrite()
        self._replace(_to_storage_schema(log), scattered=True)

    def rewrite(self, dates: Collection[date], rows: DataFrame) -> None:
        """Overwrite the given date partitions with rows read from the lake itself.

        The rows are staged first. After that an interruption loses no data, because the next write
        to the lake completes the pending rewrite first. The rows are not shuffled, so they should
        still be clustered by date, as they are when read from the lake.
        """
        staging_name = f"_rewrite/{uuid4().hex}"
        staging_dir = OwnedFolder(self._spark, (self._root / staging_name).path)
        self._for_files(rows.select(*_STORAGE_SCHEMA.names)).write.parquet(
            staging_dir.path
        )
        self._pending.write_json({"rows": staging_name, "dates": list(map(str, dates))})
        self.finish_rewrite()
        staging_dir.remove()

    def finish_rewrite(self) -> None:
        """Complete a pending or interrupted ``rewrite``, if there is one."""
        if pending := self._pending.read_json():
            rows = self._spark.read.schema(_STORAGE_SCHEMA).parquet(
                (self._root / pending["rows"]).path
            )
            self._replace(rows, pending["dates"])
            self._pending.write_json({})

    def merge(self, delivery: DataFrame) -> None:
        """Insert events that are not yet in the lake, deduplicated to their earliest date.

        Duplicates share an event day, so only keys for the delivery's days are listed and read:
        from the lake's partitions with the ``BY_DAY`` layout, otherwise from the key index.
        Existing files are never rewritten. Retrying an interrupted merge adds only missing events.
        """
        incoming = _to_storage_schema(delivery)
        self.finish_rewrite()
        days = collect_distinct_dates(incoming, "day")
        if self._layout == BY_DAY:
            self._append(deduplicate_new_events(incoming, self._folders(days)))
            return
        dates = list(map(_parse_partition_date, self._root.glob("date=[0-9]*")))
        self._index.catch_up(dates, self._folders)
        new_events = deduplicate_new_events(incoming, self._index.keys(days))
        with self._index.adding(new_events, collect_distinct_dates(incoming, "date")):
            self._append(new_events)

    def _folders(self, dates: Collection[str | None] | None) -> DataFrame:
        rows = read_date_partitions(
            self._spark, _STORAGE_SCHEMA, self._root.path, self._layout[0], dates
        )
        return self._from_files(rows)

    def _from_files(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._layout == BY_DAY
            else rows.withColumn("event_key", event_key())
        )

    def _for_files(self, rows: DataFrame) -> DataFrame:
        return rows if self._layout == BY_DAY else rows.drop("event_key")

    def _append(self, rows: DataFrame) -> None:
        writer = self._for_files(rows).write.partitionBy(*self._layout)
        writer.mode("append").parquet(self._root.path)

    def _replace(
        self,
        rows: DataFrame,
        dates_to_clear: Collection[str] = (),
        scattered: bool = False,
    ) -> None:
        """Overwrite the dates present in ``rows`` and empty any others in ``dates_to_clear``."""
        if self._layout[0] != "date":
            raise ValueError("only a lake laid out by date can have its dates replaced")
        stale_paths = set(
            self._root.glob("/".join(f"{name}=*" for name in self._layout))
        )
        if stale_paths:
            segments = (F.concat(F.lit(f"{name}="), name) for name in self._layout)
            new_paths = {
                row[0]
                for row in rows.select(F.concat_ws("/", *segments)).distinct().collect()
            }
            dates = {*map(_parse_partition_date, new_paths), *dates_to_clear}
            stale_paths = {
                path
                for path in stale_paths - new_paths
                if _parse_partition_date(path) in dates
            }
            self._index.forget(dates)
        rows = self._for_files(rows)
        clustered = rebalance_by_partition(rows, self._layout) if scattered else rows
        replace_partitions(clustered, self._root.path, self._layout)
        for stale_path in sorted(stale_paths):
            empty_df = rows.drop(*self._layout).limit(0)
            empty_df.write.mode("overwrite").parquet((self._root / stale_path).path)


def deduplicate_new_events(offered: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest ingested row for each ``offered`` event key not in ``existing``.

    Message bodies are shuffled once. That shuffle co-locates an event's duplicates with its
    existing key, and range partitioning by day means each task writes to only a few partitions.
    """
    dedup_key = ["day", "event_key"]
    if (
        heavy_keys := materialise_heavy_keys(find_heavy_keys(offered, ["event_key"]))
    ) is not None:
        skewed, unskewed = (
            offered.join(F.broadcast(heavy_keys), "event_key", how)
            for how in ("semi", "anti")
        )
        offered = unskewed.unionByName(
            top_per_group(skewed, dedup_key, ["date"], 1).drop("rank")
        )
    known_keys = (
        existing.select(*dedup_key).distinct().withColumn("is_known", F.lit(True))
    )
    rows = offered.unionByName(known_keys, allowMissingColumns=True).repartitionByRange(
        *dedup_key
    )
    deduplicated = top_per_group(rows, dedup_key, [F.desc("is_known"), "date"], 1)
    return deduplicated.filter(F.isnull("is_known")).select(*_STORAGE_SCHEMA.names)


def _parse_partition_date(folder: str) -> str:
    return folder.split("/")[0].removeprefix("date=")


def _to_storage_schema(log: DataFrame) -> DataFrame:
    kind = F.when(has_type(*KNOWN_TYPES), F.col("event_type")).otherwise("other")
    derived_columns = {
        "kind": kind,
        "day": day_of(event_time()),
        "event_key": event_key(),
    }
    return conform_to_schema(log, EVENT_LOG_SCHEMA, "delivery").withColumns(
        derived_columns
    )


def describe_lake(lake: EventLake) -> DataFrame:
    """Return row count, distinct actors, time range and message bytes per date and kind."""
    body_bytes = F.coalesce(F.octet_length("event.message"), F.lit(0))
    return (
        lake.read()
        .groupBy("date", "kind")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(actor()).alias("actors"),
            F.min(event_time()).alias("first_ts"),
            F.max(event_time()).alias("last_ts"),
            F.sum(body_bytes).alias("body_bytes"),
        )
    )


def merge_delivery(lake: EventLake, delivery: DataFrame) -> DataFrame:
    """Merge a delivery and report inserted, skipped and cumulative rows for each of its dates."""
    before = lake.read()
    lake.merge(delivery)
    sources = {"offered": delivery, "before": before, "after": lake.read()}
    inserted = F.col("after") - F.col("before")
    return (
        union_all(
            df.select("date", F.lit(name).alias("of")) for name, df in sources.items()
        )
        .groupBy("date")
        .agg(*(F.count_if(F.col("of") == name).alias(name) for name in sources))
        .select(
            "date",
            "offered",
            inserted.alias("inserted"),
            (F.col("offered") - inserted).alias("skipped"),
            # An unpartitioned window is safe here: there is only one row per date.
            F.sum("after").over(Window.orderBy("date")).alias("stored_rows"),
        )
        .filter(F.col("offered") > 0)
    )


def query_event_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log partitioned by date and kind, and return per-partition statistics."""
    lake = EventLake(spark, new_scratch_path(spark, "lake"))
    lake.load(Inputs(spark, data_dir).log)
    return describe_lake(lake)


def query_event_lake_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log partitioned by date, merge the new deliveries and report counts per date."""
    inputs = Inputs(spark, data_dir)
    lake = EventLake(spark, new_scratch_path(spark, "lake"), BY_DATE)
    lake.load(inputs.log)
    return merge_delivery(lake, inputs.new_log)

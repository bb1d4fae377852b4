"""Event key index, partitioned by event day, for a lake partitioned by ingestion date."""

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonetrail.sources.files import Location
from zonetrail.sources.readers import read_date_partitions
from zonetrail.sources.writers import append_to_partitions

_SCHEMA = "event_key binary, date date, edition string, day date"


class KeyIndex:
    """Index for looking up stored event keys by event day without scanning the lake.

    An entry is valid only while its ``edition`` matches the current version of its date. A date's
    version is invalidated before its rows change, so it is reindexed after an interrupted write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._marker = self._root / "_EDITIONS"

    def catch_up(
        self, dates: Collection[str], read_dates: Callable[[set[str]], DataFrame]
    ) -> None:
        """Index any of the lake's ``dates`` that have no current version."""
        versions = self._marker.read_json()
        if missing_dates := set(dates) - versions.keys():
            versions |= dict.fromkeys(missing_dates, uuid4().hex)
            self._append(read_dates(missing_dates), versions)
            self._marker.write_json(versions)

    def keys(self, days: Collection[str | None] | None) -> DataFrame:
        """Return ``day`` and ``event_key`` of the stored events for ``days`` (all if ``None``)."""
        rows = read_date_partitions(
            self._spark, StructType.fromDDL(_SCHEMA), self._root.path, "day", days
        )
        versioned = _with_current_version(rows, self._marker.read_json())
        return versioned.filter("edition = current").select("day", "event_key")

    def forget(self, dates: Collection[str] | None) -> None:
        """Invalidate the entries for ``dates`` (all if ``None``) before their rows change."""
        if versions := self._marker.read_json():
            valid_dates = versions.keys() - (versions if dates is None else dates)
            self._marker.write_json({date: versions[date] for date in valid_dates})

    @contextmanager
    def adding(self, rows: DataFrame, dates: Collection[str] | None) -> Iterator[None]:
        """Index the rows that the ``with`` block appends to ``dates`` of a fully indexed lake."""
        versions = dict.fromkeys(dates or (), uuid4().hex) | self._marker.read_json()
        self.forget(dates)
        yield
        self._append(rows, versions)
        self._marker.write_json(versions)

    def _append(self, rows: DataFrame, versions: dict[str, str]) -> None:
        keys = _with_current_version(rows.select("event_key", "date", "day"), versions)
        append_to_partitions(
            keys.withColumnRenamed("current", "edition"), self._root.path, ["day"]
        )


def _with_current_version(rows: DataFrame, versions: dict[str, str]) -> DataFrame:
    version_map = F.from_json(F.lit(json.dumps(versions)), "map<string, string>")
    return rows.withColumn(
        "current", F.try_element_at(version_map, F.col("date").cast("string"))
    )

"""Tests for readers, scratch storage and leases."""

import os
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.logs import CITIES, World, day, message, post, subscription
from zonetrail.concurrency import run_concurrently
from zonetrail.operators.events import normalise_events
from zonetrail.operators.zoning import ZoneMap
from zonetrail.sources.files import Location
from zonetrail.sources.lease import Lease, LocationBusyError
from zonetrail.sources.readers import read_cities, read_city_lines, read_events
from zonetrail.sources.schemas import SchemaError
from zonetrail.sources.scratch import materialise, new_scratch_path, short_lived_scratch

HEADER = "id;city;lat;lng;timezone"
ROWS = [message(1, 1, day(1.5)), post(2, 1, day(2.25)), subscription(2, 7, day(3))]


@pytest.fixture
def shared_folder(spark, tmp_path):
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("spark.checkpoint.dir")
    spark.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")


def write_cities_csv(directory: Path, *lines: str) -> str:
    (directory / "cities.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(directory / "cities.csv")


def test_reads_cities_from_csv(spark, tmp_path):
    path = write_cities_csv(
        tmp_path, HEADER, *(";".join(map(str, city)) for city in CITIES)
    )
    assert_same_rows(read_cities(spark, path), CITIES)


def test_rejects_city_file_with_missing_column(spark, tmp_path):
    with pytest.raises(SchemaError, match="lng is missing"):
        read_cities(
            spark, write_cities_csv(tmp_path, "id;city;lat;timezone", "1;Alton;-30;UTC")
        )


def test_rejects_city_with_invalid_coordinates(spark, tmp_path):
    with pytest.raises(PySparkException, match="unusable row in the city list"):
        ZoneMap(
            read_cities(
                spark, write_cities_csv(tmp_path, HEADER, "1;Alton;-30,5;150;UTC")
            )
        )


def test_rejects_duplicate_city_ids(spark, tmp_path):
    with pytest.raises(ValueError, match="an id occurs twice"):
        ZoneMap(
            read_cities(
                spark, write_cities_csv(tmp_path, HEADER, "1;A;1;1;UTC", "1;B;2;2;UTC")
            )
        )


def test_read_city_lines_preserves_line_numbers(spark, tmp_path):
    path = write_cities_csv(tmp_path, f"\N{BYTE ORDER MARK}{HEADER}\r", "", "1;Île Est")
    assert_same_rows(
        read_city_lines(spark, path), [(1, HEADER), (2, ""), (3, "1;Île Est")]
    )


def test_reads_partitioned_log_with_string_timestamps_and_ids(spark, tmp_path):
    dataset = World(spark, ROWS)
    event = F.col("event").withField("tags", F.array(F.lit("extra")))
    for name in ("message_ts", "datetime", "user"):
        event = event.withField(name, F.col("event")[name].cast("string"))
    path = str(tmp_path / "log")
    dataset.log.withColumn("event", event).write.partitionBy(
        "date", "event_type"
    ).parquet(path)
    assert_same_rows(
        normalise_events(read_events(spark, path)), dataset.events.collect()
    )


def test_reads_timezone_aware_timestamps_as_utc(spark, tmp_path):
    instant = F.expr("TIMESTAMP '2025-01-01 12:00:00.000001Z'")
    event = F.col("event").withField("message_ts", instant)
    World(spark, ROWS[:1]).log.withColumn("event", event).write.parquet(
        str(tmp_path / "log")
    )
    row = normalise_events(read_events(spark, str(tmp_path / "log"))).first()
    assert (row.date, row.ts) == (date(2025, 1, 1), day(1.5).replace(microsecond=1))


def test_schema_error_reports_all_mismatches(spark, tmp_path):
    invalid_columns = {"event": F.col("event").dropFields("user"), "lat": F.lit(True)}
    World(spark, ROWS).log.withColumns(invalid_columns).write.parquet(
        str(tmp_path / "log")
    )
    with pytest.raises(
        SchemaError, match="lat is boolean, not double; event.user is missing"
    ):
        read_events(spark, str(tmp_path / "log"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark, shared_folder):
    assert all(
        str(shared_folder) in file for file in materialise(spark.range(5)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_short_lived_scratch_deletes_only_its_own_tables(spark, shared_folder):
    (shared_folder / "foreign.parquet").touch()
    long_lived_df = materialise(spark.range(5))
    files_before = set(shared_folder.rglob("*.parquet"))
    with short_lived_scratch(spark):
        run_concurrently(spark, lambda: materialise(spark.range(3)))
        assert set(shared_folder.rglob("*.parquet")) > files_before
    assert set(shared_folder.rglob("*.parquet")) == files_before
    assert long_lived_df.count() == 5


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]
    assert run_concurrently(spark, lambda: "a", lambda: "b") == ["a", "b"]


def test_lease_stays_exclusive_until_released(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    with Lease(location, seconds=1):
        time.sleep(1.3)
        with pytest.raises(LocationBusyError), Lease(location, seconds=1):
            pass
    with Lease(location, seconds=1) as lease:
        lease.confirm()


def test_expired_lease_can_be_acquired_by_another_run(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    with Lease(location) as expired_lease:
        for file in tmp_path.iterdir():
            os.utime(file, (0, 0))
        with Lease(location), pytest.raises(LocationBusyError):
            expired_lease.confirm()

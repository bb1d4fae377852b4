"""Tests for the daily refresh and monthly snapshots, including reruns and failure recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows
from tests.logs import (
    BEXLEY,
    CITIES,
    NOWHERE,
    World,
    day,
    log_table,
    message,
    subscription,
    write_tables,
)
from tests.running import PowerCut
from zonetrail.plans.marts.publish import MARTS, MartBuilder, publish_mart
from zonetrail.plans.marts.refresh import refresh_marts
from zonetrail.plans.marts.snapshots import backfill_user_mart
from zonetrail.sources.files import Location
from zonetrail.sources.lease import Lease, LocationBusyError
from zonetrail.sources.schemas import SchemaError
from zonetrail.sources.writers import publish

LOG = [
    message(1, 1, day(1)),
    message(2, 2, day(2)),
    subscription(1, 5),
    subscription(2, 5),
]
REPORT = [("user_mart", 1, 2, 2), ("zone_mart", 2, 1, 2), ("friend_mart", 3, 2, 2)]


class RefreshRunner:
    """Runs the refresh on a small event log and records which marts each run publishes."""

    def __init__(self, spark, data_dir: Path, monkeypatch):
        write_tables(data_dir, LOG)
        self.log = data_dir / "geo_events.parquet"
        self.output = data_dir / "marts"
        self.published: list[str] = []
        self._arguments = (
            spark,
            str(data_dir / "cities.parquet"),
            str(self.log),
            str(self.output),
        )
        self._failing = None
        original_publish = MartBuilder.publish

        def publish_spy(builder, mart, output):
            if mart == self._failing:
                raise PowerCut(mart)
            self.published.append(mart)
            return original_publish(builder, mart, output)

        monkeypatch.setattr(MartBuilder, "publish", publish_spy)

    def __call__(self, failing: str | None = None) -> list:
        self.published, self._failing = [], failing
        return refresh_marts(*self._arguments).collect()


@pytest.fixture
def run(spark, tmp_path, monkeypatch) -> RefreshRunner:
    return RefreshRunner(spark, tmp_path, monkeypatch)


def test_every_run_publishes_the_three_marts_in_order(run):
    for _ in range(2):
        assert_same_rows(run(), REPORT)
        assert run.published == list(MARTS)


def test_restart_after_failure_builds_only_unpublished_marts(run):
    with pytest.raises(PowerCut):
        run(failing="zone_mart")
    assert run.published == ["user_mart"]
    assert_same_rows(run(), REPORT)
    assert run.published == ["zone_mart", "friend_mart"]


def test_restart_with_updated_log_rebuilds_all_marts(run):
    with pytest.raises(PowerCut):
        run(failing="zone_mart")
    pq.write_table(log_table([*LOG, message(3, 2, day(3), BEXLEY)]), run.log)
    expected = [
        ("user_mart", 1, 2, 3),
        ("zone_mart", 2, 2, 3),
        ("friend_mart", 3, 0, 0),
    ]
    assert_same_rows(run(), expected)


def test_missing_log_column_fails_before_writing(run):
    pq.write_table(log_table(LOG).drop_columns("lon"), run.log)
    with pytest.raises(SchemaError):
        run()
    assert not run.output.exists()


def test_refresh_fails_while_lease_is_held(spark, run):
    with Lease(Location(spark, f"{run.output}/_refresh/lease")), pytest.raises(
        LocationBusyError
    ):
        run()
    assert run.published == []


def test_publish_mart_fails_while_lease_is_held(spark, run, tmp_path):
    paths = map(str, (tmp_path / "cities.parquet", run.log, run.output))
    with Lease(Location(spark, f"{run.output}/_refresh/lease")), pytest.raises(
        LocationBusyError
    ):
        publish_mart(spark, "user_mart", *paths)
    assert run.published == []


def test_failed_build_leaves_published_table_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    publish(spark.range(3), path)
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('failed')) AS id"),
            path,
        )
    assert spark.read.parquet(path).count() == 3
    assert publish(spark.range(5), path).count() == 5


def test_snapshots_reflect_corrections_and_can_be_rewritten_individually(
    spark, tmp_path
):
    def backfill(second_message: dict, cities=tuple(CITIES), rewrite=()) -> list[str]:
        dataset = World(
            spark,
            [message(1, None, day(5)), second_message, message(3, 3, day(70))],
            cities,
        )
        snapshots = backfill_user_mart(
            dataset.events, dataset.zones, str(tmp_path), rewrite
        )
        return [row.act_city for row in snapshots.filter("user_id = 2").collect()]

    def list_files(month: str) -> set[Path]:
        return set(tmp_path.glob(f"snapshot_date=2025-{month}-*/*.parquet"))

    corrected = message(2, 2, day(40), BEXLEY)
    renamed = [CITIES[0], (2, "New", *CITIES[1][2:])]
    assert backfill(message(2, 2, day(40))) == ["Alton"] * 2
    assert backfill(corrected) == ["Bexley"] * 2
    assert backfill(corrected, renamed) == ["New"] * 2
    february_files = list_files("02")
    march_files = list_files("03")
    assert backfill(corrected, renamed, [date(2025, 2, 28)]) == ["New"] * 2
    assert list_files("02") != february_files and list_files("03") == march_files
    assert backfill(message(2, 2, day(40), NOWHERE)) == []


def test_backfill_preserves_history_and_skips_up_to_date_snapshots(spark, tmp_path):
    def backfill(rows) -> list:
        dataset = World(spark, rows)
        snapshots = backfill_user_mart(
            dataset.events, dataset.zones, str(tmp_path / "snapshots")
        )
        return snapshots.select("snapshot_date", "user_id", "act_city").collect()

    def list_january_files() -> set[Path]:
        return set(tmp_path.glob("snapshots/snapshot_date=2025-01-31/*.parquet"))

    original = message(1, 1, day(5), (-30.1, 150.0))
    closer_duplicate = message(1, 1, day(5), BEXLEY, filed=date(2025, 3, 2))
    backfill([original])
    files_before = list_january_files()
    expected = [(date(2025, 1, 31), 1, "Alton"), (date(2025, 3, 31), 1, "Bexley")]
    for _ in range(2):
        assert_same_rows(backfill([original, closer_duplicate]), expected)
    assert files_before and list_january_files() == files_before

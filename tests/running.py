"""Test helpers to force large-table code paths, run jobs concurrently, and simulate crashes."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from zonetrail.operators import frames, skew
from zonetrail.plans.estimates import sketches
from zonetrail.plans.social import backtest, encounters, suggestions
from zonetrail.sources.stored_table import VersionedTable

_MAX_CONCURRENT_JOBS = 8


class PowerCut(Exception):
    """Raised to abort a job mid-run."""


@contextmanager
def paths_of_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-table code paths: shuffle joins, salting and tiling."""
    with pytest.MonkeyPatch.context() as patch, setting(
        spark, "autoBroadcastJoinThreshold", -1
    ):
        patch.setattr(skew, "ROWS_PER_SALT", 8)
        patch.setattr(skew, "ROWS_PER_TILE", 4)
        patch.setattr(skew, "ROWS_PER_WINDOW", 30)
        patch.setattr(frames, "MAX_BROADCAST_KEYS", 20)
        patch.setattr(sketches, "MAX_BROADCAST_SKETCHES", 3)
        patch.setattr(suggestions, "CROWDED_MEMBERS", 10)
        patch.setattr(backtest, "BUSY_USER_CHANNELS", 3)
        patch.setattr(encounters, "FLOOD_MESSAGES", 1)
        yield


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override the Spark config ``spark.sql.<name>``."""
    key = f"spark.sql.{name}"
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def run_selected_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_job`` with the ``name`` of every selected test that uses the requesting fixture.

    A job on a small table uses only one core, so several run concurrently. Each test then gets
    its own result or exception from the completed future.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return {name: pool.submit(run_job, name) for name in names}


@contextmanager
def power_cuts(commit: int) -> Iterator[None]:
    """Crash the first write of ``commit`` in every versioned table, leaving partial files behind."""
    original_write = VersionedTable._write
    crashed_paths = set()

    def crash_on_first_write(table, entries, commit_dir):
        if (
            commit_dir.path.endswith(f"={commit}")
            and commit_dir.path not in crashed_paths
        ):
            crashed_paths.add(commit_dir.path)
            # Deliberately invalid Parquet: readers must never open an incomplete commit.
            (commit_dir / "entry=added/part-0.parquet").write_text("half a file")
            raise PowerCut(commit_dir.path)
        original_write(table, entries, commit_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "_write", crash_on_first_write)
        yield

"""Tests that every job with a SQL definition returns exactly the same rows as that SQL."""

from pathlib import Path

import pytest

import zonetrail
from tests.comparing import assert_matches_definition, assert_same_rows, defined_rows
from tests.logs import write_tables
from tests.running import paths_of_large_tables, run_selected_concurrently
from zonetrail.catalogue import discover_queries

QUERIES = discover_queries()
SQL_FILES = {path.stem for path in Path(zonetrail.__file__).parent.rglob("*.sql")}
DEFINITIONS = {name: name for name in QUERIES if name in SQL_FILES} | {
    "approx_heavy_keys": "dominant_keys",
    "approx_similar_subscribers": "similar_subscribers",
}


def assert_query_matches_sql(spark, name: str, data_dir: str) -> int:
    return assert_matches_definition(
        QUERIES[name](spark, data_dir), DEFINITIONS[name], data_dir
    )


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, medium_dir):
    return run_selected_concurrently(
        request, lambda name: assert_query_matches_sql(spark, name, medium_dir)
    )


@pytest.fixture(scope="module")
def odd_comparisons(request, spark, odd_dir):
    with paths_of_large_tables(spark):
        return run_selected_concurrently(
            request, lambda name: assert_query_matches_sql(spark, name, odd_dir)
        )


@pytest.fixture(scope="module")
def results_without_events(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"), log=[])
    return run_selected_concurrently(
        request, lambda name: QUERIES[name](spark, data_dir).collect()
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_friend_mart_matches_sql_definition(spark, request, as_at_scale, tables):
    data_dir = request.getfixturevalue(tables)
    columns = ("user_left", "user_right", "zone_id")
    expected = [
        [row[c] for c in columns]
        for row in defined_rows("friend_suggestions", data_dir)
    ]
    assert_same_rows(QUERIES["friend_mart"](spark, data_dir).select(*columns), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_log(results_without_events, name):
    expected_row_counts = {
        "daily_mart_refresh": 3,
        "city_coverage": 3,
        "zone_volume_forecast": 12,
    }
    assert len(results_without_events[name].result()) == expected_row_counts.get(
        name, 0
    )

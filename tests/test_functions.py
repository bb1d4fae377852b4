"""Tests for the geospatial, date/time and event key column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.logs import World, day, message, row
from zonetrail.functions import clock
from zonetrail.functions.events import event_key
from zonetrail.functions.geo import haversine_km, is_valid_position


def test_haversine_km(spark):
    km_per_degree = 6371 * math.pi / 180
    cases = [
        ((-30.0, 150.0, -30.0, 150.0), 0.0),
        ((0.0, 0.0, 1.0, 0.0), km_per_degree),
        ((0.0, 179.5, 0.0, -179.5), km_per_degree),
        ((89.5, 0.0, 89.5, 180.0), km_per_degree),
        ((8.0, 10.0, -8.0, -170.0), 180 * km_per_degree),
    ]
    rows = [coords for coords, _ in cases] + [(None, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    *actual, null_result = (
        km for (km,) in df.select(haversine_km("a", "b", "c", "d")).collect()
    )
    assert actual == pytest.approx([km for _, km in cases])
    assert null_result is None


def test_is_valid_position(spark):
    valid = [(90.0, 180.0), (-90.0, -180.0), (0.0, -0.0)]
    invalid = [
        (None, 0.0),
        (0.0, math.nan),
        (math.inf, 0.0),
        (90.001, 0.0),
        (0.0, -180.001),
    ]
    df = spark.createDataFrame(valid + invalid, "lat double, lon double")
    actual = [
        is_valid for (is_valid,) in df.select(is_valid_position("lat", "lon")).collect()
    ]
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_date_functions_ignore_session_time_zone(spark):
    # A Sunday, at a time that falls in the session time zone's DST gap.
    ts = clock.utc_literal(datetime(2025, 3, 9, 2, 30, 0, 250))
    periods = [
        trunc(ts)
        for trunc in (clock.hour_of, clock.day_of, clock.week_of, clock.month_of)
    ]
    seconds_past_hour = clock.seconds_between(clock.hour_of(ts), ts)
    *starts, seconds = spark.range(1).select(*periods, seconds_past_hour).first()
    assert starts == [
        datetime(2025, 3, 9, 2),
        date(2025, 3, 9),
        date(2025, 3, 3),
        date(2025, 3, 1),
    ]
    assert seconds == 1800.00025


def test_local_time_repeats_an_hour_when_dst_ends(spark):
    utc_times = (clock.utc_literal(datetime(2025, 4, 5, hour, 30)) for hour in (15, 16))
    local_times = (clock.local_time(ts, F.lit("Australia/Sydney")) for ts in utc_times)
    assert set(spark.range(1).select(*local_times).first()) == {
        datetime(2025, 4, 6, 2, 30)
    }


def test_usable_time_zone_requires_exact_iana_name(spark):
    names = [
        "Australia/Perth",
        "UTC",
        "australia/perth",
        "+08:00",
        "Australia/Alton",
        "",
        None,
    ]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    actual = [name for (name,) in df.select(clock.usable_time_zone("name")).collect()]
    assert actual == ["Australia/Perth", "UTC", None, None, None, None, None]


def test_event_keys_match_only_for_duplicates(spark):
    duplicate_groups = [
        [message(1, 1, day(1)), message(1, 1, day(1), filed=date(2025, 3, 1))],
        [message(1, 1, day(1), message="")],
        [message(1, 1, day(1).replace(microsecond=1))],
        [row("a", (0.0, math.nan)), row("a", (-0.0, -math.nan))],
        [row("a"), row("a") | {"event": None}],
        [row("a", message_id=5)],
        [row("a", message_from=5)],
        [row("a|1|b")],
        [row("a", message="b")],
        [row("")],
        [row(None)],
    ]
    log = World(spark, [event for group in duplicate_groups for event in group]).log
    keys = iter(bytes(key) for (key,) in log.select(event_key()).collect())
    keys_per_group = [{next(keys) for _ in group} for group in duplicate_groups]
    assert all(len(group_keys) == 1 for group_keys in keys_per_group)
    assert len(set.union(*keys_per_group)) == len(duplicate_groups)

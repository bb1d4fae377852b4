"""Tests that estimates and samples are within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.comparing import defined_rows
from tests.globe import pairwise_distances
from tests.logs import World, subscription
from zonetrail.plans.estimates import sketches
from zonetrail.plans.estimates.sketches import (
    PERCENTILES,
    approx_candidate_counts,
    query_approx_candidate_counts,
    query_approx_distance_quantiles,
    query_approx_zone_users,
)
from zonetrail.plans.events.sampling import query_event_sample
from zonetrail.plans.travel.mobility import query_user_activity_centre


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.99
    assert all(error <= max(0.1 * count, 3) for error, count in errors)


def test_approx_zone_users(spark, data_dir):
    users = defaultdict(set)
    for user, _, zone, ts in defined_rows("all_events", data_dir):
        if user is not None and ts:
            users["week", ts.date() - timedelta(ts.weekday()), zone].add(user)
            users["month", ts.date().replace(day=1), zone].add(user)
            users["all", None, zone].add(user)
    estimates = {
        row[:3]: row.users for row in query_approx_zone_users(spark, data_dir).collect()
    }
    assert_close_counts(
        estimates, {key: len(user_ids) for key, user_ids in users.items()}
    )


def test_approx_candidate_counts(spark, data_dir):
    channel_counts = Counter(
        user for user, _ in defined_rows("subscriptions", data_dir)
    )
    candidate_counts = Counter(
        pair.user_left for pair in defined_rows("channel_pairs", data_dir)
    )
    rows = query_approx_candidate_counts(spark, data_dir).collect()
    assert {row.user_id: row.channels for row in rows} == channel_counts
    estimates = {row.user_id: row.channel_mates for row in rows}
    assert_close_counts(
        estimates, {user: candidate_counts[user] for user in channel_counts}
    )


@pytest.mark.parametrize("broadcast", [sketches.MAX_BROADCAST_SKETCHES, 1])
def test_approx_candidate_counts_for_large_channels(spark, monkeypatch, broadcast):
    monkeypatch.setattr(sketches, "MAX_BROADCAST_SKETCHES", broadcast)
    rows = [subscription(user, 1) for user in range(20_000)]
    rows += [subscription(user, 2) for user in range(19_990, 30_000)]
    counts = approx_candidate_counts(World(spark, rows).events).collect()
    exact = [19_999] * 19_990 + [29_999] * 10 + [10_009] * 10_000
    assert_close_counts(
        {row.user_id: row.channel_mates for row in counts}, dict(enumerate(exact))
    )


def test_approx_distance_quantiles(spark, data_dir):
    zone_km = defaultdict(list)
    for msg in defined_rows("nearest_city", data_dir):
        zone_km[msg.zone_id].append(msg.distance_km)
    rows = query_approx_distance_quantiles(spark, data_dir).collect()
    assert {row.zone_id: row.messages for row in rows} == {
        z: len(km) for z, km in zone_km.items()
    }
    for zone, _, *quantiles in rows:
        for percentile, quantile in zip(PERCENTILES, quantiles, strict=True):
            deltas = np.array(zone_km[zone]) - quantile
            assert np.abs(deltas).min() < 1e-9
            assert np.mean(deltas < 1e-9) >= percentile / 100 - 0.005
            assert np.mean(deltas < -1e-9) <= percentile / 100 + 0.005


def test_activity_centre_minimises_mean_distance(spark, data_dir):
    positions = defaultdict(list)
    for msg in defined_rows("nearest_city", data_dir):
        positions[msg.user_id].append((msg.lat, msg.lon))
    rows = query_user_activity_centre(spark, data_dir).collect()
    assert sorted(row.user_id for row in rows) == sorted(positions.keys() - {None})
    for user, message_count, lat, lng, mean_km in rows:
        points = positions[user]
        expected, *baselines = pairwise_distances(
            [(lat, lng), *points[:200]], points
        ).mean(axis=1)
        assert message_count == len(points)
        assert mean_km == pytest.approx(expected, rel=1e-6, abs=1e-6)
        assert mean_km <= min(baselines) * 1.01 + 0.01


def test_event_sample_is_deterministic_and_about_ten_percent(spark, data_dir):
    log = Counter(row[:5] for row in defined_rows("flat_events", data_dir))
    sample, rerun = (
        Counter(query_event_sample(spark, data_dir).collect()) for _ in range(2)
    )
    assert sample == rerun and sample <= log
    for group in (slice(0), slice(0, 1), slice(1, 2)):
        sizes, sampled = (
            Counter(row[group] for row in rows.elements()) for rows in (log, sample)
        )
        for key, size in sizes.items():
            assert size < 100 or abs(sampled[key] - size / 10) <= 1.5 * math.sqrt(size)

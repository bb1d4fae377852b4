"""Tests that user-pair reports with small results avoid all-pairs intermediate joins."""

from math import comb

import pytest

from tests.comparing import assert_same_rows
from tests.globe import pairwise_distances, scatter
from tests.logs import ALTON, World, day, message, subscription
from zonetrail.operators import neighbours, pairs, proximity
from zonetrail.operators.graph import build_undirected_edges
from zonetrail.operators.separation import compute_hop_distances
from zonetrail.operators.skew import tiled_join
from zonetrail.plans.marts.friends import get_last_positions
from zonetrail.plans.social import backtest, suggestions


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the output row count of every many-to-many join (``tiled_join``)."""
    row_counts = []

    def join_and_count(*args):
        joined = tiled_join(*args)
        row_counts.append(joined.count())
        return joined

    for module in (neighbours, pairs, proximity, backtest, suggestions):
        monkeypatch.setattr(module, "tiled_join", join_and_count)
    return row_counts


def test_top_suggestions_bound_join_size_in_one_large_channel(spark, joined_rows):
    positions = scatter(1, 1400, 0.03, [ALTON]) + [ALTON] * 700
    rows = [
        message(user, user, day(1), position, to=-1)
        for user, position in enumerate(positions)
    ]
    rows += [subscription(user, 1) for user in range(len(positions))]
    rows += [message(None, 0, day(1), to=user) for user in range(100, len(positions))]
    dataset = World(spark, rows)
    actual = suggestions.get_top_friend_suggestions(
        dataset.events, get_last_positions(dataset.messages), 3
    )

    distances = pairwise_distances(positions, positions)
    distances[0, 100:] = distances[100:, 0] = distances[
        range(len(positions)), range(len(positions))
    ] = 99
    nearest = distances.argsort(axis=1, kind="stable")[:, :3].tolist()
    assert_same_rows(
        actual.select("user_left", "rank", "user_right"),
        [
            (user, *ranked)
            for user, row in enumerate(nearest)
            for ranked in enumerate(row, 1)
        ],
    )
    assert sum(joined_rows) < comb(len(positions), 2) / 3


def test_backtest_bounds_join_size_with_many_large_channels(spark, joined_rows):
    memberships = [
        (user, (user // 100 + offset) % 40) for user in range(4000) for offset in (0, 1)
    ]
    dataset = World(
        spark, [subscription(user, channel) for user, channel in memberships]
    )
    actual = backtest.backtest_suggestions(dataset.events, dataset.zones, day(9).date())
    assert_same_rows(actual, [("unknown", 40 * (comb(200, 2) - comb(100, 2)), 0, 0.0)])
    assert sum(joined_rows) < 100


def test_hop_distances_bound_join_size_with_many_hubs(spark, joined_rows):
    num_hubs, members_per_hub = 30, 600
    spoke_edges = spark.range(num_hubs * members_per_hub).selectExpr(
        "id", f"-1 - id % {num_hubs}"
    )
    hub_edges = spark.range(-num_hubs, -1).selectExpr("id", "id + 1")
    query_pairs = spark.range(3000, 3000 + num_hubs).selectExpr(
        "0L AS user_left", "id AS user_right"
    )
    actual = compute_hop_distances(
        query_pairs, build_undirected_edges(spoke_edges.union(hub_edges))
    )
    assert_same_rows(
        actual, [(0, 3000 + n, n + 2 if n < 3 else None) for n in range(num_hubs)]
    )
    assert sum(joined_rows) < 2 * num_hubs * members_per_hub

"""Tests comparing graph operators with plain Python on graphs with a hub and a long chain."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.running import setting
from zonetrail.operators import components
from zonetrail.operators.graph import (
    page_rank,
    propagate_seed_labels,
    build_undirected_edges,
)
from zonetrail.operators.separation import compute_hop_distances
from zonetrail.operators.triangles import count_triangles

pytestmark = pytest.mark.usefixtures("as_at_scale")

PAIRS_SCHEMA = "user_left long, user_right long"


def generate_edges() -> list[tuple[int, int]]:
    rng = random.Random(3)
    random_edges = [rng.sample(range(-20, 50), 2) for _ in range(80)]
    hub = [(2**62, user) for user in rng.sample(range(-20, 50), 25)]
    chain = pairwise(rng.sample(range(100, 400), 300))
    return sorted(
        {tuple(sorted(pair)) for pair in (*random_edges, *hub, *chain, (900, 901))}
    )


def build_adjacency(pairs) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in pairs:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def hop_distances(start: int, adjacency: dict[int, set[int]]) -> dict[int, int]:
    hops, queue = {start: 0}, [start]
    for user in queue:
        for neighbour in adjacency.get(user, set()) - hops.keys():
            hops[neighbour] = hops[user] + 1
            queue.append(neighbour)
    return hops


@pytest.mark.parametrize("edges_per_chunk", [10, 10_000])
def test_connected_components(spark, monkeypatch, edges_per_chunk):
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    pairs = generate_edges()
    with setting(spark, "execution.arrow.maxRecordsPerBatch", edges_per_chunk):
        actual = components.connected_components(
            build_undirected_edges(spark.createDataFrame(pairs, PAIRS_SCHEMA))
        )
    adjacency = build_adjacency(pairs)
    reachable = {user: hop_distances(user, adjacency) for user in adjacency}
    assert_same_rows(
        actual, [(user, min(nodes), len(nodes)) for user, nodes in reachable.items()]
    )


def test_page_rank_with_dangling_and_source_nodes(spark):
    edges = [(0, dst) for dst in range(1, 30)] + [
        (1, 2),
        (2, 1),
        (3, 0),
        (30, 3),
        (31, 30),
    ]
    adj = np.zeros((32, 32))
    adj[tuple(zip(*edges))] = 1
    out_degree = adj.sum(axis=1)
    in_degree = adj.sum(axis=0)
    transition = np.where(
        out_degree[:, None] > 0, adj / np.maximum(out_degree, 1)[:, None], 1 / 32
    )
    scores = np.full(32, 1 / 32)
    for _ in range(4):
        scores = 0.15 / 32 + 0.85 * scores @ transition
    actual = page_rank(spark.createDataFrame(edges, "src long, dst long"), 4, 0.85)
    assert_same_rows(
        actual.select("id", "in_degree", "out_degree", "score"),
        [
            (n, int(in_degree[n]), int(out_degree[n]), float(scores[n]))
            for n in range(32)
        ],
    )


def test_hop_distances_between_pairs(spark):
    edges = generate_edges()
    adjacency = build_adjacency(edges)
    pairs = list(combinations([*range(-20, 50, 2), *range(100, 140), 900, 999], 2))
    actual = compute_hop_distances(
        spark.createDataFrame(pairs, PAIRS_SCHEMA),
        build_undirected_edges(spark.createDataFrame(edges, PAIRS_SCHEMA)),
    )
    hops = [hop_distances(src, adjacency).get(dst, 99) for src, dst in pairs]
    assert set(hops) >= {1, 2, 3, 4, 5, 99}
    assert_same_rows(
        actual, [(*pair, n if n <= 4 else None) for pair, n in zip(pairs, hops)]
    )


def test_count_triangles(spark):
    pairs = generate_edges()
    adjacency = build_adjacency(pairs)
    expected = [
        (
            user,
            len(neighbours),
            sum(b in adjacency[a] for a, b in combinations(neighbours, 2)),
        )
        for user, neighbours in adjacency.items()
    ]
    assert_same_rows(
        count_triangles(spark.createDataFrame(pairs, PAIRS_SCHEMA)), expected
    )


def test_label_propagation_uses_majority_vote_and_never_relabels(spark):
    pairs = [(1, 10), (2, 10), (3, 10), (1, 11), (3, 11), (10, 12), (12, 13), (20, 21)]
    seeds = spark.createDataFrame(
        [(1, 7), (2, 7), (3, 5), (4, 5)], "id long, label long"
    )
    actual = propagate_seed_labels(
        build_undirected_edges(spark.createDataFrame(pairs, PAIRS_SCHEMA)), seeds
    )
    reachable = [(10, 7, 2, 1), (11, 5, 1, 1), (12, 7, 1, 2), (13, 7, 1, 3)]
    unreachable = [(20, None, None, None), (21, None, None, None)]
    assert_same_rows(
        actual.select("id", "label", "votes", "wave"), reachable + unreachable
    )

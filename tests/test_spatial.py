"""Tests that compare spatial operators with brute-force pairwise distances."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.globe import pairwise_distances, with_ids, scatter
from zonetrail.operators import nearest
from zonetrail.operators.geomedian import (
    compute_geometric_medians,
    compute_spherical_medians,
)
from zonetrail.operators.nearest import SiteIndex
from zonetrail.operators.neighbours import find_nearest_neighbours
from zonetrail.operators.proximity import distance_join

POINTS_SCHEMA = "id long, lat double, lon double"
SITES_SCHEMA = "id long, lat double, lng double"
BOUNDARY_POSITIONS = [
    (90.0, 180.0),
    (-90.0, -180.0),
    (0.0, 180.0),
    (0.0, -180.0),
    (-30.0, 150.0),
]
TOWNS = [(-30, 150), (-17, 180), (88, 0)]


@pytest.mark.parametrize(
    ("rank", "exceeded_limit"),
    [(1, None), (2, None), (1, "MAX_BROADCAST_SITES"), (2, "MAX_GRID_ENTRIES")],
)
def test_nearest_sites_match_brute_force(spark, monkeypatch, rank, exceeded_limit):
    if exceeded_limit:
        monkeypatch.setattr(nearest, exceeded_limit, 10)
    sites = scatter(1, 150, 0.3) + scatter(2, 30, 20) + scatter(14, 200, 0.004, TOWNS)
    points = scatter(3, 900, 0.5) + scatter(4, 600, 40) + scatter(15, 900, 0.01, TOWNS)
    points += sites[:20] + BOUNDARY_POSITIONS
    index = SiteIndex(spark.createDataFrame(with_ids(sites), SITES_SCHEMA))
    result = index.with_nearest(
        spark.createDataFrame(with_ids(points), POINTS_SCHEMA), "site", rank
    )

    distances = pairwise_distances(points, sites)
    expected_sites = np.argsort(distances, axis=1, kind="stable")[:, rank - 1].tolist()
    # Only the distance-join fallback materialises scratch tables.
    assert bool(result.inputFiles()) == bool(exceeded_limit)
    assert_same_rows(
        result.select("id", "site.id", "site.distance_km"),
        [
            (point, site, float(distances[point, site]))
            for point, site in enumerate(expected_sites)
        ],
    )


@pytest.mark.parametrize("broadcast_sites", [nearest.MAX_BROADCAST_SITES, 1])
def test_nearest_site_breaks_ties_by_lowest_id(spark, monkeypatch, broadcast_sites):
    monkeypatch.setattr(nearest, "MAX_BROADCAST_SITES", broadcast_sites)
    sites = [(9, 10.0, 20.0), (4, 10.0, 22.0), (8, -40.0, 5.0), (-2, -40.0, 5.0)]
    sites += [(1, -30.0, 150.3), (2, -30.0, 150.1)]
    points = with_ids([(10.0, 21.0), (-41.0, 5.0), (-40.0, 5.0), (-30.0, 150.2)])
    index = SiteIndex(spark.createDataFrame(sites, SITES_SCHEMA))
    result = index.with_nearest(spark.createDataFrame(points, POINTS_SCHEMA), "site")
    assert_same_rows(result.select("id", "site.id"), [(0, 4), (1, -2), (2, -2), (3, 1)])


def test_second_nearest_is_null_with_single_site(spark):
    index = SiteIndex(spark.createDataFrame([(1, 0.0, 0.0)], SITES_SCHEMA))
    result = index.with_nearest(
        spark.createDataFrame([(0, 1.0, 1.0)], POINTS_SCHEMA), "site", rank=2
    )
    assert result.first().site is None


@pytest.mark.parametrize("max_km", [1, 30, 12_000])
def test_distance_join_matches_brute_force(spark, as_at_scale, max_km):
    points = scatter(5, 120, min(max_km / 150, 30)) + BOUNDARY_POSITIONS * 2
    left = spark.createDataFrame(with_ids(points), POINTS_SCHEMA)
    pairs = distance_join(left, left.toDF("other_id", "other_lat", "other_lon"), max_km)
    expected = np.argwhere(pairwise_distances(points, points) <= max_km).tolist()
    assert_same_rows(pairs.select("id", "other_id"), expected)


def test_nearest_neighbours_in_dense_and_sparse_regions(spark, as_at_scale):
    points = (
        scatter(6, 150, 0.0005, TOWNS) + scatter(7, 150, 0.4) + [(-30.0, 150.0)] * 150
    )
    result = find_nearest_neighbours(
        spark.createDataFrame(with_ids(points), POINTS_SCHEMA), 5, 30.0
    )

    expected = []
    for point, row in enumerate(pairwise_distances(points, points).tolist()):
        neighbours = sorted(
            (km, other) for other, km in enumerate(row) if other != point and km <= 30
        )
        expected += [
            (point, rank, other, km)
            for rank, (km, other) in enumerate(neighbours[:5], 1)
        ]
    assert_same_rows(result, expected)


def grid_search_min_mean_km(points) -> float:
    """Minimise mean distance with a coarse-to-fine grid search from the best starting point."""
    start_points = np.array(points + scatter(8, 500, 40))
    best = start_points[pairwise_distances(start_points, points).mean(axis=1).argmin()]
    grid = np.mgrid[-4:5, -4:5].reshape(2, -1).T
    for step in 4 * 0.7 ** np.arange(45):
        candidates = best + grid * step
        candidates[:, 0] = candidates[:, 0].clip(-90, 90)
        best = candidates[pairwise_distances(candidates, points).mean(axis=1).argmin()]
    return float(pairwise_distances([best], points).mean())


def test_geometric_medians_are_within_one_percent_of_optimum(spark, as_at_scale):
    groups = [
        [(-30.0, 150.0)],
        [(-30.0, 150.0)] * 40,
        [(0.0, 0.0), (0.0, 180.0)],
        [(-30.0, 150.0)] * 51 + [(-32.0, 116.0)] * 49,
        scatter(9, 15, 0.2, [(-17, 180)]),
        scatter(10, 15, 0.2, [(90, 0)]),
        scatter(11, 400, 0.01, [(-30, 150)]) + [(0.0, 0.0)] * 30,
        scatter(12, 18, 1),
        scatter(13, 300, 25),
    ]
    rows = [
        (group_id, *point) for group_id, points in enumerate(groups) for point in points
    ]
    medians = sorted(
        compute_geometric_medians(
            spark.createDataFrame(rows, POINTS_SCHEMA), "id"
        ).collect()
    )
    for median, points in zip(medians, groups, strict=True):
        expected_mean_km = pairwise_distances(
            [(median.centre_lat, median.centre_lng)], points
        ).mean()
        assert median.points == len(points)
        assert median.mean_km == pytest.approx(expected_mean_km, rel=1e-6, abs=1e-6)
        assert median.mean_km <= grid_search_min_mean_km(points) * 1.01 + 0.01


def test_spherical_medians_converge_within_tolerance_of_lower_bound():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 9, 3000)
    points = rng.normal(size=(3, sizes.sum())) * 10.0 ** rng.uniform(
        -7, 0.5, (3, sizes.sum())
    )
    points[0] += 1
    points /= np.linalg.norm(points, axis=0)
    weights = rng.choice([1, 1, 2, 499, 500], sizes.sum())
    offsets = np.cumsum(sizes) - sizes
    centres, lower_bounds = compute_spherical_medians(points, weights, sizes)
    angles = 2 * np.arcsin(
        np.linalg.norm(points - centres.repeat(sizes, axis=1), axis=0) / 2
    )
    costs = np.add.reduceat(weights * angles, offsets) / np.add.reduceat(
        weights, offsets
    )
    assert np.all(lower_bounds <= costs + 1e-12) and np.all(
        costs <= lower_bounds * 1.003 + 2e-7
    )

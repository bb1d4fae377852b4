"""NumPy haversine distances and synthetic coordinates for geographic edge cases."""

import numpy as np

EDGE_CASE_POSITIONS = [
    (90, 0),
    (-89.9, 40),
    (0, 0),
    (-17, 180),
    (65, -179.9),
    (-30, 150),
    (10, 20),
]


def distance_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    lat_term = np.sin((lat2 - lat1) / 2) ** 2
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(lat_term + lon_term, 1)))


def pairwise_distances(origins, targets) -> np.ndarray:
    """Return the distance matrix, in km, between two sequences of ``(lat, lon)`` points."""
    origins = np.asarray(origins)
    targets = np.asarray(targets)
    return distance_km(origins[:, [0]], origins[:, [1]], targets[:, 0], targets[:, 1])


def scatter(
    seed: int, count: int, std_deg: float, centres=tuple(EDGE_CASE_POSITIONS)
) -> list[tuple]:
    """Sample valid coordinates, normally distributed around the given centres."""
    rng = np.random.default_rng(seed)
    lats, lons = (rng.choice(centres, count) + rng.normal(0, std_deg, (count, 2))).T
    lats = np.where(np.abs(lats) > 90, np.sign(lats) * 180 - lats, lats)
    return list(zip(lats.tolist(), ((lons + 180) % 360 - 180).tolist()))


def with_ids(points) -> list[tuple]:
    return [(point_id, *point) for point_id, point in enumerate(points)]

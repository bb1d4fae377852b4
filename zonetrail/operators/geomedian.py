"""Geometric median per group: the point that minimises the mean distance to its positions."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.functions.geo import (
    EARTH_RADIUS_KM,
    vector_to_lat_lon,
    haversine_km,
    unit_vector,
)
from zonetrail.operators.frames import union_all
from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INITIAL_CELL_FRACTION = 1 / 16
_MIN_CELL_SIZE = 1e-9
_ACCEPTED_EXCESS = 0.005
_ACCEPTED_EXCESS_KM = 0.005

_AXES = ("x", "y", "z")
# Solver tolerances on the optimal mean angle: relative, plus absolute (about a metre).
_SOLVED_EXCESS, _SOLVED_ANGLE = 0.002, 1.6e-7
_RESTART_SPACING = np.radians(20)


def compute_geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return ``points``, ``centre_lat``, ``centre_lng`` and the exact ``mean_km`` per ``key``.

    Each group is aggregated into weighted grid cell centroids. Cell size grows with distance from
    an initial estimate, which bounds the number of cells. The optimal mean distance to the
    centroids is a lower bound on the mean distance to the points. A centre is accepted once it is
    within 0.5% of that bound; otherwise its group is re-aggregated on a finer grid around it.
    """
    points = materialise(points.select(key, "lat", "lon"))
    vectors = points.withColumns(unit_vector("lat", "lon"))
    mean_lat, mean_lng = vector_to_lat_lon(*(F.sum(axis) for axis in _AXES))
    estimates = vectors.groupBy(key).agg(
        mean_lat.alias("centre_lat"), mean_lng.alias("centre_lng")
    )
    distance_km = haversine_km("lat", "lon", "centre_lat", "centre_lng")
    is_converged = (
        F.col("mean_km")
        <= F.col("bound_km") * (1 + _ACCEPTED_EXCESS) + _ACCEPTED_EXCESS_KM
    )
    converged = []
    cell_fraction = _INITIAL_CELL_FRACTION
    num_unconverged = True
    while num_unconverged:
        if cell_fraction < _MIN_CELL_SIZE:
            raise ArithmeticError(
                f"the medians of {num_unconverged} groups do not converge"
            )
        target_size = distance_km / EARTH_RADIUS_KM * cell_fraction
        cell_size = F.pow(
            2, F.floor(F.log2(F.greatest(target_size, F.lit(_MIN_CELL_SIZE))))
        )
        cells = (
            salted_join(vectors, estimates, [key])
            .withColumn("size", cell_size)
            .groupBy(
                key, "size", *(F.floor(F.col(axis) / F.col("size")) for axis in _AXES)
            )
            .agg(
                *(F.sum(axis).alias(axis) for axis in _AXES),
                F.count("*").alias("weight"),
            )
        )
        centres = materialise(_solve_groups(cells, key))
        centre_stats = (
            salted_join(points, centres, [key])
            .groupBy(*centres.columns)
            .agg(F.count("*").alias("points"), F.avg(distance_km).alias("mean_km"))
        )
        centre_stats, num_unconverged = materialise_and_aggregate(
            centre_stats, F.count_if(~is_converged)
        )
        converged.append(centre_stats.filter(is_converged))
        estimates = centre_stats.filter(~is_converged)
        cell_fraction = cell_fraction / 2
    return union_all(converged).select(
        key, "points", "centre_lat", "centre_lng", "mean_km"
    )


def _solve_groups(cells: DataFrame, key: str) -> DataFrame:
    solve_udf = F.arrow_udf(
        _solve_batch, "x double, y double, z double, mean_angle double"
    )
    lat, lng = vector_to_lat_lon(*(f"best.{axis}" for axis in _AXES))
    return (
        cells.groupBy(key)
        .agg(F.collect_list(F.struct(*_AXES, "weight")).alias("cells"))
        .select(key, solve_udf(F.sort_array("cells")).alias("best"))
        .select(
            key,
            lat.alias("centre_lat"),
            lng.alias("centre_lng"),
            (F.col("best.mean_angle") * EARTH_RADIUS_KM).alias("bound_km"),
        )
    )


def _solve_batch(groups: pa.Array) -> pa.Array:
    *axes, weights = (field.to_numpy() for field in groups.flatten().flatten())
    sizes = groups.value_lengths().to_numpy()
    centres, mean_angles = compute_spherical_medians(
        _l2_normalise(np.stack(axes)), weights, sizes
    )
    return pa.StructArray.from_arrays([*centres, mean_angles], [*_AXES, "mean_angle"])


def compute_spherical_medians(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return medians and cost lower bounds for contiguous groups of weighted unit vectors."""
    offsets = np.cumsum(sizes) - sizes
    # The first point breaks the tie when the vectors cancel out.
    means = _l2_normalise(
        np.add.reduceat(points * weights, offsets, axis=1) + 1e-9 * points[:, offsets]
    )
    centres, lower_bounds = _run_weiszfeld(points, weights, sizes, means)

    # The minimum is unique within 45 degrees. Restart wider groups from seeds covering all points.
    cosine = (points * centres.repeat(sizes, axis=1)).sum(axis=0)
    for group in np.flatnonzero(np.minimum.reduceat(cosine, offsets) < np.sqrt(0.5)):
        group_slice = slice(offsets[group], offsets[group] + sizes[group])
        seeds, max_cosine = [], cosine[group_slice]
        while max_cosine.min() < np.cos(_RESTART_SPACING):
            seeds.append(points[:, group_slice][:, max_cosine.argmin()])
            max_cosine = np.maximum(max_cosine, seeds[-1] @ points[:, group_slice])
        num_restarts = len(seeds)
        tiled_inputs = np.tile(points[:, group_slice], num_restarts), np.tile(
            weights[group_slice], num_restarts
        )
        restart_centres, restart_bounds = _run_weiszfeld(
            *tiled_inputs, np.full(num_restarts, sizes[group]), np.stack(seeds, 1)
        )
        if restart_bounds.min() < lower_bounds[group]:
            centres[:, group], lower_bounds[group] = (
                restart_centres[:, restart_bounds.argmin()],
                restart_bounds.min(),
            )
    return centres, lower_bounds


def _run_weiszfeld(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Weiszfeld's algorithm until each group is provably within tolerance or stops improving.

    Each step is followed by a longer trial step to speed up convergence where the cost is flat.
    """
    medians = np.empty_like(centres)
    lower_bounds = np.empty(len(sizes))
    active_groups, step_scale = np.arange(len(sizes)), np.full(len(sizes), 2.0)
    cost, _, step = _evaluate_centres(points, weights, sizes, centres)
    while len(active_groups):
        previous_cost, centres = cost, _l2_normalise(centres + step)
        cost, optimality_gap, step = _evaluate_centres(points, weights, sizes, centres)
        medians[:, active_groups], lower_bounds[active_groups] = (
            centres,
            cost - optimality_gap,
        )
        is_active = optimality_gap > _SOLVED_EXCESS * cost + _SOLVED_ANGLE

        trial_centres = _l2_normalise(centres + step_scale * step)
        trial_cost, _, trial_step = _evaluate_centres(
            points, weights, sizes, trial_centres
        )
        improved = trial_cost < cost
        centres, step = np.where(improved, trial_centres, centres), np.where(
            improved, trial_step, step
        )
        cost = np.minimum(cost, trial_cost)
        step_scale = np.where(improved, step_scale * 3, np.maximum(step_scale / 3, 2))

        is_active &= cost < previous_cost
        points, weights = (
            values[..., is_active.repeat(sizes)] for values in (points, weights)
        )
        active_groups, sizes, centres, cost, step, step_scale = (
            values[..., is_active]
            for values in (active_groups, sizes, centres, cost, step, step_scale)
        )
    return medians, lower_bounds


def _evaluate_centres(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each centre's cost (mean angle to its points), optimality gap bound and next step.

    The cost is convex and the median is within twice the mean angle, so the subgradient norm bounds
    the gap. Points very near the centre are treated as coincident with it and reduce that norm.
    """
    offsets = np.cumsum(sizes) - sizes

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights * values, offsets, axis=-1) / np.add.reduceat(
            weights, offsets
        )

    origin = centres.repeat(sizes, axis=1)
    cosine = (points * origin).sum(axis=0)
    tangent = points - cosine * origin
    sine = np.linalg.norm(tangent, axis=0)
    angle = np.arctan2(sine, cosine)
    direction = tangent / np.maximum(sine, 1e-8)
    cost = weighted_mean(angle)
    is_coincident = angle <= (_SOLVED_EXCESS * cost + _SOLVED_ANGLE).repeat(sizes) / 4
    subgradient_norm = np.maximum(
        np.linalg.norm(weighted_mean(direction * ~is_coincident), axis=0)
        - weighted_mean(is_coincident),
        0,
    )
    step = weighted_mean(direction) / weighted_mean(1 / np.maximum(angle, 1e-8))
    return (
        cost,
        2 * (subgradient_norm * cost + weighted_mean(angle * is_coincident)),
        step,
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=0)

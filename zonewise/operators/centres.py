"""Compute the geometric median of each group of points to a guaranteed tolerance.

Each pass aggregates a group's points into log-polar bins around the current estimate. The number of bins
is bounded regardless of group size. Replacing points with their centroid never increases the total
distance, so solving the binned problem gives both the next estimate and a lower bound on the true
optimum. A group converges once its estimate is within tolerance of the bound, usually in two passes.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from zonewise.functions.distance import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
    metres_east,
    metres_north,
)
from zonewise.operators.joins import skew_safe_join
from zonewise.workspace import materialize, materialize_with_metrics

_SECTORS_PER_RADIAN = 16
_MAX_PASSES = 20
_MAX_SOLVER_STEPS = 10_000
_COINCIDENT_TOLERANCE_M = 1e-7


def geometric_medians(
    points: DataFrame, key: str, tolerance: float = 5e-4
) -> DataFrame:
    """Return the geometric median per key, with ``mean_distance_m`` within relative ``tolerance`` of the optimum."""
    points = materialize(points.select(key, "longitude", "latitude"))
    # Skip avg() when all values are equal, since floating-point rounding could change the value.
    mean_exprs = (
        f"IF(min({axis}) = max({axis}), min({axis}), avg({axis})) AS guess_{axis}"
        for axis in ("longitude", "latitude")
    )
    estimates_df = materialize(points.groupBy(key).agg(*map(expr, mean_exprs)))
    group_columns = estimates_df.columns
    result_schema = f"{estimates_df.schema.toDDL()}, points bigint, mean_distance_m double, done boolean, dx double, dy double"

    def evaluate_group(bins: pa.Table) -> pa.Table:
        return _evaluate_estimate(bins, group_columns, tolerance)

    converged_dfs = []
    for iteration in range(1, _MAX_PASSES + 1):
        bins_df = _aggregate_polar_bins(
            skew_safe_join(points, estimates_df, key, "inner"),
            group_columns,
            _SECTORS_PER_RADIAN * iteration,
        )
        evaluated_df, metrics = materialize_with_metrics(
            bins_df.groupBy(key).applyInArrow(evaluate_group, result_schema),
            unfinished="count_if(NOT done)",
        )
        converged_dfs.append(evaluated_df.filter("done"))
        if not metrics["unfinished"]:
            return reduce(DataFrame.union, converged_dfs).selectExpr(
                key,
                "points",
                "guess_latitude AS latitude",
                "guess_longitude AS longitude",
                "mean_distance_m",
            )
        estimates_df = evaluated_df.filter("NOT done").selectExpr(
            key,
            f"guess_longitude + dx / {METRES_PER_DEGREE_LONGITUDE}D AS guess_longitude",
            f"guess_latitude + dy / {METRES_PER_DEGREE_LATITUDE}D AS guess_latitude",
        )
    raise ArithmeticError(
        f"geometric medians did not reach a tolerance of {tolerance} in {_MAX_PASSES} passes"
    )


def _aggregate_polar_bins(
    points: DataFrame, group_columns: list[str], resolution: int
) -> DataFrame:
    offsets_df = points.selectExpr(
        *group_columns,
        f"{metres_east('longitude - guess_longitude')} AS dx",
        f"{metres_north('latitude - guess_latitude')} AS dy",
        "sqrt(dx * dx + dy * dy) AS distance",
        f"floor(atan2(dy, dx) * {resolution}) AS sector",
        f"floor(ln(greatest(distance, {_COINCIDENT_TOLERANCE_M}D)) * {resolution}) AS band",
    )
    return offsets_df.groupBy(*group_columns, "sector", "band").agg(
        count("*").alias("points"),
        avg("dx").alias("dx"),
        avg("dy").alias("dy"),
        F.sum("distance").alias("distance"),
    )


def _evaluate_estimate(
    bins: pa.Table, group_columns: list[str], tolerance: float
) -> pa.Table:
    """Return whether a group's estimate has converged (``done``) and the offset ``dx, dy`` to the next estimate."""
    weights, dx, dy, distances = (
        bins[name].to_numpy() for name in ("points", "dx", "dy", "distance")
    )
    median, lower_bound = _weiszfeld(
        dx + 1j * dy, weights / weights.sum(), tolerance / 10
    )
    mean_distance = distances.sum() / weights.sum()
    result = {
        "points": [weights.sum()],
        "mean_distance_m": [mean_distance],
        "done": [
            mean_distance <= lower_bound * (1 + tolerance) + _COINCIDENT_TOLERANCE_M
        ],
        "dx": [median.real],
        "dy": [median.imag],
    }
    return pa.table({name: bins[name][:1] for name in group_columns} | result)


class _WeiszfeldResult(NamedTuple):
    site: complex
    mean_distance: float
    lower_bound: float
    next_site: complex


def _weiszfeld_step(
    site: complex, points: np.ndarray, weights: np.ndarray
) -> _WeiszfeldResult:
    """Run one Weiszfeld iteration and compute a dual lower bound from the gradient."""
    distance = np.abs(points - site)
    non_coincident = distance > _COINCIDENT_TOLERANCE_M
    inv_distance_weights = weights[non_coincident] / distance[non_coincident]
    neg_gradient = inv_distance_weights @ (points[non_coincident] - site)
    coincident_weight = weights[~non_coincident].sum()
    mean_distance = weights @ distance
    # Points that coincide with the site cancel the gradient by up to their total weight (subgradient condition).
    if abs(neg_gradient) <= coincident_weight:
        return _WeiszfeldResult(site, mean_distance, mean_distance, site)
    neg_gradient *= 1 - coincident_weight / abs(neg_gradient)
    centroid_dot_product = (neg_gradient.conjugate() * (weights @ points - site)).real
    lower_bound = (mean_distance - centroid_dot_product) / (1 + abs(neg_gradient))
    return _WeiszfeldResult(
        site,
        mean_distance,
        lower_bound,
        site + neg_gradient / inv_distance_weights.sum(),
    )


def _weiszfeld(
    points: np.ndarray, weights: np.ndarray, tolerance: float
) -> tuple[complex, float]:
    """Return the geometric median of complex points and a lower bound on its mean distance. ``weights`` must sum to 1."""
    best = current = _weiszfeld_step(weights @ points, points, weights)
    lower_bound = current.lower_bound
    for _ in range(_MAX_SOLVER_STEPS):
        if best.mean_distance <= lower_bound * (1 + tolerance):
            break
        # Convergence is slow when the optimum lies on a data point, so also evaluate the nearest point.
        nearest = _weiszfeld_step(
            points[np.abs(points - current.site).argmin()], points, weights
        )
        current = _weiszfeld_step(current.next_site, points, weights)
        best = min(
            best, nearest, current, key=lambda candidate: candidate.mean_distance
        )
        lower_bound = max(lower_bound, nearest.lower_bound, current.lower_bound)
    return best.site, lower_bound

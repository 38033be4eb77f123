"""K-means clustering of coordinates, with distances in metres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr

from zonewise.functions.distance import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
    DISTANCE_TOLERANCE_M,
    offset_length_metres,
    metres_east,
    metres_north,
    distance_to_point,
)
from zonewise.workspace import materialize, materialize_with_metrics

# Training stops when no centre moves by more than this fraction of the points' standard distance.
_CONVERGENCE_THRESHOLD = 0.005
_MAX_ITERATIONS = 100
# A result is accepted once another iteration would reduce the sum of squared distances by at most this fraction.
_MAX_RELATIVE_IMPROVEMENT = 0.01


def k_means(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Fit k-means on all ``points`` and add the ``cluster_id`` and coordinates of each point's nearest centre.

    The fitted centres are refined until moving them to their cluster means would barely reduce the cost.
    """
    points = materialize(points)
    centres = sorted(_learn_centres(points, num_clusters, seed))
    while True:
        assigned_df = _assign(points, centres)
        cluster_stats_df = assigned_df.groupBy("cluster_id").agg(
            expr("avg(longitude - centre_longitude) AS east"),
            expr("avg(latitude - centre_latitude) AS north"),
            expr("sum(away * away) AS cost"),
            count("*").alias("members"),
        )
        shifts = cluster_stats_df.selectExpr(
            "*", f"members * pow({offset_length_metres('east', 'north')}, 2) AS gain"
        ).collect()
        if (
            sum(shift.gain for shift in shifts)
            <= _MAX_RELATIVE_IMPROVEMENT * sum(shift.cost for shift in shifts)
            + DISTANCE_TOLERANCE_M**2
        ):
            return assigned_df.drop("away")
        for shift in shifts:
            longitude, latitude = centres[shift.cluster_id]
            centres[shift.cluster_id] = longitude + shift.east, latitude + shift.north


def _assign(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    candidates_sql = ", ".join(
        f"""struct({distance_to_point(f"({longitude}D)", f"({latitude}D)")} AS away, {cluster_id} AS cluster_id,
            {latitude}D AS centre_latitude, {longitude}D AS centre_longitude)"""
        for cluster_id, (longitude, latitude) in enumerate(centres)
    )
    return points.selectExpr("*", f"inline(array(array_min(array({candidates_sql}))))")


def _learn_centres(
    points: DataFrame, num_clusters: int, seed: int
) -> list[tuple[float, float]]:
    """Fit the cluster centres, aggregating points with identical coordinates into one weighted point."""
    x_sql = metres_east("longitude")
    y_sql = metres_north("latitude")
    locations_df, metrics = materialize_with_metrics(
        points.groupBy("longitude", "latitude").count(),
        spots="count(*)",
        x=f"avg({x_sql})",
        y=f"avg({y_sql})",
        spread=f"sqrt(var_pop({x_sql}) + var_pop({y_sql}))",
    )
    if metrics["spots"] <= num_clusters:
        return locations_df.drop("count").collect() or [(0.0, 0.0)]

    centred_coords = array(expr(x_sql) - metrics["x"], expr(y_sql) - metrics["y"])
    training_df = locations_df.select(
        array_to_vector(centred_coords).alias("features"), "count"
    )
    tolerance_m = _CONVERGENCE_THRESHOLD * metrics["spread"]
    estimator = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="count",
        maxIter=_MAX_ITERATIONS,
        tol=tolerance_m,
    )
    centres = estimator.fit(training_df).clusterCenters()
    if len(centres) < num_clusters:
        # With few distinct locations, the default initialization can return too few centres; random sampling cannot.
        centres = estimator.setInitMode("random").fit(training_df).clusterCenters()
    return [
        (
            (x + metrics["x"]) / METRES_PER_DEGREE_LONGITUDE,
            (y + metrics["y"]) / METRES_PER_DEGREE_LATITUDE,
        )
        for x, y in centres
    ]

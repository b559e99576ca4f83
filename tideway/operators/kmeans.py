"""k-means (Lloyd, 1982) with explicit initial centroids, which MLlib's KMeans doesn't support."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    get,
    lit,
    transform,
    zip_with,
)

# Centroids are rounded so that task completion order can't affect later iterations.
_ROUNDING_DIGITS = 12


def kmeans(
    points_df: DataFrame,
    vector_col: str,
    initial_centroids: Sequence[Sequence[float]],
    max_iterations: int = 20,
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its squared ``distance`` to the centroid.

    The total distance never increases between iterations. Empty clusters are dropped. Each
    iteration scans ``points_df``, which should be materialized or cached, and collects only the
    centroids to the driver.
    """
    centroids = [list(centroid) for centroid in initial_centroids]
    num_dimensions = len(centroids[0]) if centroids else 0
    for _ in range(max(max_iterations, 1)):
        assigned_df = _assign_clusters(points_df, vector_col, centroids)
        new_centroids = _compute_centroids(assigned_df, vector_col, num_dimensions)
        if list(new_centroids.values()) == centroids:
            break
        centroids = list(new_centroids.values())

    cluster_index = (
        array_position(lit(list(new_centroids)).cast("array<bigint>"), col("cluster"))
        - 1
    )
    return assigned_df.withColumn("cluster", cluster_index.cast("int")).withColumn(
        "distance",
        get(_squared_distances(vector_col, list(new_centroids.values())), "cluster"),
    )


def _assign_clusters(
    points_df: DataFrame, vector_col: str, centroids: list[list[float]]
) -> DataFrame:
    distances = _squared_distances(vector_col, centroids)
    return points_df.withColumn(
        "cluster", array_position(distances, array_min(distances))
    )


def _squared_distances(vector_col: str, centroids: list[list[float]]) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with(vector_col, centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(lit(centroids).cast("array<array<double>>"), squared_distance_to)


def _compute_centroids(
    assigned_df: DataFrame, vector_col: str, num_dimensions: int
) -> dict[int, list[float]]:
    mean_vector = array(*(avg(col(vector_col)[axis]) for axis in range(num_dimensions)))
    rows = sorted(assigned_df.groupBy("cluster").agg(mean_vector).collect())
    return {
        cluster: [round(x, _ROUNDING_DIGITS) for x in centroid]
        for cluster, centroid in rows
    }

"""K-means clustering for 2D spatial points.

Most iterations run on a fine grid of weighted cells, whose size doesn't grow with the number of
points. The resulting centroids are then validated against the original points and refined if
necessary, which usually takes one more pass.
"""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.sources.scratch import materialize

Point = tuple[float, float]


def find_centroids(
    points: DataFrame,
    x: str,
    y: str,
    k: int,
    tolerance: float = 0.005,
    cells_per_unit: int = 64,
    seed: int = 0,
) -> list[Point]:
    """Find ``k`` centroids, each within ``tolerance`` of the mean of its assigned points.

    No cluster is empty, so fewer are returned only if there are fewer than ``k`` distinct points.
    """
    centroids = _fit_grid_centroids(points, x, y, k, tolerance, cells_per_unit, seed)
    while centroids:
        cluster_stats = (
            assign(points, x, y, centroids)
            .groupBy("cluster")
            .agg(F.avg(x), F.avg(y), (F.min(x) < F.max(x)) | (F.min(y) < F.max(y)))
            .collect()
        )
        active_centroids = [
            centroids[cluster_id - 1] for cluster_id, *_ in cluster_stats
        ]
        means = [(mean_x, mean_y) for _, mean_x, mean_y, _ in cluster_stats]
        splittable_ids = [
            cluster_id for cluster_id, _, _, has_spread in cluster_stats if has_spread
        ]
        if any(
            math.dist(centroid, mean) > tolerance
            for centroid, mean in zip(active_centroids, means)
        ):
            centroids = sorted(means)
        elif len(active_centroids) < k and splittable_ids:
            centroids = _split(
                points, x, y, centroids, active_centroids, min(splittable_ids)
            )
        else:
            return sorted(active_centroids)
    return []


def assign(points: DataFrame, x: str, y: str, centroids: Sequence[Point]) -> DataFrame:
    """Add each point's nearest centroid as ``centre`` and its 1-based index as ``cluster``."""
    squared_distances = ", ".join(
        f"({x} - {cx!r}D) * ({x} - {cx!r}D) + ({y} - {cy!r}D) * ({y} - {cy!r}D)"
        for cx, cy in centroids
    )
    centroid_literals = ", ".join(f"array({cx!r}D, {cy!r}D)" for cx, cy in centroids)
    return (
        points.selectExpr(
            "*", f"CAST(array({squared_distances}) AS array<double>) AS _squares"
        )
        .selectExpr(
            "*", "int(array_position(_squares, array_min(_squares))) AS cluster"
        )
        .selectExpr(
            "*",
            f"CAST(array({centroid_literals}) AS array<array<double>>)[cluster - 1] AS centre",
        )
        .drop("_squares")
    )


def _fit_grid_centroids(
    points: DataFrame,
    x: str,
    y: str,
    k: int,
    tolerance: float,
    cells_per_unit: int,
    seed: int,
) -> list[Point]:
    cells = (
        points.groupBy(*[F.floor(F.col(axis) * cells_per_unit) for axis in (x, y)])
        .agg(F.array(F.avg(x), F.avg(y)).alias("mean"), F.count("*").alias("weight"))
        .select("mean", "weight")
    )
    cells = materialize(cells, "cluster-cells")
    if len(first_cells := cells.take(k + 1)) <= k:
        return sorted(tuple(cell.mean) for cell in first_cells)
    kmeans = KMeans(k=k, weightCol="weight", tol=tolerance / 2, maxIter=200, seed=seed)
    model = kmeans.fit(cells.withColumn("features", array_to_vector("mean")))
    return sorted((float(cx), float(cy)) for cx, cy in model.clusterCenters())


def _split(
    points: DataFrame,
    x: str,
    y: str,
    centroids: Sequence[Point],
    active_centroids: Sequence[Point],
    cluster_id: int,
) -> list[Point]:
    """Return the active centroids, replacing that of ``cluster_id`` with two extreme members."""
    members = assign(points, x, y, centroids).filter(F.col("cluster") == cluster_id)
    extremes = members.agg(F.min(F.struct(x, y)), F.max(F.struct(x, y))).first()
    other_centroids = [
        centroid
        for centroid in active_centroids
        if centroid != centroids[cluster_id - 1]
    ]
    return sorted([*other_centroids, *map(tuple, extremes)])

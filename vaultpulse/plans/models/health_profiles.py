"""Cluster disks by error counters and age using k-means."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    log1p,
)

from vaultpulse.catalog import query
from vaultpulse.functions.readings import all_not_null, finite_or_null
from vaultpulse.schema import ERROR_COUNTERS, HOURS
from vaultpulse.sources.storage import checkpointed
from vaultpulse.sources.tables import read_table

FEATURES = (*ERROR_COUNTERS, HOURS)
MAX_ITERATIONS = 100
# K-means has converged once no centroid moves further than this, in standard deviations.
CONVERGENCE_TOLERANCE = 1e-3

Point = Sequence[float]


def build_health_features(archive: DataFrame) -> DataFrame:
    """Return one row per disk with the log-transformed maximum of each feature, standardised over all disks."""
    log_features = (
        log1p(greatest(F.max(finite_or_null(name)), lit(0.0))).alias(name)
        for name in FEATURES
    )
    disks = checkpointed(
        archive.filter(all_not_null("serial_number"))
        .groupBy("serial_number")
        .agg(*log_features)
    )
    feature_stats = disks.selectExpr(
        *(
            f"(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in FEATURES
        )
    )
    return disks.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                FEATURES, feature_stats.first()
            )
        }
    )


def _squared_distances(centroids: Sequence[Point]) -> Column:
    """Return an array of the squared Euclidean distances from a row to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - ({coord!r}D), 2)" for name, coord in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    return expr(f"cast(array({', '.join(distance_exprs)}) AS array<double>)")


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_cluster_means(
    points: DataFrame, centroids: Sequence[Point]
) -> list[Point]:
    """Return the weighted mean of each non-empty cluster, in centroid order."""
    weighted_means = (
        F.sum(col(name) * col("count")) / F.sum("count") for name in FEATURES
    )
    return [
        row[1:]
        for row in sorted(
            points.groupBy(_nearest_centroid(centroids)).agg(*weighted_means).collect()
        )
    ]


def _fit_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> tuple[list[Point], list[Point]]:
    """Fit k-means with no empty clusters, and return the centroids and the cluster means.

    MLlib may leave a cluster empty. It is then reinitialised at the point furthest from its nearest
    cluster mean, and iteration continues from there.
    """
    first_points = points.select(*FEATURES).take(num_clusters + 1)
    if len(first_points) <= num_clusters:
        return sorted(first_points), sorted(first_points)
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
        seed=seed,
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector(array(*FEATURES))))
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    while True:
        means = _compute_cluster_means(points, centroids)
        if len(means) < num_clusters:
            means.append(
                points.select(*FEATURES)
                .orderBy(desc(array_min(_squared_distances(means))))
                .first()
            )
        elif max(map(math.dist, centroids, means)) <= 2 * CONVERGENCE_TOLERANCE:
            return centroids, means
        centroids = means


def cluster_health_profiles(
    archive: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each disk's cluster and its squared distances to the cluster mean and the global mean.

    Disks with identical features are clustered as one weighted point.
    """
    disks = build_health_features(archive)
    centroids, means = _fit_centroids(
        checkpointed(disks.groupBy(*FEATURES).count()), num_clusters, seed
    )
    return disks.withColumn("cluster_no", _nearest_centroid(centroids)).select(
        "serial_number",
        _squared_distances([[0.0] * len(FEATURES)])[0].alias("norm_sq"),
        "cluster_no",
        get(_squared_distances(means), "cluster_no").alias("distance_sq"),
    )


@query
def disk_health_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the disks into five health profiles by error counters and age."""
    return cluster_health_profiles(read_table(spark, tables, "smart_archive"))

"""k-means clustering, either over a whole DataFrame with MLlib or per group."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.operators.joins import can_broadcast, lookup_join
from tablework.operators.ranking import top_k_per_group
from tablework.session import checkpoint, run_in_parallel
from tablework.sources.tasks import flat_map_rows

_MAX_ITERATIONS = 200

# Sample size per group and number of iterations for centroid initialization.
_SAMPLE_POINTS, _SAMPLE_STEPS = 1000, 15

_CENTROIDS_SCHEMA = "centres array<array<double>>, shift double"

_log = logging.getLogger(__name__)


def fit_kmeans(
    points: DataFrame,
    k: int,
    tolerance: float,
    weight: str | None = None,
    starts: int = 3,
) -> KMeansModel:
    """Fit k-means on the ``features`` column until no centroid moves by more than ``tolerance``.

    A single run can end in a poor local optimum or with an empty cluster, so ``starts`` seeds are fitted in parallel.
    Returns the model with the most non-empty clusters, breaking ties by lowest training cost.
    """
    estimator = KMeans(
        k=k,
        tol=tolerance,
        maxIter=_MAX_ITERATIONS,
        initSteps=3,
        predictionCol="cluster",
    )
    if weight:
        estimator.setWeightCol(weight)

    def fit(seed: int) -> tuple[int, float, KMeansModel]:
        model = estimator.copy().setSeed(seed).fit(points)
        if model.summary.numIter >= estimator.getMaxIter():
            _log.warning(
                "A start of k-means had not converged after %s iterations",
                estimator.getMaxIter(),
            )
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
            model,
        )

    return min(
        run_in_parallel(points.sparkSession, fit, range(starts)),
        key=lambda result: result[:2],
    )[2]


def cluster_groups(
    points: DataFrame, key: str, k: int, tolerance: float, starts: int = 8
) -> DataFrame:
    """Run k-means on ``features`` per ``key`` and add a zero-based ``cluster`` column to materialized ``points``.

    Each group's initial centroids are the best of several runs on a bounded sample of its distinct points. Every
    subsequent iteration is one aggregation over all points in unconverged groups. Centroids stay in a DataFrame, so
    this scales to any number of groups and tolerates skew.
    """
    sample = top_k_per_group(
        points.select(key, "features").distinct(),
        [key],
        [F.xxhash64("features")],
        _SAMPLE_POINTS,
    )
    samples = sample.groupBy(key).agg(
        F.sort_array(F.collect_list("features")).alias("sample")
    )
    init_fn = partial(_init_centroids, k, starts)
    centroids = checkpoint(
        flat_map_rows(
            samples, ["sample"], init_fn, StructType.fromDDL(_CENTROIDS_SCHEMA), [key]
        )
    )
    # Updated centroids may have many more digits than the initial ones, so estimate the size with full-length values.
    is_broadcastable = can_broadcast(
        centroids.select(
            key, F.array_repeat(F.lit(-math.pi), F.size(F.flatten("centres")))
        )
    )

    def assign_clusters(centroids_df: DataFrame) -> DataFrame:
        joined = (
            points.join(F.broadcast(centroids_df), key)
            if is_broadcastable
            else lookup_join(points, centroids_df, [key])
        )
        return joined.withColumn("cluster", _nearest_cluster())

    is_unconverged = F.col("shift") > tolerance**2
    for _ in range(_MAX_ITERATIONS):
        if (unconverged := centroids.filter(is_unconverged)).isEmpty():
            break
        centroids = checkpoint(
            _update_centroids(assign_clusters(unconverged), unconverged, key).union(
                centroids.filter(~is_unconverged)
            )
        )
    else:
        _log.warning(
            "k-means had not converged for some groups after %s iterations",
            _MAX_ITERATIONS,
        )
    return assign_clusters(centroids).select(*points.columns, "cluster")


def _init_centroids(k: int, starts: int, sample: list[list[float]]) -> Iterator[tuple]:
    points = np.array(sample)
    rng = np.random.default_rng(0)
    candidates = []

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    for _ in range(starts):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            # As in k-means++, sample a point with probability proportional to its squared distance.
            centroids.append(
                points[
                    np.argmax(
                        squared_distances(centroids).min(axis=0)
                        / rng.exponential(size=len(points))
                    )
                ]
            )
        for _ in range(_SAMPLE_STEPS):
            labels = squared_distances(centroids).argmin(axis=0)
            centroids = [
                points[labels == i].mean(axis=0) if i in labels else old
                for i, old in enumerate(centroids)
            ]
        candidates.append(
            (
                squared_distances(centroids).min(axis=0).sum(),
                np.array(centroids).tolist(),
            )
        )
    yield min(candidates)[1], math.inf


def _squared_distance(one: Column | str, other: Column) -> Column:
    return F.aggregate(
        F.zip_with(one, other, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _nearest_cluster() -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance("features", centroid).alias("distance"),
            index.alias("cluster"),
        )

    return F.array_min(F.transform("centres", build_candidate))["cluster"]


def _update_centroids(
    assignments: DataFrame, centroids: DataFrame, key: str
) -> DataFrame:
    """Recompute each group's centroids as the cluster means, with the largest squared displacement in ``shift``."""
    by_dimension = assignments.select(key, "cluster", F.posexplode("features")).groupBy(
        key, "cluster", "pos"
    )
    means_map = F.map_from_entries(
        F.collect_list(F.struct(F.array("cluster", "pos"), "mean"))
    ).alias("means")
    means = by_dimension.agg(F.avg("col").alias("mean")).groupBy(key).agg(means_map)

    def update_centroid(centroid: Column, cluster: Column) -> Column:
        return F.transform(
            centroid,
            lambda old, dim: F.coalesce(
                F.try_element_at("means", F.array(cluster, dim)), old
            ),
        )

    new_centroids = F.transform("centres", update_centroid)
    shift = F.array_max(F.zip_with("centres", new_centroids, _squared_distance)).alias(
        "shift"
    )
    return centroids.join(means, key).select(key, new_centroids.alias("centres"), shift)

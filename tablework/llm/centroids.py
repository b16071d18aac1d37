"""Exact integer k-means that uses a PCA rotation to prune most distance computations.

Each vector is stored with a sketch: its leading principal components and the norm of the residual. The squared distance
between two sketches is a lower bound on the squared distance between the vectors. Exact integer distances are computed
only for centroids that this bound cannot prune, so the result matches standard Lloyd iterations and is independent of
floating-point rounding and partitioning.

Vectors are never shuffled. Each iteration is one scan that emits partial sums whose size depends only on the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.session import materialize

_BATCH_ROWS = 2048

# The bound holds for any orthonormal basis, so components can safely be clipped to this magnitude when fitting the PCA.
_FIT_RANGE = 2.0**30

# The bound is computed in doubles and reduced by this fraction of the squared norms, far more than any rounding error.
_BOUND_TOLERANCE = 1e-9

# Partial sums are split into digits of this many bits so that they stay exact at any magnitude.
_DIGIT_BITS = 62


@dataclass(frozen=True)
class Rotation:
    """A PCA rotation: the mean and orthonormal column ``axes`` by descending variance, keeping the top ``n_leading``."""

    centre: np.ndarray
    axes: np.ndarray
    n_leading: int

    def sketch(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leading components followed by its residual norm. This never increases distances."""
        with np.errstate(over="ignore", invalid="ignore"):
            rotated = (points.astype(float) - self.centre) @ self.axes
            residual = np.linalg.norm(rotated[:, self.n_leading :], axis=1)
        return np.column_stack([rotated[:, : self.n_leading], residual])


@dataclass(frozen=True)
class Clustering:
    """The final ``centroids`` and ``members``, with each vector's key, ``cluster``, ``distance`` and ``n_measured``.

    ``distance`` is the squared Euclidean distance, and ``n_measured`` is the number of centroids left after pruning.
    """

    centroids: list[list[int]]
    members: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    width: int,
    max_iterations: int = 5,
    scale: int = 256,
    seed: int = 0,
    variance_share: float = 0.9,
    key: str = "vec_id",
) -> Clustering:
    """Assign rows whose ``embedding`` has ``width`` dimensions to ``k`` clusters.

    Each component x is quantized to floor(``scale`` * x). Centroids are initialized from the vectors with the smallest
    SHA-256 of ``<seed>:<key>``. Each iteration updates a centroid to the floor of its cluster mean; empty clusters keep
    their centroid. ``variance_share`` controls how many principal components are stored and affects only performance.

    Vectors that are null, have the wrong length, or contain null or non-finite values are dropped. Ties go to the
    lowest centroid index. Duplicate rows are all counted, and null keys sort last during initialization. With fewer
    than ``k`` vectors there is one centroid per vector, and empty input returns no rows. Arithmetic is exact at any
    magnitude, but a distance that overflows a bigint is returned as null. Other columns are ignored.
    """
    if k < 1 or width < 1:
        raise ValueError("k and width must be at least 1")
    points = _scale_vectors(vectors, key, width, scale)
    rotation = fit_rotation(points, width, variance_share)
    sketch_schema = StructType(
        [*points.schema, *StructType.fromDDL("sketch array<double>")]
    )
    sketched = materialize(
        points.mapInArrow(partial(_add_sketches, rotation), sketch_schema), "points"
    )

    centroids = _init_centroids(sketched, k, width, seed)
    for _ in range(max_iterations):
        centroids, prev_centroids = (
            _update_centroids(sketched.drop("key"), rotation, centroids),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break

    schema = StructType(
        [
            points.schema["key"],
            *StructType.fromDDL("cluster int, distance bigint, n_measured int"),
        ]
    )
    members = sketched.mapInArrow(
        partial(_assign_clusters, rotation, centroids), schema
    )
    return Clustering(centroids.tolist(), members.toDF(key, *members.columns[1:]))


def fit_rotation(points: DataFrame, width: int, variance_share: float) -> Rotation:
    """Fit a PCA rotation to the ``point`` column, computing the moments in a single aggregation."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in filter(len, batches):
            clipped = np.clip(
                np.floor(_to_matrix(batch["point"])), -_FIT_RANGE, _FIT_RANGE
            )
            augmented = np.column_stack([np.ones(len(clipped)), clipped])
            total += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    partial_moments = points.select("point").mapInArrow(
        compute_partial_moments, "cell bigint, total double"
    )
    moments = np.zeros((width + 1, width + 1))
    for cell, total in partial_moments.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    moments /= max(moments[0, 0], 1)
    mean = moments[0, 1:]
    variances, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    cumulative_variance = np.cumsum(np.maximum(variances[::-1], 0))
    n_leading = (
        int(
            np.searchsorted(
                cumulative_variance, variance_share * cumulative_variance[-1]
            )
        )
        + 1
    )
    return Rotation(mean, np.ascontiguousarray(axes[:, ::-1]), min(n_leading, width))


def _scale_vectors(vectors: DataFrame, key: str, width: int, scale: int) -> DataFrame:
    """Scale vectors and drop invalid ones. Values stay doubles, whose floor is exact where a bigint could overflow."""
    scaled = F.transform(
        F.col("embedding").cast("array<double>"), lambda component: component * scale
    )
    is_finite = F.forall("point", lambda component: F.abs(component) < float("inf"))
    matching_width = vectors.filter(F.size("embedding") == width)
    return matching_width.select(F.col(key).alias("key"), scaled.alias("point")).filter(
        is_finite
    )


def _init_centroids(points: DataFrame, k: int, width: int, seed: int) -> np.ndarray:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    sample = (
        points.select(digest.alias("draw"), "point")
        .orderBy(F.asc_nulls_last("draw"), "point")
        .limit(k)
        .collect()
    )
    return _to_python_ints(np.floor([row.point for row in sample]).reshape(-1, width))


def _update_centroids(
    points: DataFrame, rotation: Rotation, centroids: np.ndarray
) -> np.ndarray:
    """Run one Lloyd iteration. ``sums`` has one row per centroid, with the member count in the last column."""
    digits = points.mapInArrow(
        partial(_sum_members, rotation, centroids),
        "cell bigint, shift bigint, digit bigint",
    )
    totals = digits.groupBy("cell", "shift").agg(
        F.sum(F.col("digit").cast("decimal(38, 0)"))
    )
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cell, shift, total in totals.collect():
        sums.flat[cell] += int(total) << shift
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def _add_sketches(
    rotation: Rotation, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sketches = rotation.sketch(np.floor(_to_matrix(batch["point"])))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * sketches.shape[1]
        yield batch.append_column(
            "sketch", pa.ListArray.from_arrays(offsets, sketches.ravel())
        )


def _sum_members(
    rotation: Rotation, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for _, points, nearest, _, _ in _search_batches(rotation, centroids, batches):
        order = np.argsort(nearest)
        cluster_ids, starts, counts = np.unique(
            nearest[order], return_index=True, return_counts=True
        )
        sums[cluster_ids] += np.column_stack(
            [np.add.reduceat(points[order], starts), counts]
        ).astype(object)
    digits = [
        {
            "cell": cell,
            "shift": shift,
            "digit": (abs(total) >> shift)
            % (1 << _DIGIT_BITS)
            * (-1 if total < 0 else 1),
        }
        for cell, total in enumerate(sums.flat)
        for shift in range(0, total.bit_length(), _DIGIT_BITS)
    ]
    if digits:
        yield pa.RecordBatch.from_pylist(digits)


def _assign_clusters(
    rotation: Rotation, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, _, nearest, distances, n_measured in _search_batches(
        rotation, centroids, batches
    ):
        overflows = distances > np.iinfo(np.int64).max
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "cluster": nearest.astype(np.int32),
                "distance": pa.array(
                    np.where(overflows, 0, distances).astype(np.int64), mask=overflows
                ),
                "n_measured": n_measured.astype(np.int32),
            }
        )


def _search_batches(
    rotation: Rotation, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each chunk of rows with its integer points, nearest centroids, distances and unpruned centroid counts."""
    centroid_sketches = rotation.sketch(centroids)
    centroid_max_abs = np.abs(centroids).max(initial=0)
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            chunk = batch.slice(start, _BATCH_ROWS)
            points = np.floor(_to_matrix(chunk["point"]))
            if (int(np.abs(points).max()) + centroid_max_abs) ** 2 * points.shape[
                1
            ] < 1 << 62:
                points = points.astype(np.int64)
                int_centroids = centroids.astype(np.int64)
            else:
                points = _to_python_ints(points)
                int_centroids = centroids
            bounds = lower_bounds(_to_matrix(chunk["sketch"]), centroid_sketches)
            yield chunk, points, *_find_nearest_centroids(points, int_centroids, bounds)


def lower_bounds(sketches: np.ndarray, centroid_sketches: np.ndarray) -> np.ndarray:
    """Return a lower bound on the squared distance for every vector-centroid pair."""
    with np.errstate(over="ignore", invalid="ignore"):
        squared_norms = (sketches**2).sum(axis=1)[:, None] + (
            centroid_sketches**2
        ).sum(axis=1)
        bounds = (
            squared_norms * (1 - _BOUND_TOLERANCE) - 2 * sketches @ centroid_sketches.T
        )
    return np.where(np.isfinite(bounds), bounds, 0)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find each point's nearest centroid, pruning any whose bound exceeds the distance to the lowest-bound centroid."""

    def compute_squared_distances(
        point_idx: np.ndarray, centroid_idx: np.ndarray
    ) -> np.ndarray:
        differences = points[point_idx] - centroids[centroid_idx]
        return (differences * differences).sum(axis=1)

    row_idx = np.arange(len(points))
    best_candidate = bounds.argmin(axis=1)
    upper_bounds = compute_squared_distances(row_idx, best_candidate)
    is_candidate = bounds <= upper_bounds[:, None]
    is_candidate[row_idx, best_candidate] = False
    distances = np.repeat(upper_bounds[:, None] + 1, len(centroids), axis=1)
    distances[row_idx, best_candidate] = upper_bounds
    distances[is_candidate] = compute_squared_distances(*np.nonzero(is_candidate))
    nearest = distances.argmin(axis=1)
    return nearest, distances[row_idx, nearest], is_candidate.sum(axis=1) + 1


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert an array to arbitrary-precision Python integers to avoid overflow."""
    return np.frompyfunc(int, 1, 1)(values)

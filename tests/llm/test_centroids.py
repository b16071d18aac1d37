"""Test that k-means with distance pruning exactly matches a reference Lloyd's algorithm using Python integers."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from tablework.llm.centroids import Rotation, cluster_vectors, lower_bounds
from tablework.llm.statements import EMBEDDING_CLUSTERS_SQL
from tests.llm.corpus import executed_plan, table, write_table
from tests.support.tables import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def reference_kmeans(rows, k, dim, n_iterations=5):
    valid_rows = [
        row for row in rows if row[1] and len(row[1]) == dim and None not in row[1]
    ]
    points = [
        (key, [math.floor(256 * x) for x in vector])
        for key, vector in valid_rows
        if np.isfinite(vector).all()
    ]

    def seeding_sort_key(row):
        return (
            "~"
            if row[0] is None
            else hashlib.sha256(f"0:{row[0]}".encode()).hexdigest()
        ), row[1]

    def find_nearest_centroid(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), n)
            for n, centroid in enumerate(centroids)
        )

    centroids = [point for _, point in sorted(points, key=seeding_sort_key)[:k]]
    for _ in range(n_iterations):
        assignments = [find_nearest_centroid(point)[1] for _, point in points]
        clusters = [
            [
                point
                for (_, point), cluster_id in zip(points, assignments)
                if cluster_id == n
            ]
            for n in range(len(centroids))
        ]
        centroids = [
            [sum(coords) // len(cluster) for coords in zip(*cluster)] or previous
            for cluster, previous in zip(clusters, centroids)
        ]
    members = [(key, *find_nearest_centroid(point)) for key, point in points]
    return centroids, [
        (key, cluster_id, distance if distance < 2**63 else None)
        for key, distance, cluster_id in members
    ]


def assert_matches_reference_kmeans(spark, rows, k, dim, **options):
    result = cluster_vectors(table(spark, rows, SCHEMA), k, dim, **options)
    expected_centroids, expected_members = reference_kmeans(rows, k, dim)
    assert result.centroids == expected_centroids
    assert_rows(result.members.drop("n_measured"), expected_members)
    return result


@pytest.mark.parametrize("variance_share", [0.0, 0.9])
def test_pruning_skips_distance_computations_without_changing_results(
    spark, variance_share
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 3)) @ rng.normal(size=(3, 16))
    vectors = centroids[rng.integers(12, size=500)] + rng.normal(
        scale=0.1, size=(500, 16)
    )
    result = assert_matches_reference_kmeans(
        spark, list(enumerate(vectors.tolist())), 12, 16, variance_share=variance_share
    )
    assert result.members.groupBy().avg("n_measured").first()[0] < 4
    assert "Exchange" not in executed_plan(result.members)


@pytest.mark.parametrize("n_leading", [1, 4, 8])
@pytest.mark.parametrize("reach", [3, 10**8])
def test_lower_bound_never_exceeds_squared_distance(n_leading, reach):
    rng = np.random.default_rng(1)
    points = rng.integers(-reach, reach, size=(200, 8))
    sketches = Rotation(
        rng.normal(size=8) * reach, np.linalg.qr(rng.normal(size=(8, 8)))[0], n_leading
    ).sketch(points)
    assert (
        lower_bounds(sketches, sketches)
        <= ((points[:, None] - points) ** 2).sum(axis=2)
    ).all()


def test_handles_ties_duplicates_null_keys_and_invalid_vectors(spark):
    grid = [(n, [(n % 3 - 1) / 256, (n // 3 % 3 - 1.5) / 256]) for n in range(40)]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 100_000,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    assert_matches_reference_kmeans(
        spark,
        [
            *grid,
            *grid[:5],
            (3, [0.02, 0.0]),
            (None, [0.0, 0.0]),
            *enumerate(invalid_vectors, 100),
        ],
        7,
        2,
    )


def test_large_components_do_not_lose_precision(spark):
    rows = [(n, [n / 7, -n / 3]) for n in range(20)] + [
        (20, [-3e38, 1.0]),
        (21, [-2e38, 1.0]),
        (22, [1e300, 2.0]),
    ]
    assert_matches_reference_kmeans(spark, rows, 4, 2)

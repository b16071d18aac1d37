"""Test that cross-polytope LSH finds the same near-duplicate pairs as brute force and counts each once."""

import math

import numpy as np
import pyarrow as pa

from tablework.llm import embeddings
from tablework.llm.embeddings import hadamard_transform, find_near_duplicate_vectors
from tablework.llm.tiles import map_tiles
from tablework.session import overridden
from tests.llm.corpus import connected_components, table, write_table
from tests.support.tables import assert_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(rng, vector, cosine):
    vector, orthogonal = vector / np.linalg.norm(vector), rng.normal(size=len(vector))
    orthogonal -= vector * (vector @ orthogonal)
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_transform_matches_hadamard_matrix():
    signs = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    )
    assert np.allclose(hadamard_transform(np.eye(16)), signs / 4)


def test_handles_clusters_duplicates_and_chains_exceeding_block_size(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=48)
    chain = [rng.normal(size=48)]
    for _ in range(25):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.95))
    cluster = [
        make_vector_at_cosine(rng, centroid, rng.uniform(0.94, 0.999))
        for _ in range(150)
    ]
    vectors = np.array(
        [*cluster, *[cluster[0]] * 30, *chain, *rng.normal(size=(100, 48))]
    )
    labels = [int(i % 7 == 0) if i < 180 else 0 for i in range(len(vectors))]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    component_ids = connected_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )

    df = table(spark, list(zip(range(len(vectors)), vectors.tolist(), labels)), SCHEMA)
    expected = [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]
    assert_rows(
        find_near_duplicate_vectors(df, recall=0.999999, block_size=16), expected
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1000, 64))
    neighbors = [
        make_vector_at_cosine(rng, base, 0.930001 if i < 800 else 0.929999)
        for i, base in enumerate(base_vectors)
    ]
    rows = [
        (i, vector.tolist(), 3) for i, vector in enumerate([*base_vectors, *neighbors])
    ]
    n_links = dict(
        find_near_duplicate_vectors(table(spark, rows, SCHEMA))
        .select("vec_id", "n_links")
        .collect()
    )
    assert sum(n_links[i] for i in range(800)) >= 792 and not any(
        n_links[i] for i in range(800, 1000)
    )


def test_pair_colliding_in_every_hash_table_is_compared_only_in_first(
    spark, monkeypatch
):
    tile_inputs = []
    monkeypatch.setattr(
        embeddings,
        "map_tiles",
        lambda df, *args: tile_inputs.append(df) or map_tiles(df, *args),
    )
    vector = np.random.default_rng(2).normal(size=64)
    result_df = find_near_duplicate_vectors(
        table(spark, [(1, vector.tolist(), 0), (2, (2 * vector).tolist(), 0)], SCHEMA)
    )
    assert_rows(result_df, [(1, 1, 1, True), (2, 1, 1, False)])
    assert_rows(
        tile_inputs[0].selectExpr("vec_id", "slot", "size(buckets)"),
        [(1, 0, 4), (2, 0, 4)],
    )


def test_matches_vectors_within_and_across_arrow_batches(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(5, 64))
    sizes = [1, 2, 3, 7, 20]
    assignments = rng.permutation(np.repeat(np.arange(len(sizes)), sizes)).tolist()
    rows = [
        (i, make_vector_at_cosine(rng, centroids[cluster], 0.99).tolist(), 0)
        for i, cluster in enumerate(assignments)
    ]
    expected = [
        (
            i,
            sizes[cluster] - 1,
            assignments.index(cluster),
            assignments.index(cluster) == i,
        )
        for i, cluster in enumerate(assignments)
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows(find_near_duplicate_vectors(table(spark, rows, SCHEMA)), expected)


def test_single_precision_is_compared_in_double_precision(spark):
    vectors = np.float32(
        [[1, 0], [0.93, 0.3675595], [3e38, 3e38], [1e-45, 1e-45]]
    ).tolist()
    cosine = vectors[1][0] / math.hypot(*vectors[1])
    df = table(
        spark,
        [(i, vector, i // 2) for i, vector in enumerate(vectors)],
        SCHEMA.replace("double", "float"),
    )
    for threshold, n_links in [(cosine - 1e-12, 1), (cosine + 1e-12, 0)]:
        result_df = find_near_duplicate_vectors(df, threshold).select(
            "vec_id", "n_links"
        )
        assert_rows(result_df, [(0, n_links), (1, n_links), (2, 1), (3, 1)])


def test_distinct_vectors_with_same_id_count_once(spark):
    rows = [(1, [1.0, 0.01], 0), (1, [1.0, 0.02], 0), (2, [1.0, 0.0], 0)]
    expected = [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]
    assert_rows(find_near_duplicate_vectors(table(spark, rows, SCHEMA)), expected)


def test_high_dimensional_vectors_match_without_affecting_other_hashers(
    spark, monkeypatch
):
    captured_hashers = []
    original_compare = embeddings._compare_buckets
    monkeypatch.setattr(
        embeddings,
        "_compare_buckets",
        lambda *args: captured_hashers.append(args[1]) or original_compare(*args),
    )
    rng = np.random.default_rng(4)
    base_vectors = [rng.normal(size=dim) for dim in (64, 100_000)]
    vectors = [
        *base_vectors,
        *(make_vector_at_cosine(rng, base, 0.96) for base in base_vectors),
        rng.normal(size=4097),
    ]
    result_df = find_near_duplicate_vectors(
        table(
            spark, [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)], SCHEMA
        )
    )
    assert_rows(
        result_df,
        [
            (0, 1, 0, True),
            (1, 1, 1, True),
            (2, 1, 0, False),
            (3, 1, 1, False),
            (4, 0, 4, True),
        ],
    )
    assert captured_hashers[0][64] == embeddings.CrossPolytopeHash.tuned(
        64, 2, 0.93, 0.999, 4
    )
    assert sorted(hasher.width for hasher in captured_hashers[0].values()) == [64, 512]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unmatched_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 1),
        (33, [-1.0, -1.0], 1),
    ]
    near_duplicates = [
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1.1e-300], 1),
        (3, [1e-300, 1.1e-300], 1),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, [*unmatched_rows, *near_duplicates, (None, [1.0, 1.0], 1)], SCHEMA)
    )
    expected = [(i, 0, i, True) for i, *_ in unmatched_rows] + [
        (i, 2, 1, i == 1) for i, *_ in near_duplicates
    ]
    assert_rows(result_df, [*expected, (None, 0, None, True)])


def test_handles_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []

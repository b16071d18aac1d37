"""Tests that grouped ridge regression matches fitting each group independently."""

import numpy as np
import pytest

from tablework.operators.regression import fit_ridge, predict_linear

SCHEMA = "key long, features array<double>, target double"


def test_fit_ridge_matches_numpy_across_group_sizes_and_feature_counts(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    rows = []
    expected = {}
    for key, (n_rows, n_features) in enumerate(
        [(3000, 12), (2, 5), *[(20, 1 + n % 4) for n in range(200)]]
    ):
        features = rng.normal(size=(n_rows, n_features)) * 10.0 ** rng.integers(
            -3, 4, n_features
        )
        targets = features @ rng.normal(size=n_features) + rng.normal(50, 1, n_rows)
        rows += zip([key] * n_rows, features.tolist(), targets.tolist())
        design_matrix = np.column_stack([np.ones(n_rows), features])
        penalty_matrix = np.diag([0, *(0.01 * (features**2).sum(axis=0))])
        expected[key] = pytest.approx(
            np.linalg.solve(
                design_matrix.T @ design_matrix + penalty_matrix,
                design_matrix.T @ targets,
            ).tolist(),
            rel=1e-6,
        )
    assert (
        dict(fit_ridge(spark.createDataFrame(rows, SCHEMA), "key", 0.01).collect())
        == expected
    )


def test_fit_ridge_handles_zero_duplicate_and_constant_features_and_single_row_group(
    spark,
):
    rows = [(1, [0.0, x, x, 5.0], 10 + 4 * x) for x in (-1.0, 0.0, 1.0)] + [
        (2, [3.0], 7.0)
    ]
    training_df = spark.createDataFrame(rows, SCHEMA)
    weights_df = fit_ridge(training_df, "key", 1e-6)
    assert dict(weights_df.collect())[1] == pytest.approx([10, 0, 2, 2, 0], abs=1e-4)
    actual, predicted = zip(
        *training_df.join(weights_df, "key")
        .select("target", predict_linear())
        .collect()
    )
    assert predicted == pytest.approx(actual, abs=1e-4)


def test_fit_ridge_accepts_empty_input_and_rejects_zero_penalty(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert fit_ridge(empty_df, "key").collect() == []
    with pytest.raises(ValueError, match="penalty"):
        fit_ridge(empty_df, "key", 0)

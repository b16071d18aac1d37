"""Tests that top-k search in descending norm order returns the same products as brute-force scoring."""

import numpy as np
import pytest

from tablework.retail import recommendations
from tests.support.tables import assert_rows


@pytest.mark.parametrize("products_per_block", [7, 20, 1000])
def test_rank_products_handles_ties_owned_items_and_fewer_than_k_candidates(
    spark, monkeypatch, products_per_block
):
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_BLOCK", products_per_block)
    rng = np.random.default_rng(0)
    customer_factors, product_factors = (
        rng.integers(-2, 3, size=(n, 2)) / 2 for n in (40, 20)
    )
    owned_items = [
        rng.permutation(20)[: customer // 2 + 1].tolist() for customer in range(40)
    ]
    expected = []
    for customer, scores in enumerate(customer_factors @ product_factors.T):
        ranked = sorted(
            set(range(20)) - set(owned_items[customer]),
            key=lambda item: (-scores[item], item),
        )
        expected += [(customer, rank, item) for rank, item in enumerate(ranked[:3], 1)]
    customers_df = spark.createDataFrame(
        list(zip(range(40), owned_items, customer_factors.tolist())),
        ["customer_id", "owned", "factors"],
    )
    products_df = spark.createDataFrame(
        list(enumerate(product_factors.tolist())), "id int, features array<float>"
    )
    assert_rows(recommendations.rank_products(customers_df, products_df, 3), expected)


def test_search_prunes_low_norm_products():
    rng = np.random.default_rng(1)
    items = np.arange(20_000)
    customer_factors = rng.normal(size=(50, 8))
    directions = rng.normal(size=(len(items), 8))
    product_factors = (
        directions
        / np.linalg.norm(directions, axis=1, keepdims=True)
        / np.sqrt(items[:, None] + 1)
    )
    top_k = np.full((len(customer_factors), 10), recommendations.NO_CANDIDATE)
    n_scored = recommendations.search(
        customer_factors, product_factors, items, np.zeros((2, 0), int), top_k
    )
    brute_force_top_k = np.argsort(
        -(customer_factors @ product_factors.T).round(4), axis=1, kind="stable"
    )[:, :10]
    assert (
        np.sort(-top_k, axis=1) % 2**31 == brute_force_top_k
    ).all() and n_scored.max() < len(items) / 10

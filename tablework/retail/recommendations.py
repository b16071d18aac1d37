"""Product recommendations using implicit-feedback matrix factorization (Hu, Koren and Volinsky, ICDM 2008)."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.joins import lookup_join
from tablework.operators.ordered import OrderedRows
from tablework.operators.regression import dot
from tablework.retail.customers import filter_purchases
from tablework.session import checkpoint

# Number of product factor vectors sent to the tasks at a time (about 30 MB).
PRODUCTS_PER_BLOCK = 250_000

# Scores are quantized to multiples of 1 / _SCORE_STEPS and packed with the item ID into a single integer.
_SCORE_STEPS, _ITEM_BITS = 10_000, 31
NO_CANDIDATE = -(1 << 62)

_RECOMMENDATION_SCHEMA = "customer_id bigint, rec_rank int, stock_code string"


def recommend(
    lines: DataFrame, cutoff: date = date(2023, 10, 1), k: int = 10, rank: int = 32
) -> DataFrame:
    """Recommend ``k`` unpurchased products to each customer, training on purchases before ``cutoff``.

    Alternating least squares (ALS) fits ``rank`` latent factors per customer and product. All purchases are used, and
    repeat purchases carry more weight. The top-k search is exact over all products, with ties broken by popularity.
    A customer gets fewer than ``k`` recommendations only if they have purchased nearly every product.
    """
    spark = lines.sparkSession
    cutoff_ts = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    purchases = filter_purchases(lines).filter(
        F.isnotnull("stock_code") & (F.col("invoice_date") < cutoff_ts)
    )
    history = checkpoint(
        purchases.groupBy("customer_id", "stock_code").agg(F.count("*").alias("rating"))
    )
    products = _index_by_frequency(history, "stock_code", "item")
    customers = _index_by_frequency(history, "customer_id", "user")
    if products.isEmpty():
        return spark.createDataFrame([], _RECOMMENDATION_SCHEMA)
    ratings = checkpoint(
        lookup_join(
            lookup_join(history, products, ["stock_code"]), customers, ["customer_id"]
        )
    )
    als = ALS(rank=rank, implicitPrefs=True, alpha=2.0, regParam=0.5, maxIter=8, seed=0)
    model = als.setNumBlocks(spark.sparkContext.defaultParallelism).fit(ratings)

    # Each customer's collected list is bounded by the catalog size.
    purchased_items = ratings.groupBy("user", "customer_id").agg(
        F.collect_list("item").alias("owned")
    )
    user_factors = purchased_items.join(
        model.userFactors.toDF("user", "factors"), "user"
    ).drop("user")
    recommendations = rank_products(user_factors, model.itemFactors, k)
    return lookup_join(recommendations, products, ["item"]).select(
        "customer_id", "rec_rank", "stock_code"
    )


def rank_products(user_factors: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Rank the top ``k`` products for each ``customer_id``, excluding those in ``owned``.

    The score is the dot product of ``factors`` and ``features``, which is bounded by the product of their norms.
    Products are therefore scanned in descending norm order, and a customer's search stops once the next product cannot
    reach their ``k``-th best score (Teflioudi and Gemulla, TODS 2016). Popular products have the largest norms, so the
    long tail is pruned, and blocks that no customer needs are never fetched.
    """
    neg_squared_norm = -dot(*[F.col("features").cast("array<double>")] * 2)
    ordered = OrderedRows.of(
        products.withColumns({"shortness": neg_squared_norm, "one": F.lit(1)}),
        [],
        ["shortness", "id"],
    )
    indexed = ordered.with_preceding(totals={"place": "one"}).rows.select(
        "place", "id", "features"
    )
    pending = user_factors.withColumns(
        {"best": F.array_repeat(F.lit(NO_CANDIDATE), k), "is_done": F.lit(False)}
    )
    completed = []
    for start in count(0, PRODUCTS_PER_BLOCK):
        # Include the first product of the next block: its norm is an upper bound for all remaining products.
        block = (
            indexed.filter(F.col("place").between(start, start + PRODUCTS_PER_BLOCK))
            .toArrow()
            .sort_by("place")
        )
        item_factors = _to_matrix(block["features"].combine_chunks())
        items = block["id"].to_numpy()[:PRODUCTS_PER_BLOCK]
        scored = checkpoint(
            pending.mapInArrow(
                partial(_search_batches, item_factors, items), pending.schema
            )
        )
        pending = scored.filter("NOT is_done")
        completed = [*completed, scored.filter("is_done")]
        if len(item_factors) == len(items) or pending.isEmpty():
            break
    candidates = reduce(DataFrame.union, completed).select(
        "customer_id", F.posexplode(F.sort_array("best", asc=False))
    )
    item = F.pmod(-F.col("col"), F.lit(1 << _ITEM_BITS)).cast("int").alias("item")
    return candidates.filter(F.col("col") > NO_CANDIDATE).select(
        "customer_id", (F.col("pos") + 1).alias("rec_rank"), item
    )


def _index_by_frequency(history: DataFrame, key: str, name: str) -> DataFrame:
    """Assign a zero-based index to each distinct value of ``key``, in descending order of frequency."""
    counts = history.groupBy(key).agg(
        (-F.count("*")).alias("rarity"), F.lit(1).alias("one")
    )
    indexed = (
        OrderedRows.of(counts, [], ["rarity", key])
        .with_preceding(totals={name: "one"})
        .rows
    )
    return checkpoint(indexed.select(key, F.col(name).cast("int")))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _search_batches(
    products: np.ndarray, items: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_order = np.argsort(items)
    for batch in filter(len, batches):
        user_indices = np.repeat(np.arange(len(batch)), batch["owned"].value_lengths())
        purchased_items = batch["owned"].flatten()
        item_indices = item_order[
            np.minimum(
                np.searchsorted(items, purchased_items, sorter=item_order),
                len(items) - 1,
            )
        ]
        purchased_pairs = np.array([user_indices, item_indices])[
            :, items[item_indices] == purchased_items.to_numpy()
        ]
        best = _to_matrix(batch["best"]).copy()
        n_scored = search(
            _to_matrix(batch["factors"]).astype(float),
            products,
            items,
            purchased_pairs,
            best,
        )
        best_lists = pa.ListArray.from_arrays(
            np.arange(len(best) + 1) * best.shape[1], best.ravel(), batch["best"].type
        )
        passthrough = batch.drop_columns(["best", "is_done"])
        yield passthrough.append_column("best", best_lists).append_column(
            "is_done", pa.array(n_scored <= len(items))
        )


def search(
    user_factors: np.ndarray,
    products: np.ndarray,
    items: np.ndarray,
    purchased: np.ndarray,
    best: np.ndarray,
    chunk_size: int = 256,
) -> np.ndarray:
    """Update the top-k candidates in ``best`` in place, and return the number of products scanned per customer.

    ``products`` must be sorted by descending norm and may have one more row than ``items``. A customer whose scan
    reaches this lookahead row needs the next block too. ``purchased`` holds (customer index, product index) pairs.
    Each candidate is encoded as the quantized score in the high bits minus the item ID, so tie-breaking depends on
    neither floating-point noise nor scan order.
    """
    user_norms = np.linalg.norm(user_factors, axis=1)
    item_norms = np.linalg.norm(products.astype(float), axis=1)
    active = np.arange(len(user_factors))
    n_scored = np.zeros(len(user_factors), int)
    for start in [*range(0, len(items), chunk_size), *range(len(items), len(products))]:
        upper_bounds = (
            np.ceil(user_norms[active] * item_norms[start] * _SCORE_STEPS).astype(
                np.int64
            )
            << _ITEM_BITS
        )
        if not len(active := active[upper_bounds > best[active].min(axis=1)]):
            break
        chunk = slice(start, min(start + chunk_size, len(items)))
        n_scored[active] = max(chunk.stop, start + 1)
        scores = np.rint(
            user_factors[active] @ products[chunk].T * _SCORE_STEPS
        ).astype(np.int64)
        candidates = (scores << _ITEM_BITS) - items[chunk]
        user_indices, item_indices = purchased[
            :,
            (purchased[1] >= start)
            & (purchased[1] < chunk.stop)
            & (n_scored[purchased[0]] > start),
        ]
        candidates[np.searchsorted(active, user_indices), item_indices - start] = (
            NO_CANDIDATE
        )
        best[active] = np.partition(
            np.hstack([candidates, best[active]]), -best.shape[1], axis=1
        )[:, -best.shape[1] :]
    return n_scored

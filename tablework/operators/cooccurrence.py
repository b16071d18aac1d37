"""Exact item co-occurrence counts without a full self-join of large groups.

Three optimizations reduce the work without changing the result:

* Support pruning: items in fewer than ``min_together`` groups cannot be in a frequent pair and are dropped first.
* Prefix filtering: each item *defers* its ``min_together - 1`` largest groups, if they are large. Two items are never
  paired in a group that both deferred. A frequent pair shares ``min_together`` groups, so another group still generates
  it, and the groups that both deferred are added to its count afterwards. A giant group thus generates no pairs.
* Tiling: the remainder of a large group is split into tiles to distribute it across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.joins import lookup_join
from tablework.operators.ranking import top_k_per_group
from tablework.session import checkpoint

TILE_ITEMS = 128


def find_frequent_pairs(
    df: DataFrame,
    group_col: str,
    item_col: str,
    min_together: int,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_together`` groups.

    Returns ``item_a`` < ``item_b``, ``n_together``, the per-item group counts ``n_a`` and ``n_b``, and ``n_groups``.
    """
    group_items = checkpoint(
        df.select(F.col(group_col).alias("group"), F.col(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    group_sizes = checkpoint(
        group_items.groupBy("group").agg(F.count("*").alias("size"))
    )
    with_sizes = lookup_join(
        group_items, group_sizes.filter(F.col("size") > tile_items), ["group"], "left"
    )
    frequent_items = checkpoint(_find_frequent_items(with_sizes, min_together))

    n_tiles = F.ceil(F.coalesce("size", F.lit(1)) / tile_items)
    members = lookup_join(with_sizes, frequent_items, ["item"]).select(
        "group",
        "item",
        n_tiles.alias("tiles"),
        F.array_contains("aside", F.col("group")).alias("is_aside"),
    )
    replicated = members.filter(~F.col("is_aside")).select(
        "group",
        F.col("item").alias("seeker"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
    )
    salted = members.select(
        "group", "item", "is_aside", F.pmod(F.xxhash64("item"), "tiles").alias("tile")
    )
    candidates = (
        replicated.join(salted.hint("merge"), ["group", "tile"])
        .filter(F.col("is_aside") | (F.col("seeker") < F.col("item")))
        .groupBy(
            F.least("seeker", "item").alias("item_a"),
            F.greatest("seeker", "item").alias("item_b"),
        )
        .agg(F.count("*").alias("n_met"))
    )
    for side in ("a", "b"):
        candidates = lookup_join(
            candidates,
            frequent_items.toDF(f"item_{side}", f"n_{side}", f"aside_{side}"),
            [f"item_{side}"],
        )
    n_together = F.col("n_met") + F.size(F.array_intersect("aside_a", "aside_b"))
    n_groups = group_sizes.agg(F.count("*")).scalar()
    pairs = candidates.select(
        "item_a",
        "item_b",
        n_together.alias("n_together"),
        "n_a",
        "n_b",
        n_groups.alias("n_groups"),
    )
    return pairs.filter(F.col("n_together") >= min_together)


def _find_frequent_items(with_sizes: DataFrame, min_together: int) -> DataFrame:
    """Return items in at least ``min_together`` groups, with their group counts and deferred groups."""
    deferred = top_k_per_group(
        with_sizes.filter(F.isnotnull("size")),
        ["item"],
        [F.desc("size"), "group"],
        min_together - 1,
    )
    return (
        with_sizes.select("item", F.lit(1).alias("n"))
        .unionByName(deferred.select("item", "group"), allowMissingColumns=True)
        .groupBy("item")
        .agg(F.sum("n").alias("n_groups"), F.collect_list("group").alias("aside"))
        .filter(F.col("n_groups") >= min_together)
    )

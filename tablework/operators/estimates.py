"""Sketches and sampling: approximate results with known error in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.text import quoted
from tablework.session import checkpoint

# 2^14 registers give a relative standard error of 0.8%.
_HLL_PRECISION = 14
# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be merged across groups."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_PRECISION
    )


def approx_frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Find all values whose share of non-null rows exceeds ``support``, in one pass and without shuffling the rows.

    Returns ``column``, ``estimate`` and the exact ``n_total``. The estimation error is below
    ``support * n_total / 4``, so values with a share below ``support / 2`` are never returned.
    """
    # A sketch of this size has an error of at most ``support / 8`` and reports every value above twice that.
    max_items_tracked = math.ceil(21 / support)
    summaries = checkpoint(
        df.filter(F.isnotnull(column))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("_group"))
        .agg(
            F.expr(
                f"approx_top_k({quoted(column)}, {max_items_tracked}, {max_items_tracked}) AS top"
            ),
            F.count("*").alias("n"),
        )
    )
    return (
        summaries.select(F.inline("top"))
        .groupBy(F.col("item").alias(column))
        .agg(F.sum("count").alias("estimate"))
        .withColumn("n_total", summaries.agg(F.sum("n")).scalar())
        .filter(F.col("estimate") > F.col("n_total") * support * 0.75)
    )


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Sample a ``fraction`` of the non-null keys and return all of their rows.

    Sampling is based on a hash of the key, so it needs no shuffle, is deterministic and is stable as the table grows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11)
    return df.filter(F.isnotnull(key) & (key_hash < int(fraction * 2**53)))

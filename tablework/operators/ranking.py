"""Counting, ranking and deduplication. Each operator reduces its input before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.text import quoted


def value_counts(df: DataFrame, column: str, count_col: str = "n_rows") -> DataFrame:
    """Count the occurrences of each non-null value."""
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias(count_col))
    )


def top_k(df: DataFrame, metric_col: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``metric_col``, in descending order. Each task keeps only its local top ``k``."""
    return df.orderBy(F.desc(metric_col), tie_breaker).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit within each input partition, so a skewed group shuffles only ``k`` rows from each.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. ``sum_cols`` are summed over all rows of the key."""
    value_cols = ", ".join(
        quoted(name) for name in df.columns if name not in (*keys, *sum_cols)
    )
    latest = F.max_by(F.expr(f"struct({value_cols})"), F.struct(*order_by)).alias(
        "_latest"
    )
    grouped = df.groupBy(*keys).agg(
        latest, *(F.sum(name).alias(name) for name in sum_cols)
    )
    return grouped.select(*keys, "_latest.*", *sum_cols)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts into the most frequent non-null value, breaking ties by the smallest value."""
    return F.min(
        F.when(
            F.isnotnull(value_col),
            F.struct(-F.col(count_col), F.col(value_col).alias("value")),
        )
    )["value"]


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, for a deterministic preview."""
    return df.orderBy(*order_by).limit(n)


def to_bar_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """Select two columns of a small result as ``x`` and ``y`` for plotting."""
    return df.select(F.col(x).alias("x"), F.col(y).alias("y"))

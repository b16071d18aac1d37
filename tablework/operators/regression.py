"""Per-group ridge regression.

A single aggregation builds the normal equations for all groups. Their size depends only on the number of features, so
each group's system is solved within one row. This scales to any number of groups and tolerates skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(df: DataFrame, key: str, penalty: float = 1e-3) -> DataFrame:
    """Regress ``target`` on ``features`` for each group. Returns ``key`` and ``weights``, with the intercept first.

    Feature vectors must be finite and of equal length within a group. ``penalty`` must be positive and is relative to
    each feature's sum of squares, so it suits centred features of any scale. All-zero features get a weight of 0, and
    identical features split their weight equally.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    terms = F.array_prepend("features", 1.0)
    augmented = df.select(
        key,
        terms.alias("terms"),
        F.array_append(terms, F.col("target")).alias("with_target"),
    )
    by_term = augmented.select(
        key, "with_target", F.posexplode("terms").alias("i", "x")
    )
    term_pairs = by_term.select(
        key, "i", "x", F.posexplode("with_target").alias("j", "y")
    )
    sums = term_pairs.groupBy(key, "i", "j").agg(F.expr("sum(x * y) AS total"))
    total = F.col("total")
    regularized = (
        F.when(F.expr("i != j OR i = 0"), total)
        .when(total > 0, total * (1 + penalty))
        .otherwise(1.0)
    )
    equations = sums.groupBy(key, "i").agg(
        _collect_ordered("j", regularized).alias("equation")
    )
    systems = equations.groupBy(key).agg(
        _collect_ordered("i", F.col("equation")).alias("system")
    )
    solved = F.aggregate(
        F.sequence(F.lit(0), F.size("system") - 1), "system", _gauss_jordan_step
    )
    return systems.select(
        key,
        F.transform(solved, lambda equation: F.element_at(equation, -1)).alias(
            "weights"
        ),
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def predict_linear() -> Column:
    """Compute the linear prediction from a row's ``weights`` and ``features``."""
    return dot(F.array_prepend("features", 1.0), "weights")


def _collect_ordered(index_col: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(index_col, value.alias("value"))))[
        "value"
    ]


def _gauss_jordan_step(system: Column, pivot: Column) -> Column:
    """Run one step of Gauss-Jordan elimination. The penalty makes the system positive definite, so no pivot is 0."""
    pivot_row = F.get(system, pivot)

    def reduce_row(row: Column, row_index: Column) -> Column:
        def reduce_entry(value: Column, pivot_row_value: Column) -> Column:
            scaled = pivot_row_value / F.get(pivot_row, pivot)
            return F.when(row_index == pivot, scaled).otherwise(
                value - F.get(row, pivot) * scaled
            )

        return F.zip_with(row, pivot_row, reduce_entry)

    return F.transform(system, reduce_row)

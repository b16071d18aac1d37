"""Exact percentiles and quantile buckets, computed from value counts instead of sorted rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.operators.joins import lookup_join
from tablework.operators.ordered import OrderedRows


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count: str = "n_rows",
) -> DataFrame:
    """Return exact nearest-rank percentiles per group: the smallest value with at least p% of rows at or below it.

    Intended for low-cardinality values, such as whole seconds, where a group of any size reduces to a small histogram.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("_n"))
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum("_n").over(cumulative_window) * 100,
            "_all": F.sum("_n").over(group_window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("_n").alias(count),
        *(
            F.min(
                F.when(
                    F.col("_reached") >= F.col("_all") * percentile, F.col(value_col)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def with_quantile_bucket(
    df: DataFrame, value_col: str, n_buckets: int, output_col: str
) -> DataFrame:
    """Add a quantile bucket column, ``1 + floor(n_buckets * fraction of rows with a strictly smaller value)``.

    Ties share a bucket. ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    counts = OrderedRows.of(
        df.groupBy(value_col).agg(F.count("*").alias("_n")), [], [value_col]
    )
    ranked = counts.with_preceding(totals={"_smaller": "_n"}).rows
    buckets = ranked.withColumn("_all", counts.rows.agg(F.sum("_n")).scalar()).select(
        value_col,
        F.expr(f"CAST(1 + (_smaller * {n_buckets}) DIV _all AS INT)").alias(output_col),
    )
    return lookup_join(df, buckets, [value_col], "left")

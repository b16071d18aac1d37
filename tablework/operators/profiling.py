"""Column profiling. Each profile is computed in a single scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions import clock
from tablework.functions.text import quoted
from tablework.operators.ranking import most_frequent


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, and most frequent value with its count."""
    column_names = F.lit(df.columns)
    string_values = F.expr(
        "array("
        + ", ".join(f"CAST({quoted(name)} AS STRING)" for name in df.columns)
        + ")"
    )
    counts = (
        df.select(F.posexplode(string_values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(0, len(df.columns), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS place", "CAST(NULL AS STRING) AS value", "0L AS count"
    )
    is_not_null = F.isnotnull("value")
    return (
        counts.unionByName(zero_counts)
        .groupBy("place")
        .agg(
            F.sum(F.when(~is_not_null, F.col("count"))).alias("n_null"),
            F.count("value").alias("n_distinct"),
            most_frequent("value", "count").alias("top_value"),
            F.max(F.when(is_not_null, F.col("count")).otherwise(0)).alias("top_count"),
        )
        .select(
            F.get(column_names, "place").alias("column_name"),
            "n_null",
            "n_distinct",
            "top_value",
            "top_count",
        )
    )


def profile_completeness(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Count non-null and null values for the columns in ``labels``, which maps column names to display names."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in labels)
    return (
        df.agg(
            F.count("*").alias("n_rows"),
            F.expr(f"CAST(array({count_exprs}) AS ARRAY<BIGINT>)").alias("filled"),
        )
        .select("n_rows", F.posexplode("filled").alias("place", "n_filled"))
        .select(
            F.get(F.lit(list(labels.values())).cast("array<string>"), "place").alias(
                "column_name"
            ),
            "n_filled",
            (F.col("n_rows") - F.col("n_filled")).alias("n_null"),
        )
    )


def profile_timestamps(
    df: DataFrame, formats: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Return null, unparseable and parseable counts and the timestamp range for each column in ``formats``."""
    seconds = [
        clock.clock_seconds(name, fmt).alias(f"_{i}")
        for i, (name, fmt) in enumerate(formats.items())
    ]
    parsed = df.select(*formats, *seconds)
    stats_exprs = ", ".join(
        f"struct(count({quoted(name)}) AS n_text, count(_{i}) AS n_readable, min(_{i}) AS first,"
        f" max(_{i}) AS last)"
        for i, name in enumerate(formats)
    )
    return (
        parsed.selectExpr("count(*) AS n_rows", f"array({stats_exprs}) AS tallies")
        .select("n_rows", F.posexplode("tallies").alias("place", "tally"))
        .select(
            F.get(F.lit(list(formats)), "place").alias("column_name"),
            F.expr("n_rows - tally.n_text AS n_null"),
            F.expr("tally.n_text - tally.n_readable AS n_unreadable"),
            "tally.n_readable",
            clock.to_timestamp("tally.first").alias("earliest"),
            clock.to_timestamp("tally.last").alias("latest"),
        )
    )

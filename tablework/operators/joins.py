"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.text import make_column_names
from tablework.operators.ordered import OrderedRows

BROADCAST_BYTES = 64 << 20

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 32


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within :data:`BROADCAST_BYTES`. Triggers a Spark job."""
    row_bytes = F.expr("octet_length(CAST(struct(*) AS STRING))") + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    measure: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup_df`` that was aggregated on the join keys.

    Spark broadcasts the lookup table if it detects that it is small. Otherwise it splits skewed partitions, but only
    when both sides come directly from a shuffle, which an aggregate on the join keys does not. Packing the keys into a
    struct forces a separate shuffle of the lookup table. As in a regular join, null keys never match.

    Spark only learns the size of a checkpointed table after shuffling both sides. If ``rows`` is too large or too wide
    to shuffle, set ``measure`` to estimate the lookup table's size up front and broadcast it if it fits.
    """
    (join_key,) = make_column_names(["_key"], taken=[*rows.columns, *lookup_df.columns])
    keyed_lookup = (
        lookup_df.dropna(subset=list(keys))
        .withColumn(join_key, F.struct(*keys))
        .drop(*keys)
    )
    if measure and can_broadcast(lookup_df):
        keyed_lookup = F.broadcast(keyed_lookup)
    return (
        rows.withColumn(join_key, F.struct(*keys))
        .join(keyed_lookup, join_key, how)
        .drop(join_key)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    name: str = "match",
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its ``time_col``.

    The match is a struct of the right side's time and remaining columns, which also break ties (greatest wins), or
    null if there is no match. Both sides are reduced to one row per key and timestamp and scanned once in time order,
    which avoids a range join.
    """
    join_cols = [*keys, time_col]
    value_cols = [column for column in right.columns if column not in join_cols]
    left_keys = left.select(*join_cols).dropna()
    candidates = lookup_join(
        right.dropna(subset=join_cols), left_keys.select(*keys).distinct(), keys, "semi"
    )
    timeline = (
        candidates.select(*join_cols, F.struct(time_col, *value_cols).alias("_offer"))
        .unionByName(
            left_keys.withColumn("_asked", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*join_cols)
        .agg(F.max("_offer").alias("_offer"), F.max("_asked").alias("_asked"))
    )
    with_previous = (
        OrderedRows.of(timeline, keys, [time_col])
        .with_preceding(maxima={"_earlier": "_offer"})
        .rows
    )
    matches = with_previous.filter("_asked").select(
        *join_cols, F.coalesce("_offer", "_earlier").alias(name)
    )
    return lookup_join(left, matches, join_cols, "left")

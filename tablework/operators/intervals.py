"""Operators on time intervals stored as integer seconds in ``start`` and ``end`` columns.

Both operators use a sweep line built on running aggregates, so their cost is independent of key skew and of interval
length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.clock import SECONDS_PER_DAY
from tablework.operators.ordered import OrderedRows


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], totals: Sequence[str] = (), gap: int = 0
) -> DataFrame:
    """Transitively merge each key's intervals that are at most ``gap`` seconds apart.

    Returns ``keys``, ``start``, ``end``, the number of distinct intervals in ``n_intervals`` and the summed ``totals``.
    """
    sums = [F.sum(name).alias(name) for name in totals]
    distinct = intervals.groupBy(*keys, "start", "end").agg(
        F.lit(1).alias("n_intervals"), *sums
    )
    is_continuation = F.col("start") <= F.col("_reach") + gap
    with_starts = (
        OrderedRows.of(distinct, keys, ["start", "end"])
        .with_preceding(maxima={"_reach": "end"})
        .with_columns(_opening=F.when(is_continuation, None).otherwise(F.col("start")))
        .with_preceding(maxima={"_opened": "_opening"})
    )
    merged = with_starts.rows.groupBy(
        *keys, F.coalesce("_opening", "_opened").alias("start")
    )
    return merged.agg(
        F.max("end").alias("end"), F.sum("n_intervals").alias("n_intervals"), *sums
    )


def daily_peak_concurrency(intervals: DataFrame, key: str) -> DataFrame:
    """Find each day's peak number of concurrently active keys, and the first second of that peak.

    Intervals are half-open, ``[start, end)``. Returns ``peak`` and ``peak_second``, one row per day.
    """
    deltas = (
        merge_intervals(intervals, [key])
        .select(F.expr("stack(2, start, 1, end, -1) AS (second, step)"))
        .groupBy("second")
        .agg(F.sum("step").alias("step"))
    )
    # Each row covers the segment ``[since, second)``, during which concurrency is constant at ``level``.
    segments = (
        OrderedRows.of(deltas, [], ["second"])
        .with_preceding({"level": "step"}, {"since": "second"})
        .rows
    )
    first_day = F.floor(F.col("since") / SECONDS_PER_DAY)
    last_day = F.floor((F.col("second") - 1) / SECONDS_PER_DAY)
    reached_at = F.greatest("since", F.col("day") * SECONDS_PER_DAY)
    peak_sort_key = F.struct(-F.col("level"), "since")
    return (
        segments.filter(F.col("level") > 0)
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .groupBy("day")
        .agg(
            F.max("level").alias("peak"),
            F.min_by(reached_at, peak_sort_key).alias("peak_second"),
        )
        .drop("day")
    )

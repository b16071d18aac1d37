"""Merge-on-read strategies that combine a stored table's appends into its current rows.

The strategy is recorded by name in the store's commit, so readers apply it automatically. Every strategy is
associative, which allows adjacent appends to be compacted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions import clock
from tablework.operators.intervals import merge_intervals
from tablework.operators.joins import lookup_join
from tablework.operators.ranking import latest_per_key


@dataclass(frozen=True)
class MergeStrategy:
    """A merge rule and its options. Rows failing the SQL predicate ``shown`` are merged but hidden from readers."""

    rule: str
    options: dict = field(default_factory=dict)
    shown: str = "true"

    def apply(self, appends: Sequence[DataFrame]) -> DataFrame:
        """Merge appends, which must be ordered oldest first."""
        return _MERGE_FUNCTIONS[self.rule](appends, **self.options).select(
            *appends[0].columns
        )


def replace_by_key(keys: Sequence[str], shown: str = "true") -> MergeStrategy:
    """Upsert by key, replacing all rows for that key from earlier appends. A hidden row acts as a tombstone.

    Rows with a null key replace nothing and are never replaced.
    """
    return MergeStrategy("replace", {"keys": list(keys)}, shown)


def keep_latest_by_key(
    keys: Sequence[str], order: Sequence[str], totals: Sequence[str] = ()
) -> MergeStrategy:
    """Keep the latest row per key by ``order`` across all appends, summing the columns in ``totals``."""
    return MergeStrategy(
        "latest", {"keys": list(keys), "order": list(order), "totals": list(totals)}
    )


def sum_by_key(keys: Sequence[str], shown: str = "true") -> MergeStrategy:
    """Group by ``keys`` and sum all other columns."""
    return MergeStrategy("add", {"keys": list(keys)}, shown)


def merge_intervals_by_key(
    keys: Sequence[str], start: str, end: str, gap_secs: int
) -> MergeStrategy:
    """Merge each key's intervals that are at most ``gap_secs`` apart, summing the remaining columns."""
    return MergeStrategy(
        "join_periods",
        {"keys": list(keys), "start": start, "end": end, "gap_secs": gap_secs},
    )


def _union_appends(appends: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, appends)


def _replace(appends: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    """Keep each key's rows from its latest append.

    Only keys from appends after the first are aggregated. While that set is small, stored rows are not shuffled.
    """
    indexed = [
        df.withColumn("_append", F.lit(index)) for index, df in enumerate(appends)
    ]
    latest = (
        _union_appends(indexed[1:])
        .groupBy(*keys)
        .agg(F.max("_append").alias("_newest"))
    )
    return lookup_join(
        _union_appends(indexed), latest, keys, "left", measure=True
    ).filter("_append >= coalesce(_newest, 0)")


def _keep_latest(
    appends: Sequence[DataFrame], keys: list[str], order: list[str], totals: list[str]
) -> DataFrame:
    return latest_per_key(_union_appends(appends), keys, order, totals)


def _sum(appends: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in appends[0].columns if name not in keys
    ]
    return _union_appends(appends).groupBy(*keys).agg(*sum_exprs)


def _merge_intervals(
    appends: Sequence[DataFrame], keys: list[str], start: str, end: str, gap_secs: int
) -> DataFrame:
    sum_cols = [name for name in appends[0].columns if name not in (*keys, start, end)]
    intervals = _union_appends(appends).withColumns(
        {"start": clock.to_seconds(start), "end": clock.to_seconds(end)}
    )
    merged = merge_intervals(intervals, keys, sum_cols, gap_secs)
    return merged.withColumns(
        {start: clock.to_timestamp("start"), end: clock.to_timestamp("end")}
    )


_MERGE_FUNCTIONS = {
    "replace": _replace,
    "latest": _keep_latest,
    "add": _sum,
    "join_periods": _merge_intervals,
}

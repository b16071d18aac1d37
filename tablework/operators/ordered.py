"""Running totals and lag values that tolerate skewed keys.

A window partitioned by key sorts each key in a single task. This module instead range-partitions rows by (key, order)
into equal-sized slices, regardless of key boundaries. Windows run within each slice, and the few keys that span a slice
boundary get their carry-over from a summary of at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablework.session import checkpoint

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned by ``keys`` and ``order``. Keys must be non-null, and the order unique within a key."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    # Rows for the first and last key of each slice, the only keys that can span a slice boundary.
    at_cuts: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        """Range-partition ``df`` into slices. Boundaries come from sampling, so a checkpoint fixes them before use."""
        partitioned = boundary_rows = checkpoint(
            df.repartitionByRange(*keys, *order).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )
        if keys:
            key = F.struct(*keys)
            boundary_keys = partitioned.groupBy(_SLICE_COLUMN).agg(
                F.array(F.min(key), F.max(key)).alias("_ends")
            )
            boundary_rows = (
                partitioned.join(F.broadcast(boundary_keys), _SLICE_COLUMN)
                .filter(F.array_contains("_ends", key))
                .drop("_ends")
            )
        # Hash partitioning would put several slices in the same task.
        repartitioned = partitioned.repartitionById(
            max(partitioned.rdd.getNumPartitions(), 1), _SLICE_COLUMN
        )
        return cls(repartitioned, tuple(keys), tuple(order), boundary_rows)

    def with_columns(self, **columns: Column) -> OrderedRows:
        """Add row-level derived columns, preserving the partitioning."""
        return self._changed_by(lambda df: df.withColumns(columns))

    def with_preceding(
        self,
        totals: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
    ) -> OrderedRows:
        """Add running aggregates over the preceding rows of the same key, excluding the current row.

        Both arguments map an output column to its source column. With no preceding rows, a total is 0 and a maximum is
        null. To emulate ``lag``, take the maximum of a struct that starts with the order columns.
        """
        totals, maxima = totals or {}, maxima or {}
        aggregates = {name: (F.sum, source) for name, source in totals.items()}
        aggregates |= {name: (F.max, source) for name, source in maxima.items()}
        group_cols = [*self.keys, _SLICE_COLUMN]
        row_window = _preceding_rows_window(group_cols, self.order)
        slice_window = _preceding_rows_window(self.keys, [_SLICE_COLUMN])

        # The summary has at most two rows per slice, which bounds the size of both the window and the broadcast.
        slice_aggs = [
            agg_fn(source).alias(name) for name, (agg_fn, source) in aggregates.items()
        ]
        carry = F.struct(
            *(
                agg_fn(name).over(slice_window).alias(name)
                for name, (agg_fn, _) in aggregates.items()
            )
        )
        carry_df = F.broadcast(
            self.at_cuts.groupBy(*group_cols)
            .agg(*slice_aggs)
            .select(*group_cols, carry.alias("_carry"))
        )

        local_aggs = {
            name: agg_fn(source).over(row_window)
            for name, (agg_fn, source) in aggregates.items()
        }
        combined = {
            name: F.zeroifnull(name) + F.zeroifnull(f"_carry.{name}") for name in totals
        }
        combined |= {name: F.greatest(name, f"_carry.{name}") for name in maxima}
        return self._changed_by(
            lambda df: df.withColumns(local_aggs)
            .join(carry_df, group_cols, "left")
            .withColumns(combined)
            .drop("_carry")
        )

    def _changed_by(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedRows:
        return replace(self, rows=transform(self.rows), at_cuts=transform(self.at_cuts))


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

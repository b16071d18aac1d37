"""Per-row array operations that avoid shuffles and quadratic cost in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element evaluation in higher-order functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array. ``combine`` must be associative and preserve the element type.

    Each pass doubles the range that an element covers (Hillis and Steele, CACM 1986), so the scan takes log n passes.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(
                combine(F.get(acc, i - offset), x)
            ),
        )

    def scan(elements: Column) -> Column:
        last_step = F.length(F.bin(F.greatest(F.size(elements) - 1, F.lit(0)))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_step), elements, scan_step)

    return let(values, scan)

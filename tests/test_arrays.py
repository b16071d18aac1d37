"""Tests for prefix scans over array columns."""

import operator
from itertools import accumulate

from pyspark.sql import functions as F

from tablework.functions.arrays import prefix_scan


def test_prefix_scan_computes_cumulative_sum_and_max_for_varying_lengths(spark):
    arrays = [
        [(7 * n) % 11 - 3 for n in range(length)] for length in [*range(19), 1025]
    ]
    df = spark.createDataFrame(
        [(values,) for values in [*arrays, None]], "values array<int>"
    )
    actual = df.select(
        prefix_scan(F.col("values"), operator.add),
        prefix_scan(F.col("values"), F.greatest),
    ).collect()
    assert actual == [
        *(
            (list(accumulate(values)), list(accumulate(values, max)))
            for values in arrays
        ),
        (None, None),
    ]

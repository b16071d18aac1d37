"""Approximate aggregations over the full call log, for when exact results would shuffle too much data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.calls.responses import PERCENTILES
from tablework.calls.timing import filter_arrivals, filter_valid_dates
from tablework.operators.estimates import distinct_sketch, approx_frequent_values


def estimate_distinct_calls(calls: DataFrame) -> DataFrame:
    """Estimate distinct calls and addresses per neighborhood and year, and over all years (``call_year`` null).

    The all-years rows merge the yearly HyperLogLog sketches, so the log is scanned only once.
    """
    yearly = (
        filter_valid_dates(calls.filter(F.isnotnull("neighborhood")))
        .groupBy("neighborhood", "call_year")
        .agg(
            F.count("*").alias("n"),
            distinct_sketch("call_number").alias("calls"),
            distinct_sketch("address").alias("addresses"),
        )
    )
    return yearly.groupingSets(
        [["neighborhood", "call_year"], ["neighborhood"]], "neighborhood", "call_year"
    ).agg(
        F.sum("n").alias("n_responses"),
        F.hll_sketch_estimate(F.hll_union_agg("calls")).alias("est_calls"),
        F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("est_addresses"),
    )


def estimate_delay_percentiles(
    calls: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delay per call type. Each estimate is an observed value."""
    quantiles = F.percentile_approx(
        "delay",
        [percent / 100 for percent in PERCENTILES.values()],
        int(1 / rank_error),
    )
    return (
        filter_arrivals(calls.filter(F.isnotnull("call_type")))
        .groupBy("call_type")
        .agg(F.count("*").alias("n_responses"), quantiles.alias("quantiles"))
        .select(
            "call_type",
            "n_responses",
            *(F.get("quantiles", i).alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def find_frequent_addresses(calls: DataFrame, share: float = 0.001) -> DataFrame:
    """Find every address that accounts for more than ``share`` of the responses, with its estimated response count."""
    return approx_frequent_values(calls, "address", share).withColumnRenamed(
        "estimate", "est_responses"
    )

"""Unit response time and utilization metrics."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.calls.timing import SLOW_SECS, filter_arrivals, filter_valid_dates
from tablework.functions import clock
from tablework.operators.columns import with_computed_columns
from tablework.operators.intervals import daily_peak_concurrency, merge_intervals
from tablework.operators.quantiles import exact_percentiles

# Start and end timestamp columns for each response stage.
STAGES = {
    "intake": ("received_dttm", "entry_dttm"),
    "queue": ("entry_dttm", "dispatch_dttm"),
    "turnout": ("dispatch_dttm", "response_dttm"),
    "travel": ("response_dttm", "on_scene_dttm"),
    "transport": ("transport_dttm", "hospital_dttm"),
}

PERCENTILES = {"p50_secs": 50, "p90_secs": 90, "p99_secs": 99}


def first_responses(calls: DataFrame) -> DataFrame:
    """Aggregate to one row per call with the unit count, the first unit to arrive and its delay."""
    per_unit = (
        calls.filter(F.isnotnull("call_number"))
        .groupBy("call_number", "unit_id")
        .agg(
            F.min(clock.clock_seconds("received_dttm")).alias("received"),
            F.min(clock.clock_seconds("on_scene_dttm")).alias("on_scene"),
        )
    )
    # Break ties on arrival time by unit_id, with nulls last.
    arrival_key = F.when(
        F.isnotnull("on_scene"), F.struct("on_scene", F.isnull("unit_id"), "unit_id")
    )
    per_call = per_unit.groupBy("call_number").agg(
        F.count("unit_id").alias("n_units"),
        F.min("received").alias("received"),
        F.min(arrival_key).alias("first"),
    )
    return per_call.select(
        "call_number",
        "n_units",
        clock.to_timestamp("received").alias("received_at"),
        clock.to_timestamp("first.on_scene").alias("first_on_scene_at"),
        F.col("first.unit_id").alias("first_unit_id"),
        (F.col("first.on_scene") - F.col("received")).alias("first_delay_secs"),
    )


def stage_durations(calls: DataFrame) -> DataFrame:
    """Compute mean and max duration per unit type and stage. Negative durations are excluded and counted separately."""
    timestamp_cols = dict.fromkeys(chain.from_iterable(STAGES.values()))
    parsed_times = calls.select(
        "unit_type", *(clock.clock_seconds(name).alias(name) for name in timestamp_cols)
    )
    durations = [
        (F.col(end) - F.col(start)).alias(stage)
        for stage, (start, end) in STAGES.items()
    ]
    valid_secs = F.when(F.col("secs") >= 0, F.col("secs"))
    return (
        parsed_times.select("unit_type", *durations)
        .unpivot("unit_type", list(STAGES), "stage", "secs")
        .groupBy("unit_type", "stage")
        .agg(
            F.count(valid_secs).alias("n_valid"),
            F.count_if(F.col("secs") < 0).alias("n_negative"),
            F.avg(valid_secs).alias("avg_secs"),
            F.max(valid_secs).alias("max_secs"),
        )
        .filter(F.col("n_valid") + F.col("n_negative") > 0)
    )


def delay_percentiles(calls: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile delay per year and neighborhood."""
    responses = filter_arrivals(
        filter_valid_dates(calls.filter(F.isnotnull("neighborhood")))
    )
    return exact_percentiles(
        responses,
        ["call_year", "neighborhood"],
        "delay",
        PERCENTILES,
        count="n_responses",
    )


def slow_rates(calls: DataFrame, slow_secs: int = SLOW_SECS) -> DataFrame:
    """Compute the slow response rate per battalion and year, per year, and overall. ``scope`` is the rollup level."""
    counts = (
        filter_arrivals(filter_valid_dates(calls))
        .groupBy("call_year", "battalion")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("delay") > slow_secs).alias("slow"),
        )
    )
    scope = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'battalion' WHEN 1 THEN 'year' ELSE 'total' END"
    )
    return (
        counts.rollup("call_year", "battalion")
        .agg(
            scope.alias("scope"),
            F.sum("n").alias("n_responses"),
            F.sum("slow").alias("n_slow"),
        )
        .selectExpr(
            "scope",
            "call_year",
            "battalion",
            "n_responses",
            "n_slow",
            "n_slow / n_responses AS slow_share",
        )
    )


def _busy_intervals(calls: DataFrame) -> DataFrame:
    """Return each unit's busy intervals, from dispatch until it is available again."""
    intervals = with_computed_columns(
        calls.filter(F.isnotnull("unit_id")),
        start=clock.clock_seconds("dispatch_dttm"),
        end=clock.clock_seconds("available_dttm"),
    )
    return intervals.filter(F.col("start") < F.col("end")).select(
        "unit_id", "start", "end"
    )


def unit_busy_time(calls: DataFrame) -> DataFrame:
    """Compute total busy time per unit, merging overlapping or adjacent intervals to avoid double counting."""
    duration = F.col("end") - F.col("start")
    return (
        merge_intervals(_busy_intervals(calls), ["unit_id"])
        .groupBy("unit_id")
        .agg(
            F.sum("n_intervals").alias("n_intervals"),
            F.count("*").alias("n_spells"),
            F.sum(duration).alias("busy_secs"),
            F.max(duration).alias("longest_spell_secs"),
        )
    )


def peak_busy_units(calls: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrently busy units and the time it was first reached."""
    return daily_peak_concurrency(_busy_intervals(calls), "unit_id").select(
        clock.to_date(F.col("peak_second")).alias("busy_day"),
        F.col("peak").alias("peak_units"),
        clock.to_timestamp("peak_second").alias("peak_at"),
    )

"""Delay and date helpers for the call log.

The helpers accept the raw log or the output of :func:`with_typed_columns`, and parse only columns not yet typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions import clock
from tablework.operators.columns import with_computed_columns
from tablework.sources.tables import CALL_SCHEMA

DELAY = "response_delayed_in_secs"
SLOW_SECS = 300
CITY_ZONE = "America/Los_Angeles"

TIME_FORMATS = {
    name: clock.DATE_FORMAT if name.endswith("_date") else clock.TIME_FORMAT
    for name in CALL_SCHEMA.names
    if name.endswith(("_date", "_dttm"))
}


def with_delay(
    calls: DataFrame, timezone: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Add the seconds from call receipt to unit arrival: the wall-clock difference, or elapsed time in ``timezone``.

    The delay may be zero or negative. An unparseable timestamp yields null, or fails the job if ``strict`` is set.
    """
    return calls.withColumn(
        DELAY,
        clock.elapsed_seconds(
            "received_dttm", "on_scene_dttm", timezone, strict=strict
        ),
    )


def with_typed_columns(calls: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add the delay and replace ``call_date``, ``watch_date`` and ``available_dttm`` with timestamp columns."""
    source_cols = {
        "incident_date": "call_date",
        "on_watch_date": "watch_date",
        "available_dt_ts": "available_dttm",
    }
    typed_cols = {
        name: clock.parse_timestamp(source, TIME_FORMATS[source], strict=strict)
        for name, source in source_cols.items()
    }
    return (
        with_delay(calls, strict=strict)
        .withColumns(typed_cols)
        .drop(*source_cols.values())
    )


def compare_local_delays(calls: DataFrame, timezone: str = CITY_ZONE) -> DataFrame:
    """Return each wall-clock delay alongside the actual elapsed time. The two differ across a DST transition."""
    parsed_times = calls.select(
        "row_id",
        clock.clock_seconds("received_dttm").alias("received"),
        clock.clock_seconds("on_scene_dttm").alias("on_scene"),
    )
    received_utc = clock.utc_seconds("received", timezone)
    return parsed_times.select(
        "row_id",
        clock.to_timestamp(received_utc).alias("received_utc"),
        (F.col("on_scene") - F.col("received")).alias("clock_delay_secs"),
        (clock.utc_seconds("on_scene", timezone) - received_utc).alias(
            "elapsed_delay_secs"
        ),
    )


def delay(calls: DataFrame) -> Column:
    """Return an expression for the response delay in seconds."""
    return (
        F.col(DELAY)
        if DELAY in calls.columns
        else clock.elapsed_seconds("received_dttm", "on_scene_dttm")
    )


def date_column_name(calls: DataFrame) -> str:
    """Return the name of the call date column, whether raw or typed."""
    return "call_date" if "call_date" in calls.columns else "incident_date"


def call_day(calls: DataFrame) -> Column:
    """Return an expression for the call date."""
    return (
        clock.parse_date("call_date")
        if "call_date" in calls.columns
        else F.col("incident_date").cast("date")
    )


def filter_valid_dates(calls: DataFrame) -> DataFrame:
    """Keep rows with a valid call date, adding ``call_year`` if it is absent."""
    if "call_year" not in calls.columns:
        calls = with_computed_columns(calls, call_year=F.year(call_day(calls)))
    return calls.filter(F.isnotnull("call_year"))


def filter_valid_received_times(calls: DataFrame) -> DataFrame:
    """Keep rows with a valid received time, adding ``received`` (in wall-clock seconds) and ``delay``."""
    valid_calls = with_computed_columns(
        calls, received=clock.clock_seconds("received_dttm")
    ).filter(F.isnotnull("received"))
    return with_computed_columns(
        valid_calls, delay=clock.clock_seconds("on_scene_dttm") - F.col("received")
    )


def filter_by_year(calls: DataFrame, year: int) -> DataFrame:
    """Filter to one calendar year, using predicate pushdown so that other years are never parsed."""
    if "call_year" in calls.columns:
        return calls.filter(F.col("call_year") == year)
    if "call_date" in calls.columns:
        return calls.filter(
            F.col("call_date").endswith(f"/{year:04d}") & F.isnotnull(call_day(calls))
        )
    start, end = (
        F.lit(f"{year:04d}-{suffix}").cast("timestamp_ntz")
        for suffix in ("01-01", "12-31 23:59:59.999999")
    )
    return calls.filter(F.col("incident_date").between(start, end))


def filter_arrivals(calls: DataFrame, threshold_secs: int = 0) -> DataFrame:
    """Add ``delay`` and keep rows whose unit arrived more than ``threshold_secs`` after the call."""
    return with_computed_columns(calls, delay=delay(calls)).filter(
        F.col("delay") > threshold_secs
    )


def mean_positive_delay() -> Column:
    """Average the ``delay`` column, excluding zero and negative delays."""
    return F.avg(F.when(F.col("delay") > 0, F.col("delay"))).alias("avg_delay_secs")


def rows_per_day(calls: DataFrame, *keys: str) -> DataFrame:
    """Count rows per ``call_day`` and ``keys`` as ``n_rows``. Dates are parsed after aggregation, once per group.

    Unparseable dates become null and may span several output rows.
    """
    date_col = date_column_name(calls)
    counts = calls.groupBy(date_col, *keys).agg(F.count("*").alias("n_rows"))
    return with_computed_columns(counts, call_day=call_day(counts)).drop(date_col)

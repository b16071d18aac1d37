"""Simple ad hoc queries for exploring the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.calls import demand, questions, timing
from tablework.functions import clock
from tablework.functions.text import has_suffix
from tablework.operators import ranking
from tablework.retail.sales import line_amount
from tablework.sources.archives import list_files
from tablework.sources.tables import read_table


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_calls")


def _read_call_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.filter_arrivals(_read_calls(spark, data_dir))


def preview_calls(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return a deterministic preview of the first ``n`` call log rows, ordered by ``row_id``."""
    calls = _read_calls(spark, data_dir)
    return ranking.preview(
        calls, [F.asc_nulls_last(name) for name in ("row_id", *calls.columns)], n
    )


def any_calls(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return ``n`` arbitrary call log rows. Faster than ``preview_calls`` because it skips the sort."""
    return _read_calls(spark, data_dir).limit(n)


def call_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("incident_number", "available_dttm", "call_type"),
) -> DataFrame:
    """Select ``columns`` from the call log. Other columns are pruned from the scan."""
    return _read_calls(spark, data_dir).select(*columns)


def calls_without_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call log without its ten date and time string columns."""
    return _read_calls(spark, data_dir).drop(*timing.TIME_FORMATS)


def call_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's location with the column names that mapping tools expect."""
    return _read_calls(spark, data_dir).select(
        F.col("row_id").alias("id"),
        F.col("neighborhood").alias("name"),
        F.col("case_location").alias("geometry"),
    )


def calls_of_other_types(
    spark: SparkSession, data_dir: str, excluded: str = questions.MEDICAL
) -> DataFrame:
    """Return responses with a non-null call type other than ``excluded``."""
    return questions.exclude_call_type(_read_calls(spark, data_dir), excluded).select(
        "row_id", "call_type"
    )


def calls_with_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses with a non-null call type."""
    return (
        _read_calls(spark, data_dir)
        .filter(F.isnotnull("call_type"))
        .select("row_id", "call_type")
    )


def calls_slower_than(
    spark: SparkSession, data_dir: str, secs: int = timing.SLOW_SECS
) -> DataFrame:
    """Return responses with a delay longer than ``secs`` seconds."""
    return timing.filter_arrivals(_read_calls(spark, data_dir), secs).select(
        "row_id", F.col("delay").alias(timing.DELAY)
    )


def calls_in_zipcodes(
    spark: SparkSession,
    data_dir: str,
    zipcodes: Sequence[int] = questions.DOWNTOWN_ZIPS,
) -> DataFrame:
    """Return responses in any of the given zip codes."""
    return (
        _read_calls(spark, data_dir)
        .filter(F.col("zipcode").isin(*zipcodes))
        .select("row_id", "neighborhood", "zipcode")
    )


def calls_in_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Return responses in the given calendar year."""
    return timing.filter_by_year(_read_calls(spark, data_dir), year).select(
        "row_id", "call_date", "neighborhood"
    )


def unit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct unit types, including null."""
    return _read_calls(spark, data_dir).select("unit_type").distinct()


def battalion_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct pairs of battalion and station area."""
    return _read_calls(spark, data_dir).select("battalion", "station_area").distinct()


def distinct_call_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct calls rather than response rows."""
    return _read_calls(spark, data_dir).agg(
        F.count_distinct("call_number").alias("n_calls")
    )


def call_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per call type."""
    return ranking.value_counts(_read_calls(spark, data_dir), "call_type", "n_calls")


def yearly_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per calendar year."""
    return questions.rows_per_year(_read_calls(spark, data_dir))


def weeks_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all weeks in the call log, sorted by descending row count."""
    return demand.weekly_counts(_read_calls(spark, data_dir)).orderBy(
        F.desc("n_calls"), "week_start"
    )


def busiest_units(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the ``k`` most frequently dispatched units."""
    counts = ranking.value_counts(
        _read_calls(spark, data_dir), "unit_id", "n_responses"
    )
    return ranking.top_k(counts, "n_responses", "unit_id", k)


def busiest_units_chart(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequently dispatched units as a bar chart series."""
    return ranking.to_bar_series(
        busiest_units(spark, data_dir, k), "unit_id", "n_responses"
    )


def total_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ``num_alarms`` across all rows."""
    return _read_calls(spark, data_dir).agg(F.sum("num_alarms").alias("sum_num_alarms"))


def mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay for units that arrived after the call was received."""
    return _read_call_delays(spark, data_dir).agg(
        F.avg("delay").alias("avg_delay_secs")
    )


def shortest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum delay for units that arrived after the call was received."""
    return _read_call_delays(spark, data_dir).agg(
        F.min("delay").alias("min_delay_secs")
    )


def longest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum delay for units that arrived after the call was received."""
    return _read_call_delays(spark, data_dir).agg(
        F.max("delay").alias("max_delay_secs")
    )


def received_epochs(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Convert each call's received time to Unix epoch seconds, interpreting it as local time in ``zone``."""
    epoch = clock.utc_seconds(clock.clock_seconds("received_dttm"), zone)
    return _read_calls(spark, data_dir).select("row_id", epoch.alias("received_epoch"))


def dispatch_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds from call receipt to unit dispatch for each response."""
    wait_secs = clock.elapsed_seconds("received_dttm", "dispatch_dttm")
    return _read_calls(spark, data_dir).select(
        "row_id", wait_secs.alias("dispatch_wait_secs")
    )


def incident_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each call date as a timestamp at midnight."""
    incident_date = clock.parse_timestamp("call_date", clock.DATE_FORMAT)
    return _read_calls(spark, data_dir).select(
        "row_id", incident_date.alias("incident_date")
    )


def available_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp at which each unit became available again."""
    return _read_calls(spark, data_dir).select(
        "row_id", clock.parse_timestamp("available_dttm").alias("available_dt_ts")
    )


def response_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year of each response."""
    return _read_calls(spark, data_dir).select(
        "row_id", F.year(clock.parse_date("call_date")).alias("call_year")
    )


def response_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO week number of each response."""
    return _read_calls(spark, data_dir).select(
        "row_id", F.weekofyear(clock.parse_date("call_date")).alias("call_week")
    )


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``sales_amount`` (quantity times unit price) to each invoice line."""
    return read_table(spark, data_dir, "retail_lines").withColumn(
        "sales_amount", line_amount()
    )


def workbook_files(
    spark: SparkSession, data_dir: str, suffix: str = ".xlsx"
) -> DataFrame:
    """List the files whose names end in ``suffix`` across all archives, at any depth."""
    files = list_files(read_table(spark, data_dir, "retail_archives"))
    return files.filter(has_suffix(F.col("member"), suffix))

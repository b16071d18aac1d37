"""Reporting and analytics jobs over the stored call log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablework.calls import (
    demand,
    estimates,
    incidents,
    models,
    places,
    questions,
    responses,
    timing,
)
from tablework.operators import profiling
from tablework.operators.estimates import sample_keys
from tablework.operators.ranking import to_bar_series
from tablework.sources.tables import read_table


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_calls")


def call_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the call log."""
    return questions.row_count(_read_calls(spark, data_dir))


def non_medical_calls(
    spark: SparkSession, data_dir: str, excluded: str = questions.MEDICAL
) -> DataFrame:
    """List the responses to calls of any known type but medical incidents."""
    filtered_calls = questions.exclude_call_type(_read_calls(spark, data_dir), excluded)
    return filtered_calls.select("incident_number", "available_dttm", "call_type")


def call_type_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct call types."""
    return questions.call_type_count(_read_calls(spark, data_dir))


def call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct call types."""
    return questions.call_types(_read_calls(spark, data_dir))


def response_delay(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Add a delay column with the seconds from call receipt to unit arrival."""
    return timing.with_delay(_read_calls(spark, data_dir), strict=strict)


def response_delay_local_time(
    spark: SparkSession, data_dir: str, zone: str = timing.CITY_ZONE
) -> DataFrame:
    """Compare the wall-clock delay with the actual elapsed time in the city's time zone."""
    return timing.compare_local_delays(_read_calls(spark, data_dir), zone)


def slow_responses(
    spark: SparkSession, data_dir: str, slow_secs: int = timing.SLOW_SECS
) -> DataFrame:
    """List the delays longer than ``slow_secs`` (five minutes by default)."""
    return questions.slow_delays(_read_calls(spark, data_dir), slow_secs)


def calls_typed(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Add the response delay and replace three date string columns with timestamps."""
    return timing.with_typed_columns(_read_calls(spark, data_dir), strict=strict)


def top_call_types(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the commonest call types."""
    return questions.top_call_types(_read_calls(spark, data_dir), k)


def top_call_types_chart(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent call types as a bar chart series."""
    return to_bar_series(top_call_types(spark, data_dir, k), "call_type", "n_calls")


def zip_neighborhoods(
    spark: SparkSession,
    data_dir: str,
    zipcodes: Sequence[int] = questions.DOWNTOWN_ZIPS,
) -> DataFrame:
    """List the neighborhoods in the given zip codes."""
    return questions.zip_neighborhoods(_read_calls(spark, data_dir), zipcodes)


def zip_neighborhoods_chart(
    spark: SparkSession,
    data_dir: str,
    zipcodes: Sequence[int] = questions.DOWNTOWN_ZIPS,
) -> DataFrame:
    """Return the neighborhood and zip code pairs for ``zipcodes`` as a bar chart series."""
    return to_bar_series(
        zip_neighborhoods(spark, data_dir, zipcodes), "neighborhood", "zipcode"
    )


def response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total alarm count and the mean, minimum and maximum delay."""
    return questions.response_summary(_read_calls(spark, data_dir))


def call_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct years in the call log in descending order."""
    return questions.call_years(_read_calls(spark, data_dir))


def busiest_weeks(
    spark: SparkSession, data_dir: str, year: int = 2023, iso_year: bool = False
) -> DataFrame:
    """Rank the weeks of ``year`` by call volume."""
    return questions.busiest_weeks(
        _read_calls(spark, data_dir), year, iso_year=iso_year
    )


def neighborhood_delay_sample(
    spark: SparkSession, data_dir: str, year: int = 2023, n: int = 20
) -> DataFrame:
    """Return the neighborhood and delay for ``n`` responses from ``year``."""
    return questions.neighborhood_delay_sample(_read_calls(spark, data_dir), year, n)


def worst_neighborhoods(
    spark: SparkSession, data_dir: str, year: int = 2018, k: int = 20
) -> DataFrame:
    """Rank the ``k`` neighborhoods with the longest response delays in ``year``."""
    return questions.worst_neighborhoods(_read_calls(spark, data_dir), year, k)


def call_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, unparseable and parseable values in each of the ten date and time columns."""
    return profiling.profile_timestamps(
        _read_calls(spark, data_dir), timing.TIME_FORMATS
    )


def call_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's null count, distinct count and most frequent value."""
    return profiling.profile_columns(_read_calls(spark, data_dir))


def iso_week_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per ISO week and rank the weeks of each ISO year."""
    return demand.iso_week_counts(_read_calls(spark, data_dir))


def calls_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call volume and delay by weekday and hour for shift planning."""
    return demand.weekday_hour_profile(_read_calls(spark, data_dir))


def call_type_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each call type's volume and share."""
    return demand.yearly_type_change(_read_calls(spark, data_dir))


def daily_call_spikes(
    spark: SparkSession, data_dir: str, trailing_days: int = 28, factor: float = 2
) -> DataFrame:
    """Flag spikes in daily call volume relative to a trailing window (four weeks by default)."""
    return demand.flag_daily_spikes(_read_calls(spark, data_dir), trailing_days, factor)


def top_call_types_by_neighborhood(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Rank the ``k`` most frequent call types in each neighborhood."""
    return demand.top_types_by_neighborhood(_read_calls(spark, data_dir), k)


def call_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's first unit on scene and its response delay."""
    return responses.first_responses(_read_calls(spark, data_dir))


def response_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down response time by stage and unit type."""
    return responses.stage_durations(_read_calls(spark, data_dir))


def response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delay percentiles per year and neighborhood."""
    return responses.delay_percentiles(_read_calls(spark, data_dir))


def slow_response_rates(
    spark: SparkSession, data_dir: str, slow_secs: int = timing.SLOW_SECS
) -> DataFrame:
    """Compute the slow response rate per battalion and year, with yearly subtotals and a grand total."""
    return responses.slow_rates(_read_calls(spark, data_dir), slow_secs)


def unit_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's total busy time, merging overlapping assignment intervals."""
    return responses.unit_busy_time(_read_calls(spark, data_dir))


def peak_busy_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrently busy units per day."""
    return responses.peak_busy_units(_read_calls(spark, data_dir))


def repeat_address_calls(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """For each call, count calls from the same address within a lookback window of ``days`` days."""
    return places.count_repeat_calls(_read_calls(spark, data_dir), days)


def call_location_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = places.CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate call volume and delay by spatial grid cell."""
    return places.location_grid(_read_calls(spark, data_dir), cells_per_degree)


def call_hotspot_regions(
    spark: SparkSession, data_dir: str, cells_per_degree: int = places.CELLS_PER_DEGREE
) -> DataFrame:
    """Merge adjacent high-volume grid cells into hotspot regions."""
    return places.find_hotspot_regions(_read_calls(spark, data_dir), cells_per_degree)


def linked_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group calls into events, defined as connected components linked by shared incident numbers."""
    return incidents.group_linked_calls(_read_calls(spark, data_dir))


def approx_distinct_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct call and address counts per neighborhood, by year and across all years."""
    return estimates.estimate_distinct_calls(_read_calls(spark, data_dir))


def approx_delay_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate delay percentiles per call type."""
    return estimates.estimate_delay_percentiles(
        _read_calls(spark, data_dir), rank_error
    )


def approx_frequent_addresses(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the addresses with the most responses and return their approximate counts."""
    return estimates.find_frequent_addresses(_read_calls(spark, data_dir), share)


def call_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of calls, including all responses to each sampled call."""
    sample = sample_keys(_read_calls(spark, data_dir), "call_number", fraction, seed)
    return sample.select("call_number", "row_id", "unit_id", "call_type", "call_date")


def call_location_clusters(
    spark: SparkSession, data_dir: str, k: int = 12
) -> DataFrame:
    """Cluster call locations and return the cluster centers as candidate sites for standby units."""
    return models.find_demand_centres(_read_calls(spark, data_dir), k)


def slow_response_model(
    spark: SparkSession, data_dir: str, first_year: int = 2024
) -> DataFrame:
    """Predict at dispatch whether the delay will exceed five minutes, training on years before ``first_year``."""
    return models.predict_slow_response_risk(_read_calls(spark, data_dir), first_year)


def weekly_call_forecast(
    spark: SparkSession, data_dir: str, first_week: str = "2024-01-01", weeks: int = 52
) -> DataFrame:
    """Forecast weekly call volume from historical trend and seasonality."""
    return models.forecast_weekly_volume(
        _read_calls(spark, data_dir), date.fromisoformat(first_week), weeks
    )


def call_type_group_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing call type groups using a model trained on the labeled rows."""
    return models.impute_type_groups(_read_calls(spark, data_dir))

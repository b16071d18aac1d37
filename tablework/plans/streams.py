"""Streaming jobs. Each processes files added since its last run with the same target and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.calls.exports import OUTCOME_COLUMNS
from tablework.calls.timing import DELAY
from tablework.sources.staging import stage_csv, filter_unstaged_lines
from tablework.sources.tables import CALL_SCHEMA, read_table, stream_table
from tablework.storage.store import Store
from tablework.streaming import calls, retail
from tablework.streaming.sink import ROCKSDB_STATE_CONF, run_available_now


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stage new exports as CSV files and append each file's typed rows to the output table exactly once."""
    store = Store(spark, target)
    lines = filter_unstaged_lines(
        read_table(spark, data_dir, "call_csv_lines"), store.path("staged")
    )
    stage_csv(lines, store.path("staged"), CALL_SCHEMA.names)
    run_available_now(
        spark,
        calls.build_ingested_calls_writer(
            spark, store.path("staged"), store, files_per_batch
        ),
    )
    ingested_calls = calls.read_ingested_calls(store)
    return ingested_calls.select(
        "export_id", "row_id", "call_type", "neighborhood", "incident_date", DELAY
    )


def stream_call_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert a stream of export lines, keeping the latest version of each response."""
    store = Store(spark, target)
    lines = stream_table(spark, data_dir, "call_csv_lines", files_per_batch)
    run_available_now(spark, calls.build_latest_responses_writer(lines, store))
    latest_responses = calls.read_latest_responses(store)
    return latest_responses.select(
        "row_id", "export_id", "line_no", "exported_at", *OUTCOME_COLUMNS, "n_lines"
    )


def stream_hourly_call_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of total and slow responses per call type."""
    store = Store(spark, target)
    run_available_now(
        spark,
        calls.build_hourly_counts_writer(
            stream_table(spark, data_dir, "fire_calls", files_per_batch), store
        ),
    )
    return calls.hourly_counts(store)


def stream_sliding_response_delay(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate response delays per battalion over seven-day sliding windows."""
    store = Store(spark, target)
    run_available_now(
        spark,
        calls.build_sliding_delays_writer(
            stream_table(spark, data_dir, "fire_calls", files_per_batch), store
        ),
    )
    return calls.sliding_delays(store)


def stream_slow_response_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert per response with a delay over five minutes, deduplicated across restarts."""
    store = Store(spark, target)
    alerts_writer = calls.build_slow_alerts_writer(
        stream_table(spark, data_dir, "fire_calls", files_per_batch), store
    )
    run_available_now(spark, alerts_writer, ROCKSDB_STATE_CONF)
    return calls.read_slow_alerts(store).select("row_id", DELAY)


def stream_address_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group responses by address into session windows with a one-hour inactivity gap."""
    store = Store(spark, target)
    run_available_now(
        spark,
        calls.build_address_episodes_writer(
            stream_table(spark, data_dir, "fire_calls", files_per_batch), store
        ),
    )
    return calls.read_address_episodes(store)


def stream_retail_daily_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily sales totals as zipped workbooks arrive, deduplicating repeated deliveries."""
    store = Store(spark, target)
    run_available_now(
        spark,
        retail.build_daily_sales_writer(
            stream_table(spark, data_dir, "retail_archives", files_per_batch), store
        ),
    )
    return retail.daily_sales(store)

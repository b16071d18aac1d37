"""Call log streams. Each ``build_*_writer`` configures a stream, and the matching ``read_*`` function reads its table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablework.calls.exports import (
    VERSION_COLUMNS,
    validate_lines,
    get_quarantined_lines,
    get_valid_rows,
)
from tablework.calls.timing import (
    DELAY,
    SLOW_SECS,
    filter_arrivals,
    filter_valid_received_times,
    with_typed_columns,
)
from tablework.functions import clock
from tablework.operators.intervals import merge_intervals
from tablework.operators.ranking import latest_per_key
from tablework.sources.csv_files import stream_csv
from tablework.sources.staging import STAGED_CSV_OPTIONS, staged_export_id
from tablework.sources.tables import CALL_SCHEMA
from tablework.storage import folds
from tablework.storage.store import Store, Transaction
from tablework.streaming.sink import (
    build_checkpointed_writer,
    build_transactional_writer,
)

SESSION_GAP_SECS = 3600


def build_ingested_calls_writer(
    spark: SparkSession,
    input_dir: str,
    store: Store,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """Append typed rows from each export file that lands in ``input_dir``, exactly once via Spark's file sink."""
    raw_df = stream_csv(
        spark, input_dir, CALL_SCHEMA, files_per_batch, **STAGED_CSV_OPTIONS
    )
    typed_df = with_typed_columns(
        raw_df.select(staged_export_id().alias("export_id"), "*")
    )
    return (
        build_checkpointed_writer(typed_df, store)
        .format("parquet")
        .option("path", store.path("calls"))
    )


def read_ingested_calls(store: Store) -> DataFrame:
    """Read the typed rows with their source ``export_id``."""
    schema = with_typed_columns(
        store.spark.createDataFrame([], CALL_SCHEMA).selectExpr("0L AS export_id", "*")
    ).schema
    return store.spark.read.schema(schema).parquet(store.path("calls"))


def build_latest_responses_writer(
    lines_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Upsert export lines by ``row_id`` and quarantine invalid ones. An older line never overwrites a newer one."""

    def upsert(batch_df: DataFrame, _batch_id: int, txn: Transaction) -> None:
        validated_df = validate_lines(batch_df)
        latest_df = latest_per_key(
            get_valid_rows(validated_df).withColumn("n_lines", F.lit(1)),
            ["row_id"],
            VERSION_COLUMNS,
            ["n_lines"],
        )
        txn.append(
            "responses",
            latest_df,
            folds.keep_latest_by_key(["row_id"], VERSION_COLUMNS, ["n_lines"]),
        )
        txn.append("quarantine", get_quarantined_lines(validated_df))

    return build_transactional_writer(lines_df, store, upsert)


def read_latest_responses(store: Store) -> DataFrame:
    """Read the latest version of each response, with its export line count."""
    return store.read("responses")


def _received_time_window(duration: str) -> Column:
    return F.window(clock.to_timestamp("received"), duration)


def build_hourly_counts_writer(
    calls_df: DataFrame, store: Store, slow_secs: int = SLOW_SECS
) -> DataStreamWriter:
    """Count total and slow responses by clock hour and call type. Streaming state holds one row per group."""
    counts_df = (
        filter_valid_received_times(calls_df.filter(F.isnotnull("call_type")))
        .groupBy(_received_time_window("1 hour"), "call_type")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(F.col("delay") > slow_secs).alias("n_slow"),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            "call_type",
            "n_responses",
            "n_slow",
        )
    )

    def upsert(batch_df: DataFrame, _batch_id: int, txn: Transaction) -> None:
        txn.append(
            "hourly_counts", batch_df, folds.replace_by_key(["hour_start", "call_type"])
        )

    return build_transactional_writer(counts_df, store, upsert, mode="update")


def hourly_counts(store: Store) -> DataFrame:
    """Read the response counts by hour and call type."""
    return store.read("hourly_counts")


def build_sliding_delays_writer(
    calls_df: DataFrame, store: Store, days: int = 7
) -> DataStreamWriter:
    """Aggregate each battalion's delays over sliding windows of length ``days``, one starting every midnight.

    Streaming state holds one row per day and battalion. Windows are rolled up from those daily totals, so each input
    row is aggregated once rather than once per overlapping window.
    """
    daily_df = (
        filter_valid_received_times(calls_df.filter(F.isnotnull("battalion")))
        .filter(F.col("delay") > 0)
        .groupBy(_received_time_window("1 day"), "battalion")
        .agg(
            F.count("*").alias("n"),
            F.sum("delay").alias("total"),
            F.max("delay").alias("longest"),
        )
        .select(
            F.col("window.start").alias("day"), "battalion", "n", "total", "longest"
        )
    )

    def update_windows(batch_df: DataFrame, _batch_id: int, txn: Transaction) -> None:
        txn.append("daily_delays", batch_df, folds.replace_by_key(["day", "battalion"]))
        windows_df = (
            txn.read("daily_delays")
            .groupBy(
                F.window("day", f"{days} days", "1 day")["start"].alias("window_start"),
                "battalion",
            )
            .agg(
                F.sum("n").alias("n_responses"),
                (F.sum("total") / F.sum("n")).alias("avg_delay_secs"),
                F.max("longest").alias("max_delay_secs"),
            )
        )
        txn.replace("sliding_delays", windows_df)

    return build_transactional_writer(daily_df, store, update_windows, mode="update")


def sliding_delays(store: Store) -> DataFrame:
    """Read the delay statistics by window and battalion."""
    return store.read("sliding_delays")


def build_slow_alerts_writer(
    calls_df: DataFrame, store: Store, slow_secs: int = SLOW_SECS
) -> DataStreamWriter:
    """Append one alert per (response, delay) pair over ``slow_secs``, regardless of duplicate or late rows.

    An aggregation tracks each alert's first and last batch time; the alert is new when the two are equal. Unlike
    ``dropDuplicates``, this combines duplicate rows before the shuffle. State grows by one entry per alert, so start
    the stream with :data:`~tablework.streaming.sink.ROCKSDB_STATE_CONF`.
    """
    alerts_df = (
        filter_arrivals(calls_df.filter(F.isnotnull("row_id")), slow_secs)
        .select(
            "row_id",
            F.col("delay").alias(DELAY),
            F.current_timestamp().alias("batch_time"),
        )
        .groupBy("row_id", DELAY)
        .agg(
            F.min("batch_time").alias("raised_at"),
            F.max("batch_time").alias("last_seen_at"),
        )
    )

    def append_new_alerts(
        batch_df: DataFrame, _batch_id: int, txn: Transaction
    ) -> None:
        txn.append(
            "alerts",
            batch_df.filter(F.col("raised_at") == F.col("last_seen_at")).drop(
                "last_seen_at"
            ),
        )

    return build_transactional_writer(
        alerts_df, store, append_new_alerts, mode="update"
    )


def read_slow_alerts(store: Store) -> DataFrame:
    """Read the alerts with the time each was raised."""
    return store.read("alerts")


def build_address_episodes_writer(
    calls_df: DataFrame, store: Store, gap_secs: int = SESSION_GAP_SECS
) -> DataStreamWriter:
    """Sessionize responses by address, starting a new episode after more than ``gap_secs`` of inactivity.

    Spark's session windows would keep every episode in state indefinitely, since a late row can merge any two, and
    would sort a hot address in a single task. Instead, each batch writes its own episodes and the table's fold merges
    those that are within the gap of each other.
    """
    valid_df = filter_valid_received_times(calls_df.filter(F.isnotnull("address")))
    intervals_df = valid_df.selectExpr(
        "address", "received AS start", "received AS end", "1 AS n_responses"
    )
    fold = folds.merge_intervals_by_key(
        ["address"], "first_received", "last_received", gap_secs
    )

    def append_episodes(batch_df: DataFrame, _batch_id: int, txn: Transaction) -> None:
        episodes_df = merge_intervals(
            batch_df, ["address"], totals=["n_responses"], gap=gap_secs
        ).select(
            "address",
            clock.to_timestamp("start").alias("first_received"),
            clock.to_timestamp("end").alias("last_received"),
            "n_responses",
        )
        txn.append("episodes", episodes_df, fold)

    return build_transactional_writer(intervals_df, store, append_episodes)


def read_address_episodes(store: Store) -> DataFrame:
    """Read all episodes, including those still open."""
    return store.read("episodes")

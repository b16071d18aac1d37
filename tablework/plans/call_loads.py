"""Jobs that ingest the call log from CSV exports and the open-data API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.calls import exports, open_data, questions, summary, timing
from tablework.operators.profiling import profile_completeness
from tablework.session import cached
from tablework.sources import csv_files, json_pages, staging
from tablework.sources.tables import CALL_SCHEMA, read_table
from tablework.storage.store import Store

_SAMPLE_COLUMNS = ("row_id", "call_type", "received_dttm", "on_scene_dttm", "zipcode")


def raw_text_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Preview the first ``n`` raw lines of each export to help choose a schema."""
    return csv_files.preview_export_lines(
        read_table(spark, data_dir, "call_csv_lines"), n
    )


def url_stage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Atomically stage each export as one file in ``<target>/files`` and return file sizes and checksums."""
    return staging.stage_exports(
        read_table(spark, data_dir, "call_csv_lines"),
        Store(spark, target).path("files"),
    )


def fire_calls_csv_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the exports as CSV files in ``<target>/staged`` and read them with the explicit 35-column schema."""
    lines = read_table(spark, data_dir, "call_csv_lines")
    return staging.stage_and_read(
        lines, Store(spark, target).path("staged"), CALL_SCHEMA
    )


def fire_calls_typed_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the exports into the ``calls`` table, partitioned by year, with response delays and parsed dates."""
    store = Store(spark, target)
    typed_calls = timing.with_typed_columns(
        fire_calls_csv_load(spark, data_dir, store.root)
    )
    # Each export spans many years, so without rebalancing every task would write a small file to each partition.
    rebalanced = typed_calls.withColumn(
        "call_year", F.year(timing.call_day(typed_calls))
    ).hint("rebalance", F.col("call_year"))
    return store.replace("calls", rebalanced, partition_by=["call_year"]).drop(
        "call_year"
    )


def fire_calls_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build one report with the results of all standard queries, reading the CSV exports only once."""
    return questions.build_report(
        timing.with_typed_columns(fire_calls_csv_load(spark, data_dir, target))
    )


def fire_calls_csv_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid export lines to ``calls`` and invalid ones to ``quarantine``, and return the quarantine table."""
    validated_lines = exports.validate_lines(
        read_table(spark, data_dir, "call_csv_lines")
    )
    with Store(spark, target).transaction() as txn:
        txn.replace(
            "calls", exports.get_valid_rows(validated_lines).select(*CALL_SCHEMA.names)
        )
        quarantine = txn.replace(
            "quarantine", exports.get_quarantined_lines(validated_lines)
        )
    return quarantine


def fire_calls_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert new exports into ``calls`` on ``row_id``. The first run initializes the table from the call log.

    Invalid lines go to ``quarantine``. Later runs write only changes, and nothing if there are no new exports.
    """
    store = Store(spark, target)
    exports.merge_exports(
        *(
            read_table(spark, data_dir, name)
            for name in ("fire_calls", "call_csv_lines")
        ),
        store,
    )
    return store.read("calls").drop(*exports.VERSION_COLUMNS)


def call_summary_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the year and neighborhood aggregates in ``figures`` as exports insert and update responses."""
    calls, lines = (
        read_table(spark, data_dir, name) for name in ("fire_calls", "call_csv_lines")
    )
    return summary.refresh_summary(calls, lines, Store(spark, target))


def call_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's revision history across exports, showing what changed and when."""
    validated_lines = exports.validate_lines(
        read_table(spark, data_dir, "call_csv_lines")
    )
    return exports.build_revision_history(exports.get_valid_rows(validated_lines))


def call_api_sample_load(
    spark: SparkSession, data_dir: str, limit: int = 2000, target: str | None = None
) -> DataFrame:
    """Flatten the first ``limit`` API records into ``sample``, one column per key, and return the main columns."""
    records = json_pages.take_first_records(
        read_table(spark, data_dir, "call_api_pages"), limit
    )
    flattened = json_pages.flatten_records(
        records, json_pages.infer_record_columns(records, required=_SAMPLE_COLUMNS)
    )
    return (
        Store(spark, target)
        .replace("sample", flattened)
        .select(*json_pages.POSITION_COLUMNS, *_SAMPLE_COLUMNS)
    )


def json_records_to_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flatten all API records into ``records``, one string column per key, and return each column's completeness."""
    with cached(
        json_pages.deduplicate_pages(read_table(spark, data_dir, "call_api_pages"))
    ) as pages:
        records = json_pages.explode_page_records(pages)
        columns = json_pages.infer_record_columns(records)
        flattened = Store(spark, target).replace(
            "records", json_pages.flatten_records(records, columns)
        )
    return profile_completeness(flattened, columns)


def call_api_full_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one typed row per response to ``responses`` and the pages to refetch to ``missing_pages``."""
    pages = json_pages.deduplicate_pages(
        read_table(spark, data_dir, "call_api_pages"), open_data.RESPONSE_KEYS
    )
    with cached(pages), Store(spark, target).transaction() as txn:
        responses = txn.replace("responses", open_data.parse_responses(pages))
        txn.replace("missing_pages", json_pages.missing_pages(pages))
    return responses


def api_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the API with the call log, returning records that are missing from the log or have mismatches."""
    return open_data.reconcile(
        read_table(spark, data_dir, "call_api_pages"),
        read_table(spark, data_dir, "fire_calls"),
    )

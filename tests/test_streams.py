"""Tests that streaming results match batch results when input is split, late, replayed or interrupted."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tablework.plans import streams
from tablework.plans.sql import get_expected_sql
from tablework.storage import store as store_module
from tablework.storage.store import Store
from tests.support import awkward
from tests.support.tables import (
    add_file,
    assert_matches_sql,
    assert_rows,
    collect_tuples,
)

SOURCES = {
    "stream_call_upsert": ("call_csv_lines", awkward.line_rows),
    "stream_hourly_call_counts": ("fire_calls", awkward.call_rows),
    "stream_sliding_response_delay": ("fire_calls", awkward.call_rows),
    "stream_slow_response_alerts": ("fire_calls", awkward.call_rows),
    "stream_address_sessions": ("fire_calls", awkward.call_rows),
    "stream_retail_daily_sales": ("retail_archives", awkward.archive_rows),
}

OUTPUT_TABLES = {
    "stream_call_upsert": "responses",
    "stream_hourly_call_counts": "hourly_counts",
    "stream_sliding_response_delay": "sliding_delays",
    "stream_slow_response_alerts": "alerts",
    "stream_address_sessions": "episodes",
    "stream_retail_daily_sales": "daily_sales",
}


def inject_commit_failure(patch, after_commit):
    """Make the next commit fail, either just before it becomes visible or just after."""
    original_publish = store_module.publish_text

    def fail_publish(*args):
        if after_commit:
            original_publish(*args)
        raise ConnectionError("stopped for the test")

    patch.setattr(store_module, "publish_text", fail_publish)


@pytest.mark.parametrize("name", SOURCES)
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    spark, awkward_tables, tmp_path, monkeypatch, name
):
    job, (table, build_rows), target = (
        getattr(streams, name),
        SOURCES[name],
        str(tmp_path / "out"),
    )
    rows = build_rows()
    data_dir = add_file(tmp_path, table, rows[0::3])
    job(spark, data_dir, target)

    add_file(data_dir, table, rows[1::3])
    for after_commit in (False, True):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_commit_failure(patch, after_commit)
            job(spark, data_dir, target)
        assert Store(spark, target).batch_id == int(after_commit)

    add_file(data_dir, table, rows[2::3])
    result_df = job(spark, data_dir, target)
    expected = collect_tuples(job(spark, awkward_tables))
    assert_rows(result_df, expected)
    assert_rows(
        Store(spark, target).read(OUTPUT_TABLES[name]).select(*result_df.columns),
        expected,
    )
    assert Store(spark, target).batch_id == 2


@pytest.mark.parametrize(
    "name", ["stream_address_sessions", "stream_hourly_call_counts"]
)
def test_compaction_preserves_results_across_micro_batches(
    spark, awkward_tables, tmp_path, name
):
    rows = awkward.call_rows()
    n_files = store_module.APPENDS_PER_COMPACTION + 1
    for file_index in range(n_files):
        add_file(tmp_path, "fire_calls", rows[file_index::n_files])
    result_df = getattr(streams, name)(
        spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )
    assert_matches_sql(result_df, awkward_tables, get_expected_sql(name))
    assert len(Store(spark, str(tmp_path / "out")).folders()) == 2


def test_only_new_exports_are_staged(spark, tmp_path):
    lines = awkward.line_rows()
    staging_dir = tmp_path / "out" / "staged"
    for export_id in (1, 2):
        mtimes_before = {
            file.name: file.stat().st_mtime_ns for file in staging_dir.glob("*.csv")
        }
        data_dir = add_file(
            tmp_path,
            "call_csv_lines",
            [line for line in lines if line["export_id"] == export_id],
        )
        streams.stream_csv_ingest(spark, data_dir, str(tmp_path / "out"))
    mtimes_after = {
        file.name: file.stat().st_mtime_ns for file in staging_dir.glob("*.csv")
    }
    assert (
        len(mtimes_before) == 1
        and len(mtimes_after) == 2
        and mtimes_before.items() <= mtimes_after.items()
    )


def test_alerts_use_rocksdb_state_store(spark, awkward_tables, tmp_path):
    streams.stream_slow_response_alerts(spark, awkward_tables, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )


def test_each_file_is_processed_once_regardless_of_mtime(
    spark, awkward_tables, tmp_path
):
    """The first file's mtime is a month old and is later updated; the last file arrives with a year-old mtime."""
    rows = awkward.call_rows()
    target = str(tmp_path / "out")
    now = time.time()
    for file_index, age_in_days in enumerate([30, 0, 365]):
        add_file(tmp_path, "fire_calls", rows[file_index::3])
        files = sorted((tmp_path / "fire_calls.parquet").iterdir())
        os.utime(files[0], (now, now))
        os.utime(files[-1], (now, now - age_in_days * 86_400))
        result_df = streams.stream_hourly_call_counts(spark, str(tmp_path), target)
    assert_matches_sql(
        result_df, awkward_tables, get_expected_sql("stream_hourly_call_counts")
    )


def test_invalid_lines_are_quarantined(spark, awkward_tables, tmp_path):
    streams.stream_call_upsert(spark, awkward_tables, str(tmp_path), files_per_batch=2)
    quarantine_df = Store(spark, str(tmp_path)).read("quarantine")
    assert_matches_sql(
        quarantine_df, awkward_tables, get_expected_sql("fire_calls_csv_validation")
    )


def test_stale_checkpoint_is_rejected(spark, awkward_tables, tmp_path):
    with Store(spark, str(tmp_path)).transaction(batch_id=5) as txn:
        txn.append("episodes", spark.range(1))
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        streams.stream_address_sessions(spark, awkward_tables, str(tmp_path))

"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from tablework import session
from tablework.calls import questions
from tablework.datasets.importing import import_dataset
from tablework.loaders import load_workbooks
from tablework.plans import call_loads, call_reports, workbook_loads
from tablework.plans.registry import discover_jobs
from tablework.session import overridden, repartition_if_small
from tablework.sources.downloads import Client
from tablework.sources.tables import read_table
from tablework.storage.store import Store
from tests.support.awkward import archive_rows
from tests.support.tables import add_file

JOBS = discover_jobs()

# These reports write files or multiply matrices, which Spark has no built-in functions for.
ARROW_BATCH_JOBS = {
    "dataset_clusters",
    "dataset_import",
    "dataset_principal_components",
    "retail_product_recommendations",
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(df):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*?)>", executed_plan(df))
    ]


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the plan of every checkpointed or written DataFrame, since a job's final plan omits them."""
    plans, dataframe_cls = [], type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(executed_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(executed_plan(df)) or write(df)),
    )
    return plans


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job.__module__.endswith("_reports")]
)
def test_reports_avoid_python_udfs_and_cross_joins(
    spark, awkward_tables, stored_plans, name
):
    plans = "\n".join([executed_plan(JOBS[name](spark, awkward_tables)), *stored_plans])
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plans)
    assert bool(re.search("InArrow|InPandas", plans)) == (name in ARROW_BATCH_JOBS)


def test_fire_calls_report_scans_files_once(spark, small):
    assert (
        executed_plan(call_loads.fire_calls_report(spark, small)).count("FileScan") == 1
    )


@pytest.mark.parametrize("name", ["xlsx_scan", "workbook_files"])
def test_archive_body_is_serialized_to_python_once(spark, small, name):
    assert (
        len(re.findall("EvalPython|InArrow", executed_plan(JOBS[name](spark, small))))
        == 1
    )


def test_upsert_parses_each_line_once(spark, awkward_tables, stored_plans):
    call_loads.fire_calls_upsert(spark, awkward_tables)
    assert sum("from_csv" in plan for plan in stored_plans) == 1


def test_top_k_reads_one_column_and_avoids_global_sort(spark, small):
    ranking_df = call_reports.top_call_types(spark, small)
    assert scanned_columns(ranking_df) == [{"call_type"}]
    assert (
        "TakeOrderedAndProject" in executed_plan(ranking_df)
        and executed_plan(ranking_df).count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "name", ["slow_responses", "response_summary", "response_delay_local_time"]
)
def test_each_timestamp_is_parsed_once(spark, small, name):
    assert executed_plan(JOBS[name](spark, small)).count("gettimestamp(") == 2


def test_utc_session_skips_offset_parsing(spark, small):
    with overridden(spark, {"spark.sql.session.timeZone": "UTC"}):
        plan = executed_plan(call_reports.slow_responses(spark, small))
    assert plan.count("gettimestamp(") == 2 and "concat(" not in plan


def test_filters_are_pushed_down(spark, small):
    assert re.search(
        r"PushedFilters: \[.*In\(zipcode",
        executed_plan(call_reports.zip_neighborhoods(spark, small)),
    )
    worst_df = call_reports.worst_neighborhoods(spark, small)
    assert re.search(
        r"PushedFilters: \[.*StringEndsWith\(call_date,/2018\)", executed_plan(worst_df)
    )


def test_year_filter_prunes_stored_table_partitions(spark, small, tmp_path):
    call_loads.fire_calls_typed_load(spark, small, str(tmp_path))
    worst_df = questions.worst_neighborhoods(Store(spark, str(tmp_path)).read("calls"))
    assert re.search(
        r"PartitionFilters: \[.*call_year#\d+ = 2018", executed_plan(worst_df)
    ) and "gettimestamp" not in executed_plan(worst_df)


def test_raw_text_head_limits_rows_before_shuffle(spark, small):
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        executed_plan(call_loads.raw_text_head(spark, small)),
        re.DOTALL,
    )


def test_archive_decoding_avoids_shuffle_with_enough_input_files(spark, tmp_path):
    for _ in range(spark.sparkContext.defaultParallelism):
        data_dir = add_file(tmp_path, "retail_archives", archive_rows()[:1])
    assert "Exchange" not in executed_plan(workbook_loads.xlsx_scan(spark, data_dir))
    assert scanned_columns(workbook_loads.xlsx_scan(spark, data_dir)) == [
        {"archive_id", "http_status", "body"}
    ]


def test_url_fetch_logs_bodies_without_shuffle_and_resolves_outcomes_without_reading_them(
    spark, small, stored_plans
):
    workbook_loads.url_fetch(spark, small)
    *_, body_write_plan, outcome_plan = stored_plans
    assert (
        "body#" in body_write_plan
        and "Exchange hashpartitioning" not in body_write_plan
    )
    assert "n_attempts" in outcome_plan and not re.search(r"body#|body:", outcome_plan)


def test_declared_columns_load_from_url_to_table_in_one_task(
    spark, tmp_path, stored_plans
):
    (archive := tmp_path / "a.zip").write_bytes(archive_rows()[0]["body"])
    loaded_df = load_workbooks(
        spark,
        archive.as_uri(),
        {"price": ("UnitPrice", "double")},
        Client(schemes=("file",)),
    )
    assert loaded_df.count() == 4
    (plan,) = stored_plans
    after_decoding, before_decoding = plan.split("MapInArrow")
    assert (
        "Exchange" not in after_decoding
        and "body" not in plan
        and "Exchange" in before_decoding
    )
    stored_df = spark.read.parquet(*loaded_df.inputFiles())
    assert (
        stored_df.schema["values"].dataType.simpleString() == "struct<price:double>"
        and "cells" not in stored_df.columns
    )


def test_single_file_is_repartitioned_only_if_small(spark, large):
    assert "Exchange" in executed_plan(
        repartition_if_small(read_table(spark, large, "retail_archives"), "archive_id")
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert "Exchange" not in executed_plan(
            repartition_if_small(
                read_table(spark, large, "retail_archives"), "archive_id"
            )
        )


def test_import_value_count_partitions_scale_with_input_size(
    spark, stored_plans, monkeypatch, tmp_path
):
    monkeypatch.setattr(session, "TASK_BYTES", 8192, raising=False)

    def measure_min_shuffle_partitions(n_records):
        (file := tmp_path / f"{n_records}.csv").write_text(
            "a,b\n" + "".join(f"{n},x\n" for n in range(n_records))
        )
        stored_plans.clear()
        import_dataset(store := Store(spark), 1, "Made up", str(file))
        profiles_df = store.read("dataset_profiles").select(
            "var_name", "n_records", "n_missing", "n_distinct"
        )
        assert sorted(profiles_df.collect()) == [
            ("a", n_records, 0, n_records),
            ("b", n_records, 0, 1),
        ]
        plans = "\n".join(stored_plans)
        # Header detection must not sort each file's lines.
        assert not re.search(r"Sort \[dataset_id#\w+ ASC NULLS FIRST, file#", plans)
        return min(
            map(
                int,
                re.findall(
                    r"Exchange hashpartitioning\(.*(?:block|value)#\w+, (\d+)\)", plans
                ),
            )
        )

    n_records = 100 * spark.sparkContext.defaultParallelism
    assert measure_min_shuffle_partitions(
        4 * n_records
    ) >= 3 * measure_min_shuffle_partitions(n_records)

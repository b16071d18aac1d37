"""Tests for the stored output of batch loads and their behavior on interruption and rerun."""

import hashlib
import json
import logging
from datetime import datetime

import pytest
from tablework.plans import call_loads, dataset_reports, workbook_loads
from tablework.plans.sql import get_expected_sql
from tablework.sources import csv_files, download_log, json_pages, staging
from tablework.sources.tables import (
    BOOLEAN,
    CALL_SCHEMA,
    INT,
    TEXT,
    read_table,
    build_schema,
)
from tablework.storage.store import Store
from tests.support import awkward
from tests.support.tables import (
    add_file,
    assert_matches_sql,
    assert_rows,
    make_dataframe,
    run_sql,
    collect_tuples,
)


def test_read_csv_maps_columns_by_position_and_keeps_every_row(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text(
        'any,words\n1,"a, \\"b\\"",TRUE\nzz,"",1\n\n3000000000, x \n4,y,false,surplus\n'
    )
    df = csv_files.read_csv(
        spark, str(path), build_schema(n=INT, text=TEXT, flag=BOOLEAN)
    )
    assert collect_tuples(df) == [
        (1, 'a, "b"', True),
        (None, None, None),
        (None, " x ", None),
        (4, "y", False),
    ]
    assert collect_tuples(csv_files.read_head(spark, str(path), 2)) == [
        ("any,words",),
        ('1,"a, \\"b\\"",TRUE',),
    ]


def test_large_export_is_staged_as_part_files_and_read_in_full(
    spark, awkward_tables, tmp_path
):
    lines_df = read_table(spark, awkward_tables, "call_csv_lines")
    staged_df = staging.stage_csv(
        lines_df, str(tmp_path), CALL_SCHEMA.names, lines_per_block=50
    )
    assert_rows(staged_df, [(file.name,) for file in tmp_path.iterdir()])
    assert len(list(tmp_path.glob("export_5_part_*.csv"))) == 7
    df = csv_files.read_csv(spark, str(tmp_path), CALL_SCHEMA)
    assert_matches_sql(df, awkward_tables, get_expected_sql("fire_calls_csv_load"))


def test_rerun_ignores_staged_files_of_removed_exports(spark, awkward_tables, tmp_path):
    target = str(tmp_path / "out")
    call_loads.fire_calls_csv_load(spark, awkward_tables, target)
    data_dir = add_file(
        tmp_path,
        "call_csv_lines",
        [line for line in awkward.line_rows() if line["export_id"] != 5],
    )
    df = call_loads.fire_calls_csv_load(spark, data_dir, target)
    assert_matches_sql(df, data_dir, get_expected_sql("fire_calls_csv_load"))


def test_stage_exports_copies_exact_bytes_and_resumes_on_rerun(
    spark, awkward_tables, tmp_path
):
    lines_df = read_table(spark, awkward_tables, "call_csv_lines")
    staging.stage_exports(
        lines_df.filter("export_id < 5 AND NOT (export_id = 2 AND line_no > 9)"),
        str(tmp_path),
        25,
    )
    written_at = (tmp_path / "export_1.csv").stat().st_mtime_ns
    manifest_df = staging.stage_exports(lines_df, str(tmp_path), lines_per_block=25)
    assert (tmp_path / "export_1.csv").stat().st_mtime_ns == written_at
    assert_matches_sql(manifest_df, awkward_tables, get_expected_sql("url_stage"))
    checksums = {
        file.name: hashlib.sha256(file.read_bytes()).hexdigest()
        for file in tmp_path.iterdir()
    }
    assert checksums == {
        f"export_{row.export_id}.csv": row.sha256 for row in manifest_df.collect()
    }


def test_changed_export_of_same_size_is_restaged(spark, tmp_path):
    for text in ("aaa", "bbb", "aaa"):
        lines_df = make_dataframe(
            spark, "call_csv_lines", [{"export_id": 1, "line_no": 1, "line_text": text}]
        )
        manifest_df = staging.stage_exports(lines_df, str(tmp_path / "files"))
        assert collect_tuples(manifest_df) == [
            (1, 1, 4, hashlib.sha256(f"{text}\n".encode()).hexdigest())
        ]
        assert (tmp_path / "files" / "export_1.csv").read_text() == f"{text}\n"


def test_every_data_line_is_valid_or_quarantined(spark, awkward_tables, tmp_path):
    quarantine_df = call_loads.fire_calls_csv_validation(
        spark, awkward_tables, str(tmp_path)
    )
    valid_df = Store(spark, str(tmp_path)).read("calls")
    assert valid_df.schema == CALL_SCHEMA
    assert (
        valid_df.count() + quarantine_df.count()
        == run_sql(awkward_tables, get_expected_sql("fire_calls_csv_load")).num_rows
    )
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"too_few_fields", "too_many_fields", "bad_value", "no_row_id"}


@pytest.mark.parametrize("order", [[(1, 30), (2, 4, 5)], [(5,), (1, 2, 4, 30)]])
def test_upsert_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path, order
):
    target = str(tmp_path / "out")
    for step, export_ids in enumerate(order):
        data_dir = add_file(tmp_path / str(step), "fire_calls", awkward.call_rows())
        add_file(
            data_dir,
            "call_csv_lines",
            [row for row in awkward.line_rows() if row["export_id"] in export_ids],
        )
        merged_df = call_loads.fire_calls_upsert(spark, data_dir, target)
    assert_matches_sql(merged_df, awkward_tables, get_expected_sql("fire_calls_upsert"))
    quarantine_df = Store(spark, target).read("quarantine")
    assert_matches_sql(
        quarantine_df, awkward_tables, get_expected_sql("fire_calls_csv_validation")
    )

    folders_before = Store(spark, target).folders()
    call_loads.fire_calls_upsert(spark, awkward_tables, target)
    assert Store(spark, target).folders() == folders_before


def test_incremental_upsert_writes_only_changed_row(spark, tmp_path):
    calls = awkward.call_rows()
    target = str(tmp_path / "out")
    add_file(tmp_path, "fire_calls", calls)
    for export_id in (1, 2):
        folders_before = set(Store(spark, target).folders())
        line = awkward.to_csv_line(
            {**calls[0], "row_id": "corrected", "box": f"box {export_id}"}
        )
        data_dir = add_file(
            tmp_path, "call_csv_lines", awkward.export_lines(export_id, [line])
        )
        merged_df = call_loads.fire_calls_upsert(spark, data_dir, target)
    folders_after = set(Store(spark, target).folders())
    (new_folder,) = (
        folder for folder in folders_after - folders_before if "/calls/" in folder
    )
    assert (
        folders_before < folders_after
        and spark.read.parquet(new_folder).count() == 1
        and merged_df.count() == len(calls) + 1
    )
    assert collect_tuples(
        merged_df.filter("row_id = 'corrected'").select("box", "merge_action")
    ) == [("box 2", "inserted")]


def test_summary_refresh_retracts_old_values_of_updated_rows(spark, tmp_path):
    def make_response(row_id, neighborhood, minutes):
        times = {
            "received_dttm": "03/01/2020 01:00:00 PM",
            "on_scene_dttm": f"03/01/2020 01:{minutes:02d}:00 PM",
        }
        null_row = dict.fromkeys(CALL_SCHEMA.names)
        return {
            **null_row,
            **times,
            "row_id": row_id,
            "neighborhood": neighborhood,
            "call_date": "03/01/2020",
        }

    def refresh_summary(export_id, day, *rows):
        lines = awkward.export_lines(
            export_id, [awkward.to_csv_line(row) for row in rows], day
        )
        return call_loads.call_summary_refresh(
            spark, add_file(tmp_path, "call_csv_lines", lines), target
        )

    target = str(tmp_path / "out")
    calls = [("a", "Hill", 50), ("a", "Hill", 50), ("b", "Hill", 5), ("c", "Bay", 0)]
    add_file(tmp_path, "fire_calls", [make_response(*call) for call in calls])
    summary_df = refresh_summary(1, 5, make_response("a", None, 6))
    null_neighborhood_row = (2020, None, 1, 1, 360.0, 360)
    assert_rows(
        summary_df,
        [
            (2020, "Hill", 1, 0, 300.0, 300),
            (2020, "Bay", 1, 0, None, None),
            null_neighborhood_row,
        ],
    )
    # This export is older, so its update to "a" is ignored and only its update to "c" applies.
    summary_df = refresh_summary(
        2, 4, make_response("a", "Bay", 1), make_response("c", "Hill", 1)
    )
    assert_rows(summary_df, [(2020, "Hill", 2, 0, 180.0, 300), null_neighborhood_row])
    folders_before = Store(spark, target).folders()
    call_loads.call_summary_refresh(spark, str(tmp_path), target)
    assert Store(spark, target).folders() == folders_before


def test_page_with_content_after_json_array_is_reported_missing(spark):
    bodies = [
        '[{"n":"a"}],"x":1',
        '[{"n":"a"}],"x":[1]',
        '[{"n":"a"}],[]',
        ' [{"n":"a"}] ',
    ]
    fetches = [
        {
            "fetch_id": n,
            "page_offset": n,
            "fetched_at": datetime(2025, 1, 1),
            "http_status": 200,
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    missing_df = json_pages.missing_pages(
        json_pages.deduplicate_pages(make_dataframe(spark, "call_api_pages", fetches))
    )
    assert_rows(missing_df.select("page_offset"), [(0,), (1,), (2,)])


def test_pages_without_valid_fetch_are_reported_missing(
    spark, awkward_tables, tmp_path
):
    call_loads.call_api_full_load(spark, awkward_tables, str(tmp_path))
    missing_df = Store(spark, str(tmp_path)).read("missing_pages")
    assert_rows(
        missing_df.select("page_offset", "last_status"), [(900, 200), (950, None)]
    )


def test_every_json_key_gets_a_column_despite_case_collisions(
    spark, awkward_tables, tmp_path
):
    call_loads.json_records_to_table(spark, awkward_tables, str(tmp_path))
    records_df = Store(spark, str(tmp_path)).read("records")
    assert {
        "page_offset",
        "place",
        "place_2",
        "Row_ID",
        "row_id_2",
        "a b",
        "never",
    } <= set(records_df.columns)
    assert ('{"type":"Point"}',) in collect_tuples(records_df.select("case_location"))


def test_take_first_records_skips_empty_and_failed_pages(spark):
    bodies = ["[]", "cut off", *[json.dumps([{"n": n}, {"n": n}]) for n in range(30)]]
    fetches = [
        {
            "fetch_id": n,
            "page_offset": n,
            "fetched_at": datetime(2025, 1, 1),
            "http_status": 200,
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    records_df = json_pages.take_first_records(
        make_dataframe(spark, "call_api_pages", fetches), limit=15, pages_first_tried=1
    )
    assert_rows(
        records_df.select("page_offset", "place"),
        [(2 + n // 2, n % 2) for n in range(15)],
    )


def test_url_fetch_stores_bodies_and_raises_on_failure_in_strict_mode(
    spark, awkward_tables, tmp_path
):
    workbook_loads.url_fetch(spark, awkward_tables, target=str(tmp_path))
    store = Store(spark, str(tmp_path))
    bodies = dict(
        collect_tuples(
            download_log.with_bodies(store.read("downloads"), store).select(
                "url", "body"
            )
        )
    )
    assert (bodies["a"], bodies["d"], bodies["f"]) == (
        awkward.archive_rows()[2]["body"],
        None,
        b"",
    )
    with pytest.raises(
        Exception,
        match="Download of (d failed with status 206|e failed with status null)",
    ):
        workbook_loads.url_fetch(spark, awkward_tables, strict=True)


def test_features_and_targets_stay_aligned(spark, awkward_tables, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tablework"):
        values = dataset_reports.dataset_load(
            spark, awkward_tables, target=str(tmp_path)
        ).collect()
    store = Store(spark, str(tmp_path))
    columns = store.read("features").columns
    assert columns == [
        "record_id",
        "size (mm)",
        "load.ratio",
        "Load.Ratio.1",
        "site",
        "record_id.1",
    ]
    assert (
        "Set 53" in caplog.text
        and store.read("catalog_entry").first().dataset_name == "Set 53"
    )

    cell_values = {
        (value.record_id, value.var_position): (
            value.text_value if value.var_position in (2, 5) else value.number_value
        )
        for value in values
    }
    cell_values |= {
        key: int(number)
        for key, number in cell_values.items()
        if key[1] == 3 and number is not None
    }
    record_ids = {value.record_id for value in values}
    for name, positions in {"features": (1, 3, 4, 5, 7), "targets": (2, 6)}.items():
        expected = [
            (record_id, *(cell_values[record_id, position] for position in positions))
            for record_id in record_ids
        ]
        assert_rows(store.read(name), expected)
        assert_rows(
            getattr(dataset_reports, f"dataset_{name}")(spark, awkward_tables), expected
        )


def test_unknown_dataset_raises_and_dataset_without_variables_returns_empty(
    spark, awkward_tables, tmp_path
):
    with pytest.raises(LookupError, match="no dataset 98"):
        dataset_reports.dataset_variables_as_text(spark, awkward_tables, dataset_id=98)
    variables_df = dataset_reports.dataset_variables_as_text(
        spark, awkward_tables, dataset_id=6, target=str(tmp_path)
    )
    assert Store(spark, str(tmp_path)).read("catalog_entry").first().dataset_id == 6
    assert (variables_df.count(), len(variables_df.columns)) == (0, 8)
    assert (
        json.loads(variables_df.schema["dataset_id"].metadata["catalog_entry"])[
            "dataset_name"
        ]
        == "Set 6"
    )

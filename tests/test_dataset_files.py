"""Tests for datasets backed by their own typed files, and for typed tables with header-based column names."""

import re
from itertools import count

import pytest

from tablework.datasets import statistics
from tablework.datasets.catalog import Catalog
from tablework.datasets.importing import import_dataset, link_dataset
from tablework.plans import dataset_reports
from tablework.storage.store import Store
from tests.support.tables import assert_rows, read_rows, collect_tuples

# Synthetic test dataset.
SCHEMA = "`size.mm` double, legs int, striped boolean, kind string"
ROWS = [
    (1e7, 6, True, "moth"),
    (1e-9, None, False, "?"),
    (float("nan"), 8, None, "mite"),
    (1e7, 6, True, "moth"),
]


def scanned_columns(df):
    return re.findall(
        r"ReadSchema: struct<(.*?)>", df._jdf.queryExecution().executedPlan().toString()
    )


def test_linked_dataset_is_read_in_place_with_column_pruning(spark, tmp_path):
    location = str(tmp_path / "files")
    data_dir = str(tmp_path / "catalog")
    spark.createDataFrame(ROWS, SCHEMA).repartition(2).write.parquet(location)
    store = Store(spark, data_dir)
    import_dataset(store, 1, "Copied", location, "parquet")
    link_dataset(store, 1, "Linked", location, targets=["kind"])
    assert (
        store.read("dataset_records").isEmpty()
        and store.read("dataset_profiles").isEmpty()
    )

    legs_df = dataset_reports.dataset_features(spark, data_dir, 1, columns=["legs"])
    assert scanned_columns(legs_df) == ["legs:int,_tmp_metadata_row_index:bigint"]
    assert all(file.startswith(f"file://{location}/") for file in legs_df.inputFiles())
    with pytest.raises(LookupError, match="no such column: kind"):
        dataset_reports.dataset_features(spark, data_dir, 1, columns=["kind"])

    values_df = dataset_reports.dataset_load(spark, data_dir, 1, str(tmp_path / "out"))
    features_df, targets_df = map(
        Store(spark, str(tmp_path / "out")).read, ("features", "targets")
    )
    expected_rows = [
        *[(1e7, 6, "true", "moth")] * 2,
        (1e-9, None, "false", None),
        (None, 8, None, "mite"),
    ]
    assert_rows(
        features_df.join(targets_df, "record_id").drop("record_id"), expected_rows
    )
    expected_sizes = [*[("10000000", 1e7)] * 2, ("0.000000001", 1e-9), (None, None)]
    assert_rows(
        values_df.filter("var_position = 1").select("text_value", "number_value"),
        expected_sizes,
    )
    summary_df = statistics.summarize_datasets(Catalog.stored(store))
    assert_rows(
        summary_df.select("dataset_name", "n_records", "n_features", "n_incomplete"),
        [("Linked", 4, 3, 2)],
    )


def test_linked_csv_uses_reader_options_and_requires_id_column(spark, tmp_path):
    (file := tmp_path / "a.csv").write_text("x;id;y\n1.5;7;a\n;9;b\n")
    store = Store(spark, str(tmp_path / "catalog"))
    options = {"sep": ";", "header": "true", "inferSchema": "true"}
    with pytest.raises(ValueError, match="need an id_column"):
        link_dataset(store, 2, "Text", str(file), "csv", **options)
    link_dataset(
        store, 2, "Text", str(file), "csv", targets=["y"], id_column="id", **options
    )
    features_df = Catalog.stored(store).dataset(2).table("Feature")
    assert_rows(features_df, [(7, 1.5), (9, None)])
    assert scanned_columns(features_df) == ["x:double,id:int"]


def test_published_datasets_match_source_and_support_column_pruning(
    spark, awkward_tables, tmp_path
):
    dataset_reports.dataset_publish(
        spark, awkward_tables, use_headers=True, target=str(tmp_path)
    )
    source = Catalog.read(spark, awkward_tables, use_headers=True)
    published = Catalog.read(spark, str(tmp_path))
    for dataset_id in (53, 2, 4, 6):
        source_df, published_df = (
            catalog.dataset(dataset_id).table() for catalog in (source, published)
        )
        assert source_df.dtypes == published_df.dtypes
        assert_rows(published_df, collect_tuples(source_df))
    targets_df = dataset_reports.dataset_targets(spark, str(tmp_path), 3)
    assert scanned_columns(targets_df) == [
        "record_id:bigint,class:string,second:double"
    ]


def expected_column_names(variables, headers):
    raw_headers = [
        headers.get((v["dataset_id"], v["var_position"])) or "" for v in variables
    ]
    base_names = [
        header if header.strip(" ") else v["var_name"]
        for header, v in zip(raw_headers, variables)
    ]
    names = []
    for name in base_names:
        used_names = {other.lower() for other in base_names + names}
        if name.lower() in {"record_id", *(assigned.lower() for assigned in names)}:
            name = next(
                f"{name}.{n}"
                for n in count(1)
                if f"{name}.{n}".lower() not in used_names
            )
        names.append(name)
    return names


def expected_typed_value(variable, record):
    (text,) = record["cells"][variable["var_position"] - 1 :][:1] or [None]
    if variable["var_type"] == "Integer":
        return (
            int(text) if re.fullmatch(r"[+-]?[0-9]+", text or "") else None,
            None,
            None,
        )
    if variable["var_type"] == "Continuous":
        return (
            None,
            (
                float(text)
                if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text or "")
                else None
            ),
            None,
        )
    return None, None, None if text in ("", "?") else text


@pytest.mark.parametrize("source", ["small", "awkward_tables"])
def test_each_variable_maps_to_unique_column_named_after_header(
    spark, request, tmp_path, source
):
    data_dir = request.getfixturevalue(source)
    cells_df = dataset_reports.dataset_features_by_header(
        spark, data_dir, target=str(tmp_path)
    )
    tables = {
        name: read_rows(data_dir, f"dataset_{name}")
        for name in ("catalog", "variables", "records", "headers")
    }
    headers = {
        (row["dataset_id"], row["var_position"]): row["header"]
        for row in tables["headers"]
    }
    expected, store = [], Store(spark, str(tmp_path))
    for dataset_id in (entry["dataset_id"] for entry in tables["catalog"]):
        variables, records = (
            [r for r in tables[n] if r["dataset_id"] == dataset_id]
            for n in ("variables", "records")
        )
        variables.sort(key=lambda variable: variable["var_position"])
        for role in ("Feature", "Target"):
            role_columns = [
                (v, name)
                for v, name in zip(variables, expected_column_names(variables, headers))
                if v["var_role"] == role
            ]
            assert store.read(f"{role.lower()}s_{dataset_id}").columns == [
                "record_id",
                *(name for _, name in role_columns),
            ]
            for v, name in role_columns:
                expected += [
                    (
                        dataset_id,
                        r["record_id"],
                        v["var_position"],
                        role,
                        name,
                        *expected_typed_value(v, r),
                    )
                    for r in records
                ]
    assert_rows(cells_df, expected)


def test_conflicting_column_names_get_numeric_suffixes(spark, awkward_tables):
    names = [
        v.name
        for v in Catalog.read(spark, awkward_tables, use_headers=True)
        .dataset(53)
        .columns()
    ]
    assert names == [
        "É",
        "é.3",
        "é.1",
        "Load.Ratio",
        "a,`b`",
        "RECORD_ID.1",
        "record_id.2",
        "é.2",
    ]

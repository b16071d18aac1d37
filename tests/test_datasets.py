"""Tests that imported datasets round-trip unchanged and that PCA results match a reference SVD."""

import csv
import re
from collections import defaultdict

import numpy as np
import pytest

from tablework.datasets.catalog import Catalog
from tablework.datasets.importing import import_dataset
from tablework.plans import dataset_reports
from tablework.session import overridden
from tablework.sources.tables import SCHEMAS
from tablework.storage.store import Store
from tests.support.tables import assert_rows, read_rows, collect_tuples

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def infer_variable_type(values):
    if values and all(re.fullmatch(NUMBER_PATTERN, text) for text in values):
        return "Continuous" if any("." in text for text in values) else "Integer"
    return "Binary" if len(set(values)) == 2 else "Categorical"


def test_import_preserves_every_cell_of_sample_exports(spark, small, tmp_path):
    exports = defaultdict(list)
    for line in sorted(
        read_rows(small, "call_csv_lines"), key=lambda line: line["line_no"]
    ):
        if line["line_text"].strip(" ") or line["export_id"] not in exports:
            exports[line["export_id"]] += csv.reader(
                [line["line_text"]], escapechar="\\", doublequote=False
            )
    expected = []
    for dataset_id, (header, *records) in exports.items():
        for index, name in enumerate(header):
            non_missing = [
                cells[index]
                for cells in records
                if cells[index : index + 1] not in ([], [""], ["?"])
            ]
            metadata = (
                name or f"Unnamed: {index}",
                "Target" if index == 25 else "Feature",
                infer_variable_type(non_missing),
            )
            counts = (
                len(records),
                len(records) - len(non_missing),
                len(set(non_missing)),
            )
            expected.append((dataset_id, index + 1, *metadata, *counts))
    assert_rows(dataset_reports.dataset_import(spark, small, str(tmp_path)), expected)
    stored_rows = collect_tuples(Catalog.stored(Store(spark, str(tmp_path))).records)
    assert_rows(
        [row[1:] for row in stored_rows],
        [(i, cells) for i, (_, *records) in exports.items() for cells in records],
    )
    assert len({row[0] for row in stored_rows}) == len(stored_rows)


def test_reimport_overwrites_only_the_matching_dataset(spark, tmp_path):
    def load_and_validate_catalog():
        catalog = Catalog.stored(Store(spark, str(tmp_path / "catalog")))
        tables = {
            "catalog": catalog.entries.drop("files"),
            "variables": catalog.variables,
            "records": catalog.records,
        }
        assert all(
            table.schema == SCHEMAS[f"dataset_{name}"] for name, table in tables.items()
        )
        assert (
            catalog.records.select("record_id").distinct().count()
            == catalog.records.count()
        )
        return catalog, collect_tuples(catalog.records.drop("record_id"))

    store = Store(spark, str(tmp_path / "catalog"))
    (tmp_path / "a.csv").write_text(
        "x,,x\r\n" + '1,"a, \\"b\\"",?\r\n' * 50 + "  \r\n-2.5\r\n"
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        import_dataset(store, 1, "Made up", str(tmp_path / "a.csv"), target_position=2)
    spark.createDataFrame(
        [(1.5, "yes"), (None, "no")], "`a.b` double, c string"
    ).write.parquet(str(tmp_path / "b"))
    import_dataset(store, 2, "Other", str(tmp_path / "b"), "parquet")
    catalog, rows = load_and_validate_catalog()
    other_dataset_rows = [(2, ["1.5", "yes"]), (2, [None, "no"])]
    assert_rows(
        rows, [*[(1, ["1", 'a, "b"', "?"])] * 50, (1, ["-2.5"]), *other_dataset_rows]
    )
    assert_rows(
        catalog.variables.select("var_name", "var_role", "var_type", "missing_values"),
        [
            ("x", "Feature", "Continuous", False),
            ("Unnamed: 1", "Target", "Categorical", True),
            ("x", "Feature", "Categorical", True),
            ("a.b", "Feature", "Continuous", True),
            ("c", "Feature", "Binary", False),
        ],
    )

    (tmp_path / "a.csv").write_text("only a header\n")
    import_dataset(store, 1, "Emptied", str(tmp_path / "a.csv"))
    catalog, rows = load_and_validate_catalog()
    assert_rows(rows, other_dataset_rows)
    assert (
        catalog.dataset(1).metadata.dataset_name == "Emptied"
        and catalog.variables.count() == 3
    )


@pytest.mark.parametrize("source", ["small", "awkward_tables"])
def test_principal_components_match_numpy_svd(spark, request, tmp_path, source):
    data_dir = request.getfixturevalue(source)
    scores = dataset_reports.dataset_principal_components(
        spark, data_dir, target=str(tmp_path)
    ).collect()
    weights = (
        Store(spark, str(tmp_path))
        .read("component_weights")
        .orderBy("var_position")
        .collect()
    )
    expected = []
    all_records = read_rows(data_dir, "dataset_records")
    features = [
        v
        for v in read_rows(data_dir, "dataset_variables")
        if v["var_role"] == "Feature"
    ]
    numeric_features = [
        v for v in features if v["var_type"] in ("Continuous", "Integer")
    ]
    for dataset_id in (
        entry["dataset_id"] for entry in read_rows(data_dir, "dataset_catalog")
    ):
        indices = sorted(
            v["var_position"] - 1
            for v in numeric_features
            if v["dataset_id"] == dataset_id
        )
        records = [
            record for record in all_records if record["dataset_id"] == dataset_id
        ]
        cells = [
            ["".join(filter(None, record["cells"][i : i + 1])) for i in indices]
            for record in records
        ]
        parsed = [
            [
                float(text) if re.fullmatch(NUMBER_PATTERN, text) else np.nan
                for text in row
            ]
            for row in cells
        ]
        matrix = np.ma.masked_invalid(parsed)
        if not matrix.size or not (standardized := _standardize(matrix)).any():
            continue
        _, singular_values, components = np.linalg.svd(
            standardized, full_matrices=False
        )
        variance_ratios = singular_values**2 / (singular_values**2).sum()
        for component_no, (ratio, component) in enumerate(
            zip(variance_ratios[variance_ratios >= 1e-9][:2], components), 1
        ):
            stored_weights = [
                row.weight
                for row in weights
                if (row.dataset_id, row.component_no) == (dataset_id, component_no)
            ]
            assert abs(component @ stored_weights) == pytest.approx(1)
            expected += [
                (dataset_id, r["record_id"], component_no, x, ratio)
                for r, x in zip(records, standardized @ stored_weights)
            ]
    assert expected and np.allclose(sorted(scores), sorted(expected), rtol=0, atol=1e-6)


def _standardize(matrix):
    is_constant = matrix.min(axis=0) == matrix.max(axis=0)
    return (
        (matrix - matrix.mean(axis=0))
        / np.ma.masked_where(is_constant, matrix.std(axis=0))
    ).filled(0)

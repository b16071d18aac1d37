"""Tests for the loaders that read URLs into DataFrames. The URLs point to local files with synthetic contents."""

import json
import zipfile
from datetime import datetime
from urllib.request import urlopen

import pytest

from tablework.loaders import (
    LoadError,
    load_csv,
    load_records,
    load_workbooks,
    load_zipped_csv,
)
from tablework.sources.downloads import Client
from tablework.sources.tables import INT, TEXT, build_schema
from tablework.storage.store import Store
from tests.support.tables import assert_rows
from tests.support.workbooks import make_workbook, make_zip

FILE_CLIENT = Client(schemes=("file",), attempts=1)
SCHEMA = build_schema(n=INT, name=TEXT)


def write_source_file(directory, name, content):
    (directory / name).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    return (directory / name).as_uri()


def test_load_csv_unions_files_and_deduplicates_urls(spark, tmp_path):
    first_url = write_source_file(tmp_path, "a.csv", "Number,Name\n1,one\nx,\n")
    second_url = write_source_file(tmp_path, "b.csv", 'other,words\r\n2,"two, too"\r\n')
    for _ in range(2):
        df = load_csv(
            spark,
            [first_url, second_url, first_url],
            SCHEMA,
            str(tmp_path / "copies"),
            FILE_CLIENT,
        )
        assert_rows(df, [(1, "one"), (None, None), (2, "two, too")])


def test_load_csv_passes_options_to_reader(spark, tmp_path):
    url = write_source_file(tmp_path, "a.csv", "n;name\n1;a,b\n")
    assert_rows(load_csv(spark, url, SCHEMA, client=FILE_CLIENT, sep=";"), [(1, "a,b")])


def test_load_csv_error_names_missing_file(spark, tmp_path):
    urls = [
        write_source_file(tmp_path, "a.csv", "n,name\n1,one\n"),
        (tmp_path / "gone.csv").as_uri(),
    ]
    with pytest.raises(LoadError, match="gone.csv: .*No such file"):
        load_csv(spark, urls, SCHEMA, client=FILE_CLIENT)


def test_load_zipped_csv_unions_nested_files_without_path_traversal(spark, tmp_path):
    files = {
        "a.csv": "n,name\n1,one\n",
        "../../up.CSV": "h\n2,two\n",
        "_hidden/.b.csv": "h\n3\n",
        "x.txt": "h\n4\n",
    }
    df = load_zipped_csv(
        spark,
        write_source_file(tmp_path, "a.zip", make_zip(files)),
        SCHEMA,
        client=FILE_CLIENT,
    )
    assert_rows(df, [(1, "one"), (2, "two"), (3, None)])


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (
            make_zip({"a.csv": "checksummed"}, zipfile.ZIP_STORED).replace(
                b"summed", b"summeD"
            ),
            "bad_member a.csv",
        ),
        (make_zip({"notes.txt": "none"}), "no .csv file"),
        (b"PK", "bad_archive"),
    ],
)
def test_load_zipped_csv_raises_without_valid_csv_files(
    spark, tmp_path, content, reason
):
    with pytest.raises(LoadError, match=f"a.zip: {reason}"):
        load_zipped_csv(
            spark,
            write_source_file(tmp_path, "a.zip", content),
            SCHEMA,
            client=FILE_CLIENT,
        )


def test_load_records_uses_union_of_keys_as_columns(spark, tmp_path):
    write_source_file(
        tmp_path, "0-2", json.dumps([{"id": 1}, {"id": 2, "tags": ["a"]}])
    )
    write_source_file(tmp_path, "2-1", json.dumps([{"id": None, "note": "é"}]))
    df = load_records(
        spark,
        tmp_path.as_uri() + "/{offset}-{limit}",
        limit=3,
        page_size=2,
        client=FILE_CLIENT,
    )
    assert df.columns == ["record_no", "id", "note", "tags"]
    assert_rows(
        df, [(0, "1", None, None), (1, "2", None, '["a"]'), (2, None, "é", None)]
    )


def test_load_records_raises_on_truncated_page(spark, tmp_path):
    write_source_file(tmp_path, "0", json.dumps([{"id": 1}]))
    write_source_file(tmp_path, "1", '[{"id": 2}')
    with pytest.raises(LoadError, match="Position 1: no JSON array of records"):
        load_records(
            spark,
            tmp_path.as_uri() + "/{offset}",
            limit=2,
            page_size=1,
            client=FILE_CLIENT,
        )


def test_load_records_reads_past_gap_and_malformed_response(spark, tmp_path):
    for offset in range(300):
        records = [{"id": n} for n in range(offset, min(offset + 2, 101))]
        write_source_file(
            tmp_path, str(offset), "[{" if offset in (10, 11) else json.dumps(records)
        )

    def open_with_one_truncation(url, timeout):
        marker_file = tmp_path / f"seen-{url.rpartition('/')[2]}"
        if url.endswith("/70") and not marker_file.exists():
            marker_file.touch()
            url = url.removesuffix("70") + "10"
        return urlopen(url, timeout=timeout)

    client = Client(
        schemes=("file",), attempts=2, pause_secs=0, opener=open_with_one_truncation
    )
    store = Store(spark, str(tmp_path / "out"))
    df = load_records(spark, tmp_path.as_uri() + "/{offset}", None, 2, client, store)
    assert_rows(df, [(n, str(n)) for n in range(101) if n not in (10, 11)])
    assert_rows(store.read("missing_positions").drop("error"), [(10, 200), (11, 200)])


def test_load_workbooks_uses_inferred_or_declared_schema(spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    first_url = write_source_file(
        tmp_path,
        "a.zip",
        make_zip(
            {"a.xlsx": make_workbook([["Code", "Price", "At"], ["007", 2, noon]])}
        ),
    )
    second_url = write_source_file(
        tmp_path,
        "b.zip",
        make_zip({"B.XLSX": make_workbook([["Price", "Code"], [0.5, 12]])}),
    )
    urls_df = spark.createDataFrame([(first_url,), (second_url,)], "url string")

    inferred_df = load_workbooks(spark, urls_df, client=FILE_CLIENT)
    assert inferred_df.dtypes[2:] == [
        ("Code", "string"),
        ("Price", "double"),
        ("At", "timestamp_ntz"),
    ]
    assert_rows(
        inferred_df,
        [(first_url, 2, "007", 2.0, noon), (second_url, 2, "12", 0.5, None)],
    )
    for download_first in (False, True):
        declared_df = load_workbooks(
            spark, urls_df, {"price": ("Price", "bigint")}, FILE_CLIENT, download_first
        )
        assert_rows(declared_df, [(first_url, 2, 2), (second_url, 2, None)])


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (make_zip({"notes.txt": "none"}), "no_workbook"),
        (b"PK", "bad_archive"),
        (None, "No such"),
    ],
)
def test_load_workbooks_raises_without_readable_sheet(spark, tmp_path, content, reason):
    url = (
        write_source_file(tmp_path, "a.zip", content)
        if content
        else (tmp_path / "a.zip").as_uri()
    )
    for columns in (None, {"price": ("Price", "bigint")}):
        with pytest.raises(LoadError, match=f"a.zip: .*{reason}"):
            load_workbooks(spark, url, columns, FILE_CLIENT)

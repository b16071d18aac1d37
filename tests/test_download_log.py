"""Tests that the download log records every attempt and deduplicates bodies. URLs and contents are synthetic."""

import hashlib

import pytest

from tablework.retail.deliveries import load_sales
from tablework.sources import archives, download_log, zip_members
from tablework.sources.downloads import Client
from tablework.storage.store import Store
from tests.support.awkward import archive_rows
from tests.support.tables import assert_rows, make_dataframe, collect_tuples


def digest(body):
    return hashlib.sha256(body or b"").hexdigest()


@pytest.mark.parametrize("inline_bytes", [1000, 1 << 20])
def test_bodies_are_deduplicated_across_runs_and_round_trip(
    spark, tmp_path, inline_bytes
):
    rows = archive_rows()
    store = Store(spark, str(tmp_path))
    for batch in (rows[:3], rows):
        download_log.record_downloads(
            downloads_df := make_dataframe(spark, "retail_archives", batch),
            store,
            inline_bytes,
        )
    bodies = {row["body"] or b"" for row in rows if row["http_status"] == 200}
    assert store.read("attempts").count() == len(rows)
    assert_rows(
        store.read("bodies").select("sha256"), [(digest(body),) for body in bodies]
    )
    files = {path.name: path.read_bytes() for path in (tmp_path / "bodies").iterdir()}
    assert files == {digest(body): body for body in bodies if len(body) > inline_bytes}

    logged_df = download_log.with_bodies(store.read("attempts"), store)
    assert_rows(
        zip_members.unpack_downloads(logged_df),
        collect_tuples(archives.unpack_archives(downloads_df)),
    )
    assert_rows(
        archives.list_files(logged_df),
        collect_tuples(archives.list_files(downloads_df)),
    )
    assert_rows(
        load_sales(logged_df, Store(spark)),
        collect_tuples(load_sales(downloads_df, Store(spark))),
    )


def test_fetch_into_log_streams_large_bodies_to_one_file_per_digest(spark, tmp_path):
    contents = {
        "a": b"large" * 2_000_000,
        "b": b"large" * 2_000_000,
        "c": b"small",
        "d": b"small",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    urls_df = spark.createDataFrame(
        [((tmp_path / name).as_uri(),) for name in [*contents, "gone"]], "url string"
    )
    store = Store(spark, str(tmp_path / "log"))
    client = Client(schemes=("file",), attempts=1)
    download_log.fetch_into_log(urls_df, store, client, inline_bytes=100)
    (tmp_path / "d").write_bytes(b"corrected")
    download_log.fetch_into_log(urls_df, store, client, inline_bytes=100)

    (file,) = (tmp_path / "log" / "bodies").iterdir()
    assert (file.name, file.read_bytes(), store.read("bodies").count()) == (
        digest(contents["a"]),
        contents["a"],
        3,
    )
    deduplicated_df = download_log.with_bodies(
        download_log.deduplicate_downloads(store.read("attempts")), store
    )
    assert_rows(
        deduplicated_df.selectExpr(
            "substring_index(url, '/', -1)",
            "n_attempts",
            "n_failed",
            "body",
            "body_path IS NOT NULL",
        ),
        [
            *((name, 2, 0, None, True) for name in "ab"),
            ("c", 2, 0, b"small", False),
            ("d", 2, 0, b"corrected", False),
            ("gone", 2, 2, None, False),
        ],
    )

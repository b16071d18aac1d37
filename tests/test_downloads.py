"""Tests for the downloader using local files and mocked responses. URLs are fake; no network requests are made."""

import hashlib
import io
import os
from pathlib import Path
from urllib.error import HTTPError, URLError

import pytest
from pyspark import TaskContext

from tablework.retail.deliveries import load_sales
from tablework.sources import downloads, transfers
from tablework.storage.store import Store
from tests.support.tables import assert_rows
from tests.support.workbooks import make_workbook, make_zip

FILE_CLIENT = downloads.Client(schemes=("file",), attempts=1)


class FakeResponse(io.BytesIO):
    def __init__(self, status, body=b"", length=None):
        super().__init__(body)
        self.status = status
        self.headers = {"Content-Length": length}


def get(*responses):
    """Request a URL against a sequence of mocked responses. Return (status, body, error, unused response count)."""
    remaining = list(responses)

    def opener(url, timeout):
        response = remaining.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    return *downloads.Client(opener=opener, pause_secs=0).get(
        "https://data.example/a", b"".join
    ), len(remaining)


def make_http_error(status):
    return HTTPError("https://data.example/a", status, "", None, None)


def test_transient_failures_are_retried():
    assert get(
        make_http_error(503), URLError("timed out"), FakeResponse(200, b"body")
    ) == (200, b"body", None, 0)
    assert get(
        make_http_error(429),
        make_http_error(429),
        make_http_error(429),
        FakeResponse(200),
    ) == (429, None, "status 429", 1)


@pytest.mark.parametrize(
    "answer", [make_http_error(404), FakeResponse(204), FakeResponse(206, b"part")]
)
def test_non_retryable_statuses_fail_immediately(answer):
    assert get(answer, FakeResponse(200)) == (
        answer.status,
        None,
        f"status {answer.status}",
        1,
    )


@pytest.mark.parametrize(
    ("told", "waited"),
    [("7", 7), ("9999", 300), ("Mon, 01 Jan 2001 00:00:00 GMT", 0), ("?", 0)],
)
def test_respects_retry_after_header(monkeypatch, told, waited):
    sleep_durations = []
    monkeypatch.setattr(downloads.time, "sleep", sleep_durations.append)
    get(
        HTTPError("https://data.example/a", 429, "", {"Retry-After": told}, None),
        URLError("down"),
        FakeResponse(200),
    )
    assert sleep_durations == [0, waited, 0]


def test_truncated_response_is_retried():
    assert get(
        FakeResponse(200, b"bo", length="4"), FakeResponse(200, b"body", length="4")
    ) == (200, b"body", None, 0)


@pytest.mark.parametrize("url", ["file:///etc/hostname", "no scheme", None])
def test_only_http_and_https_are_allowed_by_default(url):
    assert downloads.Client().get(url, b"".join) == (
        None,
        None,
        "the scheme is not one of http, https",
    )


def test_loads_sales_lines_from_urls_and_files(spark, tmp_path):
    archive = tmp_path / "sales.zip"
    archive.write_bytes(
        make_zip(
            {
                "a.xlsx": make_workbook(
                    [["Quantity", "UnitPrice"], [-2, 1.5], [None, 1.5]]
                )
            }
        )
    )
    missing_path = tmp_path / "gone"
    urls_df = spark.createDataFrame(
        [(1, archive.as_uri()), (2, missing_path.as_uri())],
        "archive_id long, url string",
    )
    store = Store(spark)
    assert_rows(
        load_sales(downloads.fetch_urls(urls_df, FILE_CLIENT), store).select(
            "sales_amount"
        ),
        [(-3.0,), (None,)],
    )
    assert_rows(
        store.read("failed_downloads").select("archive_id", "reason"),
        [(2, "bad_status")],
    )
    assert (
        load_sales(downloads.files_as_downloads(spark, str(archive)), store).count()
        == 2
    )


def test_copy_urls_writes_complete_files_and_is_idempotent(spark, tmp_path):
    content = b"line\n" * 2_000_000
    (tmp_path / "big.csv").write_bytes(content)
    urls_df = spark.createDataFrame(
        [((tmp_path / name).as_uri(),) for name in ("big.csv", "gone.csv")],
        "url string",
    )
    for _ in range(2):
        copied, failed = (
            transfers.copy_urls(urls_df, str(tmp_path / "copies"), FILE_CLIENT)
            .orderBy("url")
            .collect()
        )
    assert (copied.n_bytes, copied.sha256) == (
        len(content),
        hashlib.sha256(content).hexdigest(),
    )
    assert failed.n_bytes is None and "No such file" in failed.error
    assert list((tmp_path / "copies").iterdir()) == [
        Path(copied.path.removeprefix("file:"))
    ]


def test_task_retry_after_mid_copy_crash_produces_one_complete_file(spark, tmp_path):
    content = b"0123456789" * 1_000_000

    class CrashingResponse(io.BytesIO):
        status, headers = 200, {}

        def read(self, size):
            if self.tell() and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return super().read(size)

    urls_df = spark.createDataFrame([("https://data.example/a",)], "url string")
    client = downloads.Client(opener=lambda url, timeout: CrashingResponse(content))
    copied = transfers.copy_urls(urls_df, str(tmp_path), client).first()
    assert (
        copied.sha256 == hashlib.sha256(content).hexdigest()
        and len(list(tmp_path.glob("_draft-*"))) == 1
    )
    assert [
        row.content
        for row in spark.read.format("binaryFile").load(str(tmp_path)).collect()
    ] == [content]

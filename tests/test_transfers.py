"""Tests for byte-range downloads from mock servers that drop connections, change content or lack range support."""

import hashlib
import os
import random
from dataclasses import replace

import pytest

from tablework.loaders import LoadError, download_file, load_csv
from tablework.sources import transfers
from tablework.sources.tables import INT, TEXT, build_schema
from tests.support.services import (
    FILE_URL,
    FileService,
    make_client,
    read_task_requests,
)
from tests.support.tables import assert_rows

CONTENT = random.Random(0).randbytes(1050)


def download(spark, folder, service):
    return download_file(
        spark,
        FILE_URL,
        str(folder / "out" / "file"),
        make_client(service),
        part_bytes=100,
    )


def expected_parts(content, get_run_no=lambda part_no: 1):
    parts = [
        (offset // 100, offset, content[offset : offset + 100])
        for offset in range(0, len(content), 100)
    ]
    return [
        (
            part_no,
            offset,
            len(part),
            hashlib.sha256(part).hexdigest(),
            get_run_no(part_no),
        )
        for part_no, offset, part in parts
    ]


def read_visible_files(folder):
    return {
        path.name: path.read_bytes()
        for path in (folder / "out").iterdir()
        if not path.name.startswith("_")
    }


@pytest.fixture(params=["written by many tasks", "written by one"])
def any_storage(request, monkeypatch):
    if request.param == "written by one":
        original_begin = transfers._TransferRun.begin
        monkeypatch.setattr(
            transfers._TransferRun,
            "begin",
            lambda *args: replace(original_begin(*args), is_mounted=False),
        )


def test_rerun_fetches_only_incomplete_parts(spark, tmp_path, any_storage):
    faulty_service = FileService(CONTENT, broken=(250, 1049), log=tmp_path / "first")
    with pytest.raises(LoadError, match="rows.csv: part 10"):
        download(spark, tmp_path, faulty_service)
    assert (
        read_visible_files(tmp_path) == {}
        and len({task for task, *_ in read_task_requests(faulty_service.log)}) > 1
    )

    healthy_service = FileService(CONTENT, log=tmp_path / "later")
    for _ in range(2):
        assert_rows(
            download(spark, tmp_path, healthy_service),
            expected_parts(CONTENT, lambda part_no: 2 if part_no in (2, 10) else 1),
        )
        assert read_visible_files(tmp_path) == {"file": CONTENT}
    assert sorted(
        offset for _, offset, _ in read_task_requests(healthy_service.log)
    ) == [200, 1000]


def test_interrupted_transfer_resumes_without_resending_bytes(spark, tmp_path):
    service = FileService(
        CONTENT,
        {"Last-Modified": "Mon, 01 Jan 2024 00:00:00 GMT"},
        most=7,
        log=tmp_path / "log",
    )
    assert_rows(download(spark, tmp_path, service), expected_parts(CONTENT))
    assert sum(bytes_sent for *_, bytes_sent in read_task_requests(service.log)) == len(
        CONTENT
    )


def test_interrupted_single_part_transfer_resumes(spark, tmp_path):
    assert_rows(
        download(spark, tmp_path, FileService(CONTENT[:90], most=7)),
        expected_parts(CONTENT[:90]),
    )
    assert read_visible_files(tmp_path) == {"file": CONTENT[:90]}


def test_response_is_truncated_when_server_ignores_range_end(spark, tmp_path):
    service = FileService(CONTENT)

    def ignore_range_end(http_request, timeout):
        http_request.add_header("Range", http_request.get_header("Range") + "0000")
        return service(http_request, timeout)

    assert_rows(download(spark, tmp_path, ignore_range_end), expected_parts(CONTENT))


def test_completed_parts_are_reused_after_job_failure(spark, tmp_path):
    service = FileService(CONTENT, log=tmp_path / "log")

    def crash_after_five_parts(http_request, timeout):
        if len(read_task_requests(service.log)) == 5:
            os._exit(1)
        return service(http_request, timeout)

    with pytest.raises(Exception, match="exited unexpectedly"):
        download_file(
            spark,
            FILE_URL,
            f"{tmp_path}/out/file",
            make_client(crash_after_five_parts, parallel=1),
            100,
        )
    assert download(spark, tmp_path, service).filter("finished_in_run = 1").count() == 5
    assert len(read_task_requests(service.log)) == 11 and read_visible_files(
        tmp_path
    ) == {"file": CONTENT}


def test_parts_from_different_source_versions_are_never_mixed(spark, tmp_path):
    old_service = FileService(CONTENT)
    new_service = FileService(CONTENT[::-1], {"ETag": '"2"'})

    def switch_version_mid_download(http_request, timeout):
        return (
            old_service if http_request.get_header("Range") < "bytes=5" else new_service
        )(http_request, timeout)

    with pytest.raises(LoadError, match="the source has changed"):
        download(spark, tmp_path, switch_version_mid_download)
    assert read_visible_files(tmp_path) == {}
    assert_rows(
        download(spark, tmp_path, new_service),
        expected_parts(new_service.content, lambda _: 2),
    )
    assert read_visible_files(tmp_path) == {"file": new_service.content}


def test_corrupt_or_missing_parts_are_refetched(spark, tmp_path, any_storage):
    with pytest.raises(LoadError):
        download(spark, tmp_path, FileService(CONTENT, broken=(1049,)))
    (part_path,) = (tmp_path / "out").glob("_*/parts/*-3")
    part_path.write_bytes(bytes(100))
    with pytest.raises(LoadError, match="part 3: damaged on storage"):
        download(spark, tmp_path, FileService(CONTENT))
    assert read_visible_files(tmp_path) == {}
    assert_rows(
        download(spark, tmp_path, FileService(CONTENT)),
        expected_parts(CONTENT, lambda part_no: {3: 3, 10: 2}.get(part_no, 1)),
    )
    assert read_visible_files(tmp_path) == {"file": CONTENT}


@pytest.mark.parametrize(
    "service",
    [
        FileService(CONTENT, has_ranges=False),
        FileService(CONTENT, {"ETag": 'W/"1"'}),
        *map(FileService, [b"a", b""]),
    ],
    ids=["no ranges", "no strong version", "small", "empty"],
)
def test_falls_back_to_single_part_download(spark, tmp_path, service):
    expected_part = (
        0,
        0,
        len(service.content),
        hashlib.sha256(service.content).hexdigest(),
        1,
    )
    assert_rows(
        download(spark, tmp_path, service), [expected_part] if service.content else []
    )
    assert read_visible_files(tmp_path) == {"file": service.content}


def test_csv_split_mid_line_and_mid_character_preserves_rows_and_checksum(
    spark, tmp_path
):
    rows = [(n, "é€" * n) for n in range(1, 30)]
    content = "".join(f"{n},{name}\n" for n, name in [("n", "name"), *rows]).encode()
    client = make_client(FileService(content))
    folder = str(tmp_path / "out")
    assert_rows(
        load_csv(
            spark,
            FILE_URL,
            build_schema(n=INT, name=TEXT),
            folder,
            client,
            part_bytes=101,
        ),
        rows,
    )
    copies_df = transfers.copy_urls(
        spark.createDataFrame([(FILE_URL,)], ["url"]), folder, client, part_bytes=101
    )
    assert (
        transfers.with_checksums(copies_df).first().sha256
        == hashlib.sha256(content).hexdigest()
    )

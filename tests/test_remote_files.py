"""Tests for reading remote archives in place, using mock servers and synthetic data."""

import io
import random
import zipfile

import pytest

from tablework.loaders import load_zipped_csv
from tablework.sources import archives, remote_files, zip_members
from tablework.sources.tables import INT, build_schema
from tests.support.services import (
    FILE_URL,
    FileService,
    make_client,
    read_task_requests,
)
from tests.support.tables import assert_rows
from tests.support.workbooks import make_zip

RANDOM_BYTES = random.Random(0).randbytes(1000)


def pin_file_url(spark, service):
    return remote_files.pin_urls(
        spark.sql("SELECT 1L AS archive_id, ? AS url", [FILE_URL]), make_client(service)
    )


def test_random_access_reads_recover_from_repeated_interruptions(spark):
    service = FileService(RANDOM_BYTES, most=17)
    rng = random.Random(1)
    local = io.BytesIO(RANDOM_BYTES)
    remote = io.BufferedReader(
        remote_files.RemoteFile(
            pin_file_url(spark, service).first().path, make_client(service)
        ),
        64,
    )
    for _ in range(300):
        seek_args = rng.choice(
            [(rng.randrange(1100),), (-rng.randrange(1000), io.SEEK_END)]
        )
        size = rng.randrange(-1, 200)
        assert remote.seek(*seek_args) == local.seek(*seek_args) and remote.read(
            size
        ) == local.read(size)


def test_downloads_only_central_directory_and_selected_members(spark, tmp_path):
    files = {
        "2023/a.csv": RANDOM_BYTES * 5000,
        "2024/a.csv": "n\n1\n",
        "2024/b.csv": "n\n2\n",
        "2024/c.pdf": RANDOM_BYTES * 5000,
    }
    service = FileService(make_zip(files, zipfile.ZIP_STORED), log=tmp_path / "log")
    options = {
        "client": make_client(service, parallel=1),
        "members": "member LIKE '2024/%'",
        "in_place": True,
    }
    assert_rows(
        load_zipped_csv(spark, FILE_URL, build_schema(n=INT), **options), [(1,), (2,)]
    )
    assert (
        sum(bytes_sent for *_, bytes_sent in read_task_requests(service.log))
        < len(service.content) / 15
    )


@pytest.mark.parametrize("lack", [{"has_ranges": False}, {"validators": {}}])
def test_falls_back_to_full_download_when_archive_cannot_be_pinned(spark, lack):
    client = make_client(FileService(make_zip({"a.csv": "n\n1\n"}), **lack), parallel=1)
    assert_rows(
        load_zipped_csv(
            spark, FILE_URL, build_schema(n=INT), client=client, in_place=True
        ),
        [(1,)],
    )


@pytest.mark.parametrize(
    ("trouble", "reason"),
    [
        ({"validators": {"ETag": '"2"'}}, "source has changed"),
        ({"broken": (0,)}, "rows.csv: "),
    ],
)
def test_server_fault_raises_storage_failure_instead_of_reporting_bad_archive(
    spark, trouble, reason
):
    service = FileService(make_zip({"a.csv": "n\n1\n"}))
    members = zip_members.plan_members(
        pin_file_url(spark, service), make_client(service, parallel=1)
    )
    with pytest.raises(Exception, match=f"StorageFailure.*{reason}"):
        zip_members.unpack_members(
            members,
            client=make_client(FileService(service.content, **trouble), parallel=1),
        )

"""Tests that seek-based ZIP extraction returns the same rows as in-memory extraction."""

import random
import zipfile

import pytest
from pyspark.sql import functions as F

from tablework.plans import workbook_loads
from tablework.sources import archives, zip_members
from tests.support.awkward import archive_rows
from tests.support.tables import assert_rows, make_dataframe, collect_tuples
from tests.support.workbooks import make_download_row, make_zip

FILES = {f"folder/é{n}.csv": random.Random(n).randbytes(20) * n for n in range(40)}


def plan_archive_members(spark, archive_dir, zip_bytes):
    (archive_dir / "a b.zip").write_bytes(zip_bytes)
    return zip_members.plan_members(
        zip_members.list_stored_archives(spark, str(archive_dir))
    )


def test_single_archive_is_unpacked_across_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 300)
    chunks_df = zip_members.unpack_members(
        plan_archive_members(spark, tmp_path, make_zip(FILES)), task_bytes=40_000
    )
    in_memory_df = archives.unpack_archives(
        make_dataframe(
            spark, "retail_archives", [make_download_row(1, make_zip(FILES))]
        )
    )
    assert_rows(
        chunks_df.drop("archive_id"), collect_tuples(in_memory_df.drop("archive_id"))
    )
    assert chunks_df.select(F.spark_partition_id()).distinct().count() >= 16


def test_equal_sized_members_are_assigned_to_separate_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    members_df = plan_archive_members(
        spark,
        tmp_path,
        make_zip(
            {
                str(n): bytes((parallelism << 16) - (16 << 10))
                for n in range(parallelism)
            }
        ),
    )
    chunks_df = zip_members.unpack_members(members_df, task_bytes=1 << 16)
    assert chunks_df.select(F.spark_partition_id()).distinct().count() == parallelism


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_corrupt_archive_handling_matches_in_memory_extraction(spark):
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    files = [("dir/", b""), ("twice", b"one" * 9), ("twice", b"two"), ("É", b"")]
    valid_zips = [make_zip(files, method) for method in compression_methods]
    # Simulate corruption by flipping one bit of one byte at a time, and by truncating.
    bit_flipped_zips = [
        payload[:n] + bytes([payload[n] ^ 1]) + payload[n + 1 :]
        for payload in valid_zips[:2]
        for n in range(len(payload))
    ]
    payloads = [
        *valid_zips,
        *bit_flipped_zips,
        *(valid_zips[0][:n] for n in (0, 3, 100)),
        b"junk" + valid_zips[1],
    ]
    rows = [
        *archive_rows(),
        *(
            make_download_row(archive_id, payload)
            for archive_id, payload in enumerate(payloads, 100)
        ),
    ]
    downloads_df = make_dataframe(spark, "retail_archives", rows)
    assert_rows(
        zip_members.unpack_downloads(downloads_df, inline_bytes=0),
        collect_tuples(archives.unpack_archives(downloads_df)),
    )


def test_filtered_out_members_are_not_read(spark, tmp_path):
    zip_bytes = make_zip(
        {"a.csv": "fine", "b.txt": "checksummed"}, zipfile.ZIP_STORED
    ).replace(b"checksummed", b"checksummeD")
    members_df = plan_archive_members(spark, tmp_path, zip_bytes)
    assert_rows(
        zip_members.unpack_members(members_df.filter("member LIKE '%.csv'")).select(
            "content"
        ),
        [(b"fine",)],
    )
    assert_rows(
        zip_members.unpack_members(members_df).select("outcome", "content"),
        [("bad_archive", None)],
    )


def test_unpacks_archive_exceeding_spark_value_size_limit(spark, tmp_path):
    # Write a sparse file so the 5 GiB before the first member use no disk space.
    with open(tmp_path / "huge.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("far.txt", "content")
    members_df = zip_members.plan_members(
        zip_members.list_stored_archives(spark, str(tmp_path))
    )
    assert members_df.first().entry.start == 5 << 30
    assert_rows(
        zip_members.unpack_members(members_df).select("member", "content"),
        [("far.txt", b"content")],
    )


def test_missing_file_raises_instead_of_reporting_bad_archive(spark, tmp_path):
    stored_archives_df = spark.createDataFrame(
        [(1, str(tmp_path / "gone.zip"))], "archive_id long, path string"
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        zip_members.plan_members(stored_archives_df).collect()


def test_zip_explode_returns_same_rows_for_seek_based_and_in_memory_extraction(
    spark, small
):
    seek_based_df = workbook_loads.zip_explode(spark, small, inline_bytes=4000)
    assert_rows(seek_based_df, collect_tuples(workbook_loads.zip_explode(spark, small)))

"""Extract ZIP archives on shared storage in parallel, scaling the number of tasks with archive size.

:func:`plan_members` reads only the central directories and returns one row per member. The rows can be filtered like
any DataFrame, and :func:`unpack_members` partitions them by size across tasks that seek directly to each member.
Archives are never loaded into a column value, so there is no limit on their size.

Given a ``client``, each step also accepts remote archives pinned by :func:`remote_files.pin_urls`. Only their central
directories and the selected members are downloaded.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO
from zipfile import BadZipFile, ZipExtFile, ZipInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.joins import lookup_join
from tablework.session import (
    checkpoint,
    materialize,
    create_scratch_folder,
    repartition_if_small,
)
from tablework.sources import archives
from tablework.sources.downloads import INLINE_BYTES, HTTP_OK, Client
from tablework.sources.staging import write_files
from tablework.sources.tables import BIGINT, BYTES, INT, TEXT, build_schema
from tablework.sources.tasks import flat_map_rows
from tablework.storage.files import checksum, make_folder, write_chunks_atomically

TASK_BYTES = 128 << 20

# Approximate cost of seeking to and opening a member, in bytes that could be decompressed in the same time.
_OPENING_BYTES = 16 << 10

# Local file header fields: signature, flags, file name length and extra field length.
_LOCAL_HEADER_FORMAT = "<4s2xH18xHH"
# Flag masks for a UTF-8 file name, and for encrypted or patched data.
_UTF8_NAME, _UNREADABLE = 0x800, 0x61

_ENTRY_SCHEMA = build_schema(
    path=TEXT,
    start=BIGINT,
    stop=BIGINT,
    name=TEXT,
    flags=INT,
    method=INT,
    packed=BIGINT,
    unpacked=BIGINT,
    crc=BIGINT,
)
_MEMBER_SCHEMA = build_schema(
    outcome=TEXT,
    member=TEXT,
    member_no=INT,
    cost=BIGINT,
    cost_before=BIGINT,
    entry=_ENTRY_SCHEMA,
)
_FILE_STATS_SCHEMA = build_schema(n_bytes=BIGINT, sha256=TEXT)


def list_stored_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List files, folders or glob patterns as ``archive_id`` and ``path`` rows, without reading file contents."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(
        F.xxhash64("path", "modificationTime").alias("archive_id"), "path"
    )


def plan_members(stored_archives: DataFrame, client: Client | None = None) -> DataFrame:
    """Return one row per member of each archive (``archive_id``, ``path``), with its ``member`` name and ``entry``.

    Member rows have ``outcome`` 'ok'. An archive with no members produces a single 'empty' row, and one without a
    readable central directory produces a single 'bad_archive' row.
    """
    distributed = (
        client.distribute(stored_archives)
        if client
        else repartition_if_small(stored_archives, "archive_id")
    )
    return flat_map_rows(
        distributed,
        ["path"],
        partial(_read_central_directory, client),
        _MEMBER_SCHEMA,
        ["archive_id"],
    )


def unpack_members(
    members: DataFrame, task_bytes: int = TASK_BYTES, client: Client | None = None
) -> DataFrame:
    """Unpack planned members into the same rows as :func:`archives.unpack_archives`, about ``task_bytes`` per task.

    All members are validated eagerly, then decompressed again when the result is read. This is cheaper than
    materializing their contents, and an archive with a corrupt member emits no content, whichever task detects it.
    """
    members = materialize(members, "members")
    repartition = _make_partitioner(members, task_bytes, client)
    reader = _ZipMemberReader(client)
    files = repartition(members.filter(F.col("outcome") == "ok"))
    member_stats = materialize(
        flat_map_rows(
            files, ["entry"], reader.measure, _FILE_STATS_SCHEMA, files.columns
        ),
        "members",
    )
    corrupt_archives = (
        member_stats.filter(F.isnull("sha256")).select("archive_id").distinct()
    )

    valid_members = repartition(
        lookup_join(member_stats, corrupt_archives, ["archive_id"], "anti")
    )
    metadata_cols = [
        "archive_id",
        "outcome",
        "member",
        "n_bytes",
        "sha256",
        "member_no",
    ]
    chunks = flat_map_rows(
        valid_members,
        ["entry"],
        reader.number,
        build_schema(chunk_no=INT, content=BYTES),
        metadata_cols,
    )
    skipped_archives = members.filter(F.col("outcome") != "ok").select(
        "archive_id", "outcome"
    )
    return chunks.union(
        skipped_archives.union(corrupt_archives.select("*", F.lit("bad_archive"))).to(
            chunks.schema
        )
    )


def extract_members(
    members: DataFrame,
    folder: str,
    task_bytes: int = TASK_BYTES,
    client: Client | None = None,
) -> DataFrame:
    """Eagerly extract planned members into ``folder`` for Spark's built-in readers, writing each file atomically.

    Returns ``archive_id``, ``outcome``, ``member``, ``path``, ``n_bytes`` and ``sha256``; corrupt members have outcome
    'bad_member'. Files are named by archive ID and member number, so member names cannot cause path traversal.
    """
    members, folder = materialize(members, "members"), make_folder(
        members.sparkSession, folder
    )
    path = F.format_string("%s/member_%s_%s", F.lit(folder), "archive_id", "member_no")
    files = _make_partitioner(members, task_bytes, client)(
        members.filter(F.col("outcome") == "ok")
    ).withColumn("path", path)
    extract = _ZipMemberReader(client).measure
    written = flat_map_rows(
        files,
        ["entry", "path"],
        extract,
        _FILE_STATS_SCHEMA,
        ["archive_id", "member", "path"],
    )
    outcome = F.when(F.isnull("sha256"), "bad_member").otherwise("ok").alias("outcome")
    results = checkpoint(written).select("archive_id", outcome, *written.columns[1:])
    skipped_archives = members.filter(F.col("outcome") != "ok").select(
        "archive_id", "outcome"
    )
    return results.unionByName(skipped_archives, allowMissingColumns=True)


def unpack_downloads(
    downloads: DataFrame, inline_bytes: int = INLINE_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return the same rows as :func:`archives.unpack_archives` for a download log with archives of any size.

    A body of up to ``inline_bytes`` is unpacked by the task that reads it. Larger bodies are staged to storage and
    unpacked in parallel, along with archives that the log references by ``body_path``.
    """
    succeeded = archives.with_body_path(downloads).filter(
        F.col("http_status") == HTTP_OK
    )
    inline = succeeded.filter(F.isnull("body_path"))
    is_large = F.zeroifnull(F.octet_length("body")) > inline_bytes
    path = F.format_string(
        "%s/%s.zip",
        F.lit(create_scratch_folder(downloads.sparkSession, "archives")),
        "archive_id",
    )
    large = inline.filter(is_large).select(
        "archive_id", path.alias("path"), F.col("body").alias("content")
    )
    stored = write_files(large, ["archive_id", "path"]).select("archive_id", "path")
    stored = stored.union(
        succeeded.filter(F.isnotnull("body_path")).select("archive_id", "body_path")
    )
    small = archives.unpack_archives(inline.filter(~is_large))
    return (
        small
        if stored.isEmpty()
        else small.union(unpack_members(plan_members(stored), task_bytes))
    )


def _make_partitioner(
    members: DataFrame, task_bytes: int, client: Client | None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that repartitions members across all cores, co-locating adjacent ones in offset order."""
    cores = members.sparkSession.sparkContext.defaultParallelism
    total_cost = members.agg(F.sum(F.least("cost", F.lit(task_bytes)))).first()[0] or 0
    n_tasks, bucket_bytes = max(cores, total_cost // task_bytes), max(
        1, min(task_bytes, total_cost // cores)
    )
    if client and client.parallel:
        n_tasks = client.parallel
    # Assign members that fill a bucket round-robin. Bucketing by offset could send all equal-sized ones to one task.
    bucket = F.expr(
        f"IF(cost >= {bucket_bytes}, member_no, cost_before DIV {bucket_bytes})"
    )
    partition_id = F.pmod(F.hash("archive_id") + bucket, F.lit(n_tasks)).cast("int")
    return lambda df: df.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "archive_id", "entry.start"
    )


def _read_central_directory(client: Client | None, path: str) -> Iterator[tuple]:
    with archives.open_stored_file(path, client) as file:
        try:
            archive = archives.open_zip(file)
            entries = archives.list_file_entries(archive)
            if any(
                max(info.header_offset, info.compress_size, info.file_size) >> 56
                for info in entries
            ):
                raise BadZipFile("the directory states impossible sizes")
        except archives.CORRUPT_ARCHIVE_ERRORS:
            entries = None
    if not entries:
        yield "bad_archive" if entries is None else "empty", None, None, 0, 0, None
        return
    starts = sorted({info.header_offset for info in archive.infolist()})
    stops = dict(zip(starts, [*starts[1:], archive.start_dir]))
    cost_before = 0
    for member_no, info in enumerate(entries):
        location = (
            path,
            info.header_offset,
            stops[info.header_offset],
            info.orig_filename,
        )
        entry = (
            *location,
            info.flag_bits,
            info.compress_type,
            info.compress_size,
            info.file_size,
            info.CRC,
        )
        yield "ok", info.filename, member_no, (
            cost := info.file_size + _OPENING_BYTES
        ), cost_before, entry
        cost_before = (cost_before + cost) % (1 << 62)


class _ZipMemberReader:
    """Reads members by central directory entry inside a task, keeping the most recent archive open for reuse."""

    def __init__(self, client: Client | None):
        self._client = client
        self._path = None
        self._file = None
        self._chunk_bytes = archives.CHUNK_BYTES

    def measure(self, entry: dict, output_path: str | None = None) -> Iterator[tuple]:
        """Yield a member's size and SHA-256, or nulls if corrupt. Write a valid member to ``output_path``, if given."""

        def read_member(file: BinaryIO) -> Iterator[bytes]:
            try:
                yield from self._chunks(file, entry)
            except archives.CORRUPT_ARCHIVE_ERRORS as exc:
                raise BadZipFile from exc

        try:
            chunks = read_member(self._open(entry["path"]))
            yield (
                write_chunks_atomically(output_path, chunks)
                if output_path
                else checksum(chunks)
            )
        except BadZipFile:
            yield None, None

    def number(self, entry: dict) -> Iterator[tuple[int, bytes]]:
        """Yield ``(chunk_no, content)`` pairs for a member."""
        return enumerate(self._chunks(self._open(entry["path"]), entry))

    def _open(self, path: str) -> BinaryIO:
        if path != self._path:
            self._path, self._file = path, archives.open_stored_file(path, self._client)
        return self._file

    def _chunks(self, file: BinaryIO, entry: dict) -> Iterator[bytes]:
        file.seek(entry["start"])
        header = file.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
        signature, flags, name_bytes, extra_bytes = struct.unpack(
            _LOCAL_HEADER_FORMAT, header
        )
        name = file.read(name_bytes + extra_bytes)[:name_bytes].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if (signature, name) != (archives.FILE_SIGNATURE, entry["name"]):
            raise BadZipFile("a file does not match its directory entry")
        if (
            entry["flags"] & _UNREADABLE
            or file.tell() + entry["packed"] > entry["stop"]
        ):
            raise BadZipFile("a file is encrypted, or overlaps the next")
        info = ZipInfo(name)
        info.compress_type, info.CRC = entry["method"], entry["crc"]
        info.compress_size, info.file_size = entry["packed"], entry["unpacked"]
        return archives.iter_chunks(ZipExtFile(file, "r", info), self._chunk_bytes)

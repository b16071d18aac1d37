"""Read ZIP archives from a download log (``archive_id``, ``http_status``, ``body``).

Archives are opened in memory by the task that reads them, so nothing is extracted to disk and no cleanup is needed.
For large archives, prefer :mod:`tablework.sources.zip_members`, which distributes the work across tasks.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.sources.downloads import HTTP_OK, Client
from tablework.sources.remote_files import RemoteFile, is_pinned
from tablework.sources.tables import BIGINT, BYTES, INT, TEXT, build_schema
from tablework.sources.tasks import flat_map_rows
from tablework.storage.files import open_file

# Exceptions raised when reading data that is corrupt, encrypted or compressed with an unsupported method.
CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Extracted files are emitted in chunks of this size, so they can exceed Spark's value size limit or a task's memory.
CHUNK_BYTES = 16 << 20

# Maximum bytes buffered per archive during validation. Files that do not fit are decompressed a second time.
_MAX_BUFFERED_BYTES = 64 << 20

_READ_AHEAD_BYTES = 256 << 10

# Magic bytes at the start of every ZIP local file header.
FILE_SIGNATURE = b"PK\x03\x04"


class StorageFailure(Exception):
    """I/O error while reading a stored archive. It does not imply corruption, so the task fails and is retried."""


class _StoredFile(io.BufferedReader):
    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Clamp end-relative seeks to the start of the file, as ``BytesIO`` does.

        The central directory lookup can otherwise seek before the start of a very small archive.
        """
        return super().seek(
            max(offset, -self.raw.size()) if whence == io.SEEK_END else offset, whence
        )

    def read(self, size: int = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as exc:
            raise StorageFailure(exc) from exc


def open_stored_file(path: str, client: Client | None = None) -> BinaryIO:
    """Open a stored archive inside a task, keeping storage errors distinct from :data:`CORRUPT_ARCHIVE_ERRORS`.

    If ``client`` is given, ``path`` may also refer to a pinned remote file.
    """
    raw = (
        RemoteFile(path, client)
        if client and is_pinned(path)
        else open_file(path).detach()
    )
    return _StoredFile(raw, _READ_AHEAD_BYTES)


def open_zip(body: bytes | BinaryIO | None) -> ZipFile:
    """Open a ZIP archive, rejecting truncated ones. Only the central directory is read."""
    file = body if isinstance(body, io.IOBase) else io.BytesIO(body or b"")
    has_file_signature = file.read(len(FILE_SIGNATURE)) == FILE_SIGNATURE
    archive = ZipFile(file)
    # A truncated archive may end in an uncompressed nested archive, whose central directory is then found instead.
    if has_file_signature and not any(
        entry.header_offset == 0 for entry in archive.infolist()
    ):
        raise BadZipFile("the directory belongs to an inner archive")
    return archive


def with_body_path(downloads: DataFrame) -> DataFrame:
    """Add a null ``body_path`` column if it is missing, as in a log that stores all bodies inline."""
    return (
        downloads
        if "body_path" in downloads.columns
        else downloads.withColumn("body_path", F.lit(None).cast(TEXT))
    )


def iter_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[bytes]:
    """Yield chunks from a stream until EOF. An empty stream yields one empty chunk."""
    with stream:
        yield stream.read(chunk_bytes)
        yield from iter(partial(stream.read, chunk_bytes), b"")


def unpack_archives(downloads: DataFrame) -> DataFrame:
    """Extract all files from successful downloads into ``content`` chunks, indexed from 0 by ``chunk_no``.

    Each row has the file's ``member`` name, its ``member_no`` in the archive, and the ``n_bytes`` and ``sha256`` of the
    whole file. An archive with no files produces one row with ``outcome`` 'empty'. An archive that cannot be fully
    extracted produces one row with ``outcome`` 'bad_archive'.
    """
    chunk_schema = build_schema(
        outcome=TEXT,
        member=TEXT,
        n_bytes=BIGINT,
        sha256=TEXT,
        member_no=INT,
        chunk_no=INT,
        content=BYTES,
    )
    extract_chunks = partial(_unpack_archive, CHUNK_BYTES, _MAX_BUFFERED_BYTES)
    return flat_map_rows(
        downloads.filter(F.col("http_status") == HTTP_OK),
        ["body"],
        extract_chunks,
        chunk_schema,
        ["archive_id"],
    )


def summarize_unpacked_files(chunks: DataFrame) -> DataFrame:
    """Reduce the output of :func:`unpack_archives` to one metadata row per file, dropping the content."""
    return chunks.filter("chunk_no IS NULL OR chunk_no = 0").drop(
        "member_no", "chunk_no", "content"
    )


def _unpack_archive(chunk_bytes: int, room: int, body: bytes | None) -> Iterator[tuple]:
    """Validate, size and hash every file before yielding chunks, so a corrupt archive produces no partial output.

    ``room`` is the buffer capacity in bytes.
    """

    def iter_entry_chunks(entry: ZipInfo) -> Iterator[bytes]:
        return iter_chunks(archive.open(entry), chunk_bytes)

    files = []
    try:
        archive = open_zip(body)
        for entry in list_file_entries(archive):
            digest, size, buffered_chunks = hashlib.sha256(), 0, []
            for chunk in iter_entry_chunks(entry):
                digest.update(chunk)
                size, room = size + len(chunk), room - len(chunk)
                buffered_chunks = [*buffered_chunks, chunk] if room >= 0 else None
            files.append((entry, size, digest.hexdigest(), buffered_chunks))
    except CORRUPT_ARCHIVE_ERRORS:
        yield "bad_archive", *[None] * 6
        return
    if not files:
        yield "empty", *[None] * 6
    for member_no, (entry, size, sha256, buffered_chunks) in enumerate(files):
        for chunk_no, chunk in enumerate(buffered_chunks or iter_entry_chunks(entry)):
            yield "ok", entry.filename, size, sha256, member_no, chunk_no, chunk


def list_file_entries(archive: ZipFile) -> list[ZipInfo]:
    """List an archive's entries, excluding directories."""
    return [entry for entry in archive.infolist() if not entry.filename.endswith("/")]


def list_files(downloads: DataFrame) -> DataFrame:
    """List the ``member`` name and ``n_bytes`` of every file, as recorded in each archive's central directory.

    Nothing is extracted. Failed downloads and archives without a central directory produce no rows.
    """

    def list_members(body: bytes | None, body_path: str | None) -> list[tuple]:
        source = open_stored_file(body_path) if body_path else body
        try:
            return [
                (entry.filename, entry.file_size)
                for entry in list_file_entries(open_zip(source))
            ]
        except CORRUPT_ARCHIVE_ERRORS:
            return []

    successful = with_body_path(downloads).filter(F.col("http_status") == HTTP_OK)
    return flat_map_rows(
        successful,
        ["body", "body_path"],
        list_members,
        build_schema(member=TEXT, n_bytes=BIGINT),
        ["archive_id"],
    )


def open_member(
    status: int | None, body: bytes | BinaryIO | None, suffix: str
) -> tuple[str, ZipFile | None, str | None]:
    """Open a downloaded archive inside a task and select a member by ``suffix``.

    Return ``(outcome, archive, member name)``. The last two are None unless the outcome is 'ok'.
    """
    if status != HTTP_OK:
        return "bad_status", None, None
    try:
        archive = open_zip(body)
    except CORRUPT_ARCHIVE_ERRORS:
        return "bad_archive", None, None
    candidates = _find_candidate_members(archive, suffix)
    return (
        ("ok", archive, min(candidates)) if candidates else ("no_workbook", None, None)
    )


def _find_candidate_members(archive: ZipFile, suffix: str) -> list[str]:
    return [
        name
        for name in archive.namelist()
        if "/" not in name and name.lower().endswith(suffix.lower())
    ]


def pick_member(
    downloads: DataFrame, suffix: str = ".xlsx", *, strict: bool = False
) -> DataFrame:
    """Select each download's first top-level file, in code point order, whose name ends in ``suffix``.

    The ``body`` column is replaced by ``outcome`` ('bad_status', 'bad_archive', 'no_workbook' or 'ok'),
    ``n_candidates`` and ``member``. If ``strict``, any download without a matching file fails the job instead.
    """

    def select_member(
        status: int | None, body: bytes | None, body_path: str | None
    ) -> Iterator[tuple]:
        outcome, archive, member = open_member(
            status, open_stored_file(body_path) if body_path else body, suffix
        )
        n_candidates = (
            len(_find_candidate_members(archive, suffix))
            if archive
            else 0 if outcome == "no_workbook" else None
        )
        yield outcome, n_candidates, member

    schema = build_schema(outcome=TEXT, n_candidates=INT, member=TEXT)
    passthrough_cols = downloads.drop("body").columns
    selected = flat_map_rows(
        with_body_path(downloads),
        ["http_status", "body", "body_path"],
        select_member,
        schema,
        passthrough_cols,
    )
    if not strict:
        return selected
    error_message = F.format_string(
        "No %s file in archive %s (%s): %s",
        F.lit(suffix),
        "archive_id",
        "url",
        "outcome",
    )
    return selected.filter(
        F.isnull(F.assert_true(F.col("outcome") == "ok", error_message))
    )

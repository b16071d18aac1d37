"""File I/O helpers for shared storage.

Small metadata files use the session's Hadoop file systems, so paths and credentials resolve as they do in Spark.
Tasks cannot access those, so they stream data through Arrow's file systems instead.
"""

from __future__ import annotations

import hashlib
import io
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 4 << 20


def _hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it is missing and return its fully qualified URI, which resolves the same on every node."""
    filesystem, path = _hadoop_path(spark, location)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toString()


def make_session_folder(spark: SparkSession, location: str) -> str:
    """Create a new folder that is removed when the application ends."""
    filesystem, path = _hadoop_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return filesystem.makeQualified(path).toString()


def max_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
    filesystem, path = _hadoop_path(spark, pattern)
    matches = filesystem.globStatus(path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, path = _hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically write a small text file. Fails if the file already exists."""
    filesystem, path = _hadoop_path(spark, location)
    _, temp_path = _hadoop_path(spark, _temp_path_for(location))
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def _temp_path_for(location: str) -> str:
    """Return a unique sibling path that Spark's readers ignore."""
    return posixpath.join(posixpath.dirname(location), f"_draft-{uuid.uuid4().hex}")


def _arrow_path(location: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, host = urlsplit(location)[:2]
    if is_mounted(location):
        return arrow_fs.LocalFileSystem(), posixpath.normpath(
            "/" + location.removeprefix("file:").lstrip("/")
        )
    filesystem, root = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, root.rstrip("/") + location.removeprefix(f"{scheme}://{host}")


def read_chunks(location: str) -> Iterator[bytes]:
    """Stream a file's bytes inside a task."""
    filesystem, path = _arrow_path(location)
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def open_file(location: str) -> io.BufferedReader:
    """Open a file for buffered random-access reads inside a task."""
    filesystem, path = _arrow_path(location)
    return io.BufferedReader(filesystem.open_input_file(path), CHUNK_BYTES)


def file_size(location: str) -> int | None:
    """Return a file's size in bytes, or None if it does not exist. Usable inside a task."""
    filesystem, path = _arrow_path(location)
    return filesystem.get_file_info(path).size


def move_file(location: str, destination: str) -> None:
    """Rename a file inside a task, overwriting the destination if it exists."""
    filesystem, path = _arrow_path(location)
    filesystem.move(path, _arrow_path(destination)[1])


def is_mounted(location: str) -> bool:
    """Return whether a location is on a mounted file system, where tasks can write to one file concurrently."""
    return urlsplit(location).scheme in ("", "file")


def write_at(location: str, offset: int, chunks: Iterable[bytes]) -> None:
    """Write chunks at a byte offset, overwriting or extending an existing file on a mounted file system."""
    with open(_arrow_path(location)[1], "r+b") as file:
        file.seek(offset)
        file.writelines(chunks)
        file.flush()
        os.fsync(file.fileno())


def checksum(chunks: Iterable[bytes]) -> tuple[int, str]:
    """Return the size and SHA-256 of a byte stream."""
    digest, size = hashlib.sha256(), 0
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
    return size, digest.hexdigest()


class PendingFile:
    """An in-progress file to be published at ``location``, which may be changed to another path in the same folder."""

    def __init__(self, location: str, stream):
        self.location, self.n_bytes = location, 0
        self._stream = stream
        self._digest = hashlib.sha256()

    @property
    def sha256(self) -> str:
        """The checksum of the bytes written so far."""
        return self._digest.hexdigest()

    def extend(self, chunks: Iterable[bytes]) -> None:
        """Append chunks. If the input fails midway, the chunks already written are kept."""
        for chunk in chunks:
            self._stream.write(chunk)
            self._digest.update(chunk)
            self.n_bytes += len(chunk)


@contextmanager
def publishing(location: str) -> Iterator[PendingFile]:
    """Atomically write a file inside a task: publish it when the block exits, or discard it if the block raises.

    Each attempt writes its own temp file and renames it, so retried and speculative tasks cannot interleave writes.
    """
    filesystem, temp_path = _arrow_path(_temp_path_for(location))
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield (pending_file := PendingFile(location, stream))
        filesystem.move(temp_path, _arrow_path(pending_file.location)[1])
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def write_chunks_atomically(location: str, chunks: Iterable[bytes]) -> tuple[int, str]:
    """Atomically write a file inside a task and return its size and SHA-256."""
    with publishing(location) as pending_file:
        pending_file.extend(chunks)
    return pending_file.n_bytes, pending_file.sha256

"""Read parts of a remote file using HTTP range requests.

A file is first *pinned*: its size and version are recorded, and every later request is conditional on that version.
Tasks that read it at different times therefore either see the same bytes or fail.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tablework.session import checkpoint
from tablework.sources.downloads import (
    HTTP_OK,
    BadAnswer,
    Client,
    LoadError,
    iter_body_chunks,
)
from tablework.sources.tables import TEXT, build_schema
from tablework.sources.tasks import flat_map_rows

HTTP_PARTIAL_CONTENT = 206

_PINNED_PREFIX = "pinned:"


def parse_content_range(response) -> tuple[int | None, int | None]:
    """Return the start offset and total file size from ``Content-Range``, or ``(None, None)`` if either is missing."""
    match = re.fullmatch(
        r"bytes (\d+)-\d+/(\d+)", response.headers.get("Content-Range") or ""
    )
    return (int(match[1]), int(match[2])) if match else (None, None)


def get_response_version(response) -> str | None:
    """Return a validator for ``If-Range``: a strong ``ETag``, falling back to ``Last-Modified``."""
    etag = response.headers.get("ETag")
    return (
        etag
        if etag and not etag.startswith("W/")
        else response.headers.get("Last-Modified")
    )


def iter_range_chunks(
    response, version: str, n_bytes: int, start: int, stop: int
) -> Iterator[bytes]:
    """Stream the byte range ``[start, stop)``, validating that the response matches that range and file version."""
    range_start, total_bytes = parse_content_range(response)
    if (
        response.status != HTTP_PARTIAL_CONTENT
        or total_bytes != n_bytes
        or get_response_version(response) not in (None, version)
    ):
        raise LoadError("the source has changed")
    if range_start != start:
        raise BadAnswer("another range was sent")
    for chunk in iter_body_chunks(response):
        yield chunk[: stop - start]
        if (start := start + len(chunk)) >= stop:
            return
    raise BadAnswer("the transfer broke off")


def pin_urls(urls: DataFrame, client: Client = Client()) -> DataFrame:
    """Add a ``path`` column that :class:`RemoteFile` uses to open the current version of each row's ``url``.

    The path is null if the server does not support range requests, reports no version or does not respond.
    """

    def pin_url(url: str | None) -> Iterator[tuple[str | None]]:
        def build_pinned_path(response) -> str | None:
            (_, n_bytes), version = parse_content_range(response), get_response_version(
                response
            )
            supports_ranges = (
                response.status == HTTP_PARTIAL_CONTENT and n_bytes and version
            )
            return (
                _PINNED_PREFIX + json.dumps([url, version, n_bytes])
                if supports_ranges
                else None
            )

        yield (
            client.request(
                url,
                build_pinned_path,
                lambda: {"Range": "bytes=0-0"},
                (HTTP_OK, HTTP_PARTIAL_CONTENT),
            )[1],
        )

    return checkpoint(
        flat_map_rows(
            client.distribute(urls),
            ["url"],
            pin_url,
            build_schema(path=TEXT),
            urls.columns,
        )
    )


def is_pinned(path: str) -> bool:
    """Return whether this is a pinned path from :func:`pin_urls` rather than a storage path."""
    return path.startswith(_PINNED_PREFIX)


class RemoteFile(io.RawIOBase):
    """A seekable reader for a pinned file, for use inside a task.

    Every read sends a range request, and raises ``OSError`` if the file has been removed or modified.
    """

    def __init__(self, path: str, client: Client):
        self._url, self._version, self._n_bytes = json.loads(
            path.removeprefix(_PINNED_PREFIX)
        )
        self._client, self._position = client, 0

    def size(self) -> int:
        return self._n_bytes

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._n_bytes}[
                whence
            ]
        )
        if position < 0:
            raise ValueError(f"There is no position {position}")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        """Fill the buffer and return the number of bytes read. The read may be partial if retries are exhausted."""
        start = self._position
        stop = min(self._position + len(buffer), self._n_bytes)

        def build_range_headers() -> dict[str, str]:
            return {
                "Range": f"bytes={self._position}-{stop - 1}",
                "If-Range": self._version,
            }

        def fill_buffer(response) -> None:
            for chunk in iter_range_chunks(
                response, self._version, self._n_bytes, self._position, stop
            ):
                buffer[self._position - start : self._position - start + len(chunk)] = (
                    chunk
                )
                self._position += len(chunk)

        if start >= stop:
            return 0
        try:
            *_, error = self._client.request(
                self._url,
                fill_buffer,
                build_range_headers,
                (HTTP_OK, HTTP_PARTIAL_CONTENT),
            )
        except LoadError as exc:
            error = exc
        if self._position == start:
            raise OSError(f"{self._url}: {error}")
        return self._position - start

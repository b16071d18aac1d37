"""Download the URLs in a DataFrame on executors.

Only HTTP 200 counts as success. Downloads have side effects and are non-deterministic, so results are checkpointed
eagerly: losing an executor later never triggers the requests again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from http.client import HTTPException, IncompleteRead
from itertools import chain
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.clock import utc_timestamp
from tablework.session import checkpoint
from tablework.sources.tables import BIGINT, BYTES, INT, TEXT, TIMESTAMP, build_schema
from tablework.sources.tasks import flat_map_rows
from tablework.storage.files import CHUNK_BYTES, checksum, make_folder, publishing

HTTP_OK = 200

# Bodies up to this size are best stored inline in a table, and larger ones as separate files.
INLINE_BYTES = 16 << 20

_TRANSIENT_STATUSES = (None, 408, 429, 500, 502, 503, 504)


class LoadError(RuntimeError):
    """Some of a table's sources could not be downloaded or read."""


class BadAnswer(Exception):
    """A response has an accepted status code but failed validation."""


@dataclass(frozen=True)
class Client:
    """HTTP client with retry and concurrency settings.

    ``parallel`` limits concurrent requests and defaults to the cluster's core count. URLs come from input data, so
    only the listed ``schemes`` are allowed. ``opener`` can add authentication or a proxy; like ``urlopen`` it receives
    a URL, or a ``Request`` when there are headers. Retries use exponential backoff and honor ``Retry-After`` up to
    ``longest_wait_secs``.
    """

    timeout_secs: float = 60
    attempts: int = 3
    pause_secs: float = 1
    parallel: int | None = None
    schemes: tuple[str, ...] = ("http", "https")
    opener: Callable[..., Any] = urlopen
    longest_wait_secs: float = 300

    def get(
        self, url: str | None, body_handler: Callable[[Iterator[bytes]], Any]
    ) -> tuple[int | None, Any, str | None]:
        """Request a URL and return the status, the result of ``body_handler`` and the error, if any."""
        return self.request(
            url, lambda response: body_handler(iter_body_chunks(response))
        )

    def request(
        self,
        url: str | None,
        response_handler: Callable[[Any], Any],
        headers: Callable[[], dict[str, str]] | None = None,
        accepted_statuses: Container[int] = (HTTP_OK,),
        retry_refusals: bool = False,
    ) -> tuple[int | None, Any, str | None]:
        """Like :meth:`get`, but pass the whole response to ``response_handler``.

        The handler may raise :class:`BadAnswer` to trigger a retry. ``headers`` is called for every attempt.
        With ``retry_refusals``, non-transient error statuses are retried too.
        """
        retry_after_secs = 0
        for attempt in range(self.attempts):
            time.sleep(
                max(
                    self.pause_secs * (2**attempt - 1),
                    min(retry_after_secs, self.longest_wait_secs),
                )
            )
            retry_after_secs = 0
            try:
                if urlsplit(url or "").scheme not in self.schemes:
                    raise ValueError(
                        f"the scheme is not one of {', '.join(self.schemes)}"
                    )
                request = Request(url, headers=headers()) if headers else url
                with self.opener(request, timeout=self.timeout_secs) as response:
                    status = response.status or HTTP_OK
                    if status in accepted_statuses:
                        return status, response_handler(response), None
                    error = f"status {status}"
            except BadAnswer as exc:
                error = str(exc)
                continue
            except HTTPError as exc:
                status, error, retry_after_secs = (
                    exc.code,
                    f"status {exc.code}",
                    _parse_retry_after(exc),
                )
            except (OSError, HTTPException) as exc:
                status, error = None, str(exc) or type(exc).__name__
            except ValueError as exc:
                return None, None, str(exc)
            if status not in _TRANSIENT_STATUSES and not retry_refusals:
                break
        return status, None, error

    def n_tasks(self, spark: SparkSession) -> int:
        """Return the number of tasks that may make requests concurrently."""
        return self.parallel or spark.sparkContext.defaultParallelism

    def distribute(self, urls: DataFrame) -> DataFrame:
        """Repartition the URLs evenly; each partition makes one request at a time."""
        return urls.repartition(self.n_tasks(urls.sparkSession))


def _parse_retry_after(http_error: HTTPError) -> float:
    """Parse the ``Retry-After`` header, either seconds or an HTTP date, into a delay in seconds."""
    retry_after = (http_error.headers or {}).get("Retry-After") or ""
    try:
        return (
            int(retry_after)
            if retry_after.isdecimal()
            else parsedate_to_datetime(retry_after).timestamp() - time.time()
        )
    except ValueError:
        return 0


def iter_body_chunks(response) -> Iterator[bytes]:
    """Stream a response body. Chunked reads do not detect a dropped connection, so ``Content-Length`` is checked."""
    remaining_bytes = int(response.headers.get("Content-Length") or 0)
    while chunk := response.read(CHUNK_BYTES):
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes > 0:
        raise IncompleteRead(b"", remaining_bytes)


def fetch_urls(
    urls: DataFrame,
    client: Client = Client(),
    folder: str | None = None,
    inline_bytes: int = INLINE_BYTES,
) -> DataFrame:
    """Download each row's ``url`` and add ``fetched_at`` (UTC), ``http_status``, ``error`` and the payload columns.

    The payload columns are ``n_bytes``, ``sha256``, ``body`` and ``body_path``. If ``folder`` is set, a body larger
    than ``inline_bytes`` is streamed to a file there instead, named by its digest and referenced by ``body_path``. With
    an ``archive_id`` column the result is a download log that the archive and workbook readers accept.
    """
    folder = folder and make_folder(urls.sparkSession, folder)

    def store_body(chunks: Iterator[bytes]) -> tuple:
        buffered_chunks, n_bytes = [], 0
        for chunk in chunks:
            buffered_chunks.append(chunk)
            if folder and (n_bytes := n_bytes + len(chunk)) > inline_bytes:
                with publishing(f"{folder}/body") as writer:
                    writer.extend(chain(buffered_chunks, chunks))
                    writer.location = f"{folder}/{writer.sha256}"
                return writer.n_bytes, writer.sha256, None, writer.location
        return *checksum(buffered_chunks), b"".join(buffered_chunks), None

    def fetch(url: str | None) -> Iterator[tuple]:
        status, body_fields, error = client.get(url, store_body)
        yield datetime.now(UTC).replace(tzinfo=None), status, error, *(
            body_fields or [None] * 4
        )

    response_schema = build_schema(
        fetched_at=TIMESTAMP,
        http_status=INT,
        error=TEXT,
        n_bytes=BIGINT,
        sha256=TEXT,
        body=BYTES,
        body_path=TEXT,
    )
    return checkpoint(
        flat_map_rows(
            client.distribute(urls), ["url"], fetch, response_schema, urls.columns
        )
    )


def files_as_downloads(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read existing files from storage as a log of successful downloads."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(
        F.xxhash64("path", "modificationTime").alias("archive_id"),
        F.col("path").alias("url"),
        utc_timestamp("modificationTime").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("content").alias("body"),
    )

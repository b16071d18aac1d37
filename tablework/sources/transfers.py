"""Resumable download of remote files of any size to shared storage, using HTTP range requests.

1. An initial request per file gets its size and version. Small files are downloaded in full at this point, as are
   files whose server lacks range support or reports no version, since their parts could be inconsistent.
2. The remaining files are split into parts, one row each. Parts missing from the manifest are fetched independently,
   and each task records its part in the manifest immediately. Even a driver failure loses only in-flight parts.
3. Once all parts of a file are downloaded, they are assembled in a hidden temp file, which is then renamed. Part
   checksums are verified against the manifest during assembly.

Parts are keyed by a copy ID (the ``copy`` column), which identifies one version of a file at one part size. A changed
source gets a new ID, so versions never mix. Completed parts stay in the work folder, which may be emptied once the
files are published.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.joins import lookup_join
from tablework.session import checkpoint
from tablework.sources.downloads import (
    HTTP_OK,
    BadAnswer,
    Client,
    LoadError,
    iter_body_chunks,
)
from tablework.sources.remote_files import (
    HTTP_PARTIAL_CONTENT,
    parse_content_range,
    iter_range_chunks,
    get_response_version,
)
from tablework.sources.tables import BIGINT, BOOLEAN, INT, TEXT, build_schema
from tablework.sources.tasks import flat_map_rows
from tablework.storage import files as storage

PART_BYTES = 128 << 20

_HTTP_RANGE_NOT_SATISFIABLE = 416

_FILE_METADATA_SCHEMA = build_schema(
    http_status=INT,
    n_bytes=BIGINT,
    sha256=TEXT,
    error=TEXT,
    version=TEXT,
    part_bytes=BIGINT,
    copy=TEXT,
    is_due=BOOLEAN,
)
_PART_SCHEMA = build_schema(
    copy=TEXT,
    part_no=INT,
    first_byte=BIGINT,
    n_bytes=BIGINT,
    sha256=TEXT,
    finished_in_run=INT,
)
_FAILURE_SCHEMA = build_schema(failure=TEXT)


@dataclass(frozen=True)
class TransferResult:
    """The result of a transfer run.

    ``files`` holds the input rows with ``http_status``, ``n_bytes`` and ``error``, plus ``sha256`` for files downloaded
    in a single request. ``parts`` lists the completed parts of each ``path``: ``part_no``, ``first_byte``, ``n_bytes``,
    ``sha256`` and ``finished_in_run``, the 1-based run number within the work folder.
    """

    files: DataFrame
    parts: DataFrame


def transfer_files(
    files: DataFrame,
    work_folder: str,
    client: Client = Client(),
    part_bytes: int = PART_BYTES,
    n_parts: int | None = None,
) -> TransferResult:
    """Atomically download each row's ``url`` to its own ``path``, split by ``part_bytes`` or into ``n_parts`` parts.

    Paths must be fully qualified, in existing folders, and on the same file system as ``work_folder``. Failed files
    have an ``error``; a rerun with the same work folder fetches only their missing parts.
    """
    if part_bytes < 1 or (n_parts is not None and n_parts < 1):
        raise ValueError("part_bytes and n_parts must be 1 or more")
    transfer = _TransferRun.begin(files.sparkSession, work_folder, client)
    describe = partial(transfer.describe, part_bytes, n_parts)
    distributed = client.distribute(files)
    metadata = checkpoint(
        flat_map_rows(
            distributed, ["url", "path"], describe, _FILE_METADATA_SCHEMA, files.columns
        )
    )

    results = metadata
    if not (
        pending := metadata.filter("is_due").select(
            "url", "path", *_FILE_METADATA_SCHEMA.names
        )
    ).isEmpty():
        failures = (
            _fetch_and_assemble(pending, transfer)
            .groupBy("copy")
            .agg(F.min("failure").alias("failure"))
        )
        results = metadata.join(failures, "copy", "left").withColumn(
            "error", F.coalesce("error", "failure")
        )

    single_part = metadata.filter("sha256 IS NOT NULL AND n_bytes > 0").withColumns(
        {
            "part_no": F.lit(0),
            "first_byte": F.lit(0),
            "finished_in_run": F.lit(transfer.run),
        }
    )
    multipart = transfer.manifest(files.sparkSession).join(
        metadata.select("copy", "path"), "copy"
    )
    return TransferResult(
        results.select(*files.columns, "http_status", "n_bytes", "sha256", "error"),
        multipart.select("path", *_PART_SCHEMA.names[1:]).union(
            single_part.select("path", *_PART_SCHEMA.names[1:])
        ),
    )


def copy_urls(
    urls: DataFrame,
    folder: str,
    client: Client = Client(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Download each row's ``url`` into ``folder`` and return :attr:`TransferResult.files` with a ``path`` column.

    Files are named by URL hash, so a rerun resumes or overwrites them and URLs cannot cause path traversal. The work
    folder is ``<folder>-parts``.
    """
    folder = storage.make_folder(urls.sparkSession, folder)
    with_paths = urls.withColumn(
        "path", F.concat(F.lit(folder + "/"), F.sha2("url", 256))
    )
    return transfer_files(with_paths, f"{folder}-parts", client, part_bytes).files


def with_checksums(files: DataFrame) -> DataFrame:
    """Fill in ``sha256`` for multipart downloads. Hashing is sequential, so each file is read by a single task."""

    def compute_checksum(
        path: str, existing_sha256: str | None, error: str | None
    ) -> Iterator[tuple]:
        yield (
            (
                existing_sha256
                if existing_sha256 or error
                else storage.checksum(storage.read_chunks(path))[1]
            ),
        )

    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    input_cols = ["path", "sha256", "error"]
    other_cols = files.drop("sha256").columns
    return flat_map_rows(
        repartitioned,
        input_cols,
        compute_checksum,
        build_schema(sha256=TEXT),
        other_cols,
    ).select(*files.columns)


def _fetch_and_assemble(pending: DataFrame, transfer: _TransferRun) -> DataFrame:
    """Fetch, assemble and publish pending files, and return all failures. A failed file skips the remaining steps."""
    spark = pending.sparkSession

    def explode_parts(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "part_no",
            F.explode(F.expr("sequence(0, int((n_bytes - 1) DIV part_bytes))")),
        )

    def run_step(
        step,
        df: DataFrame,
        *input_cols: str,
        n_tasks: int = spark.sparkContext.defaultParallelism,
    ):
        return checkpoint(
            flat_map_rows(
                df.distinct().repartition(n_tasks),
                input_cols,
                step,
                _FAILURE_SCHEMA,
                ["copy"],
            )
        )

    missing = lookup_join(
        explode_parts(pending),
        transfer.manifest(spark).select("copy", "part_no"),
        ["copy", "part_no"],
        "anti",
    )
    input_cols = ("copy", "part_no", "part_bytes", "url", "version", "n_bytes")
    failures = run_step(
        transfer.fetch, missing, *input_cols, n_tasks=transfer.client.n_tasks(spark)
    )
    if transfer.is_mounted:
        fetched = explode_parts(pending.join(failures, "copy", "anti"))
        failures = failures.union(
            run_step(transfer.place, fetched, "copy", "part_no", "part_bytes")
        )
    ready = pending.join(failures, "copy", "anti")
    return failures.union(
        run_step(transfer.deliver, ready, "copy", "path", "n_bytes", "part_bytes")
    )


@dataclass(frozen=True)
class _TransferRun:
    """A single run against a work folder. Its task-side steps are idempotent and yield any errors."""

    folder: str
    run: int
    client: Client
    is_mounted: bool

    @classmethod
    def begin(cls, spark: SparkSession, folder: str, client: Client) -> _TransferRun:
        folder = storage.make_folder(spark, folder)
        for name in ("runs", "parts", "manifest", "drafts", "delivered"):
            storage.make_folder(spark, f"{folder}/{name}")
        run = int(storage.max_file_name(spark, f"{folder}/runs/[0-9]*") or 0) + 1
        storage.publish_text(spark, f"{folder}/runs/{run:09d}", "")
        return cls(folder, run, client, storage.is_mounted(folder))

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Read the manifest of completed parts."""
        return spark.read.schema(_PART_SCHEMA).json(f"{self.folder}/manifest")

    def describe(
        self, part_bytes: int, n_parts: int | None, url: str | None, path: str
    ) -> Iterator[tuple]:
        """Probe a file with a range request, then either download it in full or plan a multipart download."""

        def download_full_file(response) -> dict:
            if storage.file_size(self._receipt(path)):
                storage.write_chunks_atomically(self._receipt(path), [])
            with storage.publishing(path) as pending_file:
                pending_file.extend(iter_body_chunks(response))
                if (
                    response.status == HTTP_PARTIAL_CONTENT
                    and pending_file.n_bytes != parse_content_range(response)[1]
                ):
                    raise BadAnswer("the transfer broke off")
            return {"n_bytes": pending_file.n_bytes, "sha256": pending_file.sha256}

        def handle_probe(response) -> dict | None:
            if response.status != HTTP_PARTIAL_CONTENT:
                return download_full_file(response)
            (_, n_bytes), version = parse_content_range(response), get_response_version(
                response
            )
            if n_bytes and n_parts is None and n_bytes <= part_bytes:
                # If interrupted, fall back to fetching the file as a part, since part downloads are resumable.
                with suppress(BadAnswer, HTTPException, OSError):
                    return download_full_file(response)
            return (
                {"n_bytes": n_bytes, "version": version}
                if n_bytes and version
                else None
            )

        headers = {"Range": f"bytes=0-{0 if n_parts else part_bytes - 1}"}
        status, metadata, error = self.client.request(
            url, handle_probe, lambda: headers, (HTTP_OK, HTTP_PARTIAL_CONTENT)
        )
        if status == _HTTP_RANGE_NOT_SATISFIABLE or not (metadata or error):
            status, metadata, error = self.client.request(url, download_full_file)
        metadata = {"http_status": status, "error": error, **(metadata or {})}
        if "version" in metadata:
            metadata["part_bytes"] = (
                -(-metadata["n_bytes"] // n_parts) if n_parts else part_bytes
            )
            metadata["copy"] = _digest(
                url,
                path,
                metadata["version"],
                metadata["n_bytes"],
                metadata["part_bytes"],
            )
            metadata["is_due"] = not self._is_delivered(
                metadata["copy"], path, metadata["n_bytes"]
            )
            if (
                metadata["is_due"]
                and self.is_mounted
                and storage.file_size(self._draft(metadata["copy"])) is None
            ):
                storage.write_chunks_atomically(self._draft(metadata["copy"]), [])
        yield tuple(map(metadata.get, _FILE_METADATA_SCHEMA.names))

    def fetch(
        self,
        copy_id: str,
        part_no: int,
        part_bytes: int,
        url: str,
        version: str,
        n_bytes: int,
    ) -> Iterator[tuple]:
        """Download a part and record it in the manifest. An interrupted request resumes from its last offset."""
        if storage.file_size(self._entry(copy_id, part_no)):
            # Already completed by an earlier attempt of this task.
            return
        start = part_no * part_bytes
        stop = min((part_no + 1) * part_bytes, n_bytes)

        def build_range_headers() -> dict[str, str]:
            return {
                "Range": f"bytes={start + pending_file.n_bytes}-{stop - 1}",
                "If-Range": version,
            }

        def append_response(response) -> None:
            pending_file.extend(
                iter_range_chunks(
                    response, version, n_bytes, start + pending_file.n_bytes, stop
                )
            )

        try:
            with storage.publishing(self._part(copy_id, part_no)) as pending_file:
                # The retry count resets as long as the download makes progress.
                while start + (bytes_before := pending_file.n_bytes) < stop:
                    *_, error = self.client.request(
                        url,
                        append_response,
                        build_range_headers,
                        (HTTP_OK, HTTP_PARTIAL_CONTENT),
                    )
                    if pending_file.n_bytes == bytes_before:
                        raise LoadError(error)
        except LoadError as exc:
            yield (f"part {part_no}: {exc}",)
        else:
            entry = dict(
                zip(
                    _PART_SCHEMA.names,
                    (
                        copy_id,
                        part_no,
                        start,
                        pending_file.n_bytes,
                        pending_file.sha256,
                        self.run,
                    ),
                )
            )
            storage.write_chunks_atomically(
                self._entry(copy_id, part_no), [json.dumps(entry).encode()]
            )

    def place(self, copy_id: str, part_no: int, part_bytes: int) -> Iterator[tuple]:
        """Write a part at its offset in the temp file, concurrently with other tasks."""
        try:
            storage.write_at(
                self._draft(copy_id),
                part_no * part_bytes,
                self._checked_chunks(copy_id, part_no),
            )
        except LoadError as exc:
            yield (str(exc),)

    def deliver(
        self, copy_id: str, path: str, n_bytes: int, part_bytes: int
    ) -> Iterator[tuple]:
        """Publish the file. On storage that allows only one writer per file, the parts are concatenated here."""
        # Clear the completion marker first, so a crash cannot leave a stale marker with the new content.
        storage.write_chunks_atomically(self._receipt(path), [])
        try:
            if not self.is_mounted:
                parts = (
                    self._checked_chunks(copy_id, part_no)
                    for part_no in range(-(-n_bytes // part_bytes))
                )
                storage.write_chunks_atomically(path, chain.from_iterable(parts))
            elif storage.file_size(self._draft(copy_id)) == n_bytes:
                storage.move_file(self._draft(copy_id), path)
            elif (
                storage.file_size(self._draft(copy_id)) is not None
                or storage.file_size(path) != n_bytes
            ):
                raise LoadError("the draft is incomplete")
        except LoadError as exc:
            yield (str(exc),)
        else:
            storage.write_chunks_atomically(self._receipt(path), [copy_id.encode()])

    def _checked_chunks(self, copy_id: str, part_no: int) -> Iterator[bytes]:
        """Stream a part and verify its checksum. If it is missing or corrupt, clear its manifest entry and raise."""
        part_path = self._part(copy_id, part_no)
        entry_path = self._entry(copy_id, part_no)
        digest = hashlib.sha256()
        for chunk in (
            storage.read_chunks(part_path) if storage.file_size(part_path) else ()
        ):
            digest.update(chunk)
            yield chunk
        if (
            json.loads(_read_metadata_file(entry_path) or "{}").get("sha256")
            != digest.hexdigest()
        ):
            storage.write_chunks_atomically(entry_path, [])
            raise LoadError(
                f"part {part_no}: damaged on storage, and left for the next run to fetch"
            )

    def _is_delivered(self, copy_id: str, path: str, n_bytes: int) -> bool:
        return (
            storage.file_size(path) == n_bytes
            and _read_metadata_file(self._receipt(path)) == copy_id
        )

    def _part(self, copy_id: str, part_no: int) -> str:
        return f"{self.folder}/parts/{copy_id}-{part_no}"

    def _entry(self, copy_id: str, part_no: int) -> str:
        return f"{self.folder}/manifest/{copy_id}-{part_no}.json"

    def _draft(self, copy_id: str) -> str:
        return f"{self.folder}/drafts/_{copy_id}"

    def _receipt(self, path: str) -> str:
        """Return the location of the completion marker, which holds the copy ID published at ``path``."""
        return f"{self.folder}/delivered/{_digest(path)}"


def _digest(*values: str | int) -> str:
    return hashlib.sha256(json.dumps(values).encode()).hexdigest()[:32]


def _read_metadata_file(location: str) -> str:
    return (
        b"".join(storage.read_chunks(location)).decode()
        if storage.file_size(location)
        else ""
    )

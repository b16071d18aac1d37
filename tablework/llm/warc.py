"""Write and read web archives in the WARC 1.1 format with Zstandard compression.

Each file starts with a skippable frame containing the compression dictionary, followed by one frame per record. Tasks
stream files one record at a time, so files can be any size; parallelism comes from the number of files.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tablework.operators.joins import lookup_join
from tablework.session import checkpoint, materialize
from tablework.sources.tables import BIGINT, BYTES, TEXT, build_schema
from tablework.sources.tasks import flat_map_rows
from tablework.storage.files import make_folder, open_file, write_chunks_atomically

# Magic numbers for a data frame, the sixteen skippable frame types, and the dictionary frame.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_SKIPPABLE_FRAME_MAGICS = {
    struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)
}
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_RECORD_TYPES = {
    "warcinfo",
    "response",
    "resource",
    "request",
    "metadata",
    "revisit",
    "conversion",
    "continuation",
}
_REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*([^\r\n]*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"

_DICTIONARY_BYTES = 32 << 10
_DICTIONARY_RECORDS = 256
_SAMPLE_BYTES = 16 << 10

_RECORD_SCHEMA = build_schema(
    offset=BIGINT,
    error=TEXT,
    record_type=TEXT,
    record_id=TEXT,
    target_uri=TEXT,
    refers_to=TEXT,
    payload_bytes=BIGINT,
    payload_digest=TEXT,
    headers=MapType(TEXT, TEXT),
    payload=BYTES,
)


class _WarcFormatError(Exception):
    """Raised for a malformed frame or record. The message is reported in the reader's ``error`` column."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_dedup_bytes: int = 100,
    date: datetime | None = None,
) -> DataFrame:
    """Eagerly write ``pages`` (``page_id``, ``url``, ``html``), one file per partition; return ``path``, ``n_bytes``.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the smallest id is written as a
    response and the others as revisit records. The id is stored in the ``Page-ID`` header. Files are written
    atomically, and a retried task overwrites its own file. Null html becomes an empty payload, and a null or empty URL
    becomes ``about:blank``. A page with a null id is always a response, and duplicate rows are each written. Other
    columns are ignored, and empty input produces no files.
    """
    output_dir = make_folder(pages.sparkSession, output_dir)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    candidates = pages.filter(
        (F.length("payload") >= min_dedup_bytes) & F.isnotnull("page_id")
    )
    originals = candidates.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    originals = materialize(
        originals.filter("first_id < last_id").drop("last_id"), "payloads"
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, f"{output_dir}/pages-{uuid.uuid4().hex[:12]}", timestamp
    )
    return checkpoint(
        lookup_join(pages, originals, ["digest"], "left").mapInArrow(
            write_partition, "path string, n_bytes bigint"
        )
    )


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives listed in the ``path`` column, returning one row per record or corrupt byte range.

    Returns ``path``, the frame's ``offset``, ``error``, ``record_type``, ``record_id``, ``target_uri``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (hex SHA-256), ``headers`` (lowercase names; first value of a repeated header)
    and ``payload``, which is null unless ``payloads`` is true. For an HTTP message, the payload is its body.

    Frames, checksums, required headers, lengths and declared digests are validated. A failure produces a row with only
    its path, offset and ``error``, and reading resumes at the next frame. Empty files and null paths produce no rows,
    duplicate paths are read once, and other columns are ignored.
    """
    # Each row is tiny but represents a whole file, so partition by row count rather than by data size.
    paths = files.select("path").dropna().distinct()
    paths = paths.repartition(
        max(
            1,
            min(paths.count(), 16 * files.sparkSession.sparkContext.defaultParallelism),
        )
    )
    return flat_map_rows(
        paths, ["path"], partial(_read_archive, payloads), _RECORD_SCHEMA, ["path"]
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Set each revisit's ``payload_bytes`` and ``payload_digest`` from its original record, or null if that is missing.

    The original's ``headers`` are added as ``original_headers``. Payloads are not copied.
    """
    metadata = F.struct(
        "payload_bytes", "payload_digest", F.map_entries("headers").alias("headers")
    )
    responses = (
        records.filter("record_type != 'revisit'")
        .select("record_id", metadata)
        .toDF("refers_to", "of")
    )
    unresolved = records.filter("record_type = 'revisit'")
    originals = responses.join(
        unresolved.select("refers_to").distinct(), "refers_to", "semi"
    )
    revisits = lookup_join(
        unresolved,
        originals.groupBy("refers_to").agg(F.min("of").alias("of")),
        ["refers_to"],
        "left",
    )
    resolved_cols = {
        name: F.col(f"of.{name}") for name in ("payload_bytes", "payload_digest")
    }
    revisits = revisits.withColumns(
        {**resolved_cols, "original_headers": F.map_from_entries("of.headers")}
    ).drop("of")
    return records.filter("record_type IS DISTINCT FROM 'revisit'").unionByName(
        revisits, allowMissingColumns=True
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    record_uuid = (
        uuid.uuid4()
        if page_id is None
        else uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}/{digest}")
    )
    return f"<{record_uuid.urn}>"


def _serialize_record(
    stamp: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    first_id: int | None,
) -> bytes:
    is_revisit = None not in (page_id, first_id) and page_id > first_id
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **(
            {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(first_id, digest),
            }
            if is_revisit
            else {}
        ),
        **({} if page_id is None else {"Page-ID": page_id}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), block)


def _write_archive(
    stem: str, stamp: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = ("page_id", "url", "payload", "digest", "first_id")
    records = (
        _serialize_record(stamp, *row)
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )
    if not (training_records := list(islice(records, _DICTIONARY_RECORDS))):
        return
    dictionary, preamble = None, []
    # Dictionary training fails with too few records. The dictionary is optional, so write the file without one.
    with suppress(zstandard.ZstdError):
        samples = [record[:_SAMPLE_BYTES] for record in training_records]
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        preamble = [
            _DICTIONARY_MAGIC
            + struct.pack("<I", len(compressed_dict))
            + compressed_dict
        ]
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    path = f"{stem}-{TaskContext.get().partitionId():06d}.warc.zst"
    n_bytes, _ = write_chunks_atomically(
        path,
        chain(preamble, map(compressor.compress, chain(training_records, records))),
    )
    yield pa.record_batch({"path": [path], "n_bytes": [n_bytes]})


def _read_archive(payloads: bool, path: str) -> Iterator[tuple]:
    with open_file(path) as file:
        decompressor = zstandard.ZstdDecompressor()
        while magic := file.read(4):
            offset, resume_at = file.tell() - len(magic), None
            try:
                if magic in _SKIPPABLE_FRAME_MAGICS:
                    content, resume_at = (
                        _read_exact(file, struct.unpack("<I", _read_exact(file, 4))[0]),
                        file.tell(),
                    )
                    if magic == _DICTIONARY_MAGIC and offset == 0:
                        decompressor = _create_decompressor(content)
                else:
                    record, resume_at = (
                        _decompress_frame(decompressor, _read_frame(file, magic)),
                        file.tell(),
                    )
                    *metadata, payload = _parse_record(record)
                    yield offset, None, *metadata, payload if payloads else None
            except _WarcFormatError as error:
                yield offset, str(error), *[None] * (len(_RECORD_SCHEMA) - 2)
                if resume_at is None:
                    _seek_frame(file, offset + 1)


def _read_exact(file: io.BufferedReader, n_bytes: int) -> bytes:
    chunks = []
    while n_bytes and (chunk := file.read(min(n_bytes, 1 << 20))):
        chunks.append(chunk)
        n_bytes -= len(chunk)
    if n_bytes:
        raise _WarcFormatError("truncated")
    return b"".join(chunks)


def _create_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a dictionary stored either uncompressed or in its own Zstandard frame."""
    try:
        raw = (
            _decompress_frame(zstandard.ZstdDecompressor(), content)
            if content.startswith(_FRAME_MAGIC)
            else content
        )
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(raw, zstandard.DICT_TYPE_FULLDICT)
        )
    except (_WarcFormatError, zstandard.ZstdError) as error:
        raise _WarcFormatError("bad_dictionary") from error


def _read_frame(file: io.BufferedReader, magic: bytes) -> bytes:
    """Read one frame, using the sizes in its block headers to find its end (RFC 8878, section 3.1.1)."""
    if magic != _FRAME_MAGIC:
        raise _WarcFormatError("bad_frame")
    header = magic + _read_exact(file, 1)
    chunks = [
        header,
        _read_exact(file, zstandard.frame_header_size(header) - len(header)),
    ]
    is_last = False
    while not is_last:
        chunks.append(_read_exact(file, 3))
        block_header = int.from_bytes(chunks[-1], "little")
        is_last = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        chunks.append(_read_exact(file, 1 if is_rle_block else block_header >> 3))
    has_checksum = header[4] & 4
    return b"".join([*chunks, _read_exact(file, 4 if has_checksum else 0)])


def _decompress_frame(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    try:
        stream = decompressor.decompressobj()
        content = stream.decompress(frame)
    except zstandard.ZstdError as error:
        raise _WarcFormatError("bad_frame") from error
    if not stream.eof:
        raise _WarcFormatError("truncated")
    return content


def _seek_frame(file: io.BufferedReader, position: int) -> None:
    """Seek to the first data frame starting at or after ``position``, or to EOF if there is none."""
    file.seek(position)
    overlap = b""
    while chunk := file.read(1 << 16):
        if (match_idx := (overlap + chunk).find(_FRAME_MAGIC)) >= 0:
            file.seek(file.tell() - len(chunk) - len(overlap) + match_idx)
            return
        overlap = chunk[1 - len(_FRAME_MAGIC) :]


def _parse_record(record: bytes) -> tuple:
    raw_header, separator, body = record.partition(b"\r\n\r\n")
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    fields = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if version not in ("WARC/1.0", "WARC/1.1") or not separator or not all(fields):
        raise _WarcFormatError("bad_header")
    headers = {field[1].lower(): field[2].rstrip() for field in reversed(fields)}
    if not all(headers.get(name) for name in _REQUIRED_FIELDS):
        raise _WarcFormatError("missing_header")
    record_type = headers["warc-type"].lower()
    if record_type not in _RECORD_TYPES or not _DATE_PATTERN.fullmatch(
        headers["warc-date"]
    ):
        raise _WarcFormatError("bad_header")
    if not body.endswith(b"\r\n\r\n") or headers["content-length"].lstrip("0") != str(
        len(body) - 4
    ).lstrip("0"):
        raise _WarcFormatError("bad_length")

    block = body[:-4]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    has_full_payload = (
        record_type != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    declared_digest = headers.get("warc-payload-digest") if has_full_payload else None
    if not (
        _digest_matches(headers.get("warc-block-digest"), block)
        and _digest_matches(declared_digest, payload)
    ):
        raise _WarcFormatError("bad_digest")
    identifiers = (
        headers.get(name)
        for name in ("warc-record-id", "warc-target-uri", "warc-refers-to")
    )
    return (
        record_type,
        *identifiers,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        headers,
        payload,
    )


def _digest_matches(declared_digest: str | None, content: bytes) -> bool:
    """Verify a hex or Base32 digest such as ``sha1:...``. Missing digests and unsupported algorithms are accepted."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )

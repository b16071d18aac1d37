"""Test WARC archive round trips and error handling. The corrupt archives are synthetic."""

import base64
import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from tablework.llm.warc import read_archives, write_archives
from tests.llm.corpus import prose, table, write_table
from tests.support.tables import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_records(rows):
    first_ids = {}
    for page_id, html in sorted(row for row in rows if row[0] is not None and row[1]):
        first_ids.setdefault(html, page_id)
    for page_id, html in rows:
        payload = (html or "").encode()
        is_revisit = (
            len(payload) >= 100 and page_id is not None and first_ids[html] < page_id
        )
        type_and_ref = (
            ("revisit", first_ids[html]) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def make_warc_record(block=b"hello", **overrides):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2020-01-02T03:04:05Z",
    }
    fields |= {
        "Content-Length": len(block),
        **{name.replace("_", "-"): value for name, value in overrides.items()},
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.0\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def make_skippable_frame(magic_variant, content):
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(content)) + content


def read(spark, tmp_path, *parts):
    (tmp_path / "a.warc.zst").write_bytes(b"".join(parts))
    files_df = table(
        spark, [(str(tmp_path / "a.warc.zst"),)] * 2 + [(None,)], "path string"
    )
    return [
        row.error or bytes(row.payload)
        for row in read_archives(files_df).orderBy("offset").collect()
    ]


def test_archives_start_with_dictionary_frame_and_round_trip_payloads(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (i, f"http://example.org/{i}", f"<p>{prose(rng, 80)}</p>") for i in range(400)
    ]
    files_df = write_archives(
        table(spark, rows, PAGE_SCHEMA).coalesce(2), str(tmp_path)
    )
    assert [path.read_bytes()[:4] for path in Path(tmp_path).glob("*.warc.zst")] == [
        b"\x5d\x2a\x4d\x18"
    ] * 2
    records_df = read_archives(files_df).selectExpr(
        "bigint(headers['page-id'])", "target_uri", "string(payload)"
    )
    assert_rows(records_df, rows)


@pytest.mark.parametrize("is_packed", [False, True])
def test_handles_dictionaries_and_skippable_frames_from_other_writers(
    spark, tmp_path, is_packed
):
    blocks = [b"%d times a block" % i for i in range(300)] + [b"z" * 400_000]
    dictionary = zstandard.train_dictionary(
        2048, [make_warc_record(block) for block in blocks[:-1]]
    )
    dictionary_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if is_packed
        else dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = [
        compressor.compress(make_warc_record(block))
        + make_skippable_frame(3, b"\x28\xb5\x2f\xfd")
        for block in blocks
    ]
    assert (
        read(spark, tmp_path, make_skippable_frame(13, dictionary_bytes), *frames)
        == blocks
    )
    corrupt_dictionary = make_skippable_frame(13, b"\x28\xb5\x2f\xfdno")
    assert read(spark, tmp_path, corrupt_dictionary, frames[0][:-12]) == [
        "bad_dictionary",
        "bad_frame",
    ]


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(make_warc_record())
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    cases = [
        (
            compress(
                make_warc_record(WARC_Block_Digest=sha1, Note="folded\r\n  value")
            ),
            b"hello",
        ),
        (compress(make_warc_record(b"jello", WARC_Payload_Digest=sha1)), "bad_digest"),
        (compress(make_warc_record(Content_Length=4)), "bad_length"),
        (compress(make_warc_record(Content_Length="five")), "bad_length"),
        (compress(make_warc_record() * 2), "bad_length"),
        (compress(make_warc_record(WARC_Date=None)), "missing_header"),
        (compress(make_warc_record(WARC_Date="yesterday")), "bad_header"),
        (compress(b"HTTP/1.1 200 OK\r\n\r\n"), "bad_header"),
        (valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]), "bad_frame"),
        (compress(make_warc_record(b"")), b""),
        (b"junk between frames", "bad_frame"),
        (valid_frame, b"hello"),
        (valid_frame[:-9], "truncated"),
    ]
    assert read(spark, tmp_path, *(frame for frame, _ in cases)) == [
        expected for _, expected in cases
    ]


def test_handles_empty_input(spark, tmp_path):
    assert (
        read_archives(
            write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )
    assert read(spark, tmp_path) == []

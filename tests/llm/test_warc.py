"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupted."""

import io
import random
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from tests.llm.corpus import generate_text
from tillhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tillhouse.llm.warc_format import (
    base32_digest,
    read_archive,
    serialize_record,
    write_archive,
)

PAGES_SCHEMA = "page_id long, url string, html string, payload string, content string"
CAPTURED_AT = datetime(2025, 3, 1, tzinfo=UTC)
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-03-01T00:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
VALID_RECORD = serialize_record(HEADERS, b"hello")


def read(content, max_record_bytes=1 << 20):
    return list(read_archive(io.BytesIO(content), max_record_bytes))


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def test_written_archive_starts_with_dictionary_and_has_one_frame_per_record():
    records = [
        serialize_record(HEADERS, generate_text(200, seed).encode())
        for seed in range(100)
    ]
    write_archive(stream := io.BytesIO(), records, level=3)
    content = stream.getvalue()

    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    assert [
        decompressor.decompress(content[record.offset :]) for record in read(content)
    ] == records
    assert all("ictionary" in record.error for record in read(content[8 + size :]))


def test_reads_uncompressed_dictionary_extension_frames_folded_headers_and_unsized_frames():
    dictionary = zstandard.train_dictionary(
        4096, [generate_text(100, seed).encode() for seed in range(100)], k=64, d=8
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(serialize_record(HEADERS | {"Note": "one\r\n  two"}, b"a" * 300_000))
    records = read(
        make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
        + frame
        + make_skippable_frame(0x184D2A50, b"index")
        + frame
    )
    assert [
        (record.error, record.headers["note"], record.payload) for record in records
    ] == [(None, "one two", b"a" * 300_000)] * 2


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 50"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: -5"), "content-length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (VALID_RECORD[:-2], "Content-Length"),
        (VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (VALID_RECORD.replace(b"WARC-Date: ", b"WARC-Date "), "malformed header"),
        (VALID_RECORD.replace(b"example", b"\xff"), "utf-8"),
        (b"WARC/1.1\r\n", "does not end"),
        (serialize_record(HEADERS | {"WARC-Record-ID": None}, b""), "warc-record-id"),
        (serialize_record(HEADERS | {"WARC-Type": "revisit"}, b""), "warc-profile"),
        (
            serialize_record(
                HEADERS | {"WARC-Payload-Digest": f"sha1:{base32_digest(b'a')}"}, b"b"
            ),
            "digest",
        ),
        (serialize_record(HEADERS, bytes(2 << 20)), "oversized"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_and_reading_continues(damaged, complaint):
    first, second, third = read(
        b"".join(map(zstandard.compress, (VALID_RECORD, damaged, VALID_RECORD)))
    )
    assert (first.payload, second.payload, third.payload) == (b"hello", None, b"hello")
    assert complaint in second.error


def test_corrupt_frames_are_reported():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    bad_checksum_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    assert [record.error is None for record in read(bad_checksum_frame + frame)] == [
        False,
        True,
    ]
    for tail in (
        frame[:-3],
        frame[:2],
        b"not a frame",
        make_skippable_frame(0x184D2A5D, b"late"),
    ):
        valid_record, error_record = read(frame + tail)
        assert (
            valid_record.error is None
            and error_record.offset == len(frame)
            and "rest of archive" in error_record.error
        )


def round_trip_warc(spark, output_dir, rows, **options):
    write_archives(
        spark.createDataFrame([(*row, "x", "y") for row in rows], PAGES_SCHEMA),
        str(output_dir),
        CAPTURED_AT,
        **options,
    )
    records = resolve_revisits(read_archives(spark, str(output_dir))).collect()
    assert all(
        row.error is None and row.payload_digest == base32_digest(row.payload)
        for row in records
    )
    return Counter(
        (
            row.headers.get("page-id"),
            row.record_type,
            (row.original_headers or {}).get("page-id"),
            row.payload.decode(),
        )
        for row in records
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = generate_text(400_000, 1)
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (5, "u", "a"),
        (2, None, "a"),
        (2, None, "a"),
        (2, "z", "a"),
        (None, "u", "a"),
        (3, "", None),
        (4, "u", ""),
    ]
    rows += [(6, "http://x/\r\nWARC-Type: é", warc_like_text), (7, "u", long_text)]
    assert round_trip_warc(spark, tmp_path / "a folder [1] 100%", rows) == {
        ("2", "response", None, "a"): 2,
        ("2", "revisit", "2", "a"): 1,
        ("5", "revisit", "2", "a"): 1,
        (None, "revisit", "2", "a"): 1,
        ("3", "response", None, ""): 1,
        ("4", "revisit", "3", ""): 1,
        ("6", "response", None, warc_like_text): 1,
        ("7", "response", None, long_text): 1,
    }


def test_archive_split_across_tasks_matches_unsplit_read(spark, tmp_path):
    noise = random.Random(0).randbytes(5000)
    payloads = [generate_text(200, seed).encode() for seed in range(100)] + [
        noise + zstandard.compress(VALID_RECORD) + noise[::-1]
    ]
    write_archive(
        stream := io.BytesIO(),
        [serialize_record(HEADERS, payload) for payload in payloads],
        level=3,
    )
    (tmp_path / "cut.warc.zst").write_bytes(
        stream.getvalue() + zstandard.compress(VALID_RECORD[:-2]) + b"not a frame"
    )
    (tmp_path / "plain.warc.zst").write_bytes(zstandard.compress(VALID_RECORD) * 100)
    (tmp_path / "empty.warc.zst").touch()

    unsplit_rows = (
        read_archives(spark, str(tmp_path)).orderBy("archive", "offset").collect()
    )
    split_df = read_archives(spark, str(tmp_path), split_bytes=4000).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    split_rows = sorted(split_df.collect(), key=lambda row: (row.archive, row.offset))
    assert [row[:-1] for row in split_rows] == [tuple(row) for row in unsplit_rows]
    assert [row.payload for row in split_rows] == [
        *payloads,
        None,
        None,
        *[b"hello"] * 100,
    ]
    assert len({row.task for row in split_rows[:100]}) > 5


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "a"), (2, "u", "a"), (3, "u", "é"), (4, "u", "é")]
    records = round_trip_warc(spark, tmp_path, rows, min_revisit_bytes=2)
    assert sorted(record[:2] for record in records if record[1] == "revisit") == [
        ("4", "revisit")
    ]


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    spark, tmp_path
):
    assert round_trip_warc(spark, tmp_path / "new", []) == {}
    with pytest.raises(FileExistsError):
        round_trip_warc(spark, tmp_path / "new", [])

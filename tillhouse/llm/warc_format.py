"""Serialize and parse Zstandard-compressed WARC archives.

An archive may start with a skippable frame that holds an optionally compressed dictionary. After that, each
Zstandard frame is exactly one WARC record, so a record can be decoded from its offset and the dictionary alone.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers of Zstandard frames, and the one that WARC reserves for the dictionary.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_HEADER_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~\w-]+):[ \t]*([^\r\n]*)", re.ASCII)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
# Fields required in every record, with their validation patterns, and fields required only for some record types.
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"\d{1,18}", re.ASCII),
}
_MANDATORY_FIELDS_BY_TYPE = {
    **dict.fromkeys(
        ("request", "response", "resource", "conversion", "continuation"),
        ("warc-target-uri",),
    ),
    "revisit": ("warc-target-uri", "warc-profile"),
}

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20


class CorruptArchiveError(Exception):
    """Raised when a record or its framing is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record whose frame starts at byte ``offset``. ``error`` is set if decoding or validation failed."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def base32_digest(content: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting ``headers`` whose value is ``None``."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join([_VERSIONS[-1], *fields, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def write_archive(stream: BinaryIO, records: Iterable[bytes], level: int) -> None:
    """Compress ``records`` with a dictionary trained on the leading records, or without one if there are too few."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=16, level=level
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dictionary = zstandard.compress(dictionary.as_bytes())
        stream.write(
            struct.pack("<II", _DICTIONARY_MAGIC, len(compressed_dictionary))
            + compressed_dictionary
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for record in chain(samples, records):
        stream.write(compressor.compress(record))


def read_archive(
    stream: BinaryIO, max_record_bytes: int, start: int = 0, end: float = math.inf
) -> Iterator[Record]:
    """Yield the records whose frames start in the byte range ``[start, end)``. ``start`` must be a frame boundary.

    A corrupt record yields an error record and reading continues. If the framing or the dictionary is corrupt, a
    single error record covers the rest of the archive.
    """
    for offset, decode in _iter_frames(stream, max_record_bytes, start):
        if offset >= end:
            break
        yield decode()


def find_split_offsets(
    stream: BinaryIO, max_record_bytes: int, split_bytes: int
) -> list[int]:
    """Return 0 followed by record offsets at least ``split_bytes`` apart, without decoding any records."""
    starts = [0]
    for offset, _ in _iter_frames(stream, max_record_bytes):
        if offset - starts[-1] >= split_bytes:
            starts.append(offset)
    return starts


def _iter_frames(
    stream: BinaryIO, limit: int, start: int = 0
) -> Iterator[tuple[int, Callable[[], Record]]]:
    """Yield the offset and a decode function for each record from ``start`` on. The first frame is always read."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _FRAME_MAGIC:
                frame = _read_frame(stream, magic_bytes, limit)
                if offset >= start:
                    yield offset, partial(
                        _decode_record, offset, frame, decompressor, limit
                    )
                offset += len(frame)
            elif magic in _SKIPPABLE_MAGICS:
                size = int.from_bytes(_read_exactly(stream, 4), "little")
                _require(size <= limit, "oversized frame")
                content = _read_exactly(stream, size)
                if magic == _DICTIONARY_MAGIC:
                    _require(offset == 0, "dictionary after the first frame")
                    decompressor = _build_decompressor(content, limit)
                offset += 8 + size
            else:
                raise CorruptArchiveError("no Zstandard frame starts here")
            if offset < start:
                offset = stream.seek(start)
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield offset, partial(
            Record, offset, error=f"rest of archive unreadable: {error}"
        )


def _require(condition: object, message: str) -> None:
    if not condition:
        raise CorruptArchiveError(message)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    _require(len(content) == size, "the file ends inside a frame")
    return content


def _read_frame(stream: BinaryIO, magic_bytes: bytes, limit: int) -> bytes:
    """Read one frame using its block headers, so that corruption inside a block affects only this record."""
    frame = bytearray(magic_bytes + _read_exactly(stream, 1))
    frame += _read_exactly(
        stream, zstandard.frame_header_size(bytes(frame)) - len(frame)
    )
    is_last = False
    while not is_last:
        header = _read_exactly(stream, 3)
        bits = int.from_bytes(header, "little")
        is_last = bits & 1
        is_rle = bits >> 1 & 3 == 1
        size = bits >> 3
        frame += header + _read_exactly(stream, 1 if is_rle else size)
        _require(len(frame) <= limit, "oversized frame")
    has_checksum = frame[4] & 4
    return bytes(frame + _read_exactly(stream, 4 if has_checksum else 0))


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    _require(zstandard.frame_content_size(frame) <= limit, "oversized record")
    return decompressor.decompress(frame, max_output_size=limit)


def _build_decompressor(dictionary: bytes, limit: int) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == _FRAME_MAGIC:
        dictionary = _decompress(dictionary, zstandard.ZstdDecompressor(), limit)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decode_record(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor, limit: int
) -> Record:
    headers: dict[str, str] = {}
    try:
        raw_headers, separator, body = _decompress(
            frame, decompressor, limit
        ).partition(_BLANK_LINE)
        _require(separator, "the header does not end")
        headers = _parse_headers(raw_headers)
        length = int(headers["content-length"])
        _require(
            body[length:] == _BLANK_LINE, "Content-Length does not match the frame"
        )
        return Record(offset, headers, _extract_payload(headers, body[:length]))
    except (CorruptArchiveError, zstandard.ZstdError, UnicodeDecodeError) as error:
        return Record(offset, headers, error=str(error))


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse and validate header fields, keyed by lowercase name. Values of a repeated field are joined with commas."""
    version, *lines = _LINE_FOLD_PATTERN.sub(" ", raw_headers.decode()).split("\r\n")
    _require(version in _VERSIONS, "no WARC version line")
    headers: dict[str, str] = {}
    for line in lines:
        match = _HEADER_FIELD_PATTERN.fullmatch(line)
        _require(match, "malformed header line")
        name = match[1].lower()
        value = match[2].rstrip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _MANDATORY_FIELDS.items():
        _require(
            pattern.fullmatch(headers.get(name, "")), f"missing or malformed {name}"
        )
    for name in _MANDATORY_FIELDS_BY_TYPE.get(headers["warc-type"], ()):
        _require(headers.get(name), f"missing {name}")
    return headers


def _extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the block without its HTTP header, after verifying the applicable block and payload digests."""
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    is_complete = (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    for name, content in [("warc-block-digest", block)] + [
        ("warc-payload-digest", payload)
    ] * is_complete:
        algorithm, _, expected_digest = headers.get(name, "").lower().partition(":")
        if algorithm in ("md5", "sha1", "sha256", "sha512"):
            digest = hashlib.new(algorithm, content).digest()
            encoded_digests = (
                base64.b32encode(digest).decode().lower().rstrip("="),
                digest.hex(),
            )
            _require(
                expected_digest.rstrip("=") in encoded_digests, f"{name} does not match"
            )
    return payload

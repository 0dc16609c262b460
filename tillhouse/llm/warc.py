"""Read and write folders of ``.warc.zst`` archives. Executors stream the files, one record at a time."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse import files
from tillhouse.llm.arrays import Batches, map_partitions
from tillhouse.llm.warc_format import (
    Record,
    base32_digest,
    read_archive,
    serialize_record,
    find_split_offsets,
    write_archive,
)
from tillhouse.operators.lookup import lookup
from tillhouse.sources.parquet import without_wildcards
from tillhouse.workers import resolve_filesystem

# The WARC extension field for the page id, and the revisit profile for an identical payload.
PAGE_ID_FIELD = "Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_SPLITS_SCHEMA = pa.schema(
    {"archive": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_BUFFER_BYTES = 1 << 20
_BATCH_RECORDS = 1024


def read_archives(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    max_record_bytes: int = 1 << 30,
    split_bytes: int = 1 << 27,
) -> DataFrame:
    """Read the archives under ``folder`` as one row per record. If ``payloads`` is False, ``payload`` is null.

    ``headers`` is keyed by lowercase field name. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed
    from the stored payload. A record that is corrupt, or decompresses to more than ``max_record_bytes``, yields a row
    with an ``error`` and no payload. An empty file or folder yields no rows.

    An archive larger than ``split_bytes`` is decoded by several tasks. One task first scans its frame headers for
    split offsets, since a payload may contain bytes that look like the start of a frame.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.zst", recursiveFileLookup="true"
    )
    archives = reader.load(without_wildcards(folder)).select("path", "length")
    num_partitions = (
        archives.agg(F.sum(ceil(col("length") / split_bytes))).first()[0] or 1
    )
    splits = map_partitions(
        archives,
        _plan_splits,
        from_arrow_schema(_SPLITS_SCHEMA),
        limit=max_record_bytes,
        size=split_bytes,
    )
    rebalanced = splits.repartition(num_partitions)
    return map_partitions(
        rebalanced,
        _read,
        from_arrow_schema(_RECORDS_SCHEMA),
        payloads=payloads,
        limit=max_record_bytes,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the record it refers to, and add ``original_headers``.

    These columns are null if that record is not in ``records``. The input is scanned twice, so it should be persisted.
    """
    payload_cols = ("payload", "payload_bytes", "payload_digest")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).withColumn(
        "original_id", try_element_at("headers", lit("warc-refers-to"))
    )
    originals = records.where(~is_revisit & col("error").isNull()).dropDuplicates(
        ["record_id"]
    )
    originals = originals.selectExpr(
        "record_id AS original_id", "headers AS original_headers", *payload_cols
    )
    resolved = lookup(
        revisits.drop(*payload_cols), originals, "original_id", how="left"
    ).drop("original_id")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new folder; return the number of archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id, then URL, is written as a
    response and the others as revisits of it. A null id sorts last, null html is treated as empty and a null URL
    becomes ``about:blank``. Duplicate rows produce identical records. Other columns are ignored.

    Each task writes one archive under a temporary name and then renames it, so task retries are idempotent.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(folder)
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(nullif(url, ''), 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", unhex(sha2("payload", 256)))
    page_key = struct(col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    originals = (
        hashed_pages.groupBy("content")
        .agg(F.min(page_key).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = coalesce(
        (page_key != col("first")) & (F.length("payload") >= min_revisit_bytes),
        lit(False),
    )
    records = lookup(hashed_pages, originals, "content", how="left").select(
        "page_id",
        "url",
        "payload",
        "content",
        when(is_revisit, col("first")).alias("original"),
    )
    folder = files.qualify_path(spark, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    count = map_partitions(
        records, _write_partition, "path string", folder=folder, date=date, level=level
    ).count()
    files.create_text(spark, f"{folder}/_SUCCESS", "")
    return count


def _open_archive(archive: str) -> io.BufferedReader:
    filesystem, path = resolve_filesystem(archive)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _plan_splits(batches: Batches, limit: int, size: int) -> Iterator[pa.RecordBatch]:
    for archive, length in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        starts = [0]
        if length > size:
            with _open_archive(archive) as stream:
                starts = find_split_offsets(stream, limit, size)
        splits = [
            {"archive": archive, "start": start, "end": end}
            for start, end in pairwise([*starts, length])
        ]
        yield pa.RecordBatch.from_pylist(splits, _SPLITS_SCHEMA)


def _read(batches: Batches, payloads: bool, limit: int) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, start, end in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with _open_archive(archive) as stream:
            for record in read_archive(stream, limit, start, end):
                rows.append(_record_to_row(archive, record, payloads))
                buffered_bytes += len(rows[-1]["payload"] or b"")
                if buffered_bytes >= _BUFFER_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(archive: str, record: Record, with_payload: bool) -> dict:
    return {
        "archive": archive,
        "offset": record.offset,
        "record_id": record.headers.get("warc-record-id"),
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "headers": list(record.headers.items()),
        "payload": record.payload if with_payload else None,
        "payload_bytes": None if record.error else len(record.payload),
        "payload_digest": None if record.error else base32_digest(record.payload),
        "error": record.error,
    }


def _write_partition(
    batches: Batches, folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_page(page, date) for batch in batches for page in batch.to_pylist()
    )
    if first_record := next(records, None):
        filesystem, root = resolve_filesystem(folder)
        tmp_path = f"{root}/_{uuid.uuid4().hex}.tmp"
        path = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.zst"
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            write_archive(stream, chain([first_record], records), level)
        filesystem.move(tmp_path, path)
        yield pa.record_batch({"path": [path]})


def _serialize_page(page: dict, date: str) -> bytes:
    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['page_id'], row['url'], page['content'].hex()))).urn}>"

    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base32_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not original:
        return serialize_record(headers, http_header.encode() + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(headers | revisit_headers, http_header.encode())

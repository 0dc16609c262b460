"""Read a delivery from a folder. Files are hashed as streams and read in splits, so they can be any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from tillhouse import files
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import with_row_number
from tillhouse.scratch import materialize
from tillhouse.sources.csv_sheet import read_numbered_lines
from tillhouse.sources.deliveries import (
    OK,
    Delivery,
    parse_and_validate_lines,
    normalize_checksum,
    with_file_status,
)
from tillhouse.sources.parquet import without_wildcards
from tillhouse.workers import resolve_filesystem, prepare_workers

# A manifest line in `sha256sum` format: checksum, mode indicator and path.
_CHECKSUM_LINE_PATTERN = r"\A(\S+) [ *]?(?:.*/)?(.+)\z"
_CHUNK_BYTES = 8 << 20


def read_delivery(spark: SparkSession, folder: str, manifest_path: str) -> Delivery:
    """Verify the ``*.csv`` files in ``folder`` and those in the checksum manifest, assigning IDs in name order.

    A file listed with conflicting checksums never passes verification. Spark ignores files whose names start with
    a dot or an underscore, so these are treated as missing.
    """
    entry, folder = col("value"), files.qualify_path(spark, folder)
    manifest = (
        spark.read.text(manifest_path)
        .where(entry.rlike(_CHECKSUM_LINE_PATTERN))
        .select(
            regexp_extract(entry, _CHECKSUM_LINE_PATTERN, 2),
            normalize_checksum(regexp_extract(entry, _CHECKSUM_LINE_PATTERN, 1)),
        )
        .toDF("file_name", "sha256")
        .groupBy("file_name")
        .agg(
            when(F.min("sha256") == F.max("sha256"), F.min("sha256"))
            .otherwise("ambiguous")
            .alias("listed_sha256")
        )
    )
    file_names = [
        name
        for name in files.list_names(spark, folder)
        if name.endswith(".csv") and name[0] not in "._"
    ]
    prepare_workers(spark)
    file_metadata = materialize(
        spark.createDataFrame(
            pa.table({"file_name": pa.array(file_names, pa.string())})
        )
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(
            partial(_compute_file_checksums, folder),
            "file_name string, size_bytes long, actual_sha256 string",
        )
    )
    file_checks = with_file_status(
        with_row_number(
            manifest.join(file_metadata, "file_name", "full"), ["file_name"], "file_id"
        )
    )
    return Delivery(file_checks, partial(_read_verified_lines, folder, file_checks))


def _compute_file_checksums(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        digest, size_bytes = hashlib.sha256(), 0
        with filesystem.open_input_stream(f"{root}/{name}") as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                digest.update(chunk)
                size_bytes += len(chunk)
        yield pa.record_batch(
            {
                "file_name": [name],
                "size_bytes": [size_bytes],
                "actual_sha256": [digest.hexdigest()],
            }
        )


def _read_verified_lines(folder: str, verdicts: DataFrame) -> DataFrame:
    verified_files = verdicts.where(col("status") == OK).select(
        "file_id", "file_name", "size_bytes"
    )
    paths = [
        without_wildcards(f"{folder}/{row.file_name}")
        for row in verified_files.collect()
    ]
    lines, _ = read_numbered_lines(verdicts.sparkSession, paths)
    file_name = url_decode(
        replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    )
    lines_with_file_id = lookup(
        lines.where("has_header OR file_line = 1").withColumn("file_name", file_name),
        verified_files,
        "file_name",
    )
    empty_file_lines = verified_files.where("size_bytes = 0").selectExpr(
        "file_id", "1L AS line_seq", "'' AS text"
    )
    return parse_and_validate_lines(
        union_by_name(
            lines_with_file_id.selectExpr("file_id", "file_line AS line_seq", "text"),
            empty_file_lines,
        )
    )

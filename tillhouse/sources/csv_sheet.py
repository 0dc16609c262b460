"""Read large CSV files in parallel input splits while preserving line numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    when,
)

from tillhouse.errors import BatchRejectedError
from tillhouse.functions.csv_line import (
    has_expected_field_count,
    parse_fields,
    is_blank,
    is_header,
)
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import materialize
from tillhouse.tables import SOURCE_COLUMNS

# Line 1 of a sheet is its header.
FIRST_DATA_LINE = 2

_SPLIT_KEY = ["file_path", "file_block_start"]
_SPLIT_OFFSETS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "file_block_start": pa.int64(),
        "has_header": pa.bool_(),
        "to_file_line": pa.int64(),
        "earlier_lines": pa.int64(),
    }
)


def read_csv_sheet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the UTF-8 CSV files at ``paths``, in file name order, as a single sheet with one row per line.

    ``line_seq`` is the physical line number. It continues across files, skips headers after the first, and does
    not depend on how Spark splits the input. Fields are not trimmed, and empty fields become null. A non-blank line
    without exactly eight well-formed fields has null source columns and keeps its text in ``raw_text``.
    Raises ``BatchRejectedError`` if any file has an invalid header.
    """
    lines, bad_header_paths = read_numbered_lines(spark, paths, _parse_fields)
    if bad_header_paths:
        raise BatchRejectedError(
            f"{len(bad_header_paths)} files do not start with the header, such as {bad_header_paths[0]}."
        )
    line_seq = (col("earlier_lines") + col("file_line")).alias("line_seq")
    return lines.where(col("file_line") >= FIRST_DATA_LINE).select(
        line_seq, *SOURCE_COLUMNS, "raw_text"
    )


def _parse_fields(lines: DataFrame) -> DataFrame:
    """Replace ``text`` with the parsed source columns, keeping malformed lines in ``raw_text``."""
    text, fields = col("text"), col("fields")
    columns = {
        name: when(has_expected_field_count(fields), nullif(fields[i], lit("")))
        for i, name in enumerate(SOURCE_COLUMNS)
    }
    columns["raw_text"] = when(
        ~has_expected_field_count(fields) & ~is_blank(text), text
    )
    return (
        lines.withColumn("fields", parse_fields(text))
        .withColumns(columns)
        .drop("text", "fields")
    )


def read_numbered_lines(
    spark: SparkSession,
    paths: Sequence[str],
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> tuple[DataFrame, list[str]]:
    """Return the numbered lines of all files, and the paths of files that do not start with the expected header.

    Lines end in LF or CRLF. Each row has ``text``, ``file_path``, a 1-based ``file_line``, the file's
    ``has_header`` flag, and ``earlier_lines``, the number of data lines in preceding files.

    Line numbers are the position within a split plus the line count of preceding splits. The scan is materialized
    because recomputing it after a cluster resize would produce different splits. ``parse`` can replace ``text`` with
    other columns before materialization, so they are computed only once and compress better than raw lines.
    """
    raw_lines = spark.read.text(list(paths), lineSep="\n").select(
        regexp_replace("value", r"\r\z", "").alias("text"),
        *(f"_metadata.{name}" for name in _SPLIT_KEY),
        monotonically_increasing_id().alias("position"),
    )
    lines = materialize(
        parse(raw_lines.withColumn("is_header", is_header(col("text"))))
    )
    offsets = _compute_split_offsets(lines)
    offsets_df = spark.createDataFrame(
        pa.Table.from_pylist(offsets, _SPLIT_OFFSETS_SCHEMA)
    )
    lines_with_offsets = lookup(lines.drop("is_header"), offsets_df, *_SPLIT_KEY)
    bad_header_paths = sorted(
        {split["file_path"] for split in offsets if not split["has_header"]}
    )
    return (
        lines_with_offsets.withColumn(
            "file_line", col("position") + col("to_file_line")
        ),
        bad_header_paths,
    )


def _compute_split_offsets(lines: DataFrame) -> list[dict]:
    """Compute the line number offsets for each input split.

    Collecting one row per split to the driver is safe, as the result is smaller than Spark's own scan plan.
    """
    first_header_position = F.min(when(col("is_header"), col("position")))
    split_stats = lines.groupBy(*_SPLIT_KEY).agg(
        count("*"),
        F.min("position"),
        first_header_position.eqNullSafe(F.min("position")),
    )
    offsets, earlier_lines = [], 0
    for path, rows in groupby(
        sorted(split_stats.collect()), key=lambda row: row.file_path
    ):
        splits, file_line_count = list(rows), 0
        for _, block_start, split_line_count, first_position, _ in splits:
            values = (
                path,
                block_start,
                splits[0][-1],
                file_line_count + 1 - first_position,
                earlier_lines,
            )
            offsets.append(dict(zip(_SPLIT_OFFSETS_SCHEMA.names, values, strict=True)))
            file_line_count += split_line_count
        earlier_lines += file_line_count - 1
    return offsets

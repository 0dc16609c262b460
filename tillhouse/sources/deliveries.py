"""Verify delivered CSV files against the sender's checksum manifest and strictly parse each line.

The ``stored`` argument is a DataFrame with one row per file: ``file_id``, ``file_name``, ``listed_sha256`` and
``content``, which is null if the file was not received. For files in a folder, see ``inbox``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    octet_length,
    posexplode,
    replace,
    sha2,
    shiftright,
    split,
    substring_index,
    translate,
    when,
)

from tillhouse.functions.cells import clean
from tillhouse.functions.csv_line import (
    has_expected_field_count,
    parse_fields,
    is_blank,
    is_header,
)
from tillhouse.tables import SOURCE_COLUMNS

# Statuses for checksum, header and line validation.
OK = "OK"
MISSING = "MISSING"
UNLISTED = "UNLISTED"
MISMATCH = "MISMATCH"
BAD_HEADER = "BAD_HEADER"
MALFORMED = "MALFORMED"

# Each file is repartitioned in blocks of 2 ** 8 consecutive lines.
_RUN_BITS = 8


class Delivery(NamedTuple):
    """Per-file validation results, and a callable that returns the parsed and validated lines of the OK files."""

    files: DataFrame
    cleared_lines: Callable[[], DataFrame]


def stored_delivery(stored: DataFrame) -> Delivery:
    return Delivery(
        verify_files(stored).drop("content"),
        lambda: read_file_lines(filter_verified_files(stored)),
    )


def verify_files(stored: DataFrame) -> DataFrame:
    """Add each file's ``size_bytes``, ``actual_sha256`` and ``status``."""
    metadata_columns = {
        "size_bytes": octet_length("content").cast("bigint"),
        "actual_sha256": sha2("content", 256),
    }
    return with_file_status(stored.withColumns(metadata_columns))


def with_file_status(file_metadata: DataFrame) -> DataFrame:
    """Add the ``status`` of each file: OK, MISSING, UNLISTED or MISMATCH."""
    status = (
        when(col("size_bytes").isNull(), MISSING)
        .when(col("listed_sha256").isNull(), UNLISTED)
        .when(normalize_checksum(col("listed_sha256")) == col("actual_sha256"), OK)
        .otherwise(MISMATCH)
    )
    return file_metadata.withColumn("status", status)


def filter_verified_files(stored: DataFrame) -> DataFrame:
    """Return the files whose checksum matches the manifest and that can therefore be loaded."""
    return verify_files(stored).where(col("status") == OK).select(*stored.columns)


def read_file_lines(stored: DataFrame) -> DataFrame:
    """Split the received files into lines and apply ``parse_and_validate_lines``."""
    return parse_and_validate_lines(_read_physical_lines(stored))


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's ``text`` into ``status``, the source columns and ``raw_text``.

    ``lines`` must also have ``file_id`` and the physical line number ``line_seq``. A line with eight fields is OK
    and its values are cleaned. Any other line is MALFORMED and keeps its raw text instead. A file that does not
    start with the exact header yields only its first line, as BAD_HEADER. Blank lines are dropped without
    renumbering the rest.
    """
    is_data_line = col("line_seq") > 1
    validated_lines = (
        lines.where(
            when(is_data_line, ~is_blank(col("text"))).otherwise(
                ~is_header(col("text"))
            )
        )
        .withColumn("fields", when(is_data_line, parse_fields(col("text"))))
        .withColumn(
            "status",
            when(~is_data_line, BAD_HEADER)
            .when(has_expected_field_count(col("fields")), OK)
            .otherwise(MALFORMED),
        )
    )
    is_ok = col("status") == OK
    return validated_lines.select(
        "file_id",
        "line_seq",
        "status",
        *(
            clean(when(is_ok, get("fields", index))).alias(column)
            for index, column in enumerate(SOURCE_COLUMNS)
        ),
        when(~is_ok, col("text")).alias("raw_text"),
    )


def _read_physical_lines(stored: DataFrame) -> DataFrame:
    """Explode file contents into numbered ``text`` lines, keeping only the first line if the header is invalid.

    Lines are repartitioned before parsing so that a large file is not processed by a single task.
    """
    text = col("text")
    return (
        stored.where(col("content").isNotNull())
        .withColumn("content", replace("content", lit("\r\n"), lit("\n")))
        .withColumn("text", substring_index("content", "\n", 1))
        .select(
            "file_id",
            posexplode(
                split(when(is_header(text), col("content")).otherwise(text), "\n")
            ),
        )
        .select(
            "file_id",
            (col("pos") + 1).cast("bigint").alias("line_seq"),
            col("col").alias("text"),
        )
        .repartition("file_id", shiftright("line_seq", _RUN_BITS))
    )


def normalize_checksum(checksum: Column) -> Column:
    return translate(checksum, "ABCDEF", "abcdef")

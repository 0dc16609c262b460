"""Ingest a delivery into the warehouse, staging valid lines and recording rejections with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.errors import BatchRejectedError
from tillhouse.operators.numbering import with_row_number
from tillhouse.sources.csv_sheet import FIRST_DATA_LINE
from tillhouse.sources.deliveries import OK, Delivery
from tillhouse.sources.sheets import Source
from tillhouse.tables import SOURCE_STRING_COLUMNS, Table
from tillhouse.warehouse.store import Warehouse

_FILE_LINE_COLUMNS = {"file_id": "bigint", "line_seq": "bigint", "status": "string"}

FILE_CHECKS = Table(
    "file_checks",
    {
        "file_id": "bigint",
        "file_name": "string",
        "size_bytes": "bigint",
        "actual_sha256": "string",
        "status": "string",
    },
    key=("file_id",),
)
STAGED_FILE_LINES = Table(
    "staged_file_lines",
    {**_FILE_LINE_COLUMNS, **SOURCE_STRING_COLUMNS},
    key=("file_id", "line_seq"),
)
REJECTED_FILE_LINES = Table(
    "refused_file_lines",
    {**_FILE_LINE_COLUMNS, "raw_text": "string"},
    key=("file_id", "line_seq"),
)
DELIVERED_SHEET = Table(
    "delivered_sheet",
    {
        "line_seq": "bigint",
        "file_id": "bigint",
        "file_line": "bigint",
        **SOURCE_STRING_COLUMNS,
    },
    key=("line_seq",),
)


class DeliveryValidationError(BatchRejectedError):
    """Raised when a delivery is empty or has files that fail verification.

    ``refused`` holds the ``file_name``, ``status``, ``listed_sha256`` and ``actual_sha256`` of each invalid file.
    """

    def __init__(self, message: str, invalid_files: DataFrame) -> None:
        super().__init__(message)
        self.refused = invalid_files


def validate_delivery(file_checks: DataFrame) -> None:
    """Raise ``DeliveryValidationError`` if there are no files or any file's status is not OK."""
    is_invalid = col("status") != OK
    file_count, invalid_count = file_checks.agg(
        count("*"), count_if(is_invalid)
    ).first()
    if invalid_count or not file_count:
        message = (
            f"{invalid_count} of {file_count} files are missing, unlisted or changed."
            if file_count
            else "There are no files."
        )
        invalid_files = file_checks.where(is_invalid).select(
            "file_name", "status", "listed_sha256", "actual_sha256"
        )
        raise DeliveryValidationError(message, invalid_files.orderBy("file_name"))


def record_file_checks(warehouse: Warehouse, file_checks: DataFrame) -> None:
    """Overwrite the file checks table with this delivery's validation results."""
    warehouse.replace(FILE_CHECKS, file_checks)


def stage_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Split ``lines`` by validation status and overwrite the staged and rejected file line tables."""
    lines = lines.withColumn(
        "outcome", when(col("status") == OK, "staged").otherwise("refused")
    )
    staged, rejected = warehouse.write_apart(
        STAGED_FILE_LINES, lines, ("staged", "refused")
    )
    warehouse.commit(replace={STAGED_FILE_LINES: staged, REJECTED_FILE_LINES: rejected})


def assemble_sheet(warehouse: Warehouse, delivery: Delivery) -> Source:
    """Combine the valid lines of all checksum-verified files into one sheet, ready for loading.

    Rows are numbered in file and line order and keep ``file_id`` and ``file_line`` for lineage. Rejected lines
    stay in the warehouse until the next delivery.
    """
    stage_files(warehouse, delivery.cleared_lines())
    lines = warehouse.read(STAGED_FILE_LINES).withColumnRenamed("line_seq", "file_line")
    numbered_lines = with_row_number(lines, ["file_id", "file_line"], "place")
    warehouse.replace(
        DELIVERED_SHEET,
        numbered_lines.withColumn("line_seq", col("place") + FIRST_DATA_LINE - 1),
    )
    return Source(*warehouse.paths(DELIVERED_SHEET))

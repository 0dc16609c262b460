"""Entry points for verifying and reading the delivered files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import read_table, create_trial_warehouse
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.deliveries import read_file_lines, verify_files
from tillhouse.sources.intake import (
    FILE_CHECKS,
    REJECTED_FILE_LINES,
    STAGED_FILE_LINES,
    stage_files,
)
from tillhouse.tables import SOURCE_FILES


def verify_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each delivered file's SHA-256 checksum against the sender's manifest."""
    return verify_files(read_table(spark, data_dir, SOURCE_FILES)).select(
        *FILE_CHECKS.columns
    )


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all delivered CSV files and return both valid lines and rejected ones (bad header or malformed)."""
    warehouse = create_trial_warehouse(spark, data_dir)
    stage_files(warehouse, read_file_lines(read_table(spark, data_dir, SOURCE_FILES)))
    return union_by_name(
        warehouse.read(STAGED_FILE_LINES), warehouse.read(REJECTED_FILE_LINES)
    ).drop("raw_text")

"""Data access for named queries, from a warehouse or a folder of ``<table name>.parquet`` exports.

Queries treat the data folder as read-only. Any writes go to a trial warehouse on shared scratch storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality.staging import staged_lines
from tillhouse.session import create_scratch_folder
from tillhouse.sources.parquet import read_paths
from tillhouse.sources.sheets import Source
from tillhouse.tables import SHEET, STAGING, WAREHOUSE_TABLES, WORKBOOK, Table
from tillhouse.warehouse.run_log import Run
from tillhouse.warehouse.store import Warehouse

# Default runs for trials. Fixed batch IDs and timestamps make the results reproducible.
TRIAL_RUN = Run("run-1", datetime(2025, 3, 1, 3))
SECOND_TRIAL_RUN = Run("run-2", datetime(2025, 3, 1, 4))


def get_export_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def resolve_table_paths(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, list[str]]:
    """Return the storage paths for each table. Warehouse tables all resolve to the same snapshot."""
    warehouse = (
        Warehouse(spark, data_dir) if Warehouse.exists(spark, data_dir) else None
    )
    return {
        table: (
            warehouse.paths(table)
            if warehouse and table in WAREHOUSE_TABLES
            else [get_export_path(data_dir, table)]
        )
        for table in tables
    }


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [
        read_paths(spark, paths, table)
        for table, paths in resolve_table_paths(spark, data_dir, *tables).items()
    ]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def get_text_source(spark: SparkSession, data_dir: str) -> Source:
    """Return the text sheet source. For a warehouse, this is the staging table, a copy of the last ingested sheet."""
    staging_paths = (
        Warehouse(spark, data_dir).paths(STAGING)
        if Warehouse.exists(spark, data_dir)
        else []
    )
    return Source(staging_paths or get_export_path(data_dir, SHEET))


def get_typed_source(data_dir: str) -> Source:
    return Source(get_export_path(data_dir, WORKBOOK), "typed")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text sheet and apply the staging transformations without writing the result."""
    return staged_lines(
        read_paths(spark, get_text_source(spark, data_dir).paths, SHEET)
    )


def create_trial_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse that references ``tables`` in the data folder without copying them."""
    return Warehouse.create(
        spark,
        create_scratch_folder(spark, "warehouse"),
        resolve_table_paths(spark, data_dir, *tables),
    )

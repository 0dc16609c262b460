"""Entry points that backfill each stream from a data folder into a trial warehouse, stopping once caught up.

Pass a streaming DataFrame as ``rows`` to use it instead of the folder's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import TRIAL_RUN, resolve_table_paths, create_trial_warehouse
from tillhouse.streaming import totals
from tillhouse.streaming.file_intake import FILE_LOG, take_in_files
from tillhouse.streaming.increments import read_backfill_stream
from tillhouse.tables import (
    CALENDAR,
    COUNTRY,
    DIMENSIONS,
    FACT,
    NATURAL_KEY,
    SHEET,
    SOURCE_FILES,
    WORK,
    Table,
)
from tillhouse.warehouse.run_log import Run


def _resolve_input_stream(
    spark: SparkSession, data_dir: str, table: Table, rows: DataFrame | None
) -> DataFrame:
    return (
        read_backfill_stream(
            spark, resolve_table_paths(spark, data_dir, table)[table], table
        )
        if rows is None
        else rows
    )


def stream_file_intake(
    spark: SparkSession, data_dir: str, rows: DataFrame | None = None
) -> DataFrame:
    """Ingest files as they arrive: verify the checksum, parse, validate and log one result per file."""
    warehouse = create_trial_warehouse(spark, data_dir)
    take_in_files(
        _resolve_input_stream(spark, data_dir, SOURCE_FILES, rows), warehouse
    ).awaitTermination()
    return warehouse.read(FILE_LOG)


def stream_line_quality(
    spark: SparkSession,
    data_dir: str,
    rows: DataFrame | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count valid and rejected lines per month as sheet rows arrive, detecting duplicates across micro-batches."""
    warehouse = create_trial_warehouse(spark, data_dir)
    rows = _resolve_input_stream(spark, data_dir, SHEET, rows)
    totals.count_line_quality(
        rows, warehouse, state_partitions=state_partitions
    ).awaitTermination()
    return warehouse.read(totals.LINE_QUALITY)


def stream_daily_country_revenue(
    spark: SparkSession,
    data_dir: str,
    rows: DataFrame | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Clean and deduplicate sheet rows as they arrive, and aggregate their revenue by day and country."""
    warehouse = create_trial_warehouse(spark, data_dir)
    rows = _resolve_input_stream(spark, data_dir, SHEET, rows)
    totals.sum_daily_revenue(
        rows, warehouse, state_partitions=state_partitions
    ).awaitTermination()
    return warehouse.read(totals.DAILY_REVENUE)


def stream_monthly_indicators(
    spark: SparkSession,
    data_dir: str,
    rows: DataFrame | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update the monthly report as fact rows arrive, with exact invoice counts and late rows included."""
    warehouse = create_trial_warehouse(spark, data_dir)
    rows = _resolve_input_stream(spark, data_dir, FACT, rows)
    totals.sum_monthly_indicators(
        rows, warehouse, state_partitions=state_partitions
    ).awaitTermination()
    return warehouse.read(totals.MONTHLY_INDICATORS).drop("total_invoices")

"""Standalone jobs that run each staging and data quality step against a data directory."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.datasets import (
    TRIAL_RUN,
    read_staged,
    get_text_source,
    create_trial_warehouse,
    get_typed_source,
)
from tillhouse.functions.cells import marks_cancellation
from tillhouse.operators.frames import union_by_name, filter_without_pushdown
from tillhouse.quality import profile, repeats
from tillhouse.quality.rules import (
    CONVERSIONS,
    with_typed_values,
    failed_cells,
    validate_lines,
    typed,
)
from tillhouse.quality.staging import stage, staged_lines
from tillhouse.quality.treatment import validate_and_write_batch, unstorable_cells
from tillhouse.session import checkpoint_dataframe
from tillhouse.sources.parquet import read_paths
from tillhouse.sources.sheets import Source
from tillhouse.tables import QUARANTINE, STAGING, WORK
from tillhouse.warehouse.quarantine import write_rejects
from tillhouse.warehouse.run_log import Run, upsert_run_log


def _staging_table(
    spark: SparkSession, data_dir: str, source: Source, run: Run
) -> DataFrame:
    warehouse = create_trial_warehouse(spark, data_dir)
    upsert_run_log(
        warehouse, run, rows_source=stage(warehouse, source.read(spark), run)
    )
    return warehouse.read(STAGING).drop("staged_at")


def stage_sheet(spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN) -> DataFrame:
    """Stage the text sheet with trimmed values, a row hash and the batch id, without type conversion."""
    return _staging_table(spark, data_dir, get_text_source(spark, data_dir), run)


def stage_workbook(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Stage the typed sheet as canonical strings, so that equal values always produce the same row hash."""
    return _staging_table(spark, data_dir, get_typed_source(data_dir), run)


def parse_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse quantity, timestamp, price and customer id, listing the columns that fail instead of raising."""
    typed_cols = (typed(col_name).alias(col_name) for col_name in CONVERSIONS)
    return with_typed_values(read_staged(spark, data_dir)).select(
        "line_seq", *typed_cols, failed_cells().alias("failed_cells")
    )


def classify_lines(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Write valid and rejected lines separately, and return each line's rejection reason (null if valid)."""
    batch = validate_and_write_batch(
        create_trial_warehouse(spark, data_dir), read_staged(spark, data_dir), run
    )
    approved = read_paths(spark, batch.work_paths, WORK).select(
        "line_seq", "invoice_no"
    )
    return union_by_name(approved, batch.rejected, batch.unstorable).select(
        "line_seq",
        marks_cancellation(col("invoice_no")).alias("is_cancellation"),
        "reason",
    )


def build_work_table(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Write the work table: the typed, deduplicated, approved lines with defaults and their exact amount."""
    warehouse = create_trial_warehouse(spark, data_dir)
    batch = validate_and_write_batch(warehouse, read_staged(spark, data_dir), run)
    if batch.unstorable_count:
        warnings.warn(
            f"{batch.unstorable_count} valid lines do not fit the work table.",
            stacklevel=2,
        )
    warehouse.commit(replace={WORK: batch.work_paths})
    return warehouse.read(WORK).drop("treated_at")


def append_quarantine(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Append the sheet's rejected lines, with their source text and reason, to the existing quarantine table."""
    warehouse = create_trial_warehouse(spark, data_dir, QUARANTINE)
    validated = validate_lines(read_staged(spark, data_dir))
    rejected = checkpoint_dataframe(
        filter_without_pushdown(validated, col("reason").isNotNull())
    )
    warehouse.commit(append={QUARANTINE: [write_rejects(warehouse, rejected, run)]})
    return warehouse.read(QUARANTINE)


def unstorable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose a failed load of the typed sheet by listing valid lines that violate work table constraints."""
    return unstorable_cells(staged_lines(get_typed_source(data_dir).read(spark)))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sheet before loading: nulls, cancellations, invalid numbers, duplicates and date range."""
    return profile.profile(read_staged(spark, data_dir))


def quality_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line counts before and after each quality rule, and how much the rules overlap."""
    return profile.waterfall(read_staged(spark, data_dir))


def approx_source_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's cardinality in one scan, to size dimensions and detect a wrong input file."""
    return profile.cardinalities(read_staged(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every line rejected as a duplicate to its retained first occurrence."""
    return repeats.find_duplicate_lines(read_staged(spark, data_dir))


def hash_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check deduplication by comparing the duplicate count by row hash with the duplicates rejected."""
    return repeats.checksum_cross_check(read_staged(spark, data_dir))


def top_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheet's ten most frequently duplicated records for manual review."""
    return repeats.most_frequent_checksums(read_staged(spark, data_dir))

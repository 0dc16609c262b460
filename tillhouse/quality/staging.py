"""Stage a cleaned copy of the sheet as strings, so that no data is lost to type conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from tillhouse.functions.cells import clean, has_content, row_hash
from tillhouse.operators.frames import spread, filter_without_pushdown
from tillhouse.sources.parquet import read_paths
from tillhouse.tables import SOURCE_COLUMNS, MALFORMED_LINES, STAGING
from tillhouse.warehouse.run_log import Run
from tillhouse.warehouse.store import Warehouse

# Repartition small sheets across cores in blocks of 2 ** 8 lines, which keeps most invoices in a single partition.
_RUN_BITS = 8


def staged_lines(sheet: DataFrame) -> DataFrame:
    """Drop fully blank rows and return ``line_seq`` with the cleaned source columns."""
    return sheet.where(has_content()).select(
        "line_seq",
        *(clean(col(col_name)).alias(col_name) for col_name in SOURCE_COLUMNS),
    )


def with_batch_metadata(
    lines: DataFrame, batch_id: str, staged_at: Column
) -> DataFrame:
    """Add the staging table's ``batch_id``, ``row_hash`` and ``staged_at`` columns."""
    return lines.withColumns(
        {"batch_id": lit(batch_id), "row_hash": row_hash(), "staged_at": staged_at}
    )


def stage(warehouse: Warehouse, sheet: DataFrame, run: Run) -> int:
    """Overwrite the staging table with ``sheet`` and return the line count observed during the write."""
    observation = Observation()
    lines = staged_lines(spread(sheet, shiftright("line_seq", _RUN_BITS)))
    staged = with_batch_metadata(lines, run.batch_id, run.now()).observe(
        observation, F.count("*").alias("lines")
    )
    warehouse.replace(STAGING, staged)
    return observation.get["lines"]


def store_malformed_lines(warehouse: Warehouse, sheet: DataFrame, run: Run) -> int:
    """Store the lines that arrived as unparsed ``raw_text`` and return their count.

    Lines from earlier runs are preserved, except those with the same batch id, which are replaced.
    """
    existing = warehouse.read(MALFORMED_LINES)
    if warehouse.paths(MALFORMED_LINES) and not existing.where(run.owns()).isEmpty():
        warehouse.replace(MALFORMED_LINES, existing.where(~run.owns()))
    if "raw_text" not in sheet.columns:
        return 0
    malformed = filter_without_pushdown(
        sheet.select("line_seq", "raw_text"), col("raw_text").isNotNull()
    )
    path = warehouse.write(
        MALFORMED_LINES, malformed.withColumn("batch_id", lit(run.batch_id))
    )
    if count := read_paths(warehouse.spark, [path], MALFORMED_LINES).count():
        warehouse.commit(append={MALFORMED_LINES: [path]})
    return count

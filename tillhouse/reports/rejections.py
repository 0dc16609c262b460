"""Reports on the quarantine table. A row rejected for two reasons is counted under both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct

from tillhouse.functions.money import ratio
from tillhouse.operators.numbering import top_n_per_group
from tillhouse.reports.runs import latest_run_value
from tillhouse.tables import SOURCE_COLUMNS


def count_rejections(quarantine: DataFrame, *group_keys: str) -> DataFrame:
    """Count quarantined rows by ``group_keys`` into a ``rejected`` column."""
    return quarantine.groupBy(*group_keys).agg(count("*").alias("rejected"))


def get_latest_rejection_rates(quarantine: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the latest successful run's rejections by reason, as a percentage of its source rows (null if none)."""
    counts = count_rejections(
        quarantine.where(col("batch_id") == latest_run_value(run_log)), "reason"
    )
    return counts.withColumn(
        "source_pct",
        ratio(col("rejected") * 100, latest_run_value(run_log, "rows_source")),
    )


def get_latest_rejection_examples(
    quarantine: DataFrame, run_log: DataFrame, limit: int = 7
) -> DataFrame:
    """Return the source values of the first ``limit`` rejected rows per reason in the latest successful run."""
    latest_rejections = quarantine.where(col("batch_id") == latest_run_value(run_log))
    examples = top_n_per_group(
        latest_rejections, ["reason"], ["line_seq"], limit, "place"
    )
    return examples.select(
        "reason",
        "line_seq",
        *(column for column in SOURCE_COLUMNS if column != "invoice_date"),
    )


def find_recurring_rejections(quarantine: DataFrame, run_log: DataFrame) -> DataFrame:
    """Find rows rejected for the same reason in multiple runs, flagging those in the latest successful run."""
    in_latest_run = col("batch_id").eqNullSafe(latest_run_value(run_log))
    return (
        quarantine.withColumn("in_latest_run", in_latest_run)
        .groupBy("line_seq", "invoice_no", "stock_code", "reason")
        .agg(
            count_distinct("batch_id").alias("batches"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
            bool_or("in_latest_run").alias("in_latest_run"),
        )
        .where(col("batches") > 1)
    )

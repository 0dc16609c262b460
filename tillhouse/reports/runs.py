"""Run log reports and summary metrics for the latest successful run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, lag

from tillhouse.functions.money import average
from tillhouse.operators.frames import explode_rows, combine_summaries
from tillhouse.reports.sales import overall
from tillhouse.tables import BAD_PRICE, BAD_QUANTITY, DUPLICATE, SUCCESS

# Common type for counts, monetary amounts and percentages, which share one column.
METRIC_VALUE = "decimal(24,4)"

# Metric units as displayed on the dashboard.
LINES = "linhas"
PERCENT = "percentual"
UNITS = "unidades"
POUNDS = "GBP"
POUNDS_PER_INVOICE = "GBP por invoice"

# (column, label, unit) for each metric, in display order.
_METRICS = (
    ("rows_source", "Lines in the source", LINES),
    ("rows_staged", "Lines staged", LINES),
    ("guest_lines", "Source lines without a customer", LINES),
    ("duplicate_rejects", "Duplicates removed", LINES),
    ("quantity_rejects", "Rejected for their quantity", LINES),
    ("price_rejects", "Rejected for their price", LINES),
    ("rows_rejected", "Rejected in all", LINES),
    ("rejected_pct", "Share of the source rejected", PERCENT),
    ("fact_rows", "Facts stored", LINES),
    ("cancellation_lines", "Cancellations among the facts", LINES),
    ("units_sold", "Units sold", UNITS),
    ("gross_revenue", "Gross revenue", POUNDS),
    ("cancelled_value", "Cancelled value", POUNDS),
    ("net_revenue", "Net revenue", POUNDS),
    ("average_ticket", "Average ticket", POUNDS_PER_INVOICE),
    ("cancellation_rate_pct", "Cancellation rate", PERCENT),
)


def get_latest_successful_runs(run_log: DataFrame, limit: int = 1) -> DataFrame:
    """Return the latest ``limit`` successful runs by start time, breaking ties by highest batch ID."""
    return (
        run_log.where(col("status") == SUCCESS)
        .orderBy(desc("started_at"), desc("batch_id"))
        .limit(limit)
    )


def latest_run_value(run_log: DataFrame, column: str = "batch_id") -> Column:
    """Return ``column`` of the latest successful run as a scalar subquery, which is null if no run has succeeded.

    Filters on this value are pushed down to the scan.
    """
    return get_latest_successful_runs(run_log).select(column).scalar()


def get_latest_run_deltas(run_log: DataFrame, limit: int = 2) -> DataFrame:
    """Return the latest successful runs, each with its change in fact row count since the previous successful run."""
    previous_row_count = lag("rows_fact").over(Window.orderBy("started_at", "batch_id"))
    runs_with_previous = get_latest_successful_runs(run_log, limit + 1).withColumn(
        "previous_rows_fact", previous_row_count
    )
    difference = col("rows_fact") - col("previous_rows_fact")
    return get_latest_successful_runs(runs_with_previous, limit).select(
        "batch_id",
        "started_at",
        "rows_fact",
        "previous_rows_fact",
        difference.alias("difference"),
    )


def build_run_metrics(
    run_log: DataFrame, staged: DataFrame, quarantine: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return sixteen labelled metrics numbered in steps of ten, or no rows if no run has succeeded.

    Load metrics describe the latest successful run, and ``staged`` must hold that run's staged rows. Sales
    metrics cover the whole fact table. Each table is scanned once.
    """
    rejection_counts = quarantine.where(
        col("batch_id") == latest_run_value(run_log)
    ).agg(
        count_if(col("reason") == DUPLICATE).alias("duplicate_rejects"),
        count_if(col("reason") == BAD_QUANTITY).alias("quantity_rejects"),
        count_if(col("reason") == BAD_PRICE).alias("price_rejects"),
    )
    guest_counts = staged.agg(
        count_if(col("customer_id").isNull()).alias("guest_lines")
    )
    summary = (
        combine_summaries(
            get_latest_successful_runs(run_log),
            guest_counts,
            rejection_counts,
            overall(fact),
        )
        .where(col("batch_id").isNotNull())
        .withColumn(
            "rejected_pct", average(col("rows_rejected") * 100, col("rows_source"))
        )
    )
    metrics = [
        (10 * position, label, col(column).cast(METRIC_VALUE), unit)
        for position, (column, label, unit) in enumerate(_METRICS, start=1)
    ]
    return summary.select(
        explode_rows(["metric_no", "metric", "value", "unit"], metrics)
    )

"""Persisted summary metrics for each batch, aggregated from the fact table by batch ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.money import average
from tillhouse.operators.upsert import upsert
from tillhouse.reports.measures import indicators
from tillhouse.tables import BATCH_SUMMARY, FACT
from tillhouse.warehouse.store import Warehouse


def compute_batch_summaries(fact_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return one row of metrics per ``batch_id`` in ``batches_df``, with zeros for batches that have no fact rows.

    Unlike in the reports, ``net_revenue`` is the signed sum of the amounts. The two differ when a cancellation
    has a positive amount.
    """
    metrics_df = indicators(fact_df, "batch_id").withColumns(
        {
            "net_revenue": col("amount_sum"),
            "average_ticket": average(col("amount_sum"), col("sale_invoices")),
        }
    )
    metric_columns = [
        name
        for name in BATCH_SUMMARY.columns
        if name not in ("batch_id", "calculated_at")
    ]
    return (
        batches_df.select("batch_id")
        .join(metrics_df, "batch_id", "left")
        .select(
            "batch_id", *(coalesce(name, lit(0)).alias(name) for name in metric_columns)
        )
    )


def write_summaries(
    warehouse: Warehouse,
    batches_df: DataFrame,
    now: Column,
    fact_filter: Column | str = "true",
) -> str:
    """Write the summary table with the summaries for ``batches_df`` upserted, and return the path to commit.

    ``fact_filter`` must match every fact row in those batches; it lets the scan skip the files of other batches.
    """
    df = compute_batch_summaries(
        warehouse.read(FACT).where(fact_filter), batches_df
    ).withColumn("calculated_at", now)
    return warehouse.write(
        BATCH_SUMMARY, upsert(warehouse.read(BATCH_SUMMARY), df, BATCH_SUMMARY, now)
    )

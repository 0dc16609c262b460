"""Exact reconciliation and precision checks for stored revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from tillhouse.functions.money import total
from tillhouse.reports.measures import totals
from tillhouse.reports.sales import with_month_start
from tillhouse.tables import MONEY


def reconcile_monthly_revenue(lines_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Compare monthly line counts and revenue between a sheet's work lines and the fact table."""

    def aggregate_by_month(df: DataFrame, side: str) -> DataFrame:
        return totals(with_month_start(df), "month_start").selectExpr(
            "month_start",
            f"fact_rows AS {side}_lines",
            f"gross_revenue AS {side}_gross",
            f"net_revenue AS {side}_net",
        )

    measure_columns = [
        f"{side}_{measure}"
        for measure in ("lines", "gross", "net")
        for side in ("sheet", "fact")
    ]
    return (
        aggregate_by_month(lines_df, "sheet")
        .join(aggregate_by_month(fact_df, "fact"), "month_start", "full")
        .select(
            "month_start",
            *(coalesce(name, lit(0)).alias(name) for name in measure_columns),
        )
        .withColumns(
            {
                "net_difference": (col("sheet_net") - col("fact_net")).cast(MONEY),
                "agrees": expr(
                    "sheet_lines = fact_lines AND sheet_gross = fact_gross AND sheet_net = fact_net"
                ),
            }
        )
    )


def measure_amount_errors(fact_df: DataFrame) -> DataFrame:
    """Measure each batch's revenue error caused by rounded amounts and cancellations with positive amounts."""
    exact_amount = col("quantity") * col("unit_price")
    batch_totals_df = totals(
        fact_df,
        "batch_id",
        wrong_amounts=count_if(col("amount") != exact_amount),
        largest_error=F.max(F.abs(col("amount") - exact_amount)).cast(MONEY),
        exact_gross=total(when(~col("is_cancellation"), exact_amount)).cast(MONEY),
        positive_cancellations=count_if(col("is_cancellation") & (col("amount") > 0)),
    )
    return batch_totals_df.select(
        "batch_id",
        "fact_rows",
        "wrong_amounts",
        "largest_error",
        col("gross_revenue").alias("stored_gross"),
        "exact_gross",
        (col("gross_revenue") - col("exact_gross")).cast(MONEY).alias("gross_error"),
        "positive_cancellations",
        (col("amount_sum") - col("net_revenue")).cast(MONEY).alias("net_gap"),
    )

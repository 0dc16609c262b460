"""Match cancellations to their original sales, so returns can be attributed to the month of the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, when

from tillhouse.functions.calendar import day_of, month_of
from tillhouse.functions.money import total
from tillhouse.operators.asof import asof_join
from tillhouse.operators.frames import union_by_name
from tillhouse.reports.sales import with_month_start
from tillhouse.tables import MONEY


def match_cancellations_to_sales(fact: DataFrame) -> DataFrame:
    """Join each cancellation to the customer's latest sale of the same product as of the cancellation time.

    Sale columns are null if there is no match. Multiple cancellations may match the same sale.
    Guest cancellations cannot be matched.
    """
    return _join_original_sale(fact).select(
        col("sale_sk").alias("cancellation_sk"),
        F.abs("amount").alias("cancelled_value"),
        col("sale.sale_sk").alias("matched_sale_sk"),
        col("sale.invoice_date").alias("sold_at"),
        datediff(day_of("invoice_date"), day_of("sale.invoice_date")).alias(
            "days_between"
        ),
        (F.abs(col("quantity").cast("bigint")) > col("sale.quantity")).alias(
            "exceeds_sale"
        ),
    )


def compute_revenue_after_returns(fact: DataFrame) -> DataFrame:
    """Compute monthly revenue, attributing each cancellation to the month of its original sale as ``returned_value``.

    Unmatched cancellations are reported in their own month as ``unmatched_value``.
    """
    cancellations = _join_original_sale(fact).select(
        coalesce(month_of("sale.invoice_date"), month_of("invoice_date")).alias(
            "month_start"
        ),
        when(col("sale").isNotNull(), F.abs("amount")).alias("returned_value"),
        when(col("sale").isNull(), F.abs("amount")).alias("unmatched_value"),
    )
    sales = with_month_start(fact.where(~col("is_cancellation"))).selectExpr(
        "month_start", "amount AS gross_revenue"
    )
    return (
        union_by_name(sales, cancellations)
        .groupBy("month_start")
        .agg(
            *(
                total(name).cast(MONEY).alias(name)
                for name in ("gross_revenue", "returned_value", "unmatched_value")
            )
        )
        .withColumn(
            "net_revenue",
            expr("gross_revenue - returned_value - unmatched_value").cast(MONEY),
        )
    )


def _join_original_sale(fact: DataFrame) -> DataFrame:
    join_keys = ("customer_id", "stock_code")
    sales = fact.where(~col("is_cancellation")).select(
        *join_keys, "invoice_date", "sale_sk", "quantity"
    )
    return asof_join(
        fact.where("is_cancellation"), sales, join_keys, "invoice_date", "sale"
    )

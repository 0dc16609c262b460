"""Market basket analysis of products that are frequently bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from tillhouse.functions.money import percentage
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.session import checkpoint_dataframe


def find_frequent_baskets(
    fact: DataFrame, min_invoices: int = 20, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets of two or more stock codes that meet both ``min_invoices`` and ``min_support`` on sale invoices."""
    sales = fact.where(~col("is_cancellation"))
    basket_items = checkpoint_dataframe(
        sales.selectExpr("invoice_no AS basket", "stock_code AS item").distinct()
    )
    invoice_count = basket_items.select("basket").distinct().count()
    return frequent_itemsets(
        basket_items, max(min_invoices, math.ceil(invoice_count * min_support))
    ).select(
        col("items").alias("stock_codes"),
        size("items").alias("set_size"),
        col("baskets").alias("invoices"),
        percentage(col("baskets"), lit(invoice_count).cast("bigint")).alias(
            "support_pct"
        ),
    )

"""Product, country and customer rankings.

Facts are aggregated before being joined to a dimension, and facts with no matching dimension row are dropped.
Every sort uses a unique key as its tie-breaker, so ranks start at 1 and have no ties or gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, desc

from tillhouse.operators.numbering import top_n, top_n_per_group, with_row_number
from tillhouse.reports.measures import (
    REVENUE_MEASURES,
    UNIT_MEASURES,
    distinct_sale_invoices,
    indicators,
    roll_up,
    totals,
)
from tillhouse.reports.sales import with_month_start


def _net_units_order() -> list[Column | str]:
    return [desc("net_units"), "stock_code"]


def _net_revenue_order(tie_breaker: str) -> list[Column | str]:
    return [desc("net_revenue"), tie_breaker]


def rank_products(
    fact: DataFrame, products: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank products in the fact table by net units (``units_rank``), optionally keeping only the top ``limit``."""
    product_sales = indicators(fact, "product_sk").join(products, "product_sk")
    product_metrics = product_sales.select(
        "stock_code", "description", *UNIT_MEASURES, *REVENUE_MEASURES, "sale_invoices"
    )
    order_by = _net_units_order()
    return (
        with_row_number(product_metrics, order_by, "units_rank")
        if limit is None
        else top_n(product_metrics, order_by, limit, "units_rank")
    )


def get_top_products(
    fact: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products in ``rank_products`` order, skipping its invoice counts and full ranking."""
    product_sales = totals(fact, "product_sk").join(products, "product_sk")
    top_products = top_n(product_sales, _net_units_order(), limit, "units_rank")
    return top_products.select(
        "units_rank", "stock_code", "description", *UNIT_MEASURES, "net_revenue"
    )


def get_top_products_per_country(
    fact: DataFrame, products: DataFrame, countries: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products by net units for each country and month."""
    group_keys = ["country_sk", "month_start"]
    product_sales = totals(with_month_start(fact), *group_keys, "product_sk").join(
        products, "product_sk"
    )
    top_products = top_n_per_group(
        product_sales, group_keys, _net_units_order(), limit, "units_rank"
    ).join(countries, "country_sk")
    rank = col("units_rank").cast("bigint")
    return top_products.select(
        "country",
        "month_start",
        rank,
        "stock_code",
        "description",
        "net_units",
        "net_revenue",
    )


def rank_countries(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank countries in the fact table by net revenue (``revenue_rank``)."""
    country_sales = roll_up(
        totals(fact, "country_sk", "invoice_no", "customer_id"),
        "country_sk",
        sale_invoices=distinct_sale_invoices(),
        identified_customers=count_distinct("customer_id"),
    )
    country_metrics = country_sales.join(countries, "country_sk").select(
        "country",
        *REVENUE_MEASURES,
        "units_sold",
        "sale_invoices",
        "identified_customers",
    )
    return with_row_number(
        country_metrics, _net_revenue_order("country"), "revenue_rank"
    )


def get_top_countries(
    fact: DataFrame, countries: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` countries in ``rank_countries`` order, skipping its costly distinct counts."""
    country_sales = totals(fact, "country_sk").join(countries, "country_sk")
    top_countries = top_n(
        country_sales, _net_revenue_order("country"), limit, "revenue_rank"
    )
    return top_countries.select("revenue_rank", "country", *REVENUE_MEASURES)


def rank_customers(fact: DataFrame) -> DataFrame:
    """Rank customers by net revenue (``revenue_rank``), excluding guests (null ``customer_id``)."""
    customer_metrics = indicators(
        fact.where(col("customer_id").isNotNull()), "customer_id"
    ).select(
        "customer_id",
        *REVENUE_MEASURES,
        "sale_invoices",
        "cancelled_invoices",
        "average_ticket",
        "cancellation_rate_pct",
        "first_sale_at",
        "last_sale_at",
    )
    return with_row_number(
        customer_metrics, _net_revenue_order("customer_id"), "revenue_rank"
    )

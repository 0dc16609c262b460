"""Sales measures shared by all reports, defined once and computed at any grain.

A *sale* is any non-cancellation line. Revenue and units sold include only sales; cancellations are reported
separately as positive numbers, and *net* is the difference. Invoices are counted by exact invoice number.

Each function returns all measures. Spark's column pruning drops those a report does not select, down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, expr, when

from tillhouse.functions.money import average, percentage
from tillhouse.tables import MONEY

_MONEY_SUM = f"CAST(coalesce(sum({{}}), 0) AS {MONEY})"
_COUNT_SUM = "coalesce(sum({}), 0)"

# Measure name -> (line-level expression, aggregate template). Roll-ups reuse the same aggregate template.
_ADDITIVE_MEASURES = {
    "gross_revenue": ("if(is_cancellation, NULL, amount)", _MONEY_SUM),
    "cancelled_value": ("if(is_cancellation, abs(amount), NULL)", _MONEY_SUM),
    "amount_sum": ("amount", _MONEY_SUM),
    "units_sold": ("if(is_cancellation, 0, quantity)", _COUNT_SUM),
    "units_cancelled": ("if(is_cancellation, abs(bigint(quantity)), 0)", _COUNT_SUM),
    "fact_rows": ("1", _COUNT_SUM),
    "cancellation_lines": ("int(is_cancellation)", _COUNT_SUM),
    "null_customers": ("int(customer_id IS NULL)", _COUNT_SUM),
    "first_invoice_at": ("invoice_date", "min({})"),
    "last_invoice_at": ("invoice_date", "max({})"),
    "first_sale_at": ("if(is_cancellation, NULL, invoice_date)", "min({})"),
    "last_sale_at": ("if(is_cancellation, NULL, invoice_date)", "max({})"),
}

# Invoice count name -> predicate on invoice-level totals that selects the invoices to count.
_INVOICE_COUNTS = {
    "sale_invoices": "cancellation_lines < fact_rows",
    "cancelled_invoices": "cancellation_lines > 0",
    "total_invoices": "true",
}

REVENUE_MEASURES = ("gross_revenue", "cancelled_value", "net_revenue")
UNIT_MEASURES = ("units_sold", "units_cancelled", "net_units")


def line_measure_columns(*measures: str) -> list[Column]:
    """Return the line-level expression for each of the named measures."""
    return [expr(f"{_ADDITIVE_MEASURES[name][0]} AS {name}") for name in measures]


def totals(lines: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Aggregate the additive measures and their net values by ``keys``, along with any ``extra_aggs``.

    ``lines`` may be pre-aggregated at a finer grain, which lets several reports share one scan of the fact table.
    """
    if set(_ADDITIVE_MEASURES) <= set(lines.columns):
        return roll_up(lines, *keys, **extra_aggs)
    measures = {
        name: agg_template.format(line_expr)
        for name, (line_expr, agg_template) in _ADDITIVE_MEASURES.items()
    }
    return _aggregate(lines, keys, measures, extra_aggs)


def roll_up(subtotals: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Re-aggregate finer-grained ``totals`` by ``keys``."""
    measures = {
        name: agg_template.format(name)
        for name, (_, agg_template) in _ADDITIVE_MEASURES.items()
    }
    return _aggregate(subtotals, keys, measures, extra_aggs)


def indicators(lines: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    """Return ``totals`` by ``keys`` with exact invoice counts, average ticket sizes and the cancellation rate.

    Lines are pre-aggregated by invoice. This mitigates skew from hot keys and lets all three distinct counts
    share one shuffle. Any ``extra_aggs`` are computed over the invoice-level rows.
    """
    invoice_counts = {
        name: expr(f"count_if({condition})")
        for name, condition in _INVOICE_COUNTS.items()
    }
    return with_rates(
        roll_up(
            totals(lines, *keys, "invoice_no"), *keys, **invoice_counts, **extra_aggs
        )
    )


def distinct_sale_invoices() -> Column:
    """Return the ``sale_invoices`` aggregate for a ``roll_up`` of totals in which an invoice may span several rows."""
    return count_distinct(
        when(expr(_INVOICE_COUNTS["sale_invoices"]), col("invoice_no"))
    )


def net_revenue() -> Column:
    return expr(f"CAST(gross_revenue - cancelled_value AS {MONEY})")


def with_rates(df: DataFrame) -> DataFrame:
    """Add net and gross revenue per sale invoice, and the percentage of invoices that are cancellations."""
    return df.withColumns(
        {
            "average_ticket": average(col("net_revenue"), col("sale_invoices")),
            "gross_ticket": average(col("gross_revenue"), col("sale_invoices")),
            "cancellation_rate_pct": percentage(
                col("cancelled_invoices"), col("total_invoices")
            ),
        }
    )


def _aggregate(
    df: DataFrame,
    keys: tuple[str, ...],
    measures: dict[str, str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(
            *(expr(f"{sql} AS {name}") for name, sql in measures.items()),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .withColumns(
            {
                "net_revenue": net_revenue(),
                "net_units": expr("units_sold - units_cancelled"),
            }
        )
    )

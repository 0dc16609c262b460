"""Sketch-based estimates for dashboards whose fact table is too large to aggregate exactly on every refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    when,
)

from tillhouse.functions.calendar import month_label, month_of
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.reports.measures import totals
from tillhouse.reports.sales import with_month_start
from tillhouse.scratch import materialize

_DISTINCT_COUNT_COLUMNS = {
    "invoices": "invoice_no",
    "customers": "customer_id",
    "products": "product_sk",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def distinct_counts(fact: DataFrame) -> DataFrame:
    """Estimate distinct invoices, customers and products per country, by month and across ``ALL`` months.

    The fact table is scanned once: a country's all-time counts come from the union of its monthly HLL sketches.
    """
    monthly_sketches = (
        with_month_start(fact)
        .groupBy("country_sk", "month_start")
        .agg(
            count("*").alias("fact_rows"),
            *(
                distinct_sketch(key).alias(name)
                for name, key in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(month_label(col("month_start")), lit("ALL")))
        )
        .groupBy("country_sk", "period")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def ticket_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of sale invoice totals, by the month of each invoice's earliest line.

    Spark's quantile sketch works in floating point, so each estimate is mapped back to the exact invoice total
    it represents. The estimates (three per month) are looked up through a scalar subquery, which avoids shuffling
    all of a month's invoices to a single task.
    """
    invoices = totals(
        fact.where(~col("is_cancellation")), "invoice_no"
    ).withColumnRenamed("gross_revenue", "ticket")
    tickets = materialize(
        invoices.select(month_of("first_invoice_at").alias("month_start"), "ticket")
    )
    ticket_double = col("ticket").cast("double")
    month_key = struct("month_start")
    monthly_quantiles = tickets.groupBy("month_start").agg(
        percentile_approx(
            ticket_double, list(_QUANTILES.values()), _RANK_ACCURACY
        ).alias("estimates")
    )
    quantile_lookup = monthly_quantiles.agg(
        map_from_entries(collect_list(struct(month_key, "estimates")))
    ).scalar()
    return (
        tickets.withColumn("estimates", element_at(quantile_lookup, month_key))
        .groupBy("month_start")
        .agg(
            count("*").alias("sale_invoices"),
            F.max("ticket").alias("largest_ticket"),
            *(
                F.max(
                    when(ticket_double <= col("estimates")[index], col("ticket"))
                ).alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )

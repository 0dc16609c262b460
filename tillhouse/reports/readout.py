"""The summary shown at the end of a validation run: five reports, each sorted for display."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, lit, row_number
from pyspark.sql.types import NumericType

from tillhouse.functions.cells import time_text
from tillhouse.operators.frames import explode_rows, union_by_name
from tillhouse.reports import rankings, runs, sales
from tillhouse.scratch import materialize

_TOP_N_PRODUCTS = 20


class Section(NamedTuple):
    """A report section with ``rows`` numbered from 1 in ``item_no`` and an expression that labels each row."""

    title: str
    rows: DataFrame
    label: Column


def build_sections(
    fact: DataFrame,
    products: DataFrame,
    countries: DataFrame,
    run_log: DataFrame,
    quarantine: DataFrame,
    staged: DataFrame,
) -> list[Section]:
    """Build the sections for overall KPIs, latest run metrics, top products, country ranking and monthly sales."""
    invoices = materialize(sales.pre_aggregate_invoices(fact))
    period = concat(
        time_text(col("first_invoice_at")), lit("/"), time_text(col("last_invoice_at"))
    )
    metrics = runs.build_run_metrics(run_log, staged, quarantine, invoices)
    reports = [
        ("indicators", sales.overall(invoices), lit(1), period),
        ("run_metrics", metrics, _global_row_number("metric_no"), col("unit")),
        (
            "products",
            rankings.rank_products(fact, products, _TOP_N_PRODUCTS),
            col("units_rank"),
            col("stock_code"),
        ),
        (
            "countries",
            rankings.rank_countries(invoices, countries),
            col("revenue_rank"),
            col("country"),
        ),
        (
            "months",
            sales.monthly(invoices),
            _global_row_number("month_start"),
            col("year_month"),
        ),
    ]
    return [
        Section(
            title,
            df.select(item_no.cast("int").alias("item_no"), "*").orderBy("item_no"),
            label,
        )
        for title, df, item_no, label in reports
    ]


def unpivot_sections(sections: list[Section]) -> DataFrame:
    """Unpivot the sections into one DataFrame with a row per section, item and numeric measure."""

    def unpivot_section(section_no: int, section: Section) -> DataFrame:
        schema = section.rows.drop("item_no").schema
        numeric_columns = [
            field.name for field in schema if isinstance(field.dataType, NumericType)
        ]
        measures = explode_rows(
            ["measure", "value"],
            [(name, col(name).cast(runs.METRIC_VALUE)) for name in numeric_columns],
        )
        unpivoted = section.rows.select(
            "item_no", section.label.alias("label"), measures
        )
        return unpivoted.withColumn("section_no", lit(section_no))

    combined = union_by_name(
        *(
            unpivot_section(*numbered_section)
            for numbered_section in enumerate(sections, start=1)
        )
    )
    return combined.select(
        "section_no", "item_no", "measure", "label", "value"
    ).orderBy("section_no", "item_no", "measure")


def _global_row_number(order_by: str) -> Column:
    """Number rows over an unpartitioned window. Safe for metrics and months, which stay small at any data volume."""
    return row_number().over(Window.orderBy(order_by))

"""Build the tables and views that back the dashboard.

Reports are materialized as small tables behind named views, so that opening a card never scans the fact table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, unix_date

from tillhouse.audits.acceptance import Baseline, run_acceptance_checks
from tillhouse.operators.frames import explode_rows, union_by_name
from tillhouse.reports import rankings, readout, rejections, runs, sales
from tillhouse.reports.measures import REVENUE_MEASURES
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.tables import (
    SOURCE_COLUMNS,
    COUNTRY,
    FACT,
    PRODUCT,
    QUARANTINE,
    RUN_LOG,
    STAGING,
    Table,
)
from tillhouse.warehouse.store import Warehouse

CARDS = Table(
    "dashboard_cards",
    {"card": "string", "item_no": "int", "label": "string", "value": runs.METRIC_VALUE},
    key=("card", "item_no"),
)
LOAD_CARDS = Table(
    "dashboard_load_cards",
    {
        "card": "string",
        "item_no": "int",
        "batch_id": "string",
        "label": "string",
        "value": runs.METRIC_VALUE,
        "unit": "string",
        "expected": "bigint",
        "status": "string",
        "reason": "string",
        "line_seq": "bigint",
        **{column: "string" for column in SOURCE_COLUMNS if column != "invoice_date"},
    },
    key=("card", "item_no"),
)

_HEADLINE_MEASURES = (
    *REVENUE_MEASURES,
    "units_sold",
    "average_ticket",
    "cancellation_rate_pct",
)
_MONTHLY_CARDS = {
    "monthly_gross": "gross_revenue",
    "monthly_cancelled": "cancelled_value",
    "monthly_net": "net_revenue",
}
_TOP_N_ITEMS = 10


def refresh_sales_cards(warehouse: Warehouse) -> None:
    """Publish the sales and rejection views, and overwrite the cards derived from them."""
    fact = warehouse.read(FACT)
    invoices = materialize(sales.pre_aggregate_invoices(fact))
    overall, products, countries, months, rejection_counts = _publish_views(
        warehouse,
        {
            "vw_overall_indicators": lambda: sales.overall(invoices),
            "vw_product_ranking": lambda: rankings.rank_products(
                fact, warehouse.read(PRODUCT)
            ),
            "vw_country_ranking": lambda: rankings.rank_countries(
                invoices, warehouse.read(COUNTRY)
            ),
            "vw_monthly_evolution": lambda: sales.monthly(invoices),
            "vw_rejections_by_batch": lambda: rejections.count_rejections(
                warehouse.read(QUARANTINE), "batch_id", "reason"
            ),
        },
    )
    top_products = products.where(col("units_rank") <= _TOP_N_ITEMS)
    top_countries = countries.where(col("revenue_rank") <= _TOP_N_ITEMS)
    rejections_by_reason = rejection_counts.groupBy("reason").agg(
        F.sum("rejected").alias("rejected")
    )
    items = union_by_name(
        _to_card_items(
            overall, {name: name for name in _HEADLINE_MEASURES}, lit(None), lit(0)
        ),
        _to_card_items(
            top_products,
            {"top_products": "net_units"},
            col("description"),
            col("units_rank"),
        ),
        _to_card_items(
            top_countries,
            {"top_countries": "net_revenue"},
            col("country"),
            col("revenue_rank"),
        ),
        _to_card_items(
            months, _MONTHLY_CARDS, col("year_month"), unix_date("month_start")
        ),
        _to_card_items(
            rejections_by_reason,
            {"rejections": "rejected"},
            col("reason"),
            -col("rejected"),
        ),
    )
    item_no = row_number().over(Window.partitionBy("card").orderBy("position", "label"))
    warehouse.replace(CARDS, items.withColumn("item_no", item_no))


def refresh_load_cards(warehouse: Warehouse, baseline: Baseline) -> None:
    """Publish the three table cards for the latest successful run: metrics, checks and rejected examples."""
    run_log, quarantine, fact = map(warehouse.read, (RUN_LOG, QUARANTINE, FACT))
    latest_batch_id = runs.latest_run_value(run_log)
    staged = warehouse.read(STAGING).where(col("batch_id") == latest_batch_id)
    metrics, checks, examples = _publish_views(
        warehouse,
        {
            "vw_presentation_metrics": lambda: runs.build_run_metrics(
                run_log, staged, quarantine, fact
            ),
            "vw_acceptance_checks": lambda: run_acceptance_checks(
                warehouse, latest_batch_id, baseline
            ),
            "vw_rejected_examples": lambda: rejections.get_latest_rejection_examples(
                quarantine, run_log
            ),
        },
    )
    examples = examples.withColumn(
        "item_no", row_number().over(Window.orderBy("reason", "line_seq"))
    )
    items = union_by_name(
        metrics.selectExpr(
            "*", "'metrics' AS card", "metric_no AS item_no", "metric AS label"
        ),
        checks.selectExpr(
            "*",
            "'checks' AS card",
            "check_no AS item_no",
            "check_name AS label",
            "obtained AS value",
        ),
        examples.selectExpr("*", "'rejected' AS card", "'Line ' || line_seq AS label"),
    )
    warehouse.replace(LOAD_CARDS, items.withColumn("batch_id", latest_batch_id))


def publish_readout(warehouse: Warehouse, staged: DataFrame) -> list[readout.Section]:
    """Write the five readout sections to ``readout_<title>`` tables, and return sections backed by those tables."""
    sections = readout.build_sections(
        *map(warehouse.read, (FACT, PRODUCT, COUNTRY, RUN_LOG, QUARANTINE)), staged
    )
    views = _publish_views(
        warehouse,
        {
            f"readout_{section.title}": partial(section.rows.select, "*")
            for section in sections
        },
    )
    return [
        section._replace(rows=view)
        for section, view in zip(sections, views, strict=True)
    ]


def _publish_views(
    warehouse: Warehouse, report_builders: Mapping[str, Callable[[], DataFrame]]
) -> list[DataFrame]:
    """Write the reports concurrently, commit them atomically, and register each as a temp view of the same name."""

    def write_report(name: str) -> tuple[Table, list[str]]:
        df = report_builders[name]()
        table = Table(name, dict(df.dtypes), key=())
        return table, [warehouse.write(table, df)]

    paths_by_table = dict(
        run_in_parallel(
            warehouse.spark, *(partial(write_report, name) for name in report_builders)
        )
    )
    warehouse.commit(replace=paths_by_table)
    views = [warehouse.read(table) for table in paths_by_table]
    for name, view in zip(report_builders, views, strict=True):
        view.createOrReplaceTempView(name)
    return views


def _to_card_items(
    df: DataFrame, card_columns: Mapping[str, str], label: Column, position: Column
) -> DataFrame:
    """Unpivot each row into one item per card. ``card_columns`` maps each card to the column it displays."""
    values = [
        (card, col(column).cast(runs.METRIC_VALUE))
        for card, column in card_columns.items()
    ]
    return df.select(
        explode_rows(["card", "value"], values),
        label.alias("label"),
        position.alias("position"),
    )

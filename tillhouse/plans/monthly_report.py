"""A materialized monthly report, refreshed incrementally by recomputing only the months a batch affects."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.reports.measures import indicators
from tillhouse.reports.sales import with_month_start
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.tables import MONEY, NATURAL_KEY, PERCENT, Table
from tillhouse.warehouse.fact import in_invoice_ranges, invoice_ranges
from tillhouse.warehouse.store import Warehouse

MONTHLY_REPORT = Table(
    "monthly_report",
    {
        "month_start": "date",
        "gross_revenue": MONEY,
        "cancelled_value": MONEY,
        "net_revenue": MONEY,
        "units_sold": "bigint",
        "sale_invoices": "bigint",
        "cancelled_invoices": "bigint",
        "cancellation_rate_pct": PERCENT,
    },
    key=("month_start",),
)
# Spark cannot skip files on timezone-naive timestamps, so a month's facts are located by invoice number range.
_MONTH_RANGES = Table(
    "monthly_invoice_ranges",
    {"month_start": "date", "lowest": "string", "highest": "string"},
    key=("month_start", "lowest"),
)


def store_report(warehouse: Warehouse, fact: DataFrame) -> None:
    """Rebuild and store the full report from ``fact``."""
    _store(warehouse, fact, lambda existing_df: existing_df.limit(0))


def refresh_report(
    warehouse: Warehouse, fact: DataFrame, work_lines: DataFrame
) -> DataFrame:
    """Update the report for the merge of ``work_lines`` into ``fact``, and return the affected months.

    ``fact`` must be the pre-merge version: a corrected date can move a line from one month to another, and
    only the old fact table has the original month. A month left without facts is removed from the report.
    """
    join_keys = list(NATURAL_KEY)
    replaced_facts = in_invoice_ranges(fact, invoice_ranges(work_lines)).join(
        work_lines, join_keys, "left_semi"
    )
    affected_months = materialize(
        with_month_start(union_by_name(work_lines, replaced_facts))
        .select("month_start")
        .distinct()
    )

    candidate_facts = in_invoice_ranges(
        fact, warehouse.read(_MONTH_RANGES).join(affected_months, "month_start")
    )
    retained_facts = lookup(
        with_month_start(candidate_facts), affected_months, "month_start"
    ).join(work_lines, join_keys, "left_anti")
    _store(
        warehouse,
        union_by_name(retained_facts, work_lines),
        lambda existing_df: existing_df.join(
            affected_months, "month_start", "left_anti"
        ),
    )
    return affected_months


def _store(
    warehouse: Warehouse,
    lines: DataFrame,
    select_unaffected: Callable[[DataFrame], DataFrame],
) -> None:
    """Aggregate ``lines`` by month and commit the result with the existing rows returned by ``select_unaffected``."""
    lines = with_month_start(lines)
    recomputed = {
        MONTHLY_REPORT: indicators(lines, "month_start"),
        _MONTH_RANGES: invoice_ranges(lines, "month_start"),
    }

    def write_table(table: Table) -> tuple[Table, list[str]]:
        return table, [
            warehouse.write(
                table,
                union_by_name(
                    select_unaffected(warehouse.read(table)), recomputed[table]
                ),
            )
        ]

    warehouse.commit(
        replace=dict(
            run_in_parallel(
                warehouse.spark, *(partial(write_table, table) for table in recomputed)
            )
        )
    )

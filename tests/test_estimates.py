"""Tests comparing approximate aggregates with exact counts and ranks."""

from decimal import Decimal

import pytest

from tests.builders import make_dataframe, make_sale_row
from tests.comparing import run_sql, values
from tillhouse import plain_sql
from tillhouse.quality.queries import approx_source_cardinalities
from tillhouse.reports.estimates import ticket_quantiles
from tillhouse.reports.queries import approx_distinct_counts, approx_ticket_quantiles
from tillhouse.tables import SOURCE_COLUMNS, FACT


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT country_sk, period, count(*) AS n, count(DISTINCT COLUMNS(['invoice_no', 'customer_id', 'product_sk']))
        FROM (SELECT *, unnest([strftime(invoice_date, '%Y-%m'), 'ALL']) AS period FROM fact_sales)
        GROUP BY ALL
    """
    exact_counts = {
        (row["country_sk"], row["period"]): row
        for row in run_sql(data_dir, sql).to_pylist()
    }
    for row in approx_distinct_counts(spark, data_dir).collect():
        expected = exact_counts.pop((row.country_sk, row.period))
        assert row.fact_rows == expected["n"]
        assert_close(row.invoices, expected["invoice_no"])
        assert_close(row.customers, expected["customer_id"])
        assert_close(row.products, expected["product_sk"])
    assert not exact_counts


def test_approx_source_cardinalities_are_within_tolerance(spark, data_dir):
    staged = run_sql(data_dir, plain_sql.statement("stage_sheet"))
    rows = approx_source_cardinalities(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(SOURCE_COLUMNS)
    for row in rows:
        non_null = staged[row.column_name].drop_null().to_pylist()
        assert (row.filled, row.missing, row.longest) == (
            len(non_null),
            len(staged) - len(non_null),
            max(map(len, non_null)),
        )
        assert_close(row.distinct_values, len(set(non_null)))


def test_approx_ticket_quantiles_are_actual_totals_within_rank_tolerance(
    spark, data_dir
):
    sql = """
        SELECT month, list(ticket ORDER BY ticket) AS tickets
        FROM (
            SELECT date_trunc('month', min(invoice_date))::DATE AS month, sum(amount) AS ticket
            FROM fact_sales WHERE NOT is_cancellation GROUP BY invoice_no
        )
        GROUP BY month
    """
    tickets_by_month = {
        row["month"]: row["tickets"] for row in run_sql(data_dir, sql).to_pylist()
    }
    for row in approx_ticket_quantiles(spark, data_dir).collect():
        tickets = tickets_by_month.pop(row.month_start)
        assert (row.sale_invoices, row.largest_ticket) == (len(tickets), tickets[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank for rank, ticket in enumerate(tickets, 1) if ticket == estimate
            ]
            assert (
                min(abs(rank - quantile * len(tickets)) for rank in ranks)
                <= 0.005 * len(tickets) + 1
            )
    assert not tickets_by_month


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("1234567890123456.7891")
    assert values(
        ticket_quantiles(
            make_dataframe(spark, FACT, [make_sale_row(2, amount=amount)])
        ),
        "p50",
        "p99",
    ) == [(amount, amount)]

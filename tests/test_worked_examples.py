"""Test reports and audits on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

from tests.builders import STORED_AT, make_dataframe, make_sale_row
from tests.comparing import values
from tillhouse.audits.changes import preview_merge, find_superseded_facts
from tillhouse.insights.cancellations import compute_revenue_after_returns
from tillhouse.reports import rankings, rejections, runs, sales
from tillhouse.tables import (
    BAD_PRICE,
    COUNTRY,
    DUPLICATE,
    FACT,
    FAILED,
    QUARANTINE,
    RUN_LOG,
    SUCCESS,
    WORK,
)

JANUARY = datetime(2024, 1, 30, 23, 59)
FEBRUARY = datetime(2024, 2, 2)
FACTS = [
    make_sale_row(2, stock_code="A", invoice_date=JANUARY, quantity=4),
    make_sale_row(3, stock_code="A", invoice_date=JANUARY),
    make_sale_row(
        4, stock_code="A", invoice_date=FEBRUARY, invoice_no="C1", quantity=-1
    ),
    make_sale_row(
        5,
        stock_code="B",
        invoice_date=FEBRUARY,
        invoice_no="C1",
        quantity=-2,
        country_sk=2,
    ),
]
COUNTRIES = [make_sale_row(1), make_sale_row(2, country_sk=2, country="Ostrava")]


def make_run_log(spark):
    rows = [
        ("a", 1, SUCCESS, 10),
        ("c", 2, SUCCESS, 14),
        ("b", 2, SUCCESS, 15),
        ("d", 3, FAILED, 0),
    ]
    columns = ("batch_id", "started_at", "status", "rows_fact")
    return make_dataframe(
        spark,
        RUN_LOG,
        [
            dict(zip(columns, (row[0], datetime(2024, 1, row[1]), *row[2:])))
            for row in rows
        ],
    )


def test_daily_revenue_fills_date_gaps_and_carries_running_total_forward(spark):
    daily_df = sales.compute_daily_revenue(
        make_dataframe(spark, FACT, FACTS), make_dataframe(spark, COUNTRY, COUNTRIES)
    )
    actual = [
        row[2:]
        for row in values(
            daily_df,
            "country",
            "calendar_date",
            "line_count",
            "net_revenue",
            "running_net",
        )
    ]
    assert actual == [
        (0, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
        (1, -3, -3),
        (2, 9, 9),
        (0, 0, 9),
        (0, 0, 9),
        (1, -1.5, 7.5),
    ]


def test_invoice_aggregation_counts_distinct_products(spark):
    invoices_df = sales.aggregate_by_invoice(make_dataframe(spark, FACT, FACTS))
    actual = values(invoices_df, "invoice_no", "line_count", "products", "net_revenue")
    assert actual == [("1001", 2, 1, 9), ("C1", 2, 2, -4.5)]


def test_pre_aggregation_preserves_report_results(spark):
    fact_df = make_dataframe(spark, FACT, FACTS)
    countries_df = make_dataframe(spark, COUNTRY, COUNTRIES)
    for report in (
        sales.overall,
        sales.monthly,
        lambda df: rankings.rank_countries(df, countries_df),
    ):
        assert values(report(sales.pre_aggregate_invoices(fact_df))) == values(
            report(fact_df)
        )


def test_return_is_attributed_to_month_of_original_sale(spark):
    assert values(
        compute_revenue_after_returns(make_dataframe(spark, FACT, FACTS))
    ) == [
        (date(2024, 1, 1), 9, 1.5, 0, 7.5),
        (date(2024, 2, 1), 0, 0, 3, -3),
    ]


def test_run_deltas_order_by_start_time_then_id_and_exclude_failed_runs(spark):
    deltas_df = runs.get_latest_run_deltas(make_run_log(spark))
    assert values(deltas_df, "batch_id", "previous_rows_fact", "difference") == [
        ("b", 10, 5),
        ("c", 15, -1),
    ]


def test_recurring_rejections_require_same_reason(spark):
    cases = [
        (2, "ac", BAD_PRICE),
        (3, "abd", BAD_PRICE),
        (4, "a", BAD_PRICE),
        (4, "c", DUPLICATE),
    ]
    rows = [
        {
            "line_seq": line_seq,
            "batch_id": batch_id,
            "reason": reason,
            "rejected_at": STORED_AT,
        }
        for line_seq, batch_ids, reason in cases
        for batch_id in batch_ids
    ]
    recurring_df = rejections.find_recurring_rejections(
        make_dataframe(spark, QUARANTINE, rows), make_run_log(spark)
    )
    assert values(recurring_df, "line_seq", "batches", "in_latest_run") == [
        (2, 2, True),
        (3, 3, False),
    ]


def test_merge_preview_classifies_all_five_actions(spark):
    fact_df = make_dataframe(
        spark, FACT, [make_sale_row(line_seq) for line_seq in (2, 3, 4, 5)]
    )
    work_df = make_dataframe(
        spark,
        WORK,
        [
            make_sale_row(3),
            make_sale_row(4, batch_id="new"),
            make_sale_row(5, unit_price=Decimal(1)),
            make_sale_row(6),
        ],
    )
    preview_df = preview_merge(
        work_df, fact_df, make_dataframe(spark, COUNTRY, COUNTRIES)
    )
    expected = [
        (2, "RETAIN", 0),
        (3, "SAME", 0),
        (4, "RESTAMP", 0),
        (5, "UPDATE", -1),
        (6, "INSERT", 3),
    ]
    assert values(preview_df, "line_seq", "action", "amount_change") == expected


def test_only_duplicates_from_another_batch_are_superseded(spark):
    later_batch = {
        "stock_code": "A",
        "batch_id": "later",
        "updated_at": datetime(2024, 3, 1),
    }
    facts = [
        make_sale_row(2, stock_code="A"),
        make_sale_row(3, **later_batch),
        make_sale_row(4, **later_batch),
        make_sale_row(5, stock_code="A", quantity=3),
    ]
    assert values(
        find_superseded_facts(make_dataframe(spark, FACT, facts)),
        "sale_sk",
        "current_sale_sk",
    ) == [(2, 4)]

"""Tests for repeated refreshes of materialized reports."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.builders import make_dataframe, make_sale_row
from tests.comparing import values
from tillhouse.datasets import create_trial_warehouse
from tillhouse.plans.dashboard import CARDS, refresh_sales_cards
from tillhouse.plans.monthly_report import MONTHLY_REPORT, refresh_report, store_report
from tillhouse.tables import COUNTRY, FACT, PRODUCT, QUARANTINE, WORK


@pytest.fixture
def stored(spark, awkward_dir):
    return create_trial_warehouse(
        spark, awkward_dir, FACT, WORK, PRODUCT, COUNTRY, QUARANTINE
    )


def test_second_refresh_replaces_cards_and_views(spark, stored):
    refresh_sales_cards(stored)
    stored.replace(
        FACT,
        make_dataframe(spark, FACT, [make_sale_row(2, product_sk=2, country_sk=2)]),
    )
    refresh_sales_cards(stored)
    cards_df = stored.read(CARDS).where(
        col("card").isin("net_revenue", "monthly_net", "top_countries")
    )
    assert values(cards_df) == [
        ("monthly_net", 1, "2024-01", 3),
        ("net_revenue", 1, None, 3),
        ("top_countries", 1, "veldoria", 3),
    ]
    assert values(
        spark.sql("SELECT stock_code, units_rank FROM vw_product_ranking")
    ) == [("a", 1)]


def test_refresh_removes_month_with_no_remaining_facts(spark, warehouse):
    fact_df = make_dataframe(
        spark,
        FACT,
        [
            make_sale_row(month, invoice_date=datetime(2024, month, 29))
            for month in (1, 2, 3)
        ],
    )
    updates_df = make_dataframe(
        spark,
        WORK,
        [make_sale_row(1, invoice_date=datetime(2024, 3, 31, 23, 59, 59), quantity=4)],
    )
    store_report(warehouse, fact_df)
    for _ in range(2):
        assert values(refresh_report(warehouse, fact_df, updates_df)) == [
            (date(2024, 1, 1),),
            (date(2024, 3, 1),),
        ]
        report_rows = values(
            warehouse.read(MONTHLY_REPORT), "month_start", "units_sold"
        )
        assert report_rows == [(date(2024, 2, 1), 2), (date(2024, 3, 1), 6)]

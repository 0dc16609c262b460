"""Tests evaluating model outputs against brute-force references and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import SOLD_AT, export_tables, make_dataframe, make_sale_row
from tests.comparing import assert_same_table, run_sql, values
from tillhouse.datasets import read_table
from tillhouse.insights.demand import backtest_forecast
from tillhouse.insights.outliers import detect_outliers
from tillhouse.insights.queries import (
    customer_segments,
    entry_mistake_review,
    product_demand_forecast,
    product_recommendations,
)
from tillhouse.insights.segments import segment_customers
from tillhouse.tables import FACT, WORK

SALES_SQL = "SELECT * FROM fact_sales WHERE NOT is_cancellation"


def read_sales(data_dir):
    sales = run_sql(data_dir, SALES_SQL).to_pandas(integer_object_nulls=True)
    return sales.assign(day=sales.invoice_date.dt.normalize())


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def reference_kmeans_inertia(points, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 5:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(2).min(1)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(points, p=squared_distances / squared_distances.sum()),
            ]
        )
    for _ in range(200):
        labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array([points[labels == label].mean(0) for label in set(labels)])
    return compute_inertia(points, labels)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_segment_inertia_is_within_tolerance_of_best_reference_kmeans(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    result = customer_segments(spark, data_dir).toArrow()
    rfm_sql = f"""
        SELECT customer_id, (max(max(invoice_date::DATE)) OVER () - max(invoice_date::DATE))::INTEGER AS recency_days,
               count(DISTINCT invoice_no) AS sale_invoices, sum(amount)::DECIMAL(20, 4) AS gross_revenue
        FROM ({SALES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
    """
    assert_same_table(result.drop_columns("segment"), run_sql(data_dir, rfm_sql))
    log_features = np.log1p(result.to_pandas().iloc[:, 1:4].to_numpy(float).clip(0))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = result["segment"].to_numpy()
    assert set(labels) == set(range(5))
    assert compute_inertia(points, labels) <= 1.05 * min(
        reference_kmeans_inertia(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize(
    "quantities", [[1], [1, 1, 1], [1, 2, -5], [1] * 40 + [1000, 1001, 1002, 10**6]]
)
def test_few_distinct_customer_profiles_get_one_segment_each(spark, quantities):
    fact_df = make_dataframe(
        spark,
        FACT,
        [
            make_sale_row(index, customer_id=index, quantity=quantity)
            for index, quantity in enumerate(quantities)
        ],
    )
    assignments = set(values(segment_customers(fact_df), "gross_revenue", "segment"))
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(quantities))
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir", "awkward_dir"])
def test_forecast_error_is_within_tolerance_of_26_week_mean_baseline(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    sales = read_sales(data_dir)
    sales["week_start"] = sales.day - pd.to_timedelta(sales.day.dt.weekday, "D")
    sales["week"] = (sales.week_start - sales.week_start.max()).dt.days // 7 + 4
    weekly_units = (
        sales.astype({"quantity": "int64"})
        .groupby(["product_sk", sales.week_start.dt.date])
        .quantity.sum()
    )
    trailing_units = (
        sales[sales.week.between(-26, -1)]
        .astype({"quantity": "int64"})
        .groupby("product_sk")
        .quantity.sum()
    )
    holdout_weeks = [
        (sales.week_start.max() - timedelta(weeks=lag)).date() for lag in (4, 3, 2, 1)
    ]
    expected = [
        (
            product,
            week,
            weekly_units.get((product, week), 0),
            trailing_units.get(product, 0),
        )
        for product in sorted(set(sales[sales.week < 0].product_sk))
        for week in holdout_weeks
    ]

    rows = values(product_demand_forecast(spark, data_dir))
    assert [row[:4] for row in rows] == expected
    actuals, trailing_totals, forecasts = np.array([row[2:] for row in rows]).T
    assert np.isfinite(forecasts).all() and (forecasts >= 0).all()
    for power in (1, 2):
        baseline_error = (abs(trailing_totals.clip(0) / 26 - actuals) ** power).sum()
        assert (abs(forecasts - actuals) ** power).sum() <= 1.02 * baseline_error


def test_holdout_sales_do_not_leak_into_forecast(spark, sample_dir):
    fact_df = read_table(spark, sample_dir, FACT)
    forecast = values(
        backtest_forecast(fact_df), "product_sk", "week_start", "forecast_units"
    )
    is_holdout = col("invoice_date").cast("date") >= forecast[0][1]
    inflated_df = fact_df.withColumn(
        "quantity", when(is_holdout, col("quantity") * 9).otherwise(col("quantity"))
    )
    recomputed_forecast = values(
        backtest_forecast(inflated_df), "product_sk", "week_start", "forecast_units"
    )
    assert [row[2] for row in recomputed_forecast] == pytest.approx(
        [row[2] for row in forecast]
    )


def test_forecast_tracks_recent_demand_for_high_volume_products(spark):
    fact_rows = [
        make_sale_row(
            0,
            product_sk=product,
            invoice_date=SOLD_AT + timedelta(weeks=week),
            quantity=quantity,
        )
        for week in range(70)
        for product, quantity, line_count in (
            (1, 9 if week < 30 else 1, 300),
            (2, 1 if week < 30 else 9, 300),
        )
        for _ in range(line_count)
    ]
    for row in backtest_forecast(make_dataframe(spark, FACT, fact_rows)).collect():
        assert row.forecast_units == pytest.approx(row.actual_units, rel=0.05)


def split_purchases(data_dir):
    """Return each customer's purchased products for the training period and the holdout (the last 60 days)."""
    sales = read_sales(data_dir).dropna(subset="customer_id")
    is_holdout = sales.day > sales.day.max() - timedelta(days=60)
    return [
        split.groupby("customer_id").product_sk.apply(set).to_dict()
        for split in (sales[~is_holdout], sales[is_holdout])
    ]


def get_validated_recommendations(spark, data_dir, train_purchases):
    catalog = set().union(*train_purchases.values())
    recommendations = defaultdict(list)
    for row in product_recommendations(spark, data_dir).orderBy("rank_no").collect():
        recommendations[row.customer_id].append(row)
    assert set(recommendations) <= set(train_purchases)
    for customer, products in train_purchases.items():
        rows = recommendations[customer]
        assert [row.rank_no for row in rows] == list(
            range(1, min(10, len(catalog - products)) + 1)
        )
        assert len({row.product_sk for row in rows} & (catalog - products)) == len(rows)
        assert all(
            math.inf > previous.score >= current.score
            for previous, current in pairwise(rows)
        )
    return {
        customer: {row.product_sk for row in rows}
        for customer, rows in recommendations.items()
    }


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, large_dir):
    train_purchases, holdout_purchases = split_purchases(large_dir)
    recommendations = get_validated_recommendations(spark, large_dir, train_purchases)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer in train_purchases.keys() & holdout_purchases.keys():
        hits += len(recommendations[customer] & holdout_purchases[customer])
        baseline_hits += len(
            holdout_purchases[customer].intersection(
                [p for p in popular_products if p not in train_purchases[customer]][:10]
            )
        )
    assert hits >= 1.6 * baseline_hits


def test_recommendations_are_limited_to_remaining_unpurchased_products(spark, tmp_path):
    purchases = (
        [(1, product) for product in range(14)]
        + [(2, product) for product in range(11)]
        + [(3, 0), (None, 50)]
    )
    rows = [
        make_sale_row(index, customer_id=customer, product_sk=product)
        for index, (customer, product) in enumerate(purchases)
    ]
    rows.append(
        make_sale_row(
            99, customer_id=4, product_sk=60, invoice_date=SOLD_AT + timedelta(days=60)
        )
    )
    data_dir = export_tables(tmp_path, {FACT: rows})
    recommendations = get_validated_recommendations(
        spark, data_dir, split_purchases(data_dir)[0]
    )
    assert (recommendations[1], recommendations[2], len(recommendations[3])) == (
        set(),
        {11, 12, 13},
        10,
    )


def test_outliers_are_detected_per_product(spark):
    prices = {"cheap": Decimal("0.5"), "dear": Decimal(50)}
    history_rows = [
        make_sale_row(quantity, stock_code=code, unit_price=price, quantity=quantity)
        for code, price in prices.items()
        for quantity in range(1, 12)
    ]
    history_rows.append(make_sale_row(99, stock_code="cheap", unit_price=Decimal(50)))
    batch_rows = [
        make_sale_row(2, stock_code="dear", unit_price=Decimal(42), quantity=1),
        make_sale_row(3, stock_code="cheap", unit_price=Decimal(50)),
        make_sale_row(
            4, stock_code="dear", unit_price=Decimal(5), quantity=-6000, invoice_no="C1"
        ),
        make_sale_row(
            5, stock_code="dear", unit_price=Decimal(50), quantity=0, invoice_no="C1"
        ),
        make_sale_row(6, stock_code="unknown", unit_price=Decimal(7)),
        make_sale_row(7, stock_code="unknown", unit_price=Decimal(7), quantity=9000),
    ]
    outliers_df = detect_outliers(
        make_dataframe(spark, FACT, history_rows),
        make_dataframe(spark, WORK, batch_rows),
    )
    expected = [(3, "unit_price"), (4, "unit_price,quantity"), (7, "quantity")]
    assert values(outliers_df, "line_seq", "unusual_cells") == expected


def test_expensive_product_with_few_sales_uses_its_own_price_baseline(spark):
    history_rows = [
        make_sale_row(
            index, stock_code=str(index % 9), unit_price=Decimal(1 + index % 9)
        )
        for index in range(200)
    ]
    history_rows += [
        make_sale_row(index, stock_code="dear", unit_price=Decimal(900))
        for index in range(4)
    ]
    batch_rows = [
        make_sale_row(price, stock_code="dear", unit_price=Decimal(price))
        for price in (9, 900, 9000)
    ]
    assert values(
        detect_outliers(
            make_dataframe(spark, FACT, history_rows),
            make_dataframe(spark, WORK, batch_rows),
        ),
        "line_seq",
    ) == [(9,), (9000,)]


def test_detects_injected_outliers_with_low_false_positive_rate(spark, large_dir):
    history_df, holdout_df = (
        read_table(spark, large_dir, FACT)
        .where("NOT is_cancellation")
        .randomSplit([0.9, 0.1], seed=0)
    )

    def compute_outlier_rate(batch_df):
        return detect_outliers(history_df, batch_df).count() / holdout_df.count()

    assert compute_outlier_rate(holdout_df) < 0.03
    assert (
        compute_outlier_rate(
            holdout_df.withColumn("unit_price", col("unit_price") * 10)
        )
        > 0.97
    )
    assert (
        compute_outlier_rate(holdout_df.withColumn("quantity", col("quantity") * 1000))
        > 0.97
    )


def test_entry_mistake_review_meets_recall_and_precision_thresholds(spark, large_dir):
    outcome_counts = dict(
        entry_mistake_review(spark, large_dir).groupBy("outcome").count().collect()
    )
    assert outcome_counts["CAUGHT"] > max(
        outcome_counts["MISSED"], 4 * outcome_counts.get("FALSE_ALARM", 0)
    )

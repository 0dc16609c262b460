"""Named analytics queries that run against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import read_table, read_tables
from tillhouse.insights.aliases import find_alias_groups
from tillhouse.insights.baskets import find_frequent_baskets
from tillhouse.insights.cancellations import (
    compute_revenue_after_returns,
    match_cancellations_to_sales,
)
from tillhouse.insights.demand import backtest_forecast
from tillhouse.insights.outliers import evaluate_flags, detect_outliers
from tillhouse.insights.recommendations import recommend, split_last_days
from tillhouse.insights.segments import segment_customers
from tillhouse.tables import FACT, KEYED_LINES, PRODUCT, WORK


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to its most likely original sale."""
    return match_cancellations_to_sales(read_table(spark, data_dir, FACT))


def returns_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly revenue, attributing each cancellation to the month of its original sale."""
    return compute_revenue_after_returns(read_table(spark, data_dir, FACT))


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that are linked by shared descriptions, directly or transitively."""
    return find_alias_groups(*read_tables(spark, data_dir, WORK, PRODUCT))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products sold on the same invoice."""
    return find_frequent_baskets(read_table(spark, data_dir, FACT))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue (RFM)."""
    return segment_customers(read_table(spark, data_dir, FACT))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly unit demand per product and backtest against the last four full weeks."""
    return backtest_forecast(read_table(spark, data_dir, FACT))


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out_days: int = 60
) -> DataFrame:
    """Recommend ten new products to each customer, holding out the most recent days for evaluation."""
    training, _ = split_last_days(read_table(spark, data_dir, FACT), held_out_days)
    return recommend(training)


def flag_unusual_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors in the work table, based on each product's historical prices and quantities."""
    return detect_outliers(*read_tables(spark, data_dir, FACT, WORK))


def entry_mistake_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in the rows as originally entered and evaluate the flags against later corrections."""
    fact, original, corrected = read_tables(spark, data_dir, FACT, KEYED_LINES, WORK)
    return evaluate_flags(detect_outliers(fact, original), original, corrected)

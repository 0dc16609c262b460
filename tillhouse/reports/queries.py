"""Report entry points that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import read_staged, read_table, read_tables
from tillhouse.reports import estimates, rankings, rejections, runs, sales
from tillhouse.tables import CALENDAR, COUNTRY, FACT, PRODUCT, QUARANTINE, RUN_LOG


def overall_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for the whole fact table: revenue, units, average ticket, cancellation rate and date range."""
    return sales.overall(read_table(spark, data_dir, FACT))


def monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross, cancelled and net revenue, units, invoice counts and cancellation rate by month."""
    return sales.monthly(read_table(spark, data_dir, FACT))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table to invoice grain, at which average ticket and cancellation rate are defined."""
    return sales.aggregate_by_invoice(read_table(spark, data_dir, FACT))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and a running total per country, filling missing dates with zero revenue."""
    return sales.compute_daily_revenue(*read_tables(spark, data_dir, FACT, COUNTRY))


def calendar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales KPIs by country, year, quarter and weekday."""
    return sales.aggregate_by_calendar(
        *read_tables(spark, data_dir, FACT, COUNTRY, CALENDAR)
    )


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net units, including sold and cancelled units and revenue."""
    return rankings.rank_products(*read_tables(spark, data_dir, FACT, PRODUCT))


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by net revenue, including unit, invoice and identified customer counts."""
    return rankings.rank_countries(*read_tables(spark, data_dir, FACT, COUNTRY))


def customer_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average ticket, cancellation rate and rank for each identified customer."""
    return rankings.rank_customers(read_table(spark, data_dir, FACT))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net units."""
    return rankings.get_top_products(*read_tables(spark, data_dir, FACT, PRODUCT))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by net revenue."""
    return rankings.get_top_countries(*read_tables(spark, data_dir, FACT, COUNTRY))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net units for each country and month."""
    return rankings.get_top_products_per_country(
        *read_tables(spark, data_dir, FACT, PRODUCT, COUNTRY)
    )


def rejections_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by batch and reason."""
    return rejections.count_rejections(
        read_table(spark, data_dir, QUARANTINE), "batch_id", "reason"
    )


def rejections_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by reason across all batches."""
    return rejections.count_rejections(
        read_table(spark, data_dir, QUARANTINE), "reason"
    )


def rejection_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful run's rejections by reason, as a percentage of its source rows."""
    return rejections.get_latest_rejection_rates(
        *read_tables(spark, data_dir, QUARANTINE, RUN_LOG)
    )


def rejected_rows_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first seven rejected rows per reason from the latest successful run."""
    return rejections.get_latest_rejection_examples(
        *read_tables(spark, data_dir, QUARANTINE, RUN_LOG)
    )


def recurring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected in multiple runs, flagging those rejected in the latest successful run."""
    return rejections.find_recurring_rejections(
        *read_tables(spark, data_dir, QUARANTINE, RUN_LOG)
    )


def last_successful_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit record of the latest successful run."""
    return runs.get_latest_successful_runs(read_table(spark, data_dir, RUN_LOG)).drop(
        "source_path"
    )


def compare_last_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact row count deltas for the last two successful runs. A rerun has a delta of zero."""
    return runs.get_latest_run_deltas(read_table(spark, data_dir, RUN_LOG))


def presentation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sixteen labelled load and sales metrics for the latest successful run as one ordered table."""
    run_log, quarantine, fact = read_tables(spark, data_dir, RUN_LOG, QUARANTINE, FACT)
    return runs.build_run_metrics(
        run_log, read_staged(spark, data_dir), quarantine, fact
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices, customers and products per country, by month and across all months."""
    return estimates.distinct_counts(read_table(spark, data_dir, FACT))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median, p90 and p99 of invoice totals to show the spread that an average hides."""
    return estimates.ticket_quantiles(read_table(spark, data_dir, FACT))

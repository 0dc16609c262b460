"""Entry points that run each star schema maintenance step on its own against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import TRIAL_RUN, create_trial_warehouse
from tillhouse.tables import (
    BATCH_SUMMARY,
    CALENDAR,
    COUNTRY,
    DIMENSIONS,
    FACT,
    PRODUCT,
    QUARANTINE,
    RUN_LOG,
    WORK,
    Table,
)
from tillhouse.warehouse.dimensions import extract_dimension_members, upsert_dimensions
from tillhouse.warehouse.run_log import Run, build_batch_filter, write_completed_run_log
from tillhouse.warehouse.summary import write_summaries


def _upsert_dimension(
    spark: SparkSession, data_dir: str, dimension: Table, run: Run
) -> DataFrame:
    warehouse = create_trial_warehouse(spark, data_dir, WORK, dimension)
    upsert_dimensions(
        warehouse,
        {dimension: extract_dimension_members(warehouse.read(WORK))[dimension]},
        run.now(),
    )
    return warehouse.read(dimension)


def upsert_dim_product(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Upsert the product dimension from the work table: latest description per stock code, stable surrogate keys."""
    return _upsert_dimension(spark, data_dir, PRODUCT, run)


def upsert_dim_country(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Insert new countries from the work table into the country dimension, leaving existing rows unchanged."""
    return _upsert_dimension(spark, data_dir, COUNTRY, run)


def upsert_dim_date(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Upsert the date dimension with the work table's invoice dates and their Portuguese month and weekday names."""
    return _upsert_dimension(spark, data_dir, CALENDAR, run)


def batch_indicators(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Compute and store summary metrics for every logged batch from its fact rows."""
    warehouse = create_trial_warehouse(spark, data_dir, FACT, RUN_LOG)
    warehouse.commit(
        replace={
            BATCH_SUMMARY: [
                write_summaries(warehouse, warehouse.read(RUN_LOG), run.now())
            ]
        }
    )
    return warehouse.read(BATCH_SUMMARY).drop("calculated_at")


def close_run(spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN) -> DataFrame:
    """Mark the work table's run as SUCCESS, recount its work, quarantine and fact rows, and return the full log."""
    warehouse = create_trial_warehouse(spark, data_dir, RUN_LOG, WORK, QUARANTINE, FACT)
    lines_df = warehouse.read(WORK)
    warehouse.commit(
        replace={
            RUN_LOG: [
                write_completed_run_log(
                    warehouse, lines_df, run.now(), build_batch_filter(lines_df)
                )
            ]
        }
    )
    return warehouse.read(RUN_LOG)

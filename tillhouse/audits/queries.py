"""Audit queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.audits import acceptance, changes, integrity, revenue
from tillhouse.audits.acceptance import DOCUMENTED_BASELINE, Baseline
from tillhouse.audits.integrity import union_table_results
from tillhouse.audits.realign import realign
from tillhouse.datasets import (
    TRIAL_RUN,
    read_staged,
    read_table,
    read_tables,
    get_text_source,
    create_trial_warehouse,
)
from tillhouse.operators.constraints import key_counts
from tillhouse.plans.load import publish_validated_batch
from tillhouse.quality.rules import validate_distinct_records, work_lines
from tillhouse.quality.staging import stage, staged_lines, with_batch_metadata
from tillhouse.quality.treatment import validate_and_write_batch
from tillhouse.reports.runs import get_latest_successful_runs
from tillhouse.tables import (
    CALENDAR,
    COUNTRY,
    DIMENSIONS,
    FACT,
    FACT_DRAFT,
    PRODUCT,
    PRODUCT_DRAFT,
    QUARANTINE,
    RESENT_SHEET,
    RUN_LOG,
    STAGING,
    WORK,
    Table,
)
from tillhouse.warehouse.run_log import Run, upsert_run_log
from tillhouse.warehouse.store import Warehouse

_PRODUCT_DIM_BY_FACT = {FACT: PRODUCT, FACT_DRAFT: PRODUCT_DRAFT}


def _count_keys_by_table(
    spark: SparkSession, data_dir: str, *tables: Table
) -> DataFrame:
    return union_table_results(
        {
            table: key_counts(read_table(spark, data_dir, table), table.key)
            for table in tables
        }
    )


def _read_sheet_work_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_lines(validate_distinct_records(read_staged(spark, data_dir)))


def natural_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table and its draft for duplicate natural keys, which indicate a non-idempotent load."""
    counts_df = _count_keys_by_table(
        spark, data_dir, FACT, FACT_DRAFT
    ).withColumnRenamed("table_rows", "fact_rows")
    return counts_df.withColumn("difference", col("fact_rows") - col("distinct_keys"))


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that business keys are unique within each dimension."""
    return _count_keys_by_table(
        spark, data_dir, PRODUCT, PRODUCT_DRAFT, COUNTRY, CALENDAR
    ).drop("distinct_keys")


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the fact table and its draft with no matching product, country or date dimension row."""
    return union_table_results(
        {
            fact_table: integrity.count_orphaned_facts(
                *read_tables(
                    spark, data_dir, fact_table, product_table, COUNTRY, CALENDAR
                )
            )
            for fact_table, product_table in _PRODUCT_DIM_BY_FACT.items()
        }
    )


def fact_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price, quantity, cancellation flag and amount rule violations in the fact table and its draft."""
    return union_table_results(
        {
            table: integrity.count_rule_violations(read_table(spark, data_dir, table))
            for table in (FACT, FACT_DRAFT)
        }
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key, foreign key, not-null, length and value constraint in both draft tables."""
    fact_df, product_df, country_df, calendar_df = read_tables(
        spark, data_dir, FACT_DRAFT, PRODUCT_DRAFT, COUNTRY, CALENDAR
    )
    parents = {PRODUCT: product_df, COUNTRY: country_df, CALENDAR: calendar_df}
    return integrity.count_constraint_violations(
        {FACT_DRAFT: fact_df, PRODUCT_DRAFT: product_df}, parents
    )


def warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each declared constraint in the stored run log, quarantine, work table and star schema."""
    tables = (RUN_LOG, QUARANTINE, WORK, *DIMENSIONS, FACT)
    dfs_by_table = dict(zip(tables, read_tables(spark, data_dir, *tables), strict=True))
    return integrity.count_constraint_violations(dfs_by_table, dfs_by_table)


def key_agreement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the fact table and its draft whose product or date key exists but references the wrong row."""
    return union_table_results(
        {
            fact_table: integrity.count_key_mismatches(
                *read_tables(spark, data_dir, fact_table, product_table, CALENDAR)
            )
            for fact_table, product_table in _PRODUCT_DIM_BY_FACT.items()
        }
    )


def inconsistent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices that are overcounted because their lines differ in customer, country, day or cancellation flag."""
    return integrity.find_inconsistent_invoices(read_table(spark, data_dir, FACT))


def reconcile_load(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Run a trial load and reconcile written row counts from source to staging to the work table or quarantine."""
    warehouse = create_trial_warehouse(spark, data_dir, QUARANTINE)
    upsert_run_log(
        warehouse,
        run,
        rows_source=stage(warehouse, get_text_source(spark, data_dir).read(spark), run),
    )
    publish_validated_batch(
        warehouse,
        validate_and_write_batch(warehouse, warehouse.read(STAGING), run),
        run,
    )
    return acceptance.reconcile_batch(warehouse, run.batch_id)


def baseline_check(
    spark: SparkSession, data_dir: str, baseline: Baseline = DOCUMENTED_BASELINE
) -> DataFrame:
    """Compare six metrics for an initial load of the sheet with the expected source baseline."""
    return acceptance.compare_with_baseline(
        read_staged(spark, data_dir), acceptance.build_baseline_df(spark, baseline)
    )


def validate_stored_run(
    spark: SparkSession, data_dir: str, baseline: Baseline = DOCUMENTED_BASELINE
) -> DataFrame:
    """Diagnose validation failures by recounting the latest successful run's stored rows without revalidating them."""
    if Warehouse.exists(spark, data_dir):
        warehouse = Warehouse(spark, data_dir)
    else:
        # Exports do not include the staging table, so rebuild it from the sheet.
        warehouse = create_trial_warehouse(
            spark, data_dir, RUN_LOG, WORK, QUARANTINE, FACT
        )
        if latest_run := get_latest_successful_runs(warehouse.read(RUN_LOG)).first():
            warehouse.replace(
                STAGING,
                with_batch_metadata(
                    read_staged(spark, data_dir), latest_run.batch_id, TRIAL_RUN.now()
                ),
            )
    return acceptance.recount_latest_run(warehouse, baseline).drop("baseline")


def audit_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's logged counters with its current row counts in the quarantine and fact tables."""
    return acceptance.audit_logged_counters(
        *read_tables(spark, data_dir, RUN_LOG, QUARANTINE, FACT)
    )


def money_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue in the fact table with totals computed directly from the sheet."""
    return revenue.reconcile_monthly_revenue(
        _read_sheet_work_lines(spark, data_dir), read_table(spark, data_dir, FACT)
    )


def amount_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's revenue error caused by rounded line amounts and cancellations with positive amounts."""
    return revenue.measure_amount_errors(read_table(spark, data_dir, FACT))


def trace_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each sheet line to its validation result and fact row to show what a reload would add, update or retain."""
    return changes.trace_lines(
        read_staged(spark, data_dir), read_table(spark, data_dir, FACT)
    )


def fact_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the work table merge, showing which facts it would insert, update, retain or only give a new batch ID."""
    return changes.preview_merge(*read_tables(spark, data_dir, WORK, FACT, COUNTRY))


def shifted_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that were duplicated because their line numbers changed in a resent sheet."""
    return changes.find_superseded_facts(read_table(spark, data_dir, FACT))


def realign_resent_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sheet lines one-to-one with stored facts, allowing for shifted line numbers and corrected values."""
    return realign(
        _read_sheet_work_lines(spark, data_dir), read_table(spark, data_dir, FACT)
    )


def realign_edited_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each line of an edited, renumbered and resent sheet with its stored fact."""
    resent_df, fact_df = read_tables(spark, data_dir, RESENT_SHEET, FACT)
    return realign(
        work_lines(validate_distinct_records(staged_lines(resent_df))), fact_df
    )

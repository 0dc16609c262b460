"""End-to-end jobs run on a trial warehouse, which is seeded from a data directory and never modifies it.

They provide a dry run of a load, and simulate reloads, failures and restarts on real data.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
)

from tillhouse.audits.acceptance import (
    DOCUMENTED_BASELINE,
    Baseline,
    run_acceptance_checks,
)
from tillhouse.datasets import (
    SECOND_TRIAL_RUN,
    TRIAL_RUN,
    read_staged,
    read_table,
    read_tables,
    get_text_source,
    create_trial_warehouse,
    get_typed_source,
)
from tillhouse.errors import DATA_ERRORS
from tillhouse.functions.money import total
from tillhouse.operators.frames import combine_summaries, union_by_name
from tillhouse.plans.dashboard import (
    CARDS,
    LOAD_CARDS,
    publish_readout,
    refresh_load_cards,
    refresh_sales_cards,
)
from tillhouse.plans.load import (
    apply_work_lines,
    attempt_load,
    begin_load,
    load_delivery,
    run_load,
)
from tillhouse.plans.monthly_report import MONTHLY_REPORT, refresh_report, store_report
from tillhouse.plans.publish import validate_and_publish
from tillhouse.quality.treatment import unstorable_cells
from tillhouse.reports.measures import REVENUE_MEASURES, totals
from tillhouse.reports.readout import unpivot_sections
from tillhouse.reports.runs import get_latest_successful_runs
from tillhouse.reports.sales import MONTHLY_MEASURES
from tillhouse.sources.deliveries import (
    MISMATCH,
    MISSING,
    UNLISTED,
    filter_verified_files,
    stored_delivery,
)
from tillhouse.sources.intake import DELIVERED_SHEET, assemble_sheet, record_file_checks
from tillhouse.sources.sheets import Source
from tillhouse.tables import (
    BATCH_SUMMARY,
    CALENDAR,
    COUNTRY,
    DIMENSIONS,
    FACT,
    FACT_DRAFT,
    PRODUCT,
    PRODUCT_DRAFT,
    QUARANTINE,
    RUN_COUNTERS,
    RUN_LOG,
    SOURCE_FILES,
    STAGING,
    WORK,
    Table,
)
from tillhouse.warehouse.run_log import Run
from tillhouse.warehouse.store import Warehouse

# Tables that persist across loads.
_HISTORY_TABLES = (*DIMENSIONS, FACT, QUARANTINE, RUN_LOG)

_SIZE_COLUMNS = {
    FACT: "total_facts",
    QUARANTINE: "total_quarantine",
    PRODUCT: "products",
    COUNTRY: "countries",
    CALENDAR: "dates",
}


def _run_outcome(warehouse: Warehouse, run: Run, *extra_cols: str) -> DataFrame:
    return (
        warehouse.read(RUN_LOG)
        .where(run.owns())
        .select("batch_id", "status", *RUN_COUNTERS, *extra_cols)
    )


def _table_row_counts(warehouse: Warehouse, *tables: Table) -> list[DataFrame]:
    return [
        warehouse.read(table).agg(count("*").alias(_SIZE_COLUMNS[table]))
        for table in tables
    ]


def _fact_totals(warehouse: Warehouse, *measures: str) -> DataFrame:
    return totals(warehouse.read(FACT), max_sale_sk=F.max("sale_sk")).select(*measures)


def warehouse_load(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load the sheet into the existing warehouse and return the full fact table, unchanged if the batch is rejected."""
    return attempt_load(
        create_trial_warehouse(spark, data_dir, *_HISTORY_TABLES),
        get_text_source(spark, data_dir),
        run,
    ).read(FACT)


def warehouse_first_load(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load the sheet into a new, empty warehouse and report its counts, dimension sizes and revenue."""
    warehouse = attempt_load(
        create_trial_warehouse(spark, data_dir), get_text_source(spark, data_dir), run
    )
    return combine_summaries(
        _run_outcome(warehouse, run),
        *_table_row_counts(warehouse, *DIMENSIONS),
        _fact_totals(warehouse, *REVENUE_MEASURES),
    )


def warehouse_reload(
    spark: SparkSession,
    data_dir: str,
    runs: tuple[Run, ...] = (TRIAL_RUN, SECOND_TRIAL_RUN),
) -> DataFrame:
    """Load the same sheet twice to show that the fact load is idempotent and both runs are audited. One row per run."""
    warehouse = create_trial_warehouse(spark, data_dir, *_HISTORY_TABLES)
    reports = []
    for run in runs:
        warehouse = attempt_load(warehouse, get_text_source(spark, data_dir), run)
        row_counts = _table_row_counts(warehouse, FACT, QUARANTINE, PRODUCT)
        fact_totals = _fact_totals(warehouse, "max_sale_sk", "amount_sum")
        reports.append(
            combine_summaries(_run_outcome(warehouse, run), *row_counts, fact_totals)
        )
    return union_by_name(*reports)


def warehouse_load_missing_source(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Simulate a load with a missing source: the run is logged as failed and leaves the warehouse intact."""
    warehouse = create_trial_warehouse(spark, data_dir, *_HISTORY_TABLES)
    with suppress(AnalysisException):
        run_load(
            spark,
            Source(f"{warehouse.folder}/undelivered.parquet"),
            warehouse.folder,
            run,
        )
    warehouse = warehouse.reopen()
    is_finished = coalesce(col("finished_at") >= col("started_at"), lit(False)).alias(
        "finished"
    )
    log_entry = warehouse.read(RUN_LOG).where(run.owns())
    return combine_summaries(
        log_entry.select(
            "batch_id",
            "status",
            is_finished,
            "error_message",
            "rows_source",
            "rows_fact",
        ),
        warehouse.read(RUN_LOG).agg(count("*").alias("total_runs")),
        *_table_row_counts(warehouse, FACT, QUARANTINE, *DIMENSIONS),
        _fact_totals(warehouse, "amount_sum"),
    )


def workbook_load(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load the typed sheet and report the outcome. A valid line that violates a constraint fails the run."""
    warehouse = attempt_load(
        create_trial_warehouse(spark, data_dir, *_HISTORY_TABLES),
        get_typed_source(data_dir),
        run,
    )
    bad_line_count = unstorable_cells(warehouse.read(STAGING)).agg(
        count_distinct("line_seq").alias("bad_lines")
    )
    row_counts = _table_row_counts(warehouse, FACT, QUARANTINE, PRODUCT)
    return combine_summaries(
        _run_outcome(warehouse, run, "error_message"), bad_line_count, *row_counts
    ).select(
        "batch_id",
        "status",
        "bad_lines",
        *RUN_COUNTERS,
        "error_message",
        "total_facts",
        "total_quarantine",
        "products",
    )


def warehouse_load_restart(
    spark: SparkSession,
    data_dir: str,
    stopped: Run = TRIAL_RUN,
    restarted: Run = SECOND_TRIAL_RUN,
) -> DataFrame:
    """Interrupt a load between the dimension and fact steps, restart it, and summarize the fact table by batch."""
    warehouse = create_trial_warehouse(spark, data_dir, *_HISTORY_TABLES)
    with suppress(*DATA_ERRORS):
        begin_load(warehouse, get_text_source(spark, data_dir), stopped)
    key_stats = {
        "min_sale_sk": F.min("sale_sk"),
        "max_sale_sk": F.max("sale_sk"),
        "products": count_distinct("product_sk"),
        "max_product_sk": F.max("product_sk"),
    }
    fact = attempt_load(warehouse, get_text_source(spark, data_dir), restarted).read(
        FACT
    )
    return totals(fact, "batch_id", **key_stats).select(
        "batch_id", "fact_rows", *key_stats, "amount_sum"
    )


def warehouse_load_resume(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Resume an interrupted run from its work table, and report its final run log entry and revenue."""
    warehouse = create_trial_warehouse(spark, data_dir, WORK, *_HISTORY_TABLES)
    apply_work_lines(warehouse, warehouse.read(WORK), run)
    resumed_batch_ids = warehouse.read(WORK).select("batch_id").distinct()
    row_counts = (
        combine_summaries(*_table_row_counts(warehouse, FACT, *DIMENSIONS))
        .select(struct("*"))
        .scalar()
    )
    counters = ("rows_valid", "rows_rejected", "duplicates_removed", "rows_fact")
    return (
        resumed_batch_ids.join(warehouse.read(RUN_LOG), "batch_id")
        .join(warehouse.read(BATCH_SUMMARY), "batch_id")
        .withColumn("sizes", row_counts)
        .select("batch_id", "status", *counters, *REVENUE_MEASURES, "sizes.*")
    )


def verified_files_load(
    spark: SparkSession, data_dir: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load the checksum-verified files into a new warehouse and return each fact row with its source file and line."""
    warehouse = create_trial_warehouse(spark, data_dir)
    delivery = stored_delivery(read_table(spark, data_dir, SOURCE_FILES))
    record_file_checks(warehouse, delivery.files)
    warehouse = attempt_load(warehouse, assemble_sheet(warehouse, delivery), run)
    return (
        warehouse.read(FACT)
        .join(warehouse.read(COUNTRY), "country_sk")
        .join(warehouse.read(CALENDAR), "date_sk")
        .join(warehouse.read(PRODUCT).select("product_sk", "description"), "product_sk")
        .join(
            warehouse.read(DELIVERED_SHEET).select("line_seq", "file_id", "file_line"),
            "line_seq",
        )
        .select(
            "line_seq",
            "file_id",
            "file_line",
            "sale_sk",
            "invoice_no",
            "stock_code",
            "description",
            "country",
            "calendar_date",
            "customer_id",
            "quantity",
            "unit_price",
            "amount",
            "is_cancellation",
        )
    )


def checksum_gate(
    spark: SparkSession,
    data_dir: str,
    runs: tuple[Run, Run] = (TRIAL_RUN, SECOND_TRIAL_RUN),
) -> DataFrame:
    """Load all delivered files (any bad checksum fails the run), then only the verified files. One row per run."""
    warehouse = create_trial_warehouse(spark, data_dir, *_HISTORY_TABLES)
    source_files = read_table(spark, data_dir, SOURCE_FILES)
    error_statuses = {"missing": MISSING, "unlisted": UNLISTED, "mismatched": MISMATCH}
    file_counts = [
        count_if(col("status") == status).alias(name)
        for name, status in error_statuses.items()
    ]
    reports = []
    for run, delivery in zip(
        runs,
        map(stored_delivery, (source_files, filter_verified_files(source_files))),
        strict=True,
    ):
        with suppress(*DATA_ERRORS):
            load_delivery(spark, delivery, warehouse.folder, run)
        warehouse = warehouse.reopen()
        report = combine_summaries(
            delivery.files.agg(
                lit(run.batch_id).alias("batch_id"),
                count("*").alias("files"),
                *file_counts,
            ),
            _run_outcome(warehouse, run).select(
                "status", "rows_source", "rows_rejected", "rows_fact"
            ),
            get_latest_successful_runs(warehouse.read(RUN_LOG)).select(
                col("batch_id").alias("latest_batch")
            ),
            _fact_totals(warehouse, "fact_rows", "amount_sum").withColumnRenamed(
                "fact_rows", "total_facts"
            ),
        )
        reports.append(report)
    return union_by_name(*reports)


def load_and_validate(
    spark: SparkSession,
    data_dir: str,
    run: Run = TRIAL_RUN,
    baseline: Baseline = DOCUMENTED_BASELINE,
) -> DataFrame:
    """Load the sheet, then run the twelve acceptance checks on the output. Return no rows if the load failed."""
    warehouse = attempt_load(
        create_trial_warehouse(spark, data_dir, *_HISTORY_TABLES),
        get_text_source(spark, data_dir),
        run,
    )
    return run_acceptance_checks(warehouse, run.batch_id, baseline)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the named report views and return the refreshed items of the sales and rejection cards."""
    warehouse = create_trial_warehouse(
        spark, data_dir, FACT, PRODUCT, COUNTRY, QUARANTINE
    )
    refresh_sales_cards(warehouse)
    return warehouse.read(CARDS)


def dashboard_load_cards(
    spark: SparkSession,
    data_dir: str,
    run: Run = TRIAL_RUN,
    baseline: Baseline = DOCUMENTED_BASELINE,
) -> DataFrame:
    """Load the sheet, then refresh the cards for the latest successful run: metrics, checks and sample rejects."""
    warehouse = attempt_load(
        create_trial_warehouse(spark, data_dir, *_HISTORY_TABLES),
        get_text_source(spark, data_dir),
        run,
    )
    refresh_load_cards(warehouse, baseline)
    return warehouse.read(LOAD_CARDS)


def indicator_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, in order, the headline KPIs, run metrics, top 20 products, countries and months."""
    warehouse = create_trial_warehouse(
        spark, data_dir, FACT, PRODUCT, COUNTRY, RUN_LOG, QUARANTINE
    )
    return unpivot_sections(publish_readout(warehouse, read_staged(spark, data_dir)))


def publish_checked_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the stored fact and product tables, then their drafts, and report which pair is published."""
    warehouse = create_trial_warehouse(spark, data_dir, COUNTRY, CALENDAR)
    reports = []
    for attempt, source_tables in enumerate(
        [(FACT, PRODUCT), (FACT_DRAFT, PRODUCT_DRAFT)], start=1
    ):
        candidates = dict(
            zip(
                (FACT, PRODUCT),
                read_tables(spark, data_dir, *source_tables),
                strict=True,
            )
        )
        result = validate_and_publish(warehouse, candidates)
        for table, label in ((FACT, "fact"), (PRODUCT, "product")):
            reports.append(
                result.report.where(col("table_name") == table.name).agg(
                    lit(attempt).alias("attempt"),
                    lit(label).alias("table_name"),
                    candidates[table].groupBy().count().scalar().alias("proposed_rows"),
                    count_if(col("violations") > 0).alias("broken_constraints"),
                    total("violations").alias("violations"),
                    lit(result.published).alias("published"),
                    warehouse.read(table)
                    .groupBy()
                    .count()
                    .scalar()
                    .alias("current_rows"),
                )
            )
    return union_by_name(*reports)


def refresh_monthly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly report, refresh it incrementally from the work table, and flag the refreshed months."""
    warehouse = create_trial_warehouse(spark, data_dir, FACT, WORK)
    store_report(warehouse, warehouse.read(FACT))
    previous_revenue = warehouse.read(MONTHLY_REPORT).select(
        "month_start", col("net_revenue").alias("previous_net")
    )
    refreshed_months = refresh_report(
        warehouse, warehouse.read(FACT), warehouse.read(WORK)
    )
    return (
        warehouse.read(MONTHLY_REPORT)
        .select("month_start", *MONTHLY_MEASURES)
        .join(
            refreshed_months.withColumn("refreshed", lit(True)), "month_start", "left"
        )
        .fillna({"refreshed": False})
        .join(previous_revenue, "month_start", "left")
    )

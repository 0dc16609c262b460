"""Acceptance checks that reconcile stored tables with the run log and the expected source baseline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    unhex,
    when,
)

from tillhouse.audits.integrity import count_orphaned_facts, count_rule_violations
from tillhouse.functions.money import total
from tillhouse.operators.constraints import key_counts
from tillhouse.operators.frames import explode_rows, literal_table, combine_summaries
from tillhouse.quality.rules import (
    is_work_line,
    validate_distinct_records,
    rejected_line_count,
)
from tillhouse.reports.measures import totals
from tillhouse.reports.runs import latest_run_value
from tillhouse.tables import (
    BAD_PRICE,
    BAD_QUANTITY,
    CALENDAR,
    COUNTRY,
    DIMENSIONS,
    DUPLICATE,
    FACT,
    PRODUCT,
    QUARANTINE,
    RUN_LOG,
    STAGING,
    SUCCESS,
    WORK,
)
from tillhouse.warehouse.store import Warehouse

# Baseline metric names: staged lines, three rejection reasons, valid cancellations and fact rows.
SOURCE_LINES = "linhas_origem"
DUPLICATE_LINES = "duplicatas_integrais"
BAD_QUANTITY_LINES = "quantidade_invalida"
BAD_PRICE_LINES = "preco_invalido"
CANCELLATION_LINES = "cancelamentos_validos"
FACT_LINES = "linhas_fato"

Baseline = Mapping[str, int]

# Expected counts for an initial load of the documented source file. Any other source needs its own baseline.
DOCUMENTED_BASELINE: Baseline = {
    SOURCE_LINES: 541909,
    DUPLICATE_LINES: 5268,
    BAD_QUANTITY_LINES: 1336,
    BAD_PRICE_LINES: 1176,
    CANCELLATION_LINES: 9251,
    FACT_LINES: 534129,
}

# Maps each baseline metric to the count column it is compared with for a stored run.
_STORED_METRICS = {
    SOURCE_LINES: "staged",
    DUPLICATE_LINES: "duplicate_rejects",
    BAD_QUANTITY_LINES: "quantity_rejects",
    BAD_PRICE_LINES: "price_rejects",
    CANCELLATION_LINES: "cancellation_lines",
    FACT_LINES: "fact_rows",
}


def run_acceptance_checks(
    warehouse: Warehouse, batch_id: Column | str, baseline: Baseline
) -> DataFrame:
    """Return twelve checks, each with ``expected`` and ``obtained`` values and a ``status`` of OK or FALHOU.

    Checks 1 to 4 and 12 cover the given batch; the rest cover entire tables. The result is empty unless the batch
    is logged as successful. All counts run in one Spark query, so a failed check does not stop the others.
    """
    batch_filter = col("batch_id") == batch_id
    fact_df = warehouse.read(FACT)
    staged_df = warehouse.read(STAGING).where(batch_filter)
    counts_df = combine_summaries(
        warehouse.read(RUN_LOG).where(batch_filter),
        _quarantine_counts(warehouse, batch_filter),
        staged_df.agg(
            (count("*") - count_distinct(unhex("row_hash"))).alias("excess_by_hash")
        ),
        count_orphaned_facts(fact_df, *map(warehouse.read, DIMENSIONS)),
        count_rule_violations(fact_df),
        *(
            key_counts(warehouse.read(table), table.key).select(
                col("repeated_keys").alias(table.name)
            )
            for table in (FACT, *DIMENSIONS)
        ),
    )
    checks = [
        ("Source lines that were not staged", 0, "rows_source - rows_staged"),
        (
            "Staged lines neither valid nor rejected",
            0,
            "rows_staged - rows_valid - rejected",
        ),
        (
            "Lines rejected as duplicates",
            baseline[DUPLICATE_LINES],
            "duplicate_rejects",
        ),
        (
            "Repeated checksums beyond those duplicates",
            0,
            "excess_by_hash - duplicate_rejects",
        ),
        ("Natural keys repeated in the fact", 0, FACT.name),
        ("Stock codes repeated among the products", 0, PRODUCT.name),
        ("Names repeated among the countries", 0, COUNTRY.name),
        ("Dates repeated in the calendar", 0, CALENDAR.name),
        ("Facts without a dimension row", 0, "without_any"),
        ("Facts that break a rule", 0, "any_rule"),
        ("Facts stored", baseline[FACT_LINES], "fact_rows"),
        ("Lines in the source", baseline[SOURCE_LINES], "rows_source"),
    ]
    check_rows = [
        (check_no, name, lit(expected).cast("bigint"), expr(actual_expr))
        for check_no, (name, expected, actual_expr) in enumerate(checks, start=1)
    ]
    return (
        counts_df.where(col("status") == SUCCESS)
        .select(
            explode_rows(["check_no", "check_name", "expected", "obtained"], check_rows)
        )
        .withColumn(
            "status", when(col("obtained") == col("expected"), "OK").otherwise("FALHOU")
        )
    )


def reconcile_batch(warehouse: Warehouse, batch_id: Column | str) -> DataFrame:
    """Return one row reconciling a batch's counts: source vs. staging, and staging vs. work table plus quarantine."""
    batch_filter = col("batch_id") == batch_id
    counts_df = combine_summaries(
        warehouse.read(RUN_LOG).where(batch_filter).select("batch_id", "rows_source"),
        warehouse.read(STAGING).where(batch_filter).agg(count("*").alias("staged")),
        warehouse.read(WORK).where(batch_filter).agg(count("*").alias("valid")),
        _quarantine_counts(warehouse, batch_filter).select("rejected"),
    )
    return counts_df.selectExpr(
        "*",
        "rows_source - staged AS source_difference",
        "staged - valid - rejected AS routing_difference",
    )


def recount_latest_run(warehouse: Warehouse, baseline: Baseline) -> DataFrame:
    """Recompute the latest successful run's counts from the stored tables to diagnose validation failures.

    Returns one row, or none if no run succeeded. ``baseline_misses`` is the number of metrics that differ from
    ``baseline``. The ``baseline`` column lists each ``metric`` with its ``expected`` and ``actual`` values.
    """
    latest_batch_id = latest_run_value(warehouse.read(RUN_LOG))
    batch_filter = col("batch_id") == latest_batch_id
    hashes_df = (
        warehouse.read(STAGING)
        .where(batch_filter)
        .select(unhex("row_hash").alias("digest"))
    )
    counts_df = combine_summaries(
        warehouse.read(RUN_LOG).where(batch_filter).select("batch_id", "rows_source"),
        key_counts(hashes_df, ["digest"]).toDF(
            "staged", "distinct_hashes", "repeated_hashes"
        ),
        warehouse.read(WORK).where(batch_filter).agg(count("*").alias("valid")),
        _quarantine_counts(warehouse, batch_filter),
        totals(warehouse.read(FACT)).select("cancellation_lines", "fact_rows"),
    )
    metrics = [
        struct(
            lit(metric).alias("metric"),
            lit(baseline[metric]).alias("expected"),
            col(name).alias("actual"),
        )
        for metric, name in _STORED_METRICS.items()
        if metric in baseline
    ]
    comparison_df = counts_df.where(col("batch_id").isNotNull()).withColumn(
        "baseline", array(*metrics)
    )
    return comparison_df.selectExpr(
        *("batch_id", "rows_source", "staged", "valid", "rejected"),
        "rows_source - staged AS source_difference",
        "staged - valid - rejected AS routing_difference",
        "repeated_hashes",
        "staged - distinct_hashes AS excess_by_hash",
        *("duplicate_rejects", "quantity_rejects", "price_rejects"),
        "staged - distinct_hashes - duplicate_rejects AS hash_difference",
        *("cancellation_lines", "fact_rows"),
        "size(filter(baseline, metric -> metric.actual != metric.expected)) AS baseline_misses",
        "baseline",
    )


def build_baseline_df(spark: SparkSession, baseline: Baseline) -> DataFrame:
    baseline_df = literal_table(spark, ["metric", "expected"], baseline.items())
    return baseline_df.withColumn("expected", col("expected").cast("bigint"))


def compare_with_baseline(staged_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compare each ``metric`` in ``baseline_df`` with the count an initial load of the staged lines would produce."""
    actual_df = validate_distinct_records(staged_df).agg(
        total("copies").alias(SOURCE_LINES),
        total(rejected_line_count(DUPLICATE)).alias(DUPLICATE_LINES),
        total(rejected_line_count(BAD_QUANTITY)).alias(BAD_QUANTITY_LINES),
        total(rejected_line_count(BAD_PRICE)).alias(BAD_PRICE_LINES),
        count_if(col("is_cancellation") & is_work_line()).alias(CANCELLATION_LINES),
        count_if(is_work_line()).alias(FACT_LINES),
    )
    return (
        baseline_df.join(
            actual_df.unpivot([], None, "metric", "actual"), "metric", "left"
        )
        .withColumn("difference", col("actual") - col("expected"))
        .withColumn(
            "status", when(col("difference") == 0, "OK").otherwise("DIVERGENTE")
        )
    )


def audit_logged_counters(
    run_log_df: DataFrame, quarantine_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Compare each batch's logged counters with its current row counts. Reloaded facts belong to the later batch."""
    logged_df = run_log_df.selectExpr(
        "batch_id",
        "status",
        "rows_rejected AS logged_rejected",
        "rows_fact AS logged_facts",
    )
    quarantine_counts_df = quarantine_df.groupBy("batch_id").agg(
        count("*").alias("quarantine_rows"),
        count_distinct("line_seq").alias("quarantine_lines"),
    )
    fact_counts_df = fact_df.groupBy("batch_id").agg(count("*").alias("current_facts"))
    has_rows = col("quarantine_rows") + col("current_facts") > 0
    return (
        logged_df.join(quarantine_counts_df, "batch_id", "full")
        .join(fact_counts_df, "batch_id", "full")
        .fillna(0, ["quarantine_rows", "quarantine_lines", "current_facts"])
        .withColumns(
            {
                "rejected_difference": col("logged_rejected") - col("quarantine_rows"),
                "fact_difference": col("logged_facts") - col("current_facts"),
                "left_rows_behind": has_rows & ~col("status").eqNullSafe(SUCCESS),
            }
        )
    )


def _quarantine_counts(warehouse: Warehouse, batch_filter: Column) -> DataFrame:
    return (
        warehouse.read(QUARANTINE)
        .where(batch_filter)
        .agg(
            count_distinct("line_seq").alias("rejected"),
            count_if(col("reason") == DUPLICATE).alias("duplicate_rejects"),
            count_if(col("reason") == BAD_QUANTITY).alias("quantity_rejects"),
            count_if(col("reason") == BAD_PRICE).alias("price_rejects"),
        )
    )

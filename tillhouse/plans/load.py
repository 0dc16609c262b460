"""Load one sheet into the staging, quarantine, dimension, fact, batch summary and run log tables.

Every step commits its tables atomically and is idempotent. An interrupted load can therefore be
restarted or, if its work table was saved, resumed. A failed load leaves only its staged and
malformed lines and its run log row.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import DATA_ERRORS, BatchRejectedError
from tillhouse.operators.constraints import count_invalid_row_numbers
from tillhouse.operators.lookup import lookup
from tillhouse.quality.staging import store_malformed_lines, stage
from tillhouse.quality.treatment import ValidatedBatch, validate_and_write_batch
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.intake import (
    assemble_sheet,
    validate_delivery,
    record_file_checks,
)
from tillhouse.sources.parquet import read_paths
from tillhouse.sources.sheets import Source
from tillhouse.tables import (
    BATCH_SUMMARY,
    FACT,
    QUARANTINE,
    RUN_LOG,
    STAGING,
    SUCCESS,
    WORK,
)
from tillhouse.warehouse.dimensions import extract_dimension_members, upsert_dimensions
from tillhouse.warehouse.fact import write_merged_fact
from tillhouse.warehouse.quarantine import find_stale_rejects, write_rejects
from tillhouse.warehouse.run_log import (
    Run,
    build_batch_filter,
    failure_logged,
    open_run,
    upsert_run_log,
    write_completed_run_log,
)
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.summary import write_summaries


class LoadedWarehouse(Warehouse):
    """The warehouse version produced by a load, with the number of CSV lines stored as malformed."""

    malformed_lines: int = 0


def run_load(
    spark: SparkSession, source: Source, warehouse_dir: str, run: Run | None = None
) -> LoadedWarehouse:
    """Load ``source`` into the warehouse at ``warehouse_dir``, creating it if needed, and return its new version.

    ``run`` supplies the batch id and run time, which default to a new UUID and the current time. The run is logged
    as RUNNING, then as SUCCESS with its counts, or as FAILED with the error, which is re-raised.
    """
    run = run or Run()
    warehouse = LoadedWarehouse.create(spark, warehouse_dir)
    with failure_logged(warehouse, run):
        open_run(warehouse, run, source.name)
        warehouse.malformed_lines = _prepare_load(warehouse, source, run)
        _merge_and_finish_run(
            warehouse, warehouse.read(WORK), run.as_batches(spark), run.owns(), run
        )
    return warehouse


def attempt_load(warehouse: Warehouse, source: Source, run: Run) -> Warehouse:
    """Run a load and return the reopened warehouse. Data errors are suppressed and appear only in the run log."""
    with suppress(*DATA_ERRORS):
        run_load(warehouse.spark, source, warehouse.folder, run)
    return warehouse.reopen()


def load_delivery(
    spark: SparkSession, delivery: Delivery, warehouse_dir: str, run: Run | None = None
) -> Warehouse:
    """Load the files of a delivery as one sheet, only if every file exactly matches its listed version.

    A validation failure is logged as a FAILED run and raised as ``DeliveryValidationError``. Invalid headers and
    malformed lines in an accepted delivery are recorded in the ``refused_file_lines`` table.
    """
    run = run or Run()
    warehouse = Warehouse.create(spark, warehouse_dir)
    with failure_logged(warehouse, run):
        open_run(warehouse, run, "delivery")
        file_checks = materialize(delivery.files)
        validate_delivery(file_checks)
        record_file_checks(warehouse, file_checks)
        sheet = assemble_sheet(warehouse, delivery)
    return run_load(spark, sheet, warehouse_dir, run)


def begin_load(warehouse: Warehouse, source: Source, run: Run) -> None:
    """Run the first half of a load, through the dimension upserts. The run stays RUNNING until it is resumed."""
    with failure_logged(warehouse, run):
        open_run(warehouse, run, source.name)
        _prepare_load(warehouse, source, run)


def resume_load(warehouse: Warehouse, run: Run | None = None) -> bool:
    """Resume an interrupted run from its saved work table, and return whether there was one.

    Lines from successful runs are skipped, because reapplying them would overwrite later corrections.
    """
    successful_batches = (
        warehouse.read(RUN_LOG).where(col("status") == SUCCESS).select("batch_id")
    )
    return apply_work_lines(
        warehouse,
        lookup(warehouse.read(WORK), successful_batches, "batch_id", how="left_anti"),
        run or Run(),
    )


def apply_work_lines(warehouse: Warehouse, work_lines: DataFrame, run: Run) -> bool:
    """Merge saved work lines without revalidating them, and return whether there were any.

    The lines keep their own batch id, and success or failure is logged on that batch. ``run`` only supplies the time.
    """
    batches = materialize(work_lines.select("batch_id").distinct())
    if batches.isEmpty():
        return False
    with failure_logged(warehouse, run, batches):
        upsert_dimensions(warehouse, extract_dimension_members(work_lines), run.now())
        _merge_and_finish_run(
            warehouse, work_lines, batches, build_batch_filter(batches), run
        )
    return True


def publish_validated_batch(
    warehouse: Warehouse, validated_batch: ValidatedBatch, run: Run
) -> None:
    """Replace the work table and append to the quarantine atomically, so readers see both changes or neither."""
    rejects_path = write_rejects(warehouse, validated_batch.rejected, run)
    warehouse.commit(
        replace={WORK: validated_batch.work_paths}, append={QUARANTINE: [rejects_path]}
    )


def _prepare_load(warehouse: Warehouse, source: Source, run: Run) -> int:
    """Stage and validate the source, write work, quarantine and dimensions, and return the malformed line count."""
    sheet = source.read(warehouse.spark)
    source_count, malformed_count = run_in_parallel(
        warehouse.spark,
        lambda: stage(warehouse, sheet, run),
        lambda: store_malformed_lines(warehouse, sheet, run),
    )
    validated_batch = _validate_or_reject_batch(warehouse, source_count, run)
    members = extract_dimension_members(
        read_paths(warehouse.spark, validated_batch.work_paths, WORK)
    )
    run_in_parallel(
        warehouse.spark,
        lambda: publish_validated_batch(warehouse, validated_batch, run),
        lambda: upsert_dimensions(warehouse, members, run.now()),
    )
    return malformed_count


def _validate_or_reject_batch(
    warehouse: Warehouse, source_count: int, run: Run
) -> ValidatedBatch:
    """Validate the staged lines. The staging, work, quarantine and fact keys all depend on valid line numbers."""
    staged = warehouse.read(STAGING)
    validated_batch, misnumbered_count, has_no_prior_rejects, _ = run_in_parallel(
        warehouse.spark,
        lambda: validate_and_write_batch(warehouse, staged, run),
        lambda: count_invalid_row_numbers(staged, "line_seq"),
        lambda: warehouse.read(QUARANTINE).where(run.owns()).isEmpty(),
        lambda: upsert_run_log(warehouse, run, rows_source=source_count),
    )
    if misnumbered_count:
        raise BatchRejectedError(
            f"{misnumbered_count} lines have a line number that is missing, repeated or not above zero."
        )
    if validated_batch.unstorable_count:
        raise BatchRejectedError(
            f"{validated_batch.unstorable_count} valid lines have a missing, overlong or out-of-range value."
        )
    if not has_no_prior_rejects and (
        stale_count := find_stale_rejects(
            warehouse, validated_batch.rejected, run
        ).count()
    ):
        raise BatchRejectedError(
            f"Batch {run.batch_id} already has {stale_count} rejects that this sheet lacks. Use a new id."
        )
    return validated_batch


def _merge_and_finish_run(
    warehouse: Warehouse,
    work_lines: DataFrame,
    batches: DataFrame,
    batch_filter: Column,
    run: Run,
) -> None:
    """Commit the fact table, summary and completed run log atomically, so an unfinished run's facts are not visible."""
    fact_paths = {FACT: write_merged_fact(warehouse, work_lines, run.now())}
    preview = warehouse.preview(fact_paths)
    summary_path, log_path = run_in_parallel(
        warehouse.spark,
        lambda: write_summaries(preview, batches, run.now(), batch_filter),
        lambda: write_completed_run_log(preview, batches, run.now(), batch_filter),
    )
    warehouse.commit(
        replace=fact_paths | {BATCH_SUMMARY: [summary_path], RUN_LOG: [log_path]}
    )

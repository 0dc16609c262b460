"""The audit log: one row per run, tracking its status from RUNNING to SUCCESS or FAILED."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from tillhouse.functions.calendar import time_literal
from tillhouse.functions.money import total
from tillhouse.operators.frames import literal_table, union_by_name
from tillhouse.operators.upsert import upsert
from tillhouse.tables import (
    DIMENSIONS,
    DUPLICATE,
    FACT,
    FAILED,
    QUARANTINE,
    RUN_LOG,
    STAGING,
    SUCCESS,
    WORK,
    Table,
)
from tillhouse.warehouse.store import Warehouse


@dataclass(frozen=True)
class Run:
    """One execution of a load. Set ``fixed_time`` to pin all its timestamps and make it reproducible."""

    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    fixed_time: datetime | None = None

    def __post_init__(self) -> None:
        max_length = RUN_LOG.max_lengths["batch_id"]
        if not 0 < len(self.batch_id) <= max_length:
            raise ValueError(
                f"A batch id has 1 to {max_length} characters: {self.batch_id!r}"
            )

    def now(self) -> Column:
        """Return the UTC audit timestamp as a literal, so that a retried task writes the same value."""
        return time_literal(self.fixed_time or datetime.now(UTC).replace(tzinfo=None))

    def owns(self) -> Column:
        """Return a predicate matching rows with this run's batch id."""
        return col("batch_id") == self.batch_id

    def as_batches(self, spark: SparkSession) -> DataFrame:
        return literal_table(spark, ["batch_id"], [(self.batch_id,)])


def upsert_run_log(warehouse: Warehouse, run: Run, **values: object) -> None:
    """Update the given columns of the run's log row, inserting the row if it does not exist."""
    entry_df = literal_table(
        warehouse.spark, ["batch_id", *values], [(run.batch_id, *values.values())]
    )
    warehouse.replace(
        RUN_LOG, upsert(warehouse.read(RUN_LOG), entry_df, RUN_LOG, run.now())
    )


def open_run(warehouse: Warehouse, run: Run, source_path: str) -> None:
    """Log the run as RUNNING. Retrying a batch id resets its log row."""
    values = {
        "batch_id": run.batch_id,
        "started_at": run.now(),
        "source_path": source_path,
        **RUN_LOG.defaults,
    }
    entry_df = literal_table(warehouse.spark, list(values), [values.values()])
    warehouse.replace(
        RUN_LOG, union_by_name(warehouse.read(RUN_LOG).where(~run.owns()), entry_df)
    )


@contextmanager
def failure_logged(
    warehouse: Warehouse, run: Run, batches: DataFrame | None = None
) -> Iterator[None]:
    """If the block raises, log the run (or ``batches``, if given) as FAILED and re-raise.

    The same commit rolls back the work table, quarantine and dimensions to their state before the block. The
    rollback is skipped only if another job has committed in the meantime, as that commit may depend on them.
    """
    rollback_paths = {
        table: warehouse.paths(table) for table in (WORK, QUARANTINE, *DIMENSIONS)
    }
    try:
        yield
    except Exception as error:
        error_message = f"{type(error).__name__}: {str(error).strip()}".splitlines()[0]
        failure_columns = {
            "status": lit(FAILED),
            "finished_at": run.now(),
            "error_message": lit(error_message),
        }
        failed_df = (
            run.as_batches(warehouse.spark) if batches is None else batches
        ).withColumns(failure_columns)
        latest = warehouse.reopen()
        log_path = latest.write(
            RUN_LOG,
            upsert(
                latest.read(RUN_LOG), failed_df, RUN_LOG, failure_columns["finished_at"]
            ),
        )
        latest.commit(
            replace={RUN_LOG: [log_path]}
            | (rollback_paths if latest.version == warehouse.version else {})
        )
        raise


def build_batch_filter(df: DataFrame) -> Column:
    """Build a range predicate for pushdown that covers every ``batch_id`` in ``df``. It is exact for a single batch."""
    return col("batch_id").between(
        *df.agg(F.min("batch_id"), F.max("batch_id")).first()
    )


def write_completed_run_log(
    warehouse: Warehouse,
    batches: DataFrame,
    now: Column,
    batch_filter: Column | str = "true",
) -> str:
    """Write the log with every ``batch_id`` in ``batches`` recounted and set to SUCCESS; return the path to commit.

    ``rows_staged`` keeps its logged value for a batch that is no longer in staging. ``batch_filter`` must match
    all rows of these batches; it lets the scans skip the files of other batches.
    """

    def select_counters(table: Table, **counters: Column | int) -> DataFrame:
        counter_columns = (
            lit(value).cast("int").alias(name) for name, value in counters.items()
        )
        return (
            warehouse.read(table)
            .where(batch_filter)
            .select("batch_id", *counter_columns)
        )

    log_df = warehouse.read(RUN_LOG)
    counters_df = union_by_name(
        batches.select("batch_id", lit(True).alias("closing")),
        log_df.select("batch_id", col("rows_staged").alias("logged_staged")),
        select_counters(STAGING, rows_staged=1),
        select_counters(WORK, rows_valid=1),
        select_counters(
            QUARANTINE, rows_rejected=1, duplicates_removed=col("reason") == DUPLICATE
        ),
        select_counters(FACT, rows_fact=1),
    )
    completed_df = (
        counters_df.groupBy("batch_id")
        .agg(
            bool_or("closing").alias("closing"),
            coalesce(F.sum("rows_staged"), total("logged_staged")).alias("rows_staged"),
            *(
                total(name).alias(name)
                for name in (
                    "rows_valid",
                    "rows_rejected",
                    "duplicates_removed",
                    "rows_fact",
                )
            ),
        )
        .where("closing")
        .drop("closing")
        .withColumns(
            {"status": lit(SUCCESS), "finished_at": now, "error_message": lit(None)}
        )
    )
    return warehouse.write(RUN_LOG, upsert(log_df, completed_df, RUN_LOG, now))

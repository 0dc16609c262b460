"""Validate a staged batch and write its lines partitioned by outcome, in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.operators.frames import explode_rows, filter_without_pushdown
from tillhouse.quality.rules import (
    is_work_line,
    validate_lines,
    validate_distinct_records,
    storage_problems,
    work_values,
)
from tillhouse.sources.parquet import read_paths
from tillhouse.tables import SOURCE_COLUMNS, WORK, Table
from tillhouse.warehouse.run_log import Run
from tillhouse.warehouse.store import Warehouse

_APPROVED = "approved"
_REJECTED = "rejected"
_UNSTORABLE = "unstorable"

_EXCLUDED_LINES = Table(
    "set_aside_lines",
    {
        "line_seq": "bigint",
        "reason": "string",
        "staged": f"struct<{', '.join(f'{col_name}: string' for col_name in SOURCE_COLUMNS)}>",
    },
    key=("line_seq",),
)


@dataclass(frozen=True)
class ValidatedBatch:
    """A batch that has been validated and written, but not yet committed to any table.

    Attributes:
        work_paths: paths to the valid, storable lines, ready to be committed as the work table.
        rejected: ``line_seq``, ``reason`` and staged source columns of the rejected lines.
        unstorable: the same columns for the valid lines that violate work table constraints.
        unstorable_count: the number of unstorable lines.
    """

    work_paths: list[str]
    rejected: DataFrame
    unstorable: DataFrame
    unstorable_count: int


def validate_and_write_batch(
    warehouse: Warehouse, staged: DataFrame, run: Run
) -> ValidatedBatch:
    """Validate the staged lines and write each exactly once, partitioned by outcome.

    An existing ``row_hash`` column, such as the staging table's, is reused rather than recomputed.
    """
    passthrough_cols = ["row_hash"] if "row_hash" in staged.columns else []
    work_cols = work_values() | {name: col(name) for name in passthrough_cols}
    outcome = (
        when(is_work_line(), _APPROVED)
        .when(col("reason").isNull(), _UNSTORABLE)
        .otherwise(_REJECTED)
    )
    classified = (
        validate_lines(staged, carried=passthrough_cols)
        .withColumn("outcome", outcome)
        .select(
            "line_seq",
            lit(run.batch_id).alias("batch_id"),
            *(expr.alias(name) for name, expr in work_cols.items()),
            run.now().alias("treated_at"),
            "reason",
            when(col("outcome") != _APPROVED, struct(*SOURCE_COLUMNS)).alias("staged"),
            "outcome",
        )
    )
    approved_paths, rejected_paths, unstorable_paths = warehouse.write_apart(
        WORK, classified, (_APPROVED, _REJECTED, _UNSTORABLE)
    )

    def read_excluded_lines(paths: list[str]) -> DataFrame:
        return read_paths(warehouse.spark, paths, _EXCLUDED_LINES).select(
            "line_seq", "reason", "staged.*"
        )

    unstorable = read_excluded_lines(unstorable_paths)
    return ValidatedBatch(
        approved_paths,
        read_excluded_lines(rejected_paths),
        unstorable,
        unstorable.count() if unstorable_paths else 0,
    )


def unstorable_cells(staged: DataFrame) -> DataFrame:
    """Return ``line_seq``, ``column_name`` and ``problem`` for each constraint violation in a valid line.

    Any such violation fails the load.
    """
    valid = filter_without_pushdown(
        validate_distinct_records(staged), col("reason").isNull()
    )
    return valid.select(
        "line_seq", explode_rows(["column_name", "problem"], storage_problems().items())
    ).dropna()

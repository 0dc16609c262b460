"""Streaming ingestion of delivered files. Each file is an independent sheet, so the stream is stateless."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.quality.rules import validate_lines
from tillhouse.scratch import work_tables
from tillhouse.sources.deliveries import (
    BAD_HEADER,
    MALFORMED,
    OK,
    read_file_lines,
    verify_files,
)
from tillhouse.sources.parquet import read_paths
from tillhouse.streaming.increments import (
    AVAILABLE_NOW,
    MicroBatchChanges,
    Trigger,
    start_stream,
)
from tillhouse.tables import DUPLICATE, REJECT_REASONS, SOURCE_STRING_COLUMNS, Table
from tillhouse.warehouse.store import Warehouse

LOADED = "LOADED"

_LINE_COUNT_COLUMNS = (
    "malformed_lines",
    "staged_lines",
    "rejected_lines",
    "duplicate_lines",
    "valid_lines",
)

VALID_LINES = Table(
    "intake_valid_lines",
    {"file_id": "bigint", "line_seq": "bigint", **SOURCE_STRING_COLUMNS},
    key=("file_id", "line_seq"),
)
# The reason comes from a quality rule, or is MALFORMED or BAD_HEADER; those two also populate raw_text.
QUARANTINED_LINES = Table(
    "intake_quarantine",
    {**VALID_LINES.columns, "reason": "string", "raw_text": "string"},
    key=VALID_LINES.key,
)
FILE_LOG = Table(
    "intake_log",
    {
        "file_id": "bigint",
        "status": "string",
        **dict.fromkeys(_LINE_COUNT_COLUMNS, "bigint"),
    },
    key=("file_id",),
)


def take_in_files(
    files: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Verify, parse and validate a stream of files, atomically appending their lines and one log row per file."""

    def write_batch(batch_df: DataFrame) -> MicroBatchChanges:
        with work_tables(warehouse.spark) as materialize:
            verified_df = materialize(
                verify_files(batch_df).select("file_id", "status", "content")
            )
            outcome = when(col("reason").isNull(), "valid").otherwise("quarantined")
            lines_df = _validate_lines(verified_df).withColumn("outcome", outcome)
            valid_paths, quarantine_paths = warehouse.write_apart(
                VALID_LINES, lines_df, ("valid", "quarantined")
            )
            written_df = read_paths(
                warehouse.spark, valid_paths + quarantine_paths, QUARANTINED_LINES
            )
            log_path = warehouse.write(
                FILE_LOG, _build_file_log(verified_df, written_df)
            )
        return MicroBatchChanges(
            append={
                VALID_LINES: valid_paths,
                QUARANTINED_LINES: quarantine_paths,
                FILE_LOG: [log_path],
            }
        )

    return start_stream(files, warehouse, FILE_LOG.name, write_batch, trigger)


def _validate_lines(verified_df: DataFrame) -> DataFrame:
    lines_df = validate_lines(
        read_file_lines(verified_df.where(col("status") == OK)),
        within=["file_id", "status", "raw_text"],
    )
    reason = when(col("status") == OK, col("reason")).otherwise(col("status"))
    return lines_df.withColumn("reason", reason).select(*QUARANTINED_LINES.columns)


def _build_file_log(verified_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    reason = col("reason")
    counts_df = lines_df.groupBy("file_id").agg(
        bool_or(reason == BAD_HEADER).alias("has_bad_header"),
        count_if(reason == MALFORMED).alias("malformed_lines"),
        count_if(reason.isNull() | reason.isin(*REJECT_REASONS)).alias("staged_lines"),
        count_if(reason.isin(*REJECT_REASONS)).alias("rejected_lines"),
        count_if(reason == DUPLICATE).alias("duplicate_lines"),
        count_if(reason.isNull()).alias("valid_lines"),
    )
    status = (
        when(col("status") != OK, col("status"))
        .when(col("has_bad_header"), BAD_HEADER)
        .otherwise(LOADED)
    )
    return (
        verified_df.join(counts_df, "file_id", "left")
        .withColumn("status", status)
        .fillna(0, _LINE_COUNT_COLUMNS)
    )

"""Load raw sales sheets into an audited star schema and run reports on it."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, inline

from tillhouse import files
from tillhouse.audits.acceptance import (
    DOCUMENTED_BASELINE,
    Baseline,
    run_acceptance_checks,
    recount_latest_run,
)
from tillhouse.catalog import discover_queries
from tillhouse.datasets import get_export_path
from tillhouse.errors import BatchRejectedError
from tillhouse.plans.dashboard import refresh_load_cards, refresh_sales_cards
from tillhouse.plans.load import load_delivery, resume_load, run_load
from tillhouse.reports.readout import build_sections
from tillhouse.reports.runs import latest_run_value
from tillhouse.session import build_session, checkpoint_dataframe
from tillhouse.sources.inbox import read_delivery
from tillhouse.sources.intake import (
    FILE_CHECKS,
    REJECTED_FILE_LINES,
    DeliveryValidationError,
)
from tillhouse.sources.sheets import READERS, Source
from tillhouse.streaming import totals
from tillhouse.streaming.file_intake import take_in_files
from tillhouse.streaming.increments import AVAILABLE_NOW, read_landing_stream
from tillhouse.streaming.star import merge_lines
from tillhouse.tables import (
    COUNTRY,
    FACT,
    MALFORMED_LINES,
    PRODUCT,
    QUARANTINE,
    RUN_LOG,
    SHEET,
    SOURCE_FILES,
    STAGING,
    WAREHOUSE_TABLES,
    WORK,
    Table,
)
from tillhouse.warehouse.run_log import Run
from tillhouse.warehouse.store import ConcurrentWriteError, Warehouse
from tillhouse.warehouse.upkeep import compact, find_unreferenced_folders

# Stream name -> (table definition of the input files, function that starts the stream).
_STREAMS = {
    "files": (SOURCE_FILES, take_in_files),
    "warehouse": (WORK, merge_lines),
    "line-quality": (SHEET, totals.count_line_quality),
    "daily-revenue": (SHEET, totals.sum_daily_revenue),
    "monthly-indicators": (FACT, totals.sum_monthly_indicators),
}

_ARGUMENTS = {
    "warehouse": {"help": "folder of the warehouse"},
    "source": {"help": "file or folder of the sheet"},
    "folder": {"help": "folder in which the files arrive"},
    "checksums": {"help": "the sender's list of files, as sha256sum writes it"},
    "statement": {"help": "Spark SQL over the warehouse's tables and published views"},
    "query": {
        "choices": list(discover_queries()),
        "metavar": "query",
        "help": "one of those listed below",
    },
    "data": {"help": "a warehouse, or a folder of exported tables"},
    "stream": {"choices": list(_STREAMS)},
    "--adopt": {
        "metavar": "FOLDER",
        "help": "start from the exported tables in this folder, without copying them",
    },
    "--kind": {
        "choices": list(READERS),
        "default": "text",
        "help": "Parquet with text or typed cells, or CSV",
    },
    "--batch-id": {"help": "default: a new UUID"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC time to stamp on all rows; default: the clock",
    },
    "--baseline": {
        "metavar": "JSON",
        "help": "file of expected counts by metric; default: the documented baseline",
    },
    "--files-per-increment": {"type": int, "default": 1000},
    "--state-partitions": {
        "type": int,
        "help": "fixed at the first start; default: as many as for shuffles",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute'; default: stop when caught up",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new folder as Parquet",
    },
    "--show": {
        "type": int,
        "default": 50,
        "metavar": "ROWS",
        "help": "rows to print if there is no --output",
    },
}


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse if it does not already exist."""
    export_paths = (
        {table: get_export_path(args.adopt, table) for table in WAREHOUSE_TABLES}
        if args.adopt
        else {}
    )
    existing_paths = {
        table: [path]
        for table, path in export_paths.items()
        if files.exists(spark, path)
    }
    Warehouse.create(spark, args.warehouse, existing_paths)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one sales sheet into the warehouse."""
    run = _run_from_args(args)
    warehouse = run_load(spark, Source(args.source, args.kind), args.warehouse, run)
    _show_run(warehouse, run, warehouse.malformed_lines, MALFORMED_LINES)


def _load_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV files as one batch. If checksum validation fails, list the rejected files and exit with 1."""
    run = _run_from_args(args)
    try:
        warehouse = load_delivery(
            spark,
            read_delivery(spark, args.folder, args.checksums),
            args.warehouse,
            run,
        )
    except DeliveryValidationError as error:
        _print_all(error.refused)
        raise
    _show_run(
        warehouse, run, warehouse.read(REJECTED_FILE_LINES).count(), REJECTED_FILE_LINES
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume an interrupted load from its saved work table. Does nothing if that load already succeeded."""
    if not resume_load(Warehouse(spark, args.warehouse), Run(fixed_time=args.run_time)):
        print("There is no stopped load.")


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Verify delivered files against the checksum manifest. Exits with 1 unless all checks pass."""
    return _output_checks(
        read_delivery(spark, args.folder, args.checksums).files.select(
            *FILE_CHECKS.columns
        ),
        args,
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the acceptance checks on the latest successful run. Exits with 1 unless all checks pass."""
    warehouse = Warehouse(spark, args.warehouse)
    latest_batch_id = latest_run_value(warehouse.read(RUN_LOG))
    return _output_checks(
        run_acceptance_checks(warehouse, latest_batch_id, _load_baseline(spark, args)),
        args,
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the latest successful run's metrics from the stored tables and compare them with the baseline."""
    reconciliation_df = checkpoint_dataframe(
        recount_latest_run(
            Warehouse(spark, args.warehouse), _load_baseline(spark, args)
        )
    )
    reconciliation_df.drop("baseline").show(truncate=False, vertical=True)
    _print_all(reconciliation_df.select(inline("baseline")))


def _print_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the KPIs, the latest run's metrics, the top 20 products, and breakdowns by country and month."""
    warehouse = Warehouse(spark, args.warehouse)
    staging_df = warehouse.read(STAGING).where(
        col("batch_id") == latest_run_value(warehouse.read(RUN_LOG))
    )
    for section in build_sections(
        *map(warehouse.read, (FACT, PRODUCT, COUNTRY, RUN_LOG, QUARANTINE)), staging_df
    ):
        print(f"\n# {section.title}")
        _print_all(section.rows)


def _refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the report views and the data for all dashboard cards."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_sales_cards(warehouse)
    refresh_load_cards(warehouse, _load_baseline(spark, args))


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the warehouse's tables and published views."""
    Warehouse(spark, args.warehouse).register_views()
    _output_result(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named report, audit or trial without modifying the data."""
    _output_result(discover_queries()[args.query](spark, args.data), args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest Parquet files from a landing folder, resuming from the stream's last checkpoint."""
    table, start = _STREAMS[args.stream]
    stream_df = read_landing_stream(spark, args.folder, table, args.files_per_increment)
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    state_options = (
        {"state_partitions": args.state_partitions} if table in (SHEET, FACT) else {}
    )
    start(
        stream_df,
        Warehouse.create(spark, args.warehouse),
        trigger=trigger,
        **state_options,
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files of tables that span multiple folders, then list unreferenced folders."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.tables():
        if len(warehouse.paths(table)) > 1:
            compact(warehouse, table)
    print(*find_unreferenced_folders(warehouse), sep="\n")


_RUN_OPTIONS = ("--batch-id", "--run-time")
_RESULT_OPTIONS = ("--output", "--show")

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], int | None], Sequence[str]]
] = {
    "init": (_init, ("warehouse", "--adopt")),
    "load": (_load, ("warehouse", "source", "--kind", *_RUN_OPTIONS)),
    "load-delivery": (
        _load_delivery,
        ("warehouse", "folder", "checksums", *_RUN_OPTIONS),
    ),
    "resume": (_resume, ("warehouse", "--run-time")),
    "verify": (_verify, ("folder", "checksums", *_RESULT_OPTIONS)),
    "validate": (_validate, ("warehouse", "--baseline", *_RESULT_OPTIONS)),
    "reconcile": (_reconcile, ("warehouse", "--baseline")),
    "readout": (_print_summary, ("warehouse",)),
    "dashboard": (_refresh_dashboard, ("warehouse", "--baseline")),
    "sql": (_run_sql, ("warehouse", "statement", *_RESULT_OPTIONS)),
    "query": (_run_query, ("query", "data", *_RESULT_OPTIONS)),
    "stream": (
        _run_stream,
        (
            "stream",
            "warehouse",
            "folder",
            "--files-per-increment",
            "--state-partitions",
            "--every",
        ),
    ),
    "compact": (_compact, ("warehouse",)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (BatchRejectedError, ConcurrentWriteError, FileNotFoundError) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in discover_queries().items()
    )
    return parser


def _run_from_args(args: argparse.Namespace) -> Run:
    return (
        Run(args.batch_id, args.run_time)
        if args.batch_id
        else Run(fixed_time=args.run_time)
    )


def _show_run(
    warehouse: Warehouse, run: Run, malformed_count: int, error_table: Table
) -> None:
    warehouse.read(RUN_LOG).where(run.owns()).show(truncate=False, vertical=True)
    if malformed_count:
        print(
            f"tillhouse: {malformed_count} lines could not be read; see the table {error_table.name}.",
            file=sys.stderr,
        )


def _print_all(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _load_baseline(spark: SparkSession, args: argparse.Namespace) -> Baseline:
    return (
        json.loads(files.read_text(spark, args.baseline))
        if args.baseline
        else DOCUMENTED_BASELINE
    )


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _output_checks(checks_df: DataFrame, args: argparse.Namespace) -> int:
    checks_df = checkpoint_dataframe(checks_df)
    _output_result(checks_df, args)
    return 0 if checks_df.agg(bool_and(col("status") == "OK")).first()[0] else 1

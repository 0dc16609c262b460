"""Check that streams produce the same results as a full batch run after stops, crashes and restarts."""

import os
import time
from functools import partialmethod

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import make_source_file_row, make_sale_row, write_rows
from tests.comparing import assert_same_table, run_sql, values
from tillhouse import plain_sql
from tillhouse.functions.csv_line import HEADER
from tillhouse.sources.deliveries import BAD_HEADER
from tillhouse.streaming import totals
from tillhouse.streaming.file_intake import (
    FILE_LOG,
    QUARANTINED_LINES,
    VALID_LINES,
    take_in_files,
)
from tillhouse.streaming.increments import read_backfill_stream, read_landing_stream
from tillhouse.tables import CALENDAR, COUNTRY, FACT, PRODUCT, SHEET, SOURCE_FILES
from tillhouse.warehouse.store import Warehouse

ROWS = generate_edge_case_tables(seed=1)


def run_with_crashes(start_stream, table, warehouse, landing_dir, monkeypatch):
    """Write the rows to three landing files in reverse order, running the stream after each file.

    Inject one crash before the first micro-batch commits and another after the second commits.
    """
    original_commit = Warehouse.commit

    def run_stream():
        start_stream(
            read_landing_stream(warehouse.spark, str(landing_dir), table, 1),
            warehouse.reopen(),
        ).awaitTermination()

    def commit_with_crash(
        self, replace=None, append=None, increments=None, *, crash_after_commit
    ):
        if crash_after_commit or not increments:
            original_commit(self, replace, append, increments)
        if increments:
            raise RuntimeError("made-up crash")

    for index, crash_after_commit in enumerate([False, True, None]):
        write_rows(landing_dir / f"{index}.parquet", table, ROWS[table][::-1][index::3])
        if crash_after_commit is not None:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(
                    Warehouse,
                    "commit",
                    partialmethod(
                        commit_with_crash, crash_after_commit=crash_after_commit
                    ),
                )
                run_stream()
        run_stream()
    return warehouse.reopen()


@pytest.mark.parametrize(
    ("start", "table", "result", "statement"),
    [
        (totals.count_line_quality, SHEET, totals.LINE_QUALITY, "stream_line_quality"),
        (
            totals.sum_daily_revenue,
            SHEET,
            totals.DAILY_REVENUE,
            "stream_daily_country_revenue",
        ),
        (
            totals.sum_monthly_indicators,
            FACT,
            totals.MONTHLY_INDICATORS,
            "stream_monthly_indicators",
        ),
    ],
    ids=["line quality", "daily revenue", "monthly indicators"],
)
def test_aggregates_recover_from_crashes(
    warehouse, awkward_dir, tmp_path, monkeypatch, start, table, result, statement
):
    recovered_warehouse = run_with_crashes(
        start, table, warehouse, tmp_path / "landing", monkeypatch
    )
    expected = run_sql(awkward_dir, plain_sql.statement(statement))
    assert_same_table(
        recovered_warehouse.read(result).select(*expected.column_names).toArrow(),
        expected,
    )


def test_file_ingestion_recovers_from_crashes(
    warehouse, awkward_dir, tmp_path, monkeypatch
):
    recovered_warehouse = run_with_crashes(
        take_in_files, SOURCE_FILES, warehouse, tmp_path / "landing", monkeypatch
    )
    log_df = recovered_warehouse.read(FILE_LOG)
    assert_same_table(
        log_df.toArrow(),
        run_sql(awkward_dir, plain_sql.statement("stream_file_intake")),
    )
    quarantined_count = expr(
        f"rejected_lines + malformed_lines + int(status = '{BAD_HEADER}')"
    )
    for table, logged_count in (
        (VALID_LINES, col("valid_lines")),
        (QUARANTINED_LINES, quarantined_count),
    ):
        expected = values(
            log_df.where(logged_count > 0), "file_id", logged_count.alias("count")
        )
        assert (
            values(recovered_warehouse.read(table).groupBy("file_id").count())
            == expected
        )


def get_denormalized_facts(warehouse):
    """Return fact rows with dimension values in place of surrogate keys, since the keys depend on arrival order."""
    fact_df = warehouse.read(FACT)
    for dimension, column in (
        (PRODUCT, "description"),
        (COUNTRY, "country"),
        (CALENDAR, "weekday_name"),
    ):
        fact_df = fact_df.join(
            warehouse.read(dimension).select(dimension.surrogate, column),
            dimension.surrogate,
            "left",
        )
    return values(fact_df.drop(*FACT.parents, "sale_sk"))


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, warehouse, tmp_path
):
    warehouse.commit(increments={FILE_LOG.name: 5})
    write_rows(
        tmp_path / "landing" / "0.parquet",
        SOURCE_FILES,
        [make_source_file_row(1, HEADER)],
    )
    with pytest.raises(StreamingQueryException, match="its tables at 5"):
        take_in_files(
            read_landing_stream(spark, str(tmp_path / "landing"), SOURCE_FILES, 1),
            warehouse,
        ).awaitTermination()


def test_backfill_streams_multi_path_table_in_place(spark, warehouse, tmp_path):
    names = ["plain/0.parquet", "odd, [1] {2}/outcome=kept/0.parquet", "single.parquet"]
    files = [
        write_rows(tmp_path / name, FACT, ROWS[FACT][index::3])
        for index, name in enumerate(names)
    ]
    paths = [file.removesuffix("/0.parquet") for file in files]
    fact_df = read_backfill_stream(spark, paths, FACT, increment_bytes=1)
    original_conf = spark.conf.getAll
    in_place_df = fact_df.where(col("arrival.file_path").contains(str(tmp_path)))
    query = totals.sum_monthly_indicators(in_place_df, warehouse, state_partitions=3)
    query.awaitTermination()

    assert warehouse.last_increment(totals.MONTHLY_INDICATORS.name) == 2
    units_sold = sum(
        row["quantity"] for row in ROWS[FACT] if not row["is_cancellation"]
    )
    assert values(
        warehouse.read(totals.MONTHLY_INDICATORS).agg(F.sum("units_sold").alias("sold"))
    ) == [(units_sold,)]
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.getAll == original_conf


def test_distinct_invoice_counts_do_not_require_monotonic_clock(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(F, "current_timestamp", lambda: -col("line_seq"))
    for line_seq, is_cancellation in enumerate([False, True, False], start=2):
        write_rows(
            tmp_path / "in" / f"{line_seq}.parquet",
            FACT,
            [make_sale_row(line_seq, is_cancellation=is_cancellation)],
        )
    totals.sum_monthly_indicators(
        read_landing_stream(spark, str(tmp_path / "in"), FACT, 1), warehouse
    ).awaitTermination()
    counts = values(
        warehouse.read(totals.MONTHLY_INDICATORS),
        "sale_invoices",
        "cancelled_invoices",
        "total_invoices",
    )
    assert counts == [(1, 1, 1)]

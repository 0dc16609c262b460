"""End-to-end load tests on synthetic sheets, covering reruns, corrections, failures and restarts."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.builders import make_source_file_row, export_tables, sheet_row, write_rows
from tests.comparing import assert_same_table, run_sql, values
from tillhouse.audits.acceptance import (
    DUPLICATE_LINES,
    FACT_LINES,
    SOURCE_LINES,
    run_acceptance_checks,
    recount_latest_run,
)
from tillhouse.audits.changes import get_line_outcomes
from tillhouse.audits.integrity import count_constraint_violations
from tillhouse.datasets import SECOND_TRIAL_RUN, TRIAL_RUN, create_trial_warehouse
from tillhouse.functions.csv_line import HEADER
from tillhouse.plans import load
from tillhouse.plans.dashboard import LOAD_CARDS, refresh_load_cards
from tillhouse.plans.load import BatchRejectedError, attempt_load, resume_load, run_load
from tillhouse.plans.queries import checksum_gate, warehouse_load_missing_source
from tillhouse.reports.measures import REVENUE_MEASURES
from tillhouse.sources.sheets import Source
from tillhouse.tables import (
    BAD_PRICE,
    BATCH_SUMMARY,
    CALENDAR,
    COUNTRY,
    DIMENSIONS,
    DUPLICATE,
    FACT,
    FAILED,
    MALFORMED_LINES,
    NO_COUNTRY,
    PRODUCT,
    QUARANTINE,
    RUN_COUNTERS,
    RUN_LOG,
    SHEET,
    SOURCE_FILES,
    STAGING,
    SUCCESS,
    WAREHOUSE_TABLES,
    WORK,
)
from tillhouse.warehouse.run_log import Run

FIRST_SHEET = [
    sheet_row(2, invoice_no="2", stock_code="B", description="Old name"),
    sheet_row(3, invoice_no="1", stock_code="A", country=None),
    sheet_row(4, invoice_no="1", stock_code="A", country=" "),
    sheet_row(
        5,
        invoice_no="C3",
        stock_code="B",
        quantity="-1",
        invoice_date="2024-03-02 09:00:00",
    ),
    sheet_row(6, unit_price="0"),
    {"line_seq": 7},
]
STAR_SCHEMA_TABLES = (*DIMENSIONS, FACT)


class SimulatedCrash(BaseException):
    """Simulates a process crash: no handler catches it, so no failure is logged."""


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loaded")
    return run_load(
        spark, source(base_dir, FIRST_SHEET), str(base_dir / "warehouse"), TRIAL_RUN
    )


@pytest.fixture
def copy(spark, loaded):
    return create_trial_warehouse(spark, loaded.folder, *WAREHOUSE_TABLES)


def source(source_dir, rows):
    return Source(write_rows(source_dir / "sheet.parquet", SHEET, rows))


def read_table_contents(warehouse, *tables):
    return [values(warehouse.read(table)) for table in tables]


def test_initial_load_builds_star_schema(loaded):
    assert values(loaded.read(RUN_LOG), "status", *RUN_COUNTERS) == [
        (SUCCESS, 5, 5, 3, 2, 1, 3)
    ]
    assert values(loaded.read(QUARANTINE), "line_seq", "reason") == [
        (4, DUPLICATE),
        (6, BAD_PRICE),
    ]
    assert values(loaded.read(PRODUCT), "product_sk", "stock_code", "description") == [
        (1, "A", "Mug"),
        (2, "B", "Mug"),
    ]
    assert values(loaded.read(COUNTRY), "country_sk", "country") == [
        (1, NO_COUNTRY),
        (2, "Veldoria"),
    ]
    assert values(loaded.read(CALENDAR), "date_sk", "month_name", "weekday_name") == [
        (1, "Janeiro", "Sexta-feira"),
        (2, "Março", "Sábado"),
    ]
    assert values(
        loaded.read(FACT),
        "sale_sk",
        "line_seq",
        "product_sk",
        "country_sk",
        "date_sk",
        "amount",
    ) == [
        (1, 3, 1, 1, 1, 3),
        (2, 2, 2, 2, 1, 3),
        (3, 5, 2, 2, 2, -1.5),
    ]
    summary = values(
        loaded.read(BATCH_SUMMARY),
        *REVENUE_MEASURES,
        "average_ticket",
        "cancellation_rate_pct",
    )
    assert summary == [(6, 1.5, 4.5, 2.25, Decimal("33.3333"))]


def test_load_satisfies_constraints_and_passes_acceptance_checks(loaded):
    tables = {table: loaded.read(table) for table in WAREHOUSE_TABLES}
    assert (
        values(count_constraint_violations(tables, tables).where("violations > 0"))
        == []
    )
    baseline = {SOURCE_LINES: 5, DUPLICATE_LINES: 1, FACT_LINES: 3}
    assert (
        values(run_acceptance_checks(loaded, TRIAL_RUN.batch_id, baseline), "status")
        == [("OK",)] * 12
    )


def test_reload_updates_fact_audit_columns_and_keeps_both_audit_trails(
    spark, loaded, copy, tmp_path
):
    reloaded = run_load(
        spark, source(tmp_path, FIRST_SHEET[::-1]), copy.folder, SECOND_TRIAL_RUN
    )
    assert read_table_contents(reloaded, *DIMENSIONS) == read_table_contents(
        loaded, *DIMENSIONS
    )
    unchanged_columns = [
        name for name in FACT.columns if name not in ("batch_id", "updated_at")
    ]
    assert values(reloaded.read(FACT), *unchanged_columns) == values(
        loaded.read(FACT), *unchanged_columns
    )
    for table in (STAGING, WORK, FACT):
        assert set(values(reloaded.read(table), "batch_id")) == {("run-2",)}
    for table in (QUARANTINE, RUN_LOG, BATCH_SUMMARY):
        assert set(values(reloaded.read(table), "batch_id")) == {("run-1",), ("run-2",)}


def test_reload_with_same_batch_id_is_idempotent(spark, loaded, copy, tmp_path):
    reloaded = run_load(spark, source(tmp_path, FIRST_SHEET), copy.folder, TRIAL_RUN)
    assert read_table_contents(
        reloaded, *STAR_SCHEMA_TABLES, QUARANTINE, BATCH_SUMMARY
    ) == read_table_contents(loaded, *STAR_SCHEMA_TABLES, QUARANTINE, BATCH_SUMMARY)


def test_corrected_sheet_upserts_without_deleting(spark, copy, tmp_path):
    corrected_rows = [
        FIRST_SHEET[0] | {"unit_price": "4", "customer_id": None},
        sheet_row(9, invoice_no="0"),
    ]
    fact_df = run_load(
        spark, source(tmp_path, corrected_rows), copy.folder, SECOND_TRIAL_RUN
    ).read(FACT)
    first_run_time = TRIAL_RUN.fixed_time
    second_run_time = SECOND_TRIAL_RUN.fixed_time
    assert values(
        fact_df,
        "sale_sk",
        "amount",
        "customer_id",
        "batch_id",
        "created_at",
        "updated_at",
    ) == [
        (1, 3, 7, "run-1", first_run_time, first_run_time),
        (2, 8, None, "run-2", first_run_time, second_run_time),
        (3, -1.5, 7, "run-1", first_run_time, first_run_time),
        (4, 3, 7, "run-2", second_run_time, second_run_time),
    ]


@pytest.mark.parametrize(
    "bad_row",
    [
        sheet_row(9, invoice_date=None),
        sheet_row(8, stock_code="B"),
        *map(sheet_row, (None, 0, -3)),
    ],
)
def test_constraint_violation_fails_run_before_target_tables_change(
    spark, loaded, copy, tmp_path, bad_row
):
    invalid_source = source(
        tmp_path, [sheet_row(8), sheet_row(7, quantity="x"), bad_row]
    )
    with pytest.raises(BatchRejectedError):
        run_load(spark, invalid_source, copy.folder, SECOND_TRIAL_RUN)
    reopened = copy.reopen()
    run_log_df = reopened.read(RUN_LOG).where(SECOND_TRIAL_RUN.owns())
    assert values(run_log_df, "status", *RUN_COUNTERS) == [(FAILED, 3, 0, 0, 0, 0, 0)]
    for table in (*STAR_SCHEMA_TABLES, WORK, QUARANTINE, BATCH_SUMMARY):
        assert reopened.paths(table) == loaded.paths(table)


def test_missing_source_error_is_logged_and_raised(spark, loaded, copy, tmp_path):
    run = Run()
    with pytest.raises(AnalysisException):
        run_load(spark, Source(str(tmp_path / "absent.parquet")), copy.folder, run)
    reopened = copy.reopen()
    log_entry = reopened.read(RUN_LOG).where(run.owns()).first()
    assert log_entry.status == FAILED and "absent.parquet" in log_entry.error_message
    assert log_entry.finished_at > log_entry.started_at
    assert [
        table
        for table in WAREHOUSE_TABLES
        if reopened.paths(table) != loaded.paths(table)
    ] == [RUN_LOG]


def test_simulated_load_failure_reports_existing_totals(spark, awkward_dir):
    expected_sql = """
        SELECT 'run-1' AS batch_id, 'FAILED' AS status, true AS finished,
               0::BIGINT AS rows_source, 0::BIGINT AS rows_fact,
               (SELECT count(*) + 1 FROM run_log) AS total_runs, count(*) AS total_facts,
               (SELECT count(*) FROM rejected_rows) AS total_quarantine, (SELECT count(*) FROM dim_product) AS products,
               (SELECT count(*) FROM dim_country) AS countries, (SELECT count(*) FROM dim_date) AS dates,
               sum(amount)::DECIMAL(20, 4) AS amount_sum
        FROM fact_sales
    """
    result_df = (
        warehouse_load_missing_source(spark, awkward_dir)
        .where("error_message != ''")
        .drop("error_message")
    )
    assert_same_table(result_df.toArrow(), run_sql(awkward_dir, expected_sql))


def test_resuming_finished_run_is_noop(copy):
    copy.replace(
        FACT, copy.read(FACT).selectExpr("* EXCEPT (quantity)", "9 AS quantity")
    )
    version = copy.version
    assert not resume_load(copy, SECOND_TRIAL_RUN)
    assert copy.reopen().version == version


def test_failure_in_last_step_rolls_back_target_tables(loaded, copy, tmp_path):
    overflow_fields = {
        "quantity": "900",
        "unit_price": "9999999999999",
        "country": "New",
        "invoice_date": "2030-01-01 00:00:00",
    }
    overflow_source = source(
        tmp_path,
        [
            sheet_row(8, **overflow_fields),
            sheet_row(9, **overflow_fields),
            sheet_row(10, quantity="x"),
        ],
    )
    warehouse_after = attempt_load(copy, overflow_source, SECOND_TRIAL_RUN)
    assert values(
        warehouse_after.read(RUN_LOG).where(SECOND_TRIAL_RUN.owns()),
        "status",
        "rows_fact",
    ) == [(FAILED, 0)]
    for table in (*STAR_SCHEMA_TABLES, WORK, QUARANTINE, BATCH_SUMMARY):
        assert warehouse_after.paths(table) == loaded.paths(table)


def test_reusing_batch_id_fails_when_sheet_omits_quarantined_rows(
    spark, copy, tmp_path
):
    with pytest.raises(BatchRejectedError, match="already has 1 rejects"):
        run_load(spark, source(tmp_path, FIRST_SHEET[:4]), copy.folder, TRIAL_RUN)


def test_csv_line_outcomes_are_tracked_by_physical_line_number(
    spark, warehouse, tmp_path
):
    suffix = ",2,2024-01-05 10:00:00,1.5,7,V"
    unescaped_quote_line = f'1,B,7" plate{suffix}'
    multiline_record = ['1,C,"two', f'lines"{suffix}']
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [
                HEADER,
                f"1,A,Mug{suffix}",
                unescaped_quote_line,
                "",
                *multiline_record,
                "too,few",
                "",
            ]
        )
    )
    (tmp_path / "b.csv").write_bytes(
        "\r\n".join(
            [HEADER, ",,,,,,,", f"1,A,Mug{suffix}", f"1,D,a\rb{suffix}"]
        ).encode()
    )
    for _ in ("first try", "same batch again"):
        warehouse_after = run_load(
            spark, Source(str(tmp_path / "*.csv"), "csv"), warehouse.folder, TRIAL_RUN
        )
    assert (
        warehouse_after.malformed_lines
        == warehouse_after.read(MALFORMED_LINES).count()
        == 4
    )
    assert values(
        get_line_outcomes(warehouse_after, TRIAL_RUN.batch_id),
        "line_seq",
        "outcome",
        "raw_text",
    ) == [
        (2, "LOADED", None),
        (3, "MALFORMED", unescaped_quote_line),
        (5, "MALFORMED", multiline_record[0]),
        (6, "MALFORMED", multiline_record[1]),
        (7, "MALFORMED", "too,few"),
        (9, DUPLICATE, None),
        (10, "LOADED", None),
    ]


def test_single_checksum_mismatch_rejects_entire_delivery(spark, tmp_path):
    csv_text = f"{HEADER}\n1,A,Mug,2,2024-01-05 10:00:00,1.5,7,V\n1,B,Mug,0,2024-01-05 10:00:00,1.5,7,V"
    files = [
        make_source_file_row(1, csv_text),
        make_source_file_row(2, csv_text, listed_sha256="00"),
        make_source_file_row(3, None),
    ]
    tables = {
        SOURCE_FILES: files,
        **{table: [] for table in (*STAR_SCHEMA_TABLES, QUARANTINE, RUN_LOG)},
    }
    assert values(checksum_gate(spark, export_tables(tmp_path, tables))) == [
        ("run-1", 3, 1, 0, 1, FAILED, 0, 0, 0, None, 0, 0),
        ("run-2", 1, 0, 0, 0, SUCCESS, 2, 1, 1, "run-2", 1, 3),
    ]


def test_reconciliation_detects_missing_quarantine_rows(copy):
    copy.replace(QUARANTINE, copy.read(QUARANTINE).where(f"reason != '{DUPLICATE}'"))
    reconciliation = recount_latest_run(
        copy, {SOURCE_LINES: 5, DUPLICATE_LINES: 1}
    ).first()
    assert reconciliation[:-1] == ("run-1", 5, 5, 3, 1, 0, 1, 1, 1, 0, 0, 1, 1, 1, 3, 1)
    assert reconciliation.baseline == [(SOURCE_LINES, 5, 5), (DUPLICATE_LINES, 1, 0)]


def test_refresh_load_cards_is_idempotent_and_reports_latest_run(copy):
    for _ in range(2):
        refresh_load_cards(copy, {SOURCE_LINES: 5, DUPLICATE_LINES: 1, FACT_LINES: 4})
    cards_df = copy.read(LOAD_CARDS).where("batch_id = 'run-1'")
    assert values(cards_df.groupBy("card").count()) == [
        ("checks", 12),
        ("metrics", 16),
        ("rejected", 2),
    ]
    assert values(cards_df.where("unit = 'GBP'"), "item_no", "value") == [
        (120, 6),
        (130, 1.5),
        (140, 4.5),
    ]
    assert values(cards_df.where("status != 'OK'"), "item_no", "expected", "value") == [
        (11, 4, 3)
    ]
    assert values(
        cards_df.where("card = 'rejected'"),
        "item_no",
        "reason",
        "line_seq",
        "unit_price",
        "value",
    ) == [
        (1, DUPLICATE, 4, "1.5", None),
        (2, BAD_PRICE, 6, "0", None),
    ]

"""Test the data quality rules on synthetic lines with hand-written expected results."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.builders import make_dataframe, sheet_row
from tests.comparing import values
from tillhouse.datasets import TRIAL_RUN
from tillhouse.quality import rules
from tillhouse.quality.profile import waterfall
from tillhouse.quality.repeats import checksum_cross_check
from tillhouse.quality.rules import (
    validate_lines,
    validate_distinct_records,
    work_lines,
)
from tillhouse.quality.staging import staged_lines
from tillhouse.quality.treatment import validate_and_write_batch, unstorable_cells
from tillhouse.sources.parquet import read_paths
from tillhouse.tables import (
    BAD_PRICE,
    BAD_QUANTITY,
    BAD_TYPE,
    DUPLICATE,
    NO_COUNTRY,
    NO_DESCRIPTION,
    SHEET,
    WORK,
)

# Column overrides for a valid line, paired with the expected rejection reason. Lines are numbered in this order.
VALIDATION_CASES = [
    ({"stock_code": "A", "description": None}, None),
    ({"stock_code": "\tA ", "description": " "}, DUPLICATE),
    ({"stock_code": "a", "description": None}, None),
    ({"stock_code": "A", "description": None, "unit_price": "1.50"}, None),
    ({"stock_code": "B", "quantity": "1e2"}, BAD_TYPE),
    ({"stock_code": "B", "quantity": "1e2"}, BAD_TYPE),
    ({"stock_code": "D", "quantity": "0", "unit_price": "0"}, BAD_QUANTITY),
    ({"stock_code": "D", "quantity": "0", "unit_price": "0"}, DUPLICATE),
    ({"invoice_no": "C1", "quantity": None}, BAD_QUANTITY),
    ({"invoice_no": "c1", "quantity": "-3"}, None),
    ({"invoice_no": "C1", "quantity": "0"}, None),
    ({"invoice_no": "C1", "quantity": "-1", "unit_price": "-2"}, BAD_PRICE),
    ({"unit_price": "0.00004"}, BAD_PRICE),
    ({"unit_price": None}, BAD_PRICE),
    (
        {
            "invoice_no": None,
            "invoice_date": None,
            "customer_id": None,
            "country": None,
        },
        None,
    ),
]


@pytest.fixture
def staged(spark):
    rows = [
        sheet_row(line_seq, **overrides)
        for line_seq, (overrides, _) in enumerate(VALIDATION_CASES, start=2)
    ]
    return staged_lines(
        make_dataframe(
            spark, SHEET, [*reversed(rows), {"line_seq": 99, "country": " "}]
        )
    )


def test_validation_assigns_first_matching_rejection_reason(staged):
    expected = [
        (line_seq, reason)
        for line_seq, (_, reason) in enumerate(VALIDATION_CASES, start=2)
    ]
    assert values(validate_lines(staged), "line_seq", "reason") == expected


def test_waterfall_counts_match_line_level_validation(staged):
    expected = Counter(reason for _, reason in VALIDATION_CASES if reason)
    assert dict(values(waterfall(staged), "reason", "rejected")) == expected


def test_batch_validation_writes_every_line_exactly_once(staged, warehouse):
    result = validate_and_write_batch(warehouse, staged, TRIAL_RUN)
    work_df = read_paths(warehouse.spark, result.work_paths, WORK)
    written_lines = [
        line
        for df in (work_df, result.rejected, result.unstorable)
        for line in values(df, "line_seq")
    ]
    assert sorted(written_lines) == values(staged, "line_seq")
    assert result.unstorable_count == 1
    assert ("1e2", BAD_TYPE) in values(result.rejected, "quantity", "reason")
    assert warehouse.read(WORK).isEmpty()


def test_work_lines_applies_defaults_and_computes_exact_signed_amount(spark):
    row = sheet_row(
        2,
        invoice_no="C9",
        quantity="-9",
        unit_price="12345678901234.5678",
        description="",
        country=None,
    )
    work_df = work_lines(
        validate_distinct_records(staged_lines(make_dataframe(spark, SHEET, [row])))
    )
    expected = (NO_DESCRIPTION, NO_COUNTRY, True, Decimal("-111111110111111.1102"))
    assert values(work_df, "description", "country", "is_cancellation", "amount") == [
        expected
    ]


def test_storage_limits_are_enforced_at_exact_boundaries(spark):
    rows = [
        sheet_row(
            2,
            invoice_no="\U0001f600" * 20,
            stock_code="x" * 50,
            country="y" * 100,
            quantity="2147483647",
        ),
        sheet_row(
            3,
            invoice_no="1" * 21,
            stock_code="x" * 51,
            country="y" * 101,
            quantity="2147483648",
        ),
        sheet_row(4, unit_price="10000000000000", quantity="1000", invoice_date=" "),
        sheet_row(5, invoice_no=None, unit_price="0"),
    ]
    assert values(
        unstorable_cells(staged_lines(make_dataframe(spark, SHEET, rows)))
    ) == [
        (3, "country", "TOO_LONG"),
        (3, "invoice_no", "TOO_LONG"),
        (3, "quantity", "OUT_OF_RANGE"),
        (3, "stock_code", "TOO_LONG"),
        (4, "amount", "OUT_OF_RANGE"),
        (4, "invoice_date", "MISSING"),
    ]


def test_checksum_cross_check_detects_broken_deduplication(spark, monkeypatch):
    monkeypatch.setattr(
        rules, "mark_repeats", lambda df, *_: df.selectExpr("*", "false AS is_repeat")
    )
    duplicates_df = make_dataframe(
        spark, SHEET, [sheet_row(line_seq, stock_code="A") for line_seq in (2, 3, 4)]
    )
    assert values(checksum_cross_check(duplicates_df)) == [(1, 2, 0, 2, 2)]

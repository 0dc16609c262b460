"""Tests for the column functions that clean, hash and convert cell values."""

import hashlib
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_dataframe
from tillhouse.functions.cells import (
    clean,
    marks_cancellation,
    price_text,
    row_hash,
    time_text,
    to_price,
    to_time,
    to_whole_number,
)
from tillhouse.functions.money import average
from tillhouse.operators.frames import literal_table
from tillhouse.tables import SHEET


def evaluate(spark, column_fn, inputs, sql_type="string"):
    input_df = literal_table(spark, ["cell"], [(value,) for value in inputs])
    results = input_df.select(column_fn(col("cell").cast(sql_type))).collect()
    return {value: row[0] for value, row in zip(inputs, results, strict=True)}


def test_clean_strips_only_outer_spaces_and_control_characters(spark):
    cases = {" a ": "a", "\t\0a  b\r\n": "a  b", "\u00a0a": "\u00a0a", "a\x7f": "a\x7f"}
    cases |= dict.fromkeys([" \t", "", None])
    assert evaluate(spark, clean, cases) == cases


def test_integer_parsing_is_strict(spark):
    valid = {"007": 7, "-0": 0, "-9223372036854775808": -(2**63)}
    invalid = dict.fromkeys(
        ["+3", "1.0", "1e2", "٣", "9223372036854775808", "1\n", "-", "0x1F", None]
    )
    assert evaluate(spark, to_whole_number, valid | invalid) == valid | invalid


def test_price_parsing_is_strict_and_rounds_half_away_from_zero(spark):
    valid = {
        "2": Decimal(2),
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "0.000049999": Decimal(0),
    }
    invalid = dict.fromkeys([".5", "5.", "2,45", "1e2", "NaN", "99999999999999.99995"])
    assert evaluate(spark, to_price, valid | invalid) == valid | invalid


def test_timestamp_parsing_is_strict_and_timezone_naive(spark):
    texts = [
        "2024-02-29 23:59:59",
        "2018-11-04 00:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
    ]
    valid = {text: text for text in texts}
    invalid = dict.fromkeys(
        ["2023-02-29 10:00:00", "0000-01-01 00:00:00", "2024-01-01T10:00:00"]
    )
    invalid |= dict.fromkeys(["2024-01-01 24:00:00", "2024-01-01 10:00:60"])
    assert (
        evaluate(spark, lambda column: time_text(to_time(column)), valid | invalid)
        == valid | invalid
    )


def test_time_text_truncates_fractional_seconds(spark):
    cases = {"1969-12-31 23:59:59.999999": "1969-12-31 23:59:59"}
    assert evaluate(spark, time_text, cases, "timestamp_ntz") == cases


def test_price_text_rounds_half_to_even_and_drops_trailing_zeros(spark):
    cases = {
        "0.12345": "0.1234",
        "0.12355": "0.1236",
        "12.00": "12",
        "100": "100",
        "-0.00001": "0",
        "-1.50": "-1.5",
    }
    assert evaluate(spark, price_text, cases, "decimal(22,8)") == cases


def test_cancellation_requires_ascii_c_prefix(spark):
    cases = {"C1": True, "c1": True, "Ç1": False, "1C": False, None: False}
    assert evaluate(spark, marks_cancellation, cases) == cases


def test_row_hash_uses_null_sentinel_and_field_separator(spark):
    sheet_df = make_dataframe(
        spark, SHEET, [{"line_seq": 2, "invoice_no": "é", "country": "X"}]
    )
    expected = hashlib.sha256(
        "\x1f".join(["é", *["\x1e"] * 6, "X"]).encode()
    ).hexdigest()
    assert sheet_df.select(row_hash()).first()[0] == expected


@pytest.mark.parametrize(
    ("amount", "count", "expected"),
    [
        ("0.0001", 2, "0.0001"),
        ("-0.0001", 2, "-0.0001"),
        ("1", 3, "0.3333"),
        ("5", 0, "0"),
    ],
)
def test_averages_round_half_away_from_zero(spark, amount, count, expected):
    assert spark.range(1).select(average(lit(Decimal(amount)), lit(count))).first()[
        0
    ] == Decimal(expected)

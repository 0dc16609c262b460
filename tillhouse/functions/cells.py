"""Cleaning, hashing and strict type conversion for the string fields of a sales row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    rtrim,
    sha2,
    substring,
    substring_index,
    when,
)

from tillhouse.tables import SOURCE_COLUMNS, PRICE, TIME

# Characters trimmed from both ends of a field: U+0000 to U+0020. Other Unicode whitespace is preserved.
_PADDING_CHARS = "".join(map(chr, range(0x21)))

# The row hash delimits fields with the ASCII unit separator and encodes nulls as the record separator.
_HASH_SEPARATOR = "\x1f"
_HASH_NULL = "\x1e"

# Spark's casts are lenient ("1e2", "+3", "2024-1-5"), so validate the format before casting.
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def clean(text: Column) -> Column:
    """Trim ``text`` and convert empty strings to null, so blank and missing values are treated the same.

    Trimming by a set of characters is slow, so it is skipped when neither the first nor the last byte is padding.
    """
    is_trimmed = (text >= "!") & (substring(text.cast("binary"), -1, 1) >= lit(b"!"))
    return when(is_trimmed, text).otherwise(
        nullif(btrim(text, lit(_PADDING_CHARS)), lit(""))
    )


def has_content() -> Column:
    """Check whether any of the eight source columns is non-blank. Usually short-circuits on the first column."""
    return (col(SOURCE_COLUMNS[0]) >= "!") | (
        btrim(concat_ws("", *SOURCE_COLUMNS), lit(_PADDING_CHARS)) != ""
    )


def row_hash() -> Column:
    """Return the SHA-256 hex digest of the eight cleaned source columns."""
    return sha2(
        concat_ws(
            _HASH_SEPARATOR,
            *(coalesce(column, lit(_HASH_NULL)) for column in SOURCE_COLUMNS),
        ),
        256,
    )


def to_whole_number(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint, or return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_price(text: Column) -> Column:
    """Parse a plain decimal number, rounding half away from zero to four places, or return null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(PRICE))


def to_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timezone-naive timestamp, or return null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))


def time_text(time: Column) -> Column:
    """Format a timezone-naive timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which applies the session time zone and shifts times that fall in a daylight-saving gap.
    """
    return substring_index(time.cast("string"), ".", 1)


def price_text(price: Column) -> Column:
    """Format a price rounded half to even to four decimal places, without trailing zeros."""
    rounded_text = bround(price, 4).cast("decimal(38,4)").cast("string")
    return rtrim(rtrim(rounded_text, lit("0")), lit("."))


def marks_cancellation(invoice_no: Column) -> Column:
    """Check whether an invoice number has the cancellation prefix, C or c. Returns false for null."""
    return coalesce(substring(invoice_no, 1, 1).isin("C", "c"), lit(False))

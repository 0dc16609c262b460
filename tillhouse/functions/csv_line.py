"""Strict CSV parsing for sales files, with one record per line.

Fields are comma-separated. Unquoted fields cannot contain double quotes; quoted fields may contain commas and
escaped (doubled) quotes. Spark's CSV parser is not used because it silently repairs unescaped quotes and can drop
NUL characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from tillhouse.tables import SOURCE_COLUMNS

# Expected header of a sales file, listing the eight source columns.
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# Possessive quantifiers keep matching linear and avoid stack overflows on any input.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_BLANK_FIELD_PATTERN = r'(?:"[\x00-\x20]*+"|[\x00-\x20]*+)'


def _build_row_pattern(field_pattern: str) -> str:
    return f"{field_pattern}(?:,{field_pattern}){{{len(SOURCE_COLUMNS) - 1}}}"


def is_header(line: Column) -> Column:
    return line.isin(HEADER, f"\N{BYTE ORDER MARK}{HEADER}")


def is_blank(line: Column) -> Column:
    """Check whether a line is blank or consists of eight blank fields."""
    return line.rlike(
        rf"\A(?:[\x00-\x20]*+|{_build_row_pattern(_BLANK_FIELD_PATTERN)})\z"
    )


def parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields. A line containing quotes yields null unless it has eight well-formed fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"\A{_build_row_pattern(_FIELD_PATTERN)}\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(quoted_fields, unquote)
    )


def has_expected_field_count(fields: Column) -> Column:
    """Check whether the result of ``parse_fields`` has exactly one field per source column."""
    return size(fields).eqNullSafe(len(SOURCE_COLUMNS))

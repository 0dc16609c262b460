"""Data quality rules. A staged line is either *valid* or rejected for the first of these reasons that applies:

1. a value fails type conversion;
2. it duplicates an earlier line on all eight source columns, compared as strings;
3. the quantity is null, or is not positive on a non-cancellation line;
4. the unit price is null or not positive.

A valid line is *unstorable* if it violates a work table constraint. It is not rejected, but fails the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, length, lit, when

from tillhouse.functions.cells import (
    marks_cancellation,
    row_hash,
    to_price,
    to_time,
    to_whole_number,
)
from tillhouse.operators.duplicates import mark_repeats
from tillhouse.operators.frames import filter_without_pushdown
from tillhouse.tables import (
    BAD_PRICE,
    BAD_QUANTITY,
    BAD_TYPE,
    SOURCE_COLUMNS,
    DUPLICATE,
    MONEY,
    NO_COUNTRY,
    NO_DESCRIPTION,
    WORK,
)

CONVERSIONS = {
    "quantity": to_whole_number,
    "invoice_date": to_time,
    "unit_price": to_price,
    "customer_id": to_whole_number,
}


def typed(cell: str) -> Column:
    """Return the typed column that ``with_typed_values`` adds for the source column ``cell``."""
    return col(f"typed_{cell}")


def _conversion_fails(cell: str) -> Column:
    return col(cell).isNotNull() & typed(cell).isNull()


def with_typed_values(lines: DataFrame) -> DataFrame:
    """Add ``typed_*`` columns alongside the staged strings, plus the ``converts`` and ``is_cancellation`` flags."""
    typed_cols = {
        f"typed_{col_name}": converter(col(col_name))
        for col_name, converter in CONVERSIONS.items()
    }
    return lines.withColumns(typed_cols).withColumns(
        {
            "converts": ~reduce(or_, map(_conversion_fails, CONVERSIONS)),
            "is_cancellation": marks_cancellation(col("invoice_no")),
        }
    )


def failed_cells() -> Column:
    """Return the comma-separated names of the columns that failed type conversion, or null if none did."""
    return when(
        ~col("converts"),
        concat_ws(
            ",",
            *(when(_conversion_fails(col_name), col_name) for col_name in CONVERSIONS),
        ),
    )


def has_invalid_price() -> Column:
    return typed("unit_price").isNull() | (typed("unit_price") <= 0)


def rejection_reason(is_repeat: Column | bool) -> Column:
    """Return the rejection reason for a typed line, or null if it is valid."""
    has_invalid_quantity = typed("quantity").isNull() | (
        (typed("quantity") <= 0) & ~col("is_cancellation")
    )
    return (
        when(~col("converts"), BAD_TYPE)
        .when(lit(is_repeat), DUPLICATE)
        .when(has_invalid_quantity, BAD_QUANTITY)
        .when(has_invalid_price(), BAD_PRICE)
    )


def validate_lines(
    staged: DataFrame, within: Sequence[str] = (), carried: Sequence[str] = ()
) -> DataFrame:
    """Add typed values and a rejection ``reason`` to each staged line. Duplicates are detected per ``within`` group.

    The columns in ``carried`` are passed through.
    """
    flagged = mark_repeats(
        staged.select(*within, "line_seq", *SOURCE_COLUMNS, *carried),
        [*within, *SOURCE_COLUMNS],
        "line_seq",
    )
    return with_typed_values(flagged).withColumn(
        "reason", rejection_reason(col("is_repeat"))
    )


def validate_distinct_records(staged: DataFrame) -> DataFrame:
    """Return one validated row per distinct record, for jobs that need counts rather than line-level detail.

    ``copies`` is the record's line count and ``duplicates`` is how many of those are rejected as duplicates.
    ``line_seq`` identifies the first occurrence, and ``reason`` is the rejection reason for the non-duplicate lines.
    """
    records = staged.groupBy(*SOURCE_COLUMNS).agg(
        F.min("line_seq").alias("line_seq"), count("*").alias("copies")
    )
    duplicate_count = when(col("converts"), col("copies") - 1).otherwise(0)
    return with_typed_values(records).withColumns(
        {"duplicates": duplicate_count, "reason": rejection_reason(is_repeat=False)}
    )


def rejected_line_count(reason: str) -> Column:
    """Return how many of a validated record's lines are rejected for ``reason``."""
    if reason == DUPLICATE:
        return col("duplicates")
    return when(col("reason") == reason, col("copies") - col("duplicates")).otherwise(0)


def work_values() -> dict[str, Column]:
    """Return the work table column expressions for a valid line. Numeric overflow yields null."""
    return {
        "invoice_no": col("invoice_no"),
        "stock_code": col("stock_code"),
        "description": coalesce("description", lit(NO_DESCRIPTION)),
        "quantity": typed("quantity").try_cast("int"),
        "invoice_date": typed("invoice_date"),
        "unit_price": typed("unit_price"),
        "customer_id": typed("customer_id"),
        "country": coalesce("country", lit(NO_COUNTRY)),
        "is_cancellation": col("is_cancellation"),
        "amount": (typed("unit_price") * typed("quantity")).try_cast(MONEY),
        "row_hash": row_hash(),
    }


def storage_problems() -> dict[str, Column]:
    """Map work table columns to a valid line's constraint violation: MISSING, TOO_LONG, OUT_OF_RANGE or null."""
    work_cols = work_values()

    def check_string_column(name: str) -> Column:
        return when(work_cols[name].isNull(), "MISSING").when(
            length(name) > WORK.max_lengths[name], "TOO_LONG"
        )

    return {
        **{
            name: check_string_column(name)
            for name in ("invoice_no", "stock_code", "country")
        },
        "invoice_date": when(work_cols["invoice_date"].isNull(), "MISSING"),
        **{
            name: when(work_cols[name].isNull(), "OUT_OF_RANGE")
            for name in ("quantity", "amount")
        },
    }


def is_work_line() -> Column:
    """Return whether a validated line passes both the quality rules and the work table constraints."""
    return col("reason").isNull() & coalesce(*storage_problems().values()).isNull()


def work_lines(validated: DataFrame) -> DataFrame:
    """Filter to the valid, storable lines or records, and select ``line_seq`` and the ``work_values`` columns."""
    work_cols = (expr.alias(name) for name, expr in work_values().items())
    return filter_without_pushdown(validated, is_work_line()).select(
        "line_seq", *work_cols
    )

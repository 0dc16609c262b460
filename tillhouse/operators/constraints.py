"""Count violations of a table's declared constraints, which Parquet itself does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, count, count_if, expr, shiftright

from tillhouse.functions.money import total
from tillhouse.operators.frames import explode_rows, union_by_name
from tillhouse.tables import Table

_REPORT_COLUMNS = ("kind", "subject", "violations")


def key_counts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of counts: ``table_rows``, ``distinct_keys`` and ``repeated_keys``. Nulls compare equal."""
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            total("count").alias("table_rows"),
            count("*").alias("distinct_keys"),
            count_if(col("count") > 1).alias("repeated_keys"),
        )
    )


def count_invalid_row_numbers(df: DataFrame, number_col: str) -> int:
    """Count the rows whose ``number_col`` is null, non-positive, or a duplicate of an earlier row's.

    Each range of 64 numbers is shuffled as one 64-bit bitmap, which makes nearly consecutive numbers cheap to check.
    """
    bitmaps = df.groupBy(shiftright(number_col, 6)).agg(
        count("*").alias("size"),
        expr(
            f"bit_or(shiftleft(bigint({number_col} > 0), int({number_col} & 63)))"
        ).alias("bits"),
    )
    return bitmaps.agg(total("size") - total(bit_count("bits"))).first()[0]


def count_violations(
    df: DataFrame, table: Table, parent_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per constraint of ``table`` with its ``kind``, ``subject`` and number of ``violations``.

    ``parent_dfs`` holds the tables referenced by foreign keys. As in SQL, a null violates no constraint
    other than ``not_null``.
    """
    unique_keys = [table.key, (table.surrogate,)] if table.surrogate else [table.key]
    return union_by_name(
        _row_violations(df, table),
        *(_unique_violations(df, key_cols) for key_cols in unique_keys),
        *(
            foreign_key_violations(df, column, parent_dfs[parent])
            for column, parent in table.parents.items()
        ),
    )


def _row_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count violations of all row-level constraints (not-null, length and check) in a single pass."""
    predicates = [
        *(
            ("not_null", name, f"{name} IS NULL")
            for name in table.columns
            if name not in table.nullable
        ),
        *(
            ("length", name, f"length({name}) > {limit}")
            for name, limit in table.max_lengths.items()
        ),
        *(
            ("check", name, f"NOT ({condition})")
            for name, condition in table.checks.items()
        ),
    ]
    counts = df.selectExpr(
        *(
            f"count_if({is_violated}) AS {kind}_{name}"
            for kind, name, is_violated in predicates
        )
    )
    report = [(kind, name, col(f"{kind}_{name}")) for kind, name, _ in predicates]
    return counts.select(explode_rows(_REPORT_COLUMNS, report))


def _unique_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    subject = key_cols[0] if len(key_cols) == 1 else "natural_key"
    duplicate_count = col("table_rows") - col("distinct_keys")
    return key_counts(df.dropna(subset=key_cols), key_cols).select(
        explode_rows(_REPORT_COLUMNS, [("unique", subject, duplicate_count)])
    )


def foreign_key_violations(
    df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return the report row for one foreign key. Rows are pre-aggregated by key to avoid a skewed join."""
    orphan_keys = (
        df.dropna(subset=column)
        .groupBy(column)
        .count()
        .join(parent_df, column, "left_anti")
    )
    report = explode_rows(_REPORT_COLUMNS, [("foreign", column, col("orphans"))])
    return orphan_keys.agg(total("count").alias("orphans")).select(report)

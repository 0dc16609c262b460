"""Match a resent sheet with stored facts after rows were inserted, deleted or corrected.

The natural key includes the line number, so a load would duplicate every shifted line. This module matches
lines one-to-one with their original fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import number_within
from tillhouse.scratch import materialize

_VALUE_COLUMNS = ("stock_code", "quantity", "unit_price", "invoice_date", "customer_id")

# Fallback match keys, applied within each invoice after exact matches are removed. From strongest to weakest:
# all value columns (ignoring the line number), the product only, all value columns except the product.
_MATCH_KEYS = (
    _VALUE_COLUMNS,
    ("stock_code",),
    ("quantity", "unit_price", "invoice_date", "customer_id"),
)

_RECORD_COLUMNS = ("invoice_no", "line_seq", *_VALUE_COLUMNS)
# Invoices with more unmatched lines and facts than this threshold are distributed across multiple tasks.
_LARGE_INVOICE = 1 << 14


def realign(lines_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Match work lines with facts, returning one row per line and one per unmatched fact of a resent invoice.

    ``state`` is UNCHANGED, MOVED (line number offset by ``line_shift``), CORRECTED (the columns in
    ``corrected_cells`` changed, and the line may also have moved), NEW or DROPPED.
    """
    stored_invoices_df = fact_df.select(
        "invoice_no", lit(True).alias("is_resent")
    ).distinct()
    lines_df = materialize(
        lookup(
            lines_df.select(*_RECORD_COLUMNS),
            stored_invoices_df,
            "invoice_no",
            how="left",
        )
    )
    new_invoices_df = lines_df.where("is_resent IS NULL").select(
        struct(*_RECORD_COLUMNS).alias("line")
    )
    lines_df = lines_df.where("is_resent")
    candidate_facts_df = lookup(
        fact_df, lines_df.select("invoice_no").distinct(), "invoice_no"
    )
    pairs_df = materialize(_match_on_key(lines_df, candidate_facts_df, _RECORD_COLUMNS))

    # Only invoices with both unmatched lines and unmatched facts can produce more matches.
    unmatched_df = pairs_df.where("NOT paired")
    flag_exprs = (
        "bool_or(line IS NULL) AND bool_or(fact IS NULL) AS open",
        f"count(*) > {_LARGE_INVOICE} AS large",
    )
    pending_invoices_df = materialize(
        unmatched_df.groupBy("invoice_no")
        .agg(*map(expr, flag_exprs))
        .where("open")
        .drop("open")
    )
    unmatched_df = materialize(
        lookup(unmatched_df, pending_invoices_df, "invoice_no", how="left")
    )
    result_dfs = [
        pairs_df.where("paired"),
        new_invoices_df,
        unmatched_df.where("large IS NULL"),
    ]
    for (is_large,) in pending_invoices_df.select("large").distinct().collect():
        remaining_df = unmatched_df.where(col("large") == is_large)
        match_fn = _match_across_partitions if is_large else _match_within_partitions
        for match_key in _MATCH_KEYS:
            pairs_df = materialize(match_fn(remaining_df, match_key))
            result_dfs.append(pairs_df.where("paired"))
            remaining_df = pairs_df.where("NOT paired")
        result_dfs.append(remaining_df)
    return _format_matches(union_by_name(*result_dfs))


def _match_within_partitions(left_over: DataFrame, shared: Sequence[str]) -> DataFrame:
    """Group by invoice and the ``shared`` columns, then match the nth line with the nth fact, in a single shuffle."""
    key_columns = (
        coalesce(f"line.{name}", f"fact.{name}").alias(name) for name in shared
    )
    sorted_arrays = (
        sort_array(collect_list(side)).alias(side) for side in ("line", "fact")
    )
    grouped_df = (
        left_over.repartition("invoice_no")
        .groupBy("invoice_no", *key_columns)
        .agg(*sorted_arrays)
    )
    return _as_pairs(grouped_df.select(inline(arrays_zip("line", "fact"))))


def _match_across_partitions(left_over: DataFrame, shared: Sequence[str]) -> DataFrame:
    """Return the same matches as ``_match_within_partitions`` for any invoice size, at the cost of extra shuffles."""
    group_columns = ["invoice_no", *shared]
    lines_df, fact_df = (
        number_within(
            left_over.dropna(subset=side).select(f"{side}.*"), group_columns, "line_seq"
        )
        for side in ("line", "fact")
    )
    return _match_on_key(lines_df, fact_df, [*group_columns, "occurrence"])


def _match_on_key(
    lines_df: DataFrame, fact_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Match lines with facts using a null-safe full outer join on ``join_key``, which must be unique on each side."""

    def build_record_struct(side: str, *extra_columns: str) -> Column:
        return when(
            col(f"{side}.present"),
            struct(
                *(f"{side}.{column}" for column in (*_RECORD_COLUMNS, *extra_columns))
            ),
        )

    sent_df = lines_df.withColumn("present", lit(True))
    stored_df = fact_df.withColumn("present", lit(True))
    join_condition = expr(
        " AND ".join(f"sent.{name} <=> stored.{name}" for name in join_key)
    )
    joined_df = sent_df.alias("sent").join(
        stored_df.alias("stored"), join_condition, "full"
    )
    return _as_pairs(
        joined_df.select(
            build_record_struct("sent").alias("line"),
            build_record_struct("stored", "sale_sk").alias("fact"),
        )
    )


def _as_pairs(df: DataFrame) -> DataFrame:
    invoice_expr = "coalesce(line.invoice_no, fact.invoice_no) AS invoice_no"
    return df.selectExpr(
        invoice_expr, "line", "fact", "line IS NOT NULL AND fact IS NOT NULL AS paired"
    )


def _format_matches(pairs_df: DataFrame) -> DataFrame:
    line, fact = col("line"), col("fact")
    line_shift = line["line_seq"] - fact["line_seq"]
    changed_columns = concat_ws(
        ",",
        *(when(~line[name].eqNullSafe(fact[name]), name) for name in _VALUE_COLUMNS),
    )
    corrected_columns = when(
        line_shift.isNotNull() & (changed_columns != ""), changed_columns
    )
    state = (
        when(fact.isNull(), "NEW")
        .when(line.isNull(), "DROPPED")
        .when(corrected_columns.isNotNull(), "CORRECTED")
        .when(line_shift != 0, "MOVED")
        .otherwise("UNCHANGED")
    )
    return pairs_df.select(
        *(
            coalesce(line[name], fact[name]).alias(name)
            for name in ("invoice_no", "stock_code")
        ),
        line["line_seq"].alias("line_seq"),
        fact["sale_sk"].alias("sale_sk"),
        fact["line_seq"].alias("stored_line_seq"),
        line_shift.alias("line_shift"),
        corrected_columns.alias("corrected_cells"),
        state.alias("state"),
    )

"""Idempotent upserts by business key. Rows are never deleted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, struct

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.numbering import with_row_number
from tillhouse.tables import Table


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    table: Table,
    now: Column,
    after: Column | None = None,
) -> DataFrame:
    """Merge ``source_df`` into ``target_df``, the existing rows of ``table``, with a single join.

    ``source_df`` must be unique on the table's key and may include any of its other columns. Omitted columns keep
    their existing value, or get the table's default on insert. ``updated_at`` is set to ``now`` only if a value
    changes.

    New surrogate keys continue from the highest existing one, without gaps, in business key order. If ``target_df``
    is only a subset of the table, that key must be passed as ``after``. Numbering leaves the result sorted, new rows
    first, so that each file written from it holds a narrow range of keys.
    """
    merged = _merge(
        target_df,
        source_df,
        table,
        now,
        lambda target, source: target.join(source, list(table.key), "full"),
    )
    if not table.surrogate:
        return merged
    surrogate_key = col(table.surrogate)
    next_key = (highest_key(target_df, table) if after is None else after) + col(
        "_place"
    )
    new_rows_first = with_row_number(
        merged, [surrogate_key.isNotNull(), *table.key], "_place"
    )
    return new_rows_first.withColumn(
        table.surrogate, coalesce(surrogate_key, next_key)
    ).drop("_place")


def highest_key(df: DataFrame, table: Table) -> Column:
    """Return the maximum surrogate key as a scalar subquery, or 0 if the table is empty."""
    return df.selectExpr(f"coalesce(max({table.surrogate}), 0)").scalar()


def merge_in_key_order(
    target_df: DataFrame, source_df: DataFrame, table: Table, now: Column
) -> DataFrame:
    """Merge like ``upsert``, but sort by business key and leave the surrogate key of new rows null.

    The business key must not be null. A single range-partitioned shuffle serves both the join and the sort.
    """
    key_window = Window.partitionBy(*table.key)

    def sorted_full_join(target: DataFrame, source: DataFrame) -> DataFrame:
        packed_source = source.select(
            *table.key, struct(*source.drop(*table.key).columns).alias("given")
        )
        return (
            union_by_name(target, packed_source)
            .repartitionByRange(*table.key)
            .withColumns(
                {
                    "given": first("given", True).over(key_window),
                    "known": F.max("is_stored").over(key_window),
                }
            )
            .where("is_stored OR known IS NULL")
            .sortWithinPartitions(*table.key)
            .select("*", "given.*")
        )

    return _merge(target_df, source_df, table, now, sorted_full_join)


def _merge(
    target_df: DataFrame,
    source_df: DataFrame,
    table: Table,
    now: Column,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge source into target, leaving new surrogate keys null. ``join_fn`` acts as a full outer join on the key."""
    update_cols = [name for name in source_df.columns if name not in table.key]
    defaults = {
        name: lit(value) for name, value in table.defaults.items()
    } | dict.fromkeys(table.stamped, now)
    is_unchanged = " AND ".join(
        ["true", *(f"new_{name} <=> {name}" for name in update_cols)]
    )

    def build_merge_expr(name: str) -> str:
        if name in update_cols:
            return f"if(is_given, new_{name}, {name})"
        if name == "updated_at":
            return f"if(is_stored AND (is_given IS NULL OR ({is_unchanged})), {name}, default_{name})"
        return f"if(is_stored, {name}, default_{name})" if name in defaults else name

    prefixed_source = source_df.selectExpr(
        *table.key,
        "true AS is_given",
        *(f"{name} AS new_{name}" for name in update_cols),
    )
    return (
        join_fn(target_df.selectExpr("*", "true AS is_stored"), prefixed_source)
        .withColumns({f"default_{name}": default for name, default in defaults.items()})
        .selectExpr(*(f"{build_merge_expr(name)} AS {name}" for name in table.columns))
    )

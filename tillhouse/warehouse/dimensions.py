"""The product, country and calendar dimensions, upserted from a batch of work lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillhouse.functions.calendar import calendar_attributes, day_of
from tillhouse.operators.upsert import upsert
from tillhouse.scratch import work_tables
from tillhouse.session import run_in_parallel
from tillhouse.sources.parquet import plain_path, read_paths
from tillhouse.tables import CALENDAR, COUNTRY, PRODUCT, Table
from tillhouse.warehouse.store import Warehouse


def select_product_description_lines(lines_df: DataFrame) -> DataFrame:
    """Select one line per product, preferring a non-null description, then latest date, then highest ``line_seq``."""
    sort_key = struct(
        col("description").isNotNull(), "invoice_date", "line_seq", "description"
    )
    selected_df = lines_df.groupBy("stock_code").agg(F.max(sort_key).alias("line"))
    return selected_df.select(
        "stock_code", "line.description", "line.invoice_date", "line.line_seq"
    )


def extract_dimension_members(lines_df: DataFrame) -> dict[Table, DataFrame]:
    """Return the distinct business keys in ``lines_df`` and their attributes, by dimension."""
    dates_df = lines_df.select(day_of("invoice_date").alias("calendar_date")).distinct()
    return {
        PRODUCT: select_product_description_lines(lines_df).select(
            "stock_code", "description"
        ),
        COUNTRY: lines_df.select("country").distinct(),
        CALENDAR: dates_df.withColumns(calendar_attributes(col("calendar_date"))),
    }


def upsert_dimensions(
    warehouse: Warehouse, members: dict[Table, DataFrame], now: Column
) -> None:
    """Upsert the given dimensions concurrently and publish them in a single commit."""

    def write_dimension(table: Table) -> list[str]:
        return [
            warehouse.write(
                table, upsert(warehouse.read(table), members[table], table, now)
            )
        ]

    written_paths = run_in_parallel(
        warehouse.spark, *(partial(write_dimension, table) for table in members)
    )
    warehouse.commit(replace=dict(zip(members, written_paths, strict=True)))


def upsert_dimensions_incrementally(
    warehouse: Warehouse, members: dict[Table, DataFrame], now: Column
) -> None:
    """Upsert a batch that is small relative to the dimensions, such as a streaming micro-batch.

    Unlike ``upsert_dimensions``, this first finds the new or changed members and rewrites only the affected files.
    """
    jobs = (
        partial(_write_incremental_upsert, warehouse, table, df, now)
        for table, df in members.items()
    )
    warehouse.commit(
        replace=dict(zip(members, run_in_parallel(warehouse.spark, *jobs), strict=True))
    )


def _write_incremental_upsert(
    warehouse: Warehouse, table: Table, members: DataFrame, now: Column
) -> list[str]:
    """Upsert ``members``, rewriting only the affected files, and return the paths of the dimension's next version."""
    existing_df = warehouse.read(table)
    all_files = set(map(plain_path, existing_df.inputFiles()))
    if not all_files:
        return [warehouse.write(table, upsert(existing_df, members, table, now))]
    lookup_df = existing_df.select(
        *table.key, struct(*members.columns).alias("stored"), "_metadata.file_path"
    )
    change_condition = " OR ".join(
        f"NOT ({name} <=> stored.{name})" for name in members.columns
    )
    with work_tables(warehouse.spark) as materialize:
        changed_df = materialize(
            members.join(lookup_df, list(table.key), "left")
            .where(change_condition)
            .drop("stored")
        )
        file_paths = [
            row.file_path for row in changed_df.select("file_path").distinct().collect()
        ]
        if not file_paths:
            return warehouse.paths(table)
        affected_files = {plain_path(path) for path in file_paths if path is not None}
        affected_df = read_paths(warehouse.spark, sorted(affected_files), table)
        merged_df = upsert(
            affected_df,
            changed_df.drop("file_path"),
            table,
            now,
            after=warehouse.highest_key(table),
        )
        return [*sorted(all_files - affected_files), warehouse.write(table, merged_df)]

"""The append-only quarantine table, which holds every run's rejected lines with their raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from tillhouse.operators.upsert import upsert
from tillhouse.tables import (
    BAD_PRICE,
    BAD_QUANTITY,
    BAD_TYPE,
    SOURCE_COLUMNS,
    DUPLICATE,
    QUARANTINE,
)
from tillhouse.warehouse.run_log import Run
from tillhouse.warehouse.store import Warehouse

REJECT_REASON_DETAILS = {
    BAD_TYPE: "Quantity, invoice date, unit price or customer is not a value of its type.",
    DUPLICATE: "All eight cells repeat those of an earlier line.",
    BAD_QUANTITY: "The quantity is missing, or is not above zero although the line is no cancellation.",
    BAD_PRICE: "The unit price is missing or not above zero.",
}


def write_rejects(warehouse: Warehouse, rejected_df: DataFrame, run: Run) -> str:
    """Write the run's rejected lines that are not already quarantined, and return the path to append."""
    existing_df = warehouse.read(QUARANTINE).where(run.owns())
    details = map_from_arrays(
        lit(list(REJECT_REASON_DETAILS)), lit(list(REJECT_REASON_DETAILS.values()))
    )
    enriched_df = rejected_df.select(
        lit(run.batch_id).alias("batch_id"),
        "line_seq",
        *SOURCE_COLUMNS,
        "reason",
        details[col("reason")].alias("detail"),
    )
    new_rejects_df = enriched_df.join(existing_df, list(QUARANTINE.key), "left_anti")
    inserts_df = upsert(
        existing_df.limit(0),
        new_rejects_df,
        QUARANTINE,
        run.now(),
        after=warehouse.highest_key(QUARANTINE),
    )
    return warehouse.write(QUARANTINE, inserts_df)


def find_stale_rejects(
    warehouse: Warehouse, rejected_df: DataFrame, run: Run
) -> DataFrame:
    """Return rows quarantined by an earlier attempt of this batch that are no longer rejected for the same reason."""
    return (
        warehouse.read(QUARANTINE)
        .where(run.owns())
        .join(rejected_df, ["line_seq", "reason"], "left_anti")
    )

"""Read-only change detection between a sheet or batch and the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, when

from tillhouse.operators.duplicates import find_duplicate_candidates
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.quality.rules import CONVERSIONS, validate_lines, typed
from tillhouse.session import checkpoint_dataframe
from tillhouse.sources.deliveries import MALFORMED
from tillhouse.tables import (
    FACT,
    MALFORMED_LINES,
    MONEY,
    NATURAL_KEY,
    QUARANTINE,
    RUN_LOG,
    STAGING,
    SUCCESS,
)
from tillhouse.warehouse.store import Warehouse

_MERGE_COLUMNS = (
    "customer_id",
    "quantity",
    "unit_price",
    "amount",
    "is_cancellation",
    "invoice_date",
    "country",
)
_SALE_MATCH_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "unit_price",
    "invoice_date",
    "customer_id",
    "country_sk",
)


def trace_lines(staged_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return each staged line with its rejection reason, matching fact row and the resulting ``state``.

    Valid lines are NEW, SAME or CHANGED. Rejected lines are REJECTED, or REJECTED_BUT_STORED if an earlier
    version was loaded, since loads never delete rows.
    """
    stored_df = fact_df.select(
        *NATURAL_KEY,
        "sale_sk",
        col("batch_id").alias("stored_batch_id"),
        struct(*CONVERSIONS).alias("stored"),
    )
    is_stored = col("sale_sk").isNotNull()
    state = (
        when(
            col("reason").isNotNull(),
            when(is_stored, "REJECTED_BUT_STORED").otherwise("REJECTED"),
        )
        .when(~is_stored, "NEW")
        .when(
            col("stored")
            == struct(*(typed(column).alias(column) for column in CONVERSIONS)),
            "SAME",
        )
        .otherwise("CHANGED")
    )
    joined_df = validate_lines(staged_df).join(stored_df, list(NATURAL_KEY), "left")
    return joined_df.select(
        "line_seq", "reason", "sale_sk", "stored_batch_id", state.alias("state")
    )


def preview_merge(
    lines_df: DataFrame, fact_df: DataFrame, country_df: DataFrame
) -> DataFrame:
    """Return the merge ``action`` and amount change for each natural key in the source or target.

    INSERT marks source-only keys and RETAIN marks target-only keys. Matched keys are UPDATE if a value differs,
    RESTAMP if only the batch ID differs, and SAME otherwise.
    """

    def select_merge_columns(
        df: DataFrame, side: str, *extra_columns: str
    ) -> DataFrame:
        values = struct(*_MERGE_COLUMNS).alias(side)
        return df.select(
            *NATURAL_KEY, values, col("batch_id").alias(f"{side}_batch"), *extra_columns
        )

    target_df = select_merge_columns(
        fact_df.join(country_df, "country_sk", "left"), "old", "sale_sk"
    )
    action = (
        when(col("old").isNull(), "INSERT")
        .when(col("new").isNull(), "RETAIN")
        .when(col("old") != col("new"), "UPDATE")
        .when(col("old_batch") != col("new_batch"), "RESTAMP")
        .otherwise("SAME")
    )
    amount_change = coalesce(col("new.amount") - coalesce("old.amount", lit(0)), lit(0))
    return target_df.join(
        select_merge_columns(lines_df, "new"), list(NATURAL_KEY), "full"
    ).select(
        *NATURAL_KEY,
        action.alias("action"),
        "sale_sk",
        col("old.amount").alias("old_amount"),
        col("new.amount").alias("new_amount"),
        amount_change.cast(MONEY).alias("amount_change"),
    )


def find_superseded_facts(fact_df: DataFrame) -> DataFrame:
    """Return facts that a later batch duplicated under another line number, each with its current version.

    Identical lines within the current version's batch came from the same sheet and are not reported.
    """
    candidates_df = checkpoint_dataframe(
        find_duplicate_candidates(fact_df, _SALE_MATCH_COLUMNS)
    ).withColumn("sale", struct(*_SALE_MATCH_COLUMNS))
    latest_record = F.max(struct("updated_at", "sale_sk", "line_seq", "batch_id"))
    return (
        lookup(
            candidates_df,
            candidates_df.groupBy("sale").agg(latest_record.alias("current")),
            "sale",
        )
        .where(col("batch_id") != col("current.batch_id"))
        .select(
            "sale_sk",
            *NATURAL_KEY,
            "batch_id",
            "amount",
            col("current.sale_sk").alias("current_sale_sk"),
            col("current.line_seq").alias("current_line_seq"),
        )
    )


def get_line_outcomes(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Return the outcome of each line in the most recently loaded batch: LOADED, a rejection reason or MALFORMED.

    Where available, each row includes the malformed ``raw_text``, the staged ``row_hash``, and the fact's
    ``sale_sk`` and ``amount``. The result is empty unless the run is logged as successful.
    """
    run_log_df = warehouse.read(RUN_LOG)
    successful_batch_id = (
        run_log_df.where((col("batch_id") == batch_id) & (col("status") == SUCCESS))
        .select("batch_id")
        .scalar()
    )
    malformed_df, staged_df, rejected_df, fact_df = (
        warehouse.read(table).where(col("batch_id") == successful_batch_id)
        for table in (MALFORMED_LINES, STAGING, QUARANTINE, FACT)
    )
    outcomes_df = union_by_name(
        rejected_df.selectExpr("line_seq", "reason AS outcome"),
        fact_df.selectExpr("line_seq", "'LOADED' AS outcome", "sale_sk", "amount"),
    )
    # The hash dominates the row size, so shuffle it as binary rather than as a hex string.
    joined_df = staged_df.selectExpr("line_seq", "unhex(row_hash) AS row_hash").join(
        outcomes_df, "line_seq", "left"
    )
    return union_by_name(
        malformed_df.selectExpr("line_seq", f"'{MALFORMED}' AS outcome", "raw_text"),
        joined_df.withColumn("row_hash", lower(F.hex("row_hash"))),
    )

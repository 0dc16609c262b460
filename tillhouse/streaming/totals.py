"""Streaming aggregates that converge to their batch reports, regardless of micro-batch order and size.

Each stream converts incoming rows to deltas, and every micro-batch adds its deltas to a stored table. There is
no watermark: late rows count towards their event-time period, and duplicates are detected however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    explode,
    expr,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import month_label, month_of
from tillhouse.functions.money import total
from tillhouse.operators.frames import (
    explode_rows,
    union_by_name,
    filter_without_pushdown,
)
from tillhouse.quality.rules import (
    with_typed_values,
    is_work_line,
    rejection_reason,
    work_values,
)
from tillhouse.quality.staging import staged_lines
from tillhouse.reports.measures import (
    REVENUE_MEASURES,
    line_measure_columns,
    net_revenue,
    with_rates,
)
from tillhouse.reports.sales import with_month_start
from tillhouse.streaming.increments import (
    AVAILABLE_NOW,
    MicroBatchChanges,
    Trigger,
    start_stream,
)
from tillhouse.tables import SOURCE_COLUMNS, DUPLICATE, MONEY, PERCENT, Table
from tillhouse.warehouse.store import Warehouse

LINE_QUALITY = Table(
    "live_line_quality",
    {"year_month": "string", "outcome": "string", "line_count": "bigint"},
    key=("year_month", "outcome"),
)
DAILY_REVENUE = Table(
    "live_daily_revenue",
    {
        "calendar_date": "date",
        "country": "string",
        "line_count": "bigint",
        **dict.fromkeys(REVENUE_MEASURES, MONEY),
    },
    key=("calendar_date", "country"),
)
MONTHLY_INDICATORS = Table(
    "live_monthly_indicators",
    {
        "month_start": "date",
        **dict.fromkeys(REVENUE_MEASURES, MONEY),
        **dict.fromkeys(
            ("units_sold", "sale_invoices", "cancelled_invoices", "total_invoices"),
            "bigint",
        ),
        "cancellation_rate_pct": PERCENT,
    },
    key=("month_start",),
)


def count_line_quality(
    sheet: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``LINE_QUALITY``: line counts of a streamed sheet by month and outcome (rejection reason or VALID).

    Every line that passes type conversion is initially counted as a duplicate. The first occurrence of each
    record is then reclassified to its actual outcome.
    """
    lines_df = with_typed_values(staged_lines(sheet)).withColumns(
        {
            "year_month": coalesce(
                month_label(month_of("typed_invoice_date")), lit("UNKNOWN")
            ),
            "outcome": coalesce(rejection_reason(is_repeat=False), lit("VALID")),
            "record": _record_digest(),
        }
    )
    initial_outcome = when(col("converts"), DUPLICATE).otherwise(col("outcome"))
    initial_counts_df = lines_df.select(
        "year_month", initial_outcome.alias("outcome"), lit(1).alias("line_count")
    )
    deduped_df = _deduplicate_stream(
        filter_without_pushdown(lines_df, col("converts")).select(
            "record", "year_month", "outcome"
        )
    )
    corrections_df = deduped_df.select(
        "year_month",
        explode_rows(["outcome", "line_count"], [(DUPLICATE, -1), (col("outcome"), 1)]),
    )
    deltas_df = union_by_name(initial_counts_df, corrections_df)
    return _start_totals_stream(
        deltas_df, warehouse, LINE_QUALITY, _drop_zero_counts, trigger, state_partitions
    )


def sum_daily_revenue(
    sheet: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_REVENUE``: revenue by day and country for the lines that a batch load would accept."""
    work_columns = work_values()
    validated_df = with_typed_values(staged_lines(sheet)).withColumn(
        "reason", rejection_reason(is_repeat=False)
    )
    accepted_df = filter_without_pushdown(validated_df, is_work_line()).select(
        _record_digest().alias("record"),
        work_columns["invoice_date"].cast("date").alias("calendar_date"),
        *(
            work_columns[name].alias(name)
            for name in ("country", "is_cancellation", "amount")
        ),
    )
    deltas_df = _deduplicate_stream(accepted_df).select(
        *DAILY_REVENUE.key,
        lit(1).alias("line_count"),
        *line_measure_columns("gross_revenue", "cancelled_value"),
    )
    return _start_totals_stream(
        deltas_df,
        warehouse,
        DAILY_REVENUE,
        _with_net_revenue,
        trigger,
        state_partitions,
    )


def sum_monthly_indicators(
    facts: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``MONTHLY_INDICATORS`` from a stream of new fact rows, counting each invoice once per month."""
    facts = with_month_start(facts)
    amounts_df = facts.select(
        "month_start",
        *line_measure_columns("gross_revenue", "cancelled_value", "units_sold"),
    )
    invoice_flags_df = flag_first_occurrences(
        facts,
        ["month_start", "invoice_no"],
        sale_invoices=~col("is_cancellation"),
        cancelled_invoices=col("is_cancellation"),
        total_invoices=lit(True),
    )
    deltas_df = union_by_name(amounts_df, invoice_flags_df.drop("invoice_no"))
    return _start_totals_stream(
        deltas_df,
        warehouse,
        MONTHLY_INDICATORS,
        _with_net_revenue_and_rates,
        trigger,
        state_partitions,
    )


def flag_first_occurrences(
    df: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Emit a row per key and matched condition in each micro-batch, with that condition's flag 1 on the first match.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas partial aggregation combines
    them before the shuffle. A group is new only if it has seen a single micro-batch timestamp, which Spark
    preserves on replay. Timestamps are only compared for equality, so the clock may safely move backwards.
    """
    matched_indexes = array_compact(
        array(*(when(condition, i) for i, condition in enumerate(conditions.values())))
    )
    flags = [
        expr(f"int(_first AND _kind = {i}) AS {name}")
        for i, name in enumerate(conditions)
    ]
    return (
        df.select(
            *keys,
            explode(matched_indexes).alias("_kind"),
            current_timestamp().alias("_time"),
        )
        .groupBy(*keys, "_kind")
        .agg((F.min("_time") == F.max("_time")).alias("_first"))
        .select(*keys, *flags)
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    return (
        flag_first_occurrences(df, df.columns, is_new=lit(True))
        .where(col("is_new") == 1)
        .drop("is_new")
    )


def _record_digest() -> Column:
    """Hash the source columns into a 32-byte state key. Length prefixes give distinct records distinct hash inputs."""
    lengths = (coalesce(octet_length(column), lit(0)) for column in SOURCE_COLUMNS)
    return unhex(sha2(concat_ws(",", *lengths, *SOURCE_COLUMNS), 256))


def _with_net_revenue(sums: DataFrame) -> DataFrame:
    return sums.withColumn("net_revenue", net_revenue())


def _with_net_revenue_and_rates(sums: DataFrame) -> DataFrame:
    return with_rates(_with_net_revenue(sums))


def _drop_zero_counts(sums: DataFrame) -> DataFrame:
    return sums.where(col("line_count") != 0)


def _start_totals_stream(
    deltas_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    finalize: Callable[[DataFrame], DataFrame],
    trigger: Trigger,
    state_partitions: int | None,
) -> StreamingQuery:
    """Add each micro-batch of ``deltas_df`` to ``table`` by key. ``finalize`` post-processes the sums before the write."""
    sums = [
        total(name).alias(name) for name in deltas_df.columns if name not in table.key
    ]

    def write_batch(batch_df: DataFrame) -> MicroBatchChanges:
        updated_df = (
            union_by_name(warehouse.read(table), batch_df)
            .groupBy(*table.key)
            .agg(*sums)
        )
        return MicroBatchChanges(
            replace={table: [warehouse.write(table, finalize(updated_df))]}
        )

    return start_stream(
        deltas_df, warehouse, table.name, write_batch, trigger, state_partitions
    )

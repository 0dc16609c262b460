"""Profile source data and the impact of the quality rules. Every function takes staged lines and is read-only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.money import percentage, total
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.frames import explode_rows
from tillhouse.quality.rules import (
    validate_distinct_records,
    has_invalid_price,
    rejected_line_count,
    typed,
)
from tillhouse.tables import SOURCE_COLUMNS, REJECT_REASONS

# Sketches are first merged in groups of 2 ** 10 input partitions.
_SPLIT_GROUP_BITS = 10


def profile(staged: DataFrame) -> DataFrame:
    """Return one row counting nulls, cancellations, invalid numbers and duplicates before any line is rejected."""

    def count_lines_if(condition: Column) -> Column:
        return total(when(condition, col("copies")))

    return validate_distinct_records(staged).agg(
        total("copies").alias("source_rows"),
        count_lines_if(col("customer_id").isNull()).alias("null_customers"),
        count_lines_if(col("description").isNull()).alias("null_descriptions"),
        count_lines_if(col("is_cancellation")).alias("cancellation_lines"),
        count_lines_if(typed("quantity") <= 0).alias("quantity_not_positive"),
        count_lines_if((typed("quantity") <= 0) & ~col("is_cancellation")).alias(
            "sale_quantity_not_positive"
        ),
        count_lines_if(typed("unit_price") == 0).alias("price_zero"),
        count_lines_if(typed("unit_price") < 0).alias("price_negative"),
        F.min(typed("invoice_date")).alias("first_invoice_at"),
        F.max(typed("invoice_date")).alias("last_invoice_at"),
        count_lines_if(~col("converts")).alias("unconvertible_lines"),
        total(col("copies") - 1).alias("excess_duplicates"),
    )


def waterfall(staged: DataFrame) -> DataFrame:
    """Return one row per rule, in evaluation order, with its input, rejected and output line counts.

    ``also_bad_price`` measures overlap: convertible lines rejected at this step that also fail the price rule.
    """
    fails_price_rule = col("converts") & has_invalid_price()
    counts = validate_distinct_records(staged).agg(
        total("copies").alias("staged"),
        array(*(total(rejected_line_count(reason)) for reason in REJECT_REASONS)).alias(
            "rejected"
        ),
        array(
            *(
                total(when(fails_price_rule, rejected_line_count(reason)))
                for reason in REJECT_REASONS
            )
        ).alias("overlap"),
    )
    steps = []
    lines_in = col("staged")
    for index, reason in enumerate(REJECT_REASONS):
        rejected = col("rejected")[index]
        rejected_pct = percentage(rejected, col("staged"))
        steps.append(
            (
                index + 1,
                reason,
                lines_in,
                rejected,
                lines_in - rejected,
                rejected_pct,
                col("overlap")[index],
            )
        )
        lines_in = lines_in - rejected
    col_names = [
        "step_no",
        "reason",
        "lines_in",
        "rejected",
        "lines_out",
        "rejected_pct",
        "also_bad_price",
    ]
    return counts.select(explode_rows(col_names, steps))


def cardinalities(staged: DataFrame) -> DataFrame:
    """Return one row per source column with its non-null and null counts, max length and approximate distinct count.

    Per-partition HLL sketches are merged in groups first, so that no single task receives them all.
    """

    def build_partial_stats(col_name: str) -> Column:
        max_length = F.max(length(col_name))
        sketch = distinct_sketch(col_name)
        return struct(
            count(col_name).alias("filled"),
            max_length.alias("longest"),
            sketch.alias("sketch"),
        ).alias(col_name)

    summaries = [
        struct(
            lit(col_name).alias("column_name"),
            total(f"{col_name}.filled").alias("filled"),
            (total("lines") - total(f"{col_name}.filled")).alias("missing"),
            F.max(f"{col_name}.longest").alias("longest"),
            hll_sketch_estimate(hll_union_agg(f"{col_name}.sketch", True)).alias(
                "distinct_values"
            ),
        )
        for col_name in SOURCE_COLUMNS
    ]
    grouped = staged.withColumn(
        "splits", shiftright(spark_partition_id(), _SPLIT_GROUP_BITS)
    ).groupBy("splits")
    partial_stats = grouped.agg(
        count("*").alias("lines"), *map(build_partial_stats, SOURCE_COLUMNS)
    )
    return partial_stats.agg(array(*summaries).alias("cells")).select(inline("cells"))

"""Detect rows that pass the quality rules but look like data entry errors, such as a misplaced decimal point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exp,
    expr,
    greatest,
    lit,
    ln,
    map_from_entries,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tillhouse.operators.frames import explode_rows
from tillhouse.operators.lookup import lookup

_CHECKED_COLUMNS = ("unit_price", "quantity")

# Values in [low, high] are expected; values outside [lowest, highest] are rare.
# Excluding the tails limits the influence of historical entry errors.
_QUANTILES = {"lowest": 0.01, "low": 0.1, "median": 0.5, "high": 0.9, "highest": 0.99}
_PERCENTILE_ACCURACY = 1000

# Sales count at which a product's quantiles are widened by half the global spread, on a log scale.
_PRIOR_SALES_COUNT = 2


def detect_outliers(
    fact: DataFrame,
    lines: DataFrame,
    price_factor: float = 2.0,
    quantity_factor: float = 10.0,
) -> DataFrame:
    """Return the work table ``lines`` whose price or quantity is far outside the product's expected range.

    The expected range is the 10th to 90th percentile of the product's sales in ``fact``, widened more for products
    with fewer sales. Products with no sales fall back to the global range. A price is flagged if it is more than
    ``price_factor`` times above or below the range, or if it is rare but would be in range with its decimal point
    shifted one place. A quantity is flagged if its absolute value exceeds ``quantity_factor`` times the upper bound.
    Each row includes the medians, both deviation factors (1 when in range) and the flagged column names in
    ``unusual_cells``.
    """
    sales = fact.where(
        ~col("is_cancellation") & (col("quantity") > 0) & (col("unit_price") > 0)
    )
    probs = list(_QUANTILES.values())
    quantiles = struct(
        *(
            percentile_approx(column, probs, _PERCENTILE_ACCURACY).alias(column)
            for column in _CHECKED_COLUMNS
        )
    )
    product_stats = sales.groupBy("stock_code").agg(
        count("*").alias("history_lines"), quantiles.alias("own")
    )

    price = col("unit_price")
    low = _reference_quantile("unit_price", "low")
    high = _reference_quantile("unit_price", "high")
    deviation_factors = {
        "unit_price_factor": _deviation_factor(price / high, try_divide(low, price)),
        "quantity_factor": _deviation_factor(
            F.abs(col("quantity") / _reference_quantile("quantity", "high"))
        ),
    }
    is_rare = ~price.between(
        _reference_quantile("unit_price", "lowest"),
        _reference_quantile("unit_price", "highest"),
    )
    has_decimal_shift = is_rare & (
        (price / 10).between(low, high) | (price * 10).between(low, high)
    )
    flagged_columns = concat_ws(
        ",",
        when(
            (col("unit_price_factor") > price_factor) | has_decimal_shift, "unit_price"
        ),
        when(col("quantity_factor") > quantity_factor, "quantity"),
    )
    return (
        lookup(lines, product_stats, "stock_code", how="left")
        .withColumns(
            {
                "history_lines": coalesce("history_lines", lit(0)),
                "shop": _global_log_quantiles(sales),
            }
        )
        .withColumn(
            "norm",
            struct(
                *(_widen_quantiles(column).alias(column) for column in _CHECKED_COLUMNS)
            ),
        )
        .withColumns(deviation_factors)
        .select(
            "line_seq",
            "invoice_no",
            "stock_code",
            *_CHECKED_COLUMNS,
            *(
                F.round(_reference_quantile(column, "median"), 4).alias(
                    f"usual_{column}"
                )
                for column in _CHECKED_COLUMNS
            ),
            "history_lines",
            *deviation_factors,
            flagged_columns.alias("unusual_cells"),
        )
        .where(col("unusual_cells") != "")
    )


def evaluate_flags(
    flagged: DataFrame, original: DataFrame, corrected: DataFrame
) -> DataFrame:
    """Label original rows that were flagged or had their price or quantity corrected as CAUGHT, MISSED or FALSE_ALARM."""
    ground_truth = corrected.select(
        "line_seq",
        *(col(column).alias(f"corrected_{column}") for column in _CHECKED_COLUMNS),
    )
    was_corrected = expr(
        " OR ".join(f"{column} != corrected_{column}" for column in _CHECKED_COLUMNS)
    )
    was_flagged = col("unusual_cells").isNotNull()
    outcome = (
        when(was_corrected & was_flagged, "CAUGHT")
        .when(was_corrected, "MISSED")
        .when(was_flagged, "FALSE_ALARM")
    )
    return (
        original.select("line_seq", "invoice_no", "stock_code", *_CHECKED_COLUMNS)
        .join(ground_truth, "line_seq")
        .join(flagged.select("line_seq", "unusual_cells"), "line_seq", "left")
        .withColumn("outcome", outcome)
        .dropna(subset="outcome")
    )


def _global_log_quantiles(sales: DataFrame) -> Column:
    """Return log-scale quantiles over all sales, keyed by column name. Values are pre-aggregated into 1% bins."""
    bins = sales.select(
        explode_rows(
            ["cell", "step"],
            [(column, F.round(ln(column), 2)) for column in _CHECKED_COLUMNS],
        )
    )
    quantiles = percentile("step", list(_QUANTILES.values()), col("count")).alias(
        "quantiles"
    )
    column_quantiles = (
        bins.groupBy("cell", "step").count().groupBy("cell").agg(quantiles)
    )
    return column_quantiles.agg(
        map_from_entries(collect_list(struct("cell", "quantiles")))
    ).scalar()


def _widen_quantiles(column: str) -> Column:
    """Shift each product quantile outwards by a fraction of the global quantile's log distance from the global median."""
    log_prior = col("shop")[column]
    weight = _PRIOR_SALES_COUNT / (_PRIOR_SALES_COUNT + col("history_lines"))
    log_median = log_prior[list(_QUANTILES).index("median")]
    quantiles = coalesce(
        col(f"own.{column}").cast("array<double>"),
        array_repeat(exp(log_median), len(_QUANTILES)),
    )
    return array(
        *(
            quantiles[i] * exp(weight * (log_prior[i] - log_median))
            for i in range(len(_QUANTILES))
        )
    )


def _reference_quantile(column: str, quantile: str) -> Column:
    return col(f"norm.{column}")[list(_QUANTILES).index(quantile)]


def _deviation_factor(*ratios: Column) -> Column:
    return greatest(*(ratio.cast("double") for ratio in ratios), lit(1.0))

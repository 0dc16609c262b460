"""Weekly unit demand forecasting per product, backtested on the last full weeks.

A product's *recent* level is its weekly mean over half a year. This tracks changes but is noisy, so it is shrunk
towards a *long-run* level: the product's share of all historical demand, scaled to recent overall volume. The
shrinkage weight is fitted by least squares on the last weeks of the training period. Frequently sold products get
less shrinkage because their recent level is already precise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    posexplode,
    trunc,
    try_divide,
    when,
)

from tillhouse.functions.calendar import day_of
from tillhouse.functions.money import total
from tillhouse.session import checkpoint_dataframe

TEST_WEEKS = 4
RECENT_WEEKS = 26

# The long-run level caps a product's peak week at this multiple of the mean of its other weeks with sales.
_PEAK_FACTOR = 5

# Number of recent sales lines at which the recent and long-run levels have equal credibility.
_CREDIBILITY_LINES = 100


def backtest_forecast(fact: DataFrame) -> DataFrame:
    """Return forecast and actual units per product for each of the last ``TEST_WEEKS`` full weeks, Monday to Sunday.

    The model is trained only on sales before the first test week. Products with no training data are excluded.
    """
    sales = fact.where(~col("is_cancellation")).withColumn(
        "week_start", trunc(day_of("invoice_date"), "week")
    )
    first_test_week = date_sub(sales.agg(F.max("week_start")).scalar(), 7 * TEST_WEEKS)
    # Week 0 is the first test week; training weeks are negative.
    week_offset = (datediff("week_start", first_test_week) / 7).cast("int")
    weekly_sales = checkpoint_dataframe(
        sales.withColumn("week", week_offset)
        .groupBy("product_sk", "week")
        .agg(F.sum("quantity").alias("units"), count("*").alias("lines"))
    )
    training = weekly_sales.where(col("week") < 0)
    weight = _fit_shrinkage_weight(
        _compute_demand_levels(training.withColumn("week", col("week") + TEST_WEEKS))
    )
    return (
        _compute_demand_levels(weekly_sales)
        .select("*", posexplode("actuals").alias("week", "actual_units"))
        .select(
            "product_sk",
            date_add(first_test_week, 7 * col("week")).alias("week_start"),
            "actual_units",
            "recent_units",
            (col("recent") + weight * col("pull")).alias("forecast_units"),
        )
    )


def _compute_demand_levels(weekly_sales: DataFrame) -> DataFrame:
    """Compute demand levels for each product sold before week 0.

    Includes the ``recent`` level, the adjustment towards the long-run level (``pull``) and the test-week ``actuals``.
    """
    week, units = col("week"), col("units")
    past_units = when(week < 0, units)
    non_peak_units = F.sum(past_units) - F.max(past_units)
    capped_peak = least(
        F.max(past_units),
        _PEAK_FACTOR * try_divide(non_peak_units, count(past_units) - 1),
    )
    products = (
        weekly_sales.groupBy("product_sk")
        .agg(
            F.min(week).alias("first_week"),
            total(when(week >= -RECENT_WEEKS, past_units)).alias("recent_units"),
            total(when(week.between(-RECENT_WEEKS, -1), col("lines"))).alias(
                "recent_lines"
            ),
            when(
                F.min(week) < -RECENT_WEEKS,
                greatest(non_peak_units + capped_peak, lit(0)),
            ).alias("ever"),
            array(
                *(total(when(week == index, units)) for index in range(TEST_WEEKS))
            ).alias("actuals"),
        )
        .where(col("first_week") < 0)
        .withColumn("recent", greatest("recent_units", lit(0)) / RECENT_WEEKS)
    )
    # Products first sold within the recent window have no long-run history and fall back to their recent level.
    established_products = products.where(col("ever").isNotNull())
    scale_factor = established_products.agg(
        try_divide(F.sum("recent"), F.sum("ever"))
    ).scalar()
    long_run_level = coalesce(col("ever") * scale_factor, "recent")
    shrinkage = _CREDIBILITY_LINES / (_CREDIBILITY_LINES + col("recent_lines"))
    return products.withColumn("pull", (long_run_level - col("recent")) * shrinkage)


def _fit_shrinkage_weight(levels: DataFrame) -> float:
    """Fit the weight of the ``pull`` adjustment by least squares, clipped to [0, 1]."""
    residual = sum(
        col("actuals")[index] for index in range(TEST_WEEKS)
    ) / TEST_WEEKS - col("recent")
    adjustment = col("pull")
    slope = levels.agg(
        try_divide(F.sum(adjustment * residual), F.sum(adjustment * adjustment))
    ).first()[0]
    return min(max(slope or 0.0, 0.0), 1.0)

"""Minimum covariance determinant (MCD) estimation for many groups at once, in pure Spark SQL.

The estimate is the mean and covariance of the most concentrated fraction (``share``) of a group. It is found by
concentration steps (Rousseeuw and Van Driessen, 1999): select the rows nearest to the current estimate and refit on
them. A fixed diagonal is added to each covariance, as in the regularised estimator of Boudt et al. (2020), so constant
features and single-row groups need no special case.

Each step is one aggregation regardless of group size: rows are aggregated into narrow distance bins, and only the
bins are ranked. The boundary bin gets a fractional weight so that the subset reaches its target size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    percentile_approx,
    struct,
)

from tillhouse.operators.lookup import lookup, drop_partitioning
from tillhouse.scratch import work_tables, materialize

_BINS_PER_DOUBLING = 16
_REWEIGHTING_QUANTILE = 0.975


def fit_scatter(
    points: DataFrame,
    min_stddevs: Sequence[float],
    share: float = 0.75,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Estimate the ``centre`` and ``precision`` (upper triangle) of the vectors ``x`` in each ``group``.

    ``group`` must not be null. ``min_stddevs`` is the minimum standard deviation of each feature. Iteration starts
    from both the classical estimate and the median. Each estimate converges once its log determinant decreases by no
    more than ``tolerance``, so it does not depend on other groups, and later steps aggregate progressively fewer rows.
    The better of the two estimates is then refitted on all its inliers.
    """
    dim = len(min_stddevs)
    is_active = nanvl("progress", lit(0.0)) > tolerance
    with work_tables(points.sparkSession) as checkpoint:
        models = checkpoint(_starts(points, min_stddevs))
        while not (active := models.where(is_active)).isEmpty():
            models = checkpoint(
                _concentration_step(points, active, min_stddevs, share).unionByName(
                    models.where(~is_active)
                )
            )
        best_df = models.groupBy("group").agg(
            F.min(struct("log_det", "start", "centre", "precision")).alias("best")
        )
        distances_df = with_distances(
            points, best_df.select("group", "best.centre", "best.precision"), dim
        )
        inliers = distances_df.where(
            col("squared_distance") <= chi_square_quantile(_REWEIGHTING_QUANTILE, dim)
        )
        moments = _compute_moments(inliers, ["group"], dim)
        return materialize(
            _with_estimates(moments, min_stddevs, _REWEIGHTING_QUANTILE).select(
                "group", "centre", "precision"
            )
        )


def with_distances(
    points: DataFrame, models: DataFrame, dim: int, how: str = "left"
) -> DataFrame:
    """Add the Mahalanobis ``squared_distance`` of ``x`` from its group's model, or null if the group has no model."""
    terms = [
        f"{1 if i == j else 2} * precision[{index}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for index, (i, j) in enumerate(_upper_triangle_indices(dim))
    ]
    joined_df = lookup(points, models, "group", how=how)
    return joined_df.withColumn(
        "squared_distance", F.abs(expr(" + ".join(terms)))
    ).drop("centre", "precision")


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _upper_triangle_indices(dim: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dim), 2))


def _moment_terms(dim: int) -> dict[str, str]:
    products = {
        f"sum_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(dim)
    }
    return {"n": "1D"} | {f"sum_{i}": f"x[{i}]" for i in range(dim)} | products


def _compute_moments(points: DataFrame, keys: Sequence[str], dim: int) -> DataFrame:
    """Aggregate the count, sums and cross-product sums of ``x`` by ``keys``.

    Partitioning is dropped first because Spark does not split skewed join partitions that the next aggregation reuses.
    """
    sums = (expr(f"sum({term}) AS {name}") for name, term in _moment_terms(dim).items())
    return drop_partitioning(points).groupBy(*keys).agg(*sums)


def _starts(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    dim = len(min_stddevs)
    classical = _with_estimates(
        _compute_moments(points, ["group"], dim), min_stddevs, share=1.0
    )
    medians = points.groupBy("group").agg(
        array(*(percentile_approx(col("x")[i], 0.5, 1000) for i in range(dim))).alias(
            "centre"
        ),
        lit(
            [
                min_stddevs[i] ** -2 if i == j else 0.0
                for i, j in _upper_triangle_indices(dim)
            ]
        ).alias("precision"),
    )
    models = classical.select(*medians.columns, lit(0).alias("start")).union(
        medians.withColumn("start", lit(1))
    )
    return models.withColumns(dict.fromkeys(("log_det", "progress"), lit(math.inf)))


def _concentration_step(
    points: DataFrame, models: DataFrame, min_stddevs: Sequence[float], share: float
) -> DataFrame:
    dim = len(min_stddevs)
    model_keys = ["group", "start", "earlier_log_det"]
    distances_df = with_distances(
        points, models.withColumnRenamed("log_det", "earlier_log_det"), dim, how="inner"
    )
    binned_df = distances_df.withColumn(
        "bin", floor(_BINS_PER_DOUBLING * log2(col("squared_distance") + 1e-3))
    )
    running_window = Window.partitionBy(*model_keys).orderBy("bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_needed = ceil(share * F.sum("n").over(full_window)) - (
        F.sum("n").over(running_window) - col("n")
    )
    moments = (
        _compute_moments(binned_df, [*model_keys, "bin"], dim)
        .withColumn("weight", greatest(lit(0), least(lit(1), rows_needed / col("n"))))
        .groupBy(*model_keys)
        .agg(*(expr(f"sum(weight * {name}) AS {name}") for name in _moment_terms(dim)))
    )
    return _with_estimates(moments, min_stddevs, share).selectExpr(
        "group",
        "centre",
        "precision",
        "start",
        "log_det",
        "earlier_log_det - log_det AS progress",
    )


def _with_estimates(
    moments: DataFrame, min_stddevs: Sequence[float], share: float
) -> DataFrame:
    """Add ``centre``, ``precision`` and ``log_det``, treating the rows as the central ``share`` of a normal sample."""
    dim = len(min_stddevs)
    consistency_factor = share / chi_square_cdf(
        chi_square_quantile(share, dim), dim + 2
    )

    def cell_name(i: int, j: int) -> str:
        return f"cell_{min(i, j)}_{max(i, j)}"

    def covariance_sql(i: int, j: int) -> str:
        return f"{consistency_factor}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n + {min_stddevs[i] ** 2 * (i == j)}D"

    def sweep_sql(i: int, j: int, k: int) -> str:
        if k not in (i, j):
            return f"{cell_name(i, j)} - {cell_name(i, k)} * {cell_name(k, j)} / {cell_name(k, k)}"
        return (
            f"-1 / {cell_name(k, k)}"
            if i == j
            else f"{cell_name(i, j)} / {cell_name(k, k)}"
        )

    # Applying the sweep operator to every pivot of a symmetric matrix yields its negated inverse, and the product of
    # the pivots is its determinant.
    matrix = moments.withColumns(
        {
            cell_name(i, j): expr(covariance_sql(i, j))
            for i, j in _upper_triangle_indices(dim)
        }
    )
    matrix = matrix.withColumn("log_det", lit(0.0))
    for k in range(dim):
        cells = {
            cell_name(i, j): expr(sweep_sql(i, j, k))
            for i, j in _upper_triangle_indices(dim)
        }
        matrix = matrix.withColumns(
            cells | {"log_det": expr(f"log_det + ln({cell_name(k, k)})")}
        )
    centre = array(*(expr(f"sum_{i} / n") for i in range(dim)))
    precision = array(*(-col(cell_name(i, j)) for i, j in _upper_triangle_indices(dim)))
    return matrix.withColumns({"centre": centre, "precision": precision})

"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.functions.calendar import day_of
from tillhouse.reports.measures import indicators
from tillhouse.session import checkpoint_dataframe, run_in_parallel

_FEATURES = ("recency_days", "sale_invoices", "gross_revenue")


def build_customer_profiles(fact: DataFrame) -> DataFrame:
    """Return each identified customer's recency (days before the latest sale), sale invoice count and revenue."""
    sales = fact.where(~col("is_cancellation") & col("customer_id").isNotNull())
    last_day = sales.agg(F.max(day_of("invoice_date"))).scalar()
    recency = datediff(last_day, day_of("last_sale_at"))
    return (
        indicators(sales, "customer_id")
        .withColumn("recency_days", recency)
        .select("customer_id", *_FEATURES)
    )


def segment_customers(
    fact: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Return customer profiles with a zero-based k-means ``segment``, fitted on standardised log RFM features.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is used.
    If there are at most ``num_segments`` distinct profiles, each gets its own segment.
    """
    profiles = checkpoint_dataframe(build_customer_profiles(fact))
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _FEATURES
    ]
    stats = profiles.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    scaled = [
        (value - (mean or 0.0)) / (std or 1.0)
        for value, (mean, std) in zip(log_features, stats, strict=True)
    ]
    features = array(*scaled)
    distinct_points = sorted(
        row[0] for row in profiles.select(features).distinct().take(num_segments + 1)
    )
    if len(distinct_points) <= num_segments:
        segment_id = (
            array_position(lit(distinct_points).cast("array<array<double>>"), features)
            - 1
        )
        return profiles.withColumn("segment", segment_id.cast("int"))

    features_df = profiles.withColumn("features", array_to_vector(features))
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            initSteps=num_segments,
            maxIter=50,
            tol=0.01,
            predictionCol="segment",
        )
        for seed in range(num_restarts)
    ]
    models = run_in_parallel(
        fact.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )

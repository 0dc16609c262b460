"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)


def explode_rows(columns: Sequence[str], rows: Iterable[Sequence[object]]) -> Column:
    """Return a generator column that explodes each input row into ``rows``, whose values are columns or literals."""
    structs = [
        struct(
            *(lit(value).alias(name) for name, value in zip(columns, row, strict=True))
        )
        for row in rows
    ]
    return inline(array(*structs))


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike ``createDataFrame`` on a list, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(explode_rows(columns, rows))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row. Spark computes the inputs concurrently."""
    unioned = union_by_name(*summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for conditions on expensive columns.

    Spark would push a plain filter below the projection and recompute those columns for every reference. A
    generator that yields zero or one row is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def explode_blocks(df: DataFrame, first: Column, last: Column, size: int) -> DataFrame:
    """Repeat each row for every block of ``size`` numbers from ``first`` to ``last``, with its bounds as ``block``."""
    block_starts = df.withColumn("block", explode(sequence(first, last, lit(size))))
    bounds = struct(
        col("block").alias("first"), least(col("block") + size - 1, last).alias("last")
    )
    return block_starts.withColumn("block", bounds)


def scatter(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition ahead of a row explosion. Spark would otherwise coalesce partitions based on their current size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def spread(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a scan with too few splits across all cores. A large scan is returned as is, without a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *partition_cols)
    )

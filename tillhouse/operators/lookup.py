"""Many-to-one joins that tolerate skewed join keys on the many side."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Exceeds any table's partition count, so coalescing to it merges no partitions.
_ALL_PARTITIONS = 2**24


def lookup(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``join_keys``.

    Spark broadcasts ``lookup_df`` if its measured size is small enough. Otherwise it shuffles both sides and splits
    skewed partitions into multiple tasks. This skew join optimization only applies if both sides come directly
    from the join's own shuffle, which a DataFrame just aggregated by ``join_keys`` would skip.
    """
    return df.join(drop_partitioning(lookup_df), list(join_keys), how)


def drop_partitioning(df: DataFrame) -> DataFrame:
    """Discard partitioning metadata without moving data, so Spark shuffles for the next join or aggregation."""
    return df.coalesce(_ALL_PARTITIONS)

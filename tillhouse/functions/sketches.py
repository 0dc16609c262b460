"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2 ** 15 registers give a standard error of 0.6% in at most 32 KB.
_REGISTER_BITS = 15


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values, hashing them first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
    )

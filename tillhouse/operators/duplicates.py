"""Exact duplicate detection that tolerates skew, where copies of one record make up much of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.lookup import lookup
from tillhouse.scratch import materialize

# Fraction of rows sampled to detect heavily duplicated records. It affects partitioning only, never the result.
_PROBE_FRACTION = 0.002
# Maximum Bloom filter size in 64-bit words. A saturated filter gives more false positives, but no false negatives.
_FILTER_WORDS = 1 << 19


def mark_repeats(df: DataFrame, columns: Sequence[str], position_col: str) -> DataFrame:
    """Add ``is_repeat``: whether a row with a lower ``position_col`` has the same ``columns``. Nulls compare equal.

    Only duplicate candidates are shuffled and compared. All other rows keep their partitioning and order.
    """
    unique_df, candidates_df = _split_duplicate_candidates(df, columns)
    return unique_df.withColumn("is_repeat", lit(False)).union(
        _flag_exact_duplicates(materialize(candidates_df), columns, position_col)
    )


def _split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows known to be unique and duplicate candidates.

    Hashes that occur more than once go into a Bloom filter, whose bounded size makes it safe to broadcast.
    """
    hashed = df.withColumn("_hash", xxhash64(*columns))
    word_index = shiftright("_hash", 18).bitwiseAND(_FILTER_WORDS - 1)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    duplicate_hashes = hashed.groupBy("_hash").count().where(col("count") > 1)
    bloom_filter = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
    )
    probed = hashed.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.where(~is_candidate).select(*df.columns), probed.where(
        is_candidate
    ).select(*df.columns)


def _flag_exact_duplicates(
    df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Add ``is_repeat`` by comparing whole records.

    Rows are shuffled once, by record, with hot keys salted to avoid skew. A sample first finds an early
    occurrence of each hot key. Every later occurrence is a known duplicate and is salted with its own position;
    only the few hundred earlier ones share a window partition to find the first. The hot keys are materialized so
    that Spark knows their actual size and broadcasts them, or falls back to a shuffle join if there are many.
    """
    keyed = df.withColumn("_record", struct(*columns))
    hot_keys = materialize(
        keyed.sample(_PROBE_FRACTION, seed=0)
        .groupBy("_record")
        .agg(F.min(position_col).alias("_witness"), count("*").alias("seen"))
        .where(col("seen") > 1)
        .drop("seen")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*columns, "_scatter").orderBy(position_col)
    )
    return (
        lookup(keyed, hot_keys, "_record", how="left")
        .withColumn(
            "_scatter", when(col(position_col) > col("_witness"), col(position_col))
        )
        .select(
            *df.columns,
            (col("_scatter").isNotNull() | (row_number > 1)).alias("is_repeat"),
        )
    )


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows whose hash of ``columns`` is not unique: all duplicates, plus rare hash collisions.

    Counting eight-byte hashes is far cheaper than grouping whole records, and usually leaves few rows for an
    exact comparison.
    """
    hashed = df.withColumn("_hash", xxhash64(*columns))
    duplicate_hashes = hashed.groupBy("_hash").count().where(col("count") > 1)
    return lookup(hashed, duplicate_hashes, "_hash", how="left_semi").drop("_hash")

"""Reports on duplicate lines in a sheet. Every function takes staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, unhex

from tillhouse.functions.cells import row_hash
from tillhouse.functions.money import total
from tillhouse.operators.duplicates import find_duplicate_candidates
from tillhouse.operators.frames import combine_summaries, filter_without_pushdown
from tillhouse.operators.numbering import number_within
from tillhouse.quality.rules import with_typed_values, validate_lines
from tillhouse.session import checkpoint_dataframe
from tillhouse.tables import SOURCE_COLUMNS, DUPLICATE


def find_duplicate_lines(staged: DataFrame) -> DataFrame:
    """Return each line rejected as a duplicate, with the ``kept_line`` it duplicates and its occurrence number."""
    candidates = checkpoint_dataframe(
        find_duplicate_candidates(
            staged.select("line_seq", *SOURCE_COLUMNS), SOURCE_COLUMNS
        )
    )
    duplicates = with_typed_values(
        number_within(candidates, SOURCE_COLUMNS, "line_seq").where(
            col("occurrence") > 1
        )
    )
    return filter_without_pushdown(duplicates, col("converts")).select(
        "line_seq",
        col("first_position").alias("kept_line"),
        "occurrence",
        "group_size",
        "invoice_no",
        "stock_code",
    )


def checksum_cross_check(staged: DataFrame) -> DataFrame:
    """Return one row reconciling the duplicate count by row hash with the duplicates that a load would reject.

    ``difference`` is positive if duplicate lines also fail type conversion, since that rule takes precedence.
    ``convertible_difference`` excludes those lines, and is 0 unless there is a hash collision.
    """
    reject_counts = validate_lines(staged).agg(
        count_if(col("reason") == DUPLICATE).alias("duplicate_rejects")
    )
    hash_counts = (
        with_typed_values(staged)
        .groupBy(unhex(row_hash()))
        .agg(count("*").alias("lines"), count_if("converts").alias("convertible"))
        .agg(
            count_if(col("lines") > 1).alias("repeated_hashes"),
            total(col("lines") - 1).alias("excess_by_hash"),
            total(greatest(col("convertible") - 1, lit(0))).alias("convertible_excess"),
        )
    )
    return combine_summaries(hash_counts, reject_counts).selectExpr(
        "repeated_hashes",
        "excess_by_hash",
        "duplicate_rejects",
        "excess_by_hash - duplicate_rejects AS difference",
        "convertible_excess - duplicate_rejects AS convertible_difference",
    )


def most_frequent_checksums(staged: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most frequently duplicated row hashes, including lines that fail type conversion."""
    return (
        staged.groupBy(row_hash().alias("row_hash"))
        .agg(
            count("*").alias("occurrences"),
            F.min("line_seq").alias("kept_line"),
            F.min("invoice_no").alias("invoice_no"),
            F.min("stock_code").alias("stock_code"),
        )
        .where(col("occurrences") > 1)
        .orderBy(desc("occurrences"), "row_hash")
        .limit(limit)
    )

"""Gapless row numbering that never moves a whole table, or a whole group, into one task."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tillhouse.operators.lookup import lookup
from tillhouse.session import checkpoint_dataframe

# monotonically_increasing_id() stores the row index in its low 33 bits and the partition id in the upper bits.
_ROW_BITS = 33

# Spark's part file name: the task number, the job id, and a file counter within the task.
_PART_FILE = re.compile(r"part-(\d+)-[-0-9a-f]{36}[.-]c(\d+)")
_FILE_OFFSETS_SCHEMA = pa.schema({"_file": pa.string(), "_before": pa.int64()})

# number_within() splits a group into blocks of at most 2 ** 16 rows.
_BLOCK_BITS = 16


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number as ``output_col``, ordered by ``order_by``.

    Each range partition of a distributed sort numbers its own rows, offset by the size of the preceding
    partitions. Only one count per partition is collected. The sorted rows are checkpointed, because a second sort
    would sample different range boundaries and invalidate those counts.
    """
    indexed = checkpoint_dataframe(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    num_partitions = indexed.rdd.getNumPartitions()
    row_counts = (
        dict(indexed.groupBy(partition_id).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(num_partitions)), initial=1
        )
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    return indexed.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )


def with_stored_row_number(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number as ``output_col`` to a scan of Parquet files written in sorted order by one job.

    No sort is needed: a row's number is its index within its file plus the row count of the preceding files.
    Only one count per file is collected.
    """
    indexed = scan_df.withColumns(
        {
            "_file": col("_metadata.file_name"),
            output_col: col("_metadata.row_index") + 1,
        }
    )
    row_counts = dict(indexed.groupBy("_file").count().collect())
    files = sorted(
        row_counts,
        key=lambda file: [int(number) for number in _PART_FILE.match(file).groups()],
    )
    offsets = list(accumulate((row_counts[file] for file in files), initial=0))[:-1]
    offsets_df = scan_df.sparkSession.createDataFrame(
        pa.table([files, offsets], schema=_FILE_OFFSETS_SCHEMA)
    )
    return (
        lookup(indexed, offsets_df, "_file")
        .withColumn(output_col, col(output_col) + col("_before"))
        .drop("_file", "_before")
    )


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in ``rank_col``, without a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number.cast("bigint"))
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a huge group sends only ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def number_within(
    df: DataFrame, group_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Number the rows of each group by ``position_col``, an integer column that is unique within the group.

    Adds ``occurrence`` (1-based), ``group_size`` and ``first_position``. Nulls in ``group_cols`` compare equal.

    Each group is split into blocks of adjacent positions. Rows are numbered within their block, and only one
    count per block passes through the window that spans the group.
    """
    blocked = df.withColumns(
        {"_group": struct(*group_cols), "_block": shiftright(position_col, _BLOCK_BITS)}
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_block")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_stats = (
        blocked.groupBy("_group", "_block")
        .agg(count("*").alias("size"), F.min(position_col).alias("lowest"))
        .select(
            "_group",
            "_block",
            (F.sum("size").over(cumulative_window) - col("size")).alias("_rows_before"),
            F.sum("size").over(group_window).alias("group_size"),
            F.min("lowest").over(group_window).alias("first_position"),
        )
    )
    row_number_in_block = F.row_number().over(
        Window.partitionBy("_group", "_block").orderBy(position_col)
    )
    return (
        blocked.join(block_stats, ["_group", "_block"])
        .withColumn("occurrence", col("_rows_before") + row_number_in_block)
        .drop("_group", "_block", "_rows_before")
    )

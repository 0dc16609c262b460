"""Exact frequent itemset mining by pattern growth (Han, Pei and Yin, SIGMOD 2000), one itemset size at a time.

MLlib's FPGrowth builds each conditional tree in one task's memory and overflows the stack on a basket of a
few thousand items. Here the conditional baskets are DataFrame rows, so they are distributed and can spill to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
)

from tillhouse.operators.frames import explode_blocks, scatter, union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import with_row_number
from tillhouse.session import checkpoint_dataframe

# Number of suffixes per block when a long basket is distributed across tasks.
_BLOCK_SUFFIXES = 32


def frequent_itemsets(basket_items: DataFrame, min_support_count: int) -> DataFrame:
    """Return each set of two or more ``items`` in at least ``min_support_count`` baskets, with its ``baskets`` count.

    ``basket_items`` has one row per ``basket`` and ``item``. Only frequent items are collected into baskets, so
    array length is bounded by the row count of ``basket_items`` divided by ``min_support_count``.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("support"))
        .where(col("support") >= min_support_count)
    )
    # Order by ascending support: an item that is in every basket comes last, so it never becomes a join key.
    item_codes = with_row_number(frequent_items, ["support", "item"], "code").select(
        "item", col("code").cast("int")
    )
    baskets = (
        lookup(basket_items, item_codes, "item")
        .groupBy("basket")
        .agg(sort_array(collect_list("code")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("pattern"), "rest", lit(1).alias("baskets"))
    )
    pattern_items = lookup(
        _grow_patterns(baskets, min_support_count).withColumn("code", explode("codes")),
        item_codes,
        "code",
    )
    itemsets = pattern_items.groupBy("codes", "baskets").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return itemsets.select("items", "baskets")


def _grow_patterns(baskets: DataFrame, min_support_count: int) -> DataFrame:
    itemsets_by_size = []
    while True:
        baskets = checkpoint_dataframe(_conditional_baskets(baskets))
        extensions = checkpoint_dataframe(
            baskets.select("pattern", explode("rest").alias("item"), "baskets")
            .groupBy("pattern", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .where(col("baskets") >= min_support_count)
        )
        itemsets_by_size.append(
            extensions.select(
                array_append("pattern", col("item")).alias("codes"), "baskets"
            )
        )
        if extensions.isEmpty():
            return union_by_name(*itemsets_by_size)
        frequent_items = extensions.groupBy("pattern").agg(
            collect_list("item").alias("allowed")
        )
        baskets = lookup(
            baskets, frequent_items.where(F.size("allowed") > 1), "pattern"
        ).select("pattern", array_intersect("rest", "allowed").alias("rest"), "baskets")


def _conditional_baskets(baskets: DataFrame) -> DataFrame:
    """Extend the pattern with each item in turn, keep the suffix after it, and aggregate identical rows."""
    size = F.size("rest")
    block_start = col("block.first")
    blocks = explode_blocks(baskets.where(size > 1), lit(1), size - 1, _BLOCK_SUFFIXES)
    suffixes = blocks.groupBy(
        "pattern", F.slice("rest", block_start, size).alias("rest")
    ).agg(F.sum("baskets").alias("baskets"))
    return (
        scatter(suffixes, "pattern", "rest")
        .select(
            "*",
            posexplode(F.slice("rest", 1, least(size - 1, lit(_BLOCK_SUFFIXES)))).alias(
                "index", "item"
            ),
        )
        .groupBy(
            array_append("pattern", col("item")).alias("pattern"),
            F.slice("rest", col("index") + 2, size).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )

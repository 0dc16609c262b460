"""Entity resolution for recoded products, whose sales are split across stock codes in the product ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.session import checkpoint_dataframe
from tillhouse.tables import NO_DESCRIPTION


def find_alias_groups(*dfs: DataFrame) -> DataFrame:
    """Group stock codes that are linked by shared descriptions, directly or transitively.

    Returns one row per code with its group's minimum code, the group size and the code's distinct description count.
    Missing descriptions create no edges. Codes that share a description are linked only to the minimum code among
    them, which connects them without generating all pairs.
    """
    valid_description = when(
        ~col("description").isin("", NO_DESCRIPTION), col("description")
    ).alias("description")
    descriptions = checkpoint_dataframe(
        union_by_name(
            *(df.select("stock_code", valid_description) for df in dfs)
        ).distinct()
    )
    min_codes = descriptions.groupBy("description").agg(
        F.min("stock_code").alias("neighbour"), count("*").alias("codes")
    )
    edges = lookup(
        descriptions, min_codes.where(col("codes") > 1), "description"
    ).withColumnRenamed("stock_code", "node")
    components = checkpoint_dataframe(connected_components(edges)).withColumnRenamed(
        "node", "stock_code"
    )
    groups = components.groupBy("component").agg(
        F.min("stock_code").alias("smallest"), count("*").alias("size")
    )
    return (
        descriptions.groupBy("stock_code")
        .agg(count("description").alias("descriptions"))
        .join(lookup(components, groups, "component"), "stock_code", "left")
        .select(
            "stock_code",
            coalesce("smallest", "stock_code").alias("group_code"),
            coalesce("size", lit(1)).alias("group_size"),
            "descriptions",
        )
    )

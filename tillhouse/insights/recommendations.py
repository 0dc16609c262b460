"""Recommend products that a customer has not bought yet and is likely to buy next.

Product communities (the ``family`` column) are detected by label propagation on the customer-product purchase
graph, scored by bipartite modularity (Barber and Clark, 2009). A product's score is its popularity, boosted by
the customer's affinity for its community.

The cost is linear in the number of purchases: no product pairs are generated and no customer is scored against
the whole catalogue, yet the top-N results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    explode,
    least,
    length,
    lit,
    sequence,
    struct,
)

from tillhouse.functions.calendar import day_of
from tillhouse.functions.money import total
from tillhouse.operators.frames import explode_blocks, scatter, union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import top_n_per_group, with_row_number
from tillhouse.session import checkpoint_dataframe

_CUSTOMER_KEY = "customer_id"
_PRODUCT_KEY = "product_sk"

# Minimum purchase weight above the expected value for a community to count as preferred by a customer.
_FAVOURED_EXCESS = 1.0

# Weight of the global popularity prior, in purchases.
_PRIOR_WEIGHT = 2.0

# Candidates are spread across tasks in blocks of this size, to avoid skew from customers with many products.
_BLOCK_PLACES = 256


def split_last_days(fact: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split sales to identified customers into those before and within the last ``days`` calendar days of such sales."""
    sales = fact.where(~col("is_cancellation") & col(_CUSTOMER_KEY).isNotNull())
    cutoff = sales.agg(date_sub(F.max(day_of("invoice_date")), days)).scalar()
    return sales.where(day_of("invoice_date") <= cutoff), sales.where(
        day_of("invoice_date") > cutoff
    )


def recommend(sales: DataFrame, count: int = 10, tolerance: float = 0.01) -> DataFrame:
    """Return the top ``count`` products for each customer in ``sales``, among those only other customers bought.

    Community detection stops when an iteration improves modularity by no more than ``tolerance``.
    """
    purchases = checkpoint_dataframe(_build_purchase_graph(sales))
    total_weight = max(purchases.agg(total("weight")).first()[0], 1)
    products = _detect_product_communities(purchases, total_weight, tolerance)

    # A null family represents the whole catalogue, so every customer gets the overall best sellers as candidates.
    preferred = _compute_affinities(
        purchases, _CUSTOMER_KEY, products, total_weight
    ).where(col("excess") >= _FAVOURED_EXCESS)
    preferences = union_by_name(
        preferred.select(
            _CUSTOMER_KEY,
            "family",
            "owned",
            (col("excess") / col("volume")).alias("lift"),
        ),
        purchases.groupBy(_CUSTOMER_KEY).agg(
            F.count("*").alias("owned"), lit(0.0).alias("lift")
        ),
    )
    candidates = _get_community_top_sellers(
        preferences, union_by_name(products, products.drop("family")), count
    )
    score = col("size") * (col("lift") + _PRIOR_WEIGHT / total_weight)
    unpurchased = (
        union_by_name(
            candidates.select(_CUSTOMER_KEY, _PRODUCT_KEY, score.alias("score")),
            purchases,
        )
        .groupBy(_CUSTOMER_KEY, _PRODUCT_KEY)
        .agg(F.max("score").alias("score"), F.count("weight").alias("bought"))
        .where(col("bought") == 0)
    )
    top_products = top_n_per_group(
        unpurchased, [_CUSTOMER_KEY], [desc("score"), _PRODUCT_KEY], count, "rank_no"
    )
    return top_products.select(_CUSTOMER_KEY, "rank_no", _PRODUCT_KEY, "score")


def _build_purchase_graph(sales: DataFrame) -> DataFrame:
    """Return the customer-product edges with their ``weight`` and the weighted degree of both endpoints.

    The weight is log2-scaled in the number of invoice lines, so a product on every invoice does not dominate.
    """
    edges = purchases = sales.groupBy(_CUSTOMER_KEY, _PRODUCT_KEY).agg(
        length(F.bin(F.count("*"))).alias("weight")
    )
    for side in (_CUSTOMER_KEY, _PRODUCT_KEY):
        purchases = lookup(
            purchases,
            edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_size")),
            side,
        )
    return purchases


def _detect_product_communities(
    purchases: DataFrame, total_weight: int, tolerance: float
) -> DataFrame:
    """Return each product with its ``size`` and ``family``. Modularity is below 1, so the loop terminates."""
    products = purchases.groupBy(_PRODUCT_KEY).agg(
        col(_PRODUCT_KEY).alias("family"), F.sum("weight").alias("size")
    )
    modularity = 0.0
    while True:
        customers = _assign_best_community(
            _compute_affinities(purchases, _CUSTOMER_KEY, products, total_weight),
            _CUSTOMER_KEY,
        )
        products = _assign_best_community(
            _compute_affinities(purchases, _PRODUCT_KEY, customers, total_weight),
            _PRODUCT_KEY,
        )
        prev_modularity = modularity
        modularity = products.agg(total("excess")).first()[0] / total_weight
        if modularity - prev_modularity <= tolerance:
            return products.drop("excess")


def _compute_affinities(
    purchases: DataFrame, side: str, other_nodes: DataFrame, total_weight: int
) -> DataFrame:
    """Compute observed minus expected edge weight (``excess``) per ``side`` node and community on the other side."""
    other_side = _PRODUCT_KEY if side == _CUSTOMER_KEY else _CUSTOMER_KEY
    volumes = other_nodes.groupBy("family").agg(F.sum("size").alias("volume"))
    observed = (
        lookup(purchases, other_nodes.select(other_side, "family"), other_side)
        .groupBy(side, col(f"{side}_size").alias("size"), "family")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("owned"))
    )
    expected_weight = col("size") * (col("volume") / total_weight)
    return lookup(observed, volumes, "family").withColumn(
        "excess", col("weight") - expected_weight
    )


def _assign_best_community(affinities: DataFrame, side: str) -> DataFrame:
    best_community = F.min(struct(-col("excess"), "family"))["family"]
    return checkpoint_dataframe(
        affinities.groupBy(side, "size").agg(
            best_community.alias("family"), F.max("excess").alias("excess")
        )
    )


def _get_community_top_sellers(
    preferences: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Join each preference to its community's top ``owned + count`` sellers, so enough unpurchased ones remain."""
    ranked = with_row_number(products, ["family", desc("size"), _PRODUCT_KEY], "place")
    # Wrap the key in a struct to make the join null-safe.
    join_key = struct("family").alias("shelf")
    rank_ranges = ranked.groupBy(join_key).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    last_rank = least(col("first") + col("owned") + count - 1, "last")
    blocks = explode_blocks(
        lookup(preferences.select("*", join_key), rank_ranges, "shelf"),
        col("first"),
        last_rank,
        _BLOCK_PLACES,
    )
    blocks = scatter(
        blocks.select(_CUSTOMER_KEY, "lift", "block"), _CUSTOMER_KEY, "block"
    )
    ranks = blocks.select(
        _CUSTOMER_KEY,
        "lift",
        explode(sequence("block.first", "block.last")).alias("place"),
    )
    return lookup(ranks, ranked, "place")

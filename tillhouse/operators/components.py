"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, struct, xxhash64

from tillhouse.session import checkpoint_dataframe


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected ``input_edges`` (``node``, ``neighbour``) with their ``component``.

    The label is an arbitrary node of the component. Nodes that have only self-loops are omitted.

    In each iteration, every node merges into the lowest-hash node among itself and its neighbours. The graph
    shrinks by a constant factor in expectation, so a chain of n nodes takes about log n progressively cheaper
    iterations, and a high-degree node is handled by an ordinary aggregation.
    """
    input_edges = input_edges.where(F.col("node") != F.col("neighbour")).select(
        "node", "neighbour"
    )
    edges = checkpoint_dataframe(
        input_edges.union(input_edges.select("neighbour", "node"))
    )
    merge_maps = []
    while not edges.isEmpty():
        merge_maps.append(
            checkpoint_dataframe(_merge_targets(edges, seed=len(merge_maps)))
        )
        edges = checkpoint_dataframe(_contract_edges(edges, merge_maps[-1]))

    labels = edges.toDF("node", "component").limit(0)
    for merge_map in reversed(merge_maps):
        labels = merge_map.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        ).select("node", coalesce("component", "target").alias("component"))
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), col).alias("draw"), F.col(col).alias("id"))
        for col in edges.columns
    ]
    return edges.groupBy("node").agg(F.min(least(*endpoints))["id"].alias("target"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Map both endpoints of every edge to their merge targets, then drop self-loops and duplicate edges."""
    for _ in ("one end", "the other end"):
        edges = edges.join(merge_map, "node").select(
            F.col("neighbour").alias("node"), F.col("target").alias("neighbour")
        )
    return edges.where(F.col("node") != F.col("neighbour")).distinct()

"""Approximate nearest-neighbour search by cosine similarity, with recall measured against brute force."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    map_batches,
    map_partitions,
    concat_ranges,
)
from tillhouse.llm.neighbour_graph import (
    Nodes,
    build_graph,
    mark_entries_new,
    search_graph,
    start_search,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import top_n_per_group, with_row_number
from tillhouse.scratch import work_tables, materialize

_log = logging.getLogger(__name__)

# Score tolerances for single-precision rounding and for differences in summation order, respectively.
_SINGLE_ERROR, _DOUBLE_ERROR = 1e-5, 1e-12
# Approximate number of queries or nodes per block in a brute-force search.
_SCAN_BLOCK = 2048


@dataclass(frozen=True)
class SearchSettings:
    """Graph construction and search settings. Each stops once the fraction of new entries is within its tolerance.

    ``beam`` is doubled, up to ``max_beam``, while recall on a sample of ``audited_queries`` is below ``target_recall``.
    If the target is still not met, all queries fall back to brute-force search.
    """

    degree: int = 32
    build_tolerance: float = 0.1
    beam: int = 384
    max_beam: int = 1 << 14
    search_tolerance: float = 0.01
    target_recall: float = 0.93
    audited_queries: int = 256


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the ``count`` nearest ``vectors`` found per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the double-precision cosine
    similarity of the original vectors. Ties go to the lower id, and the query's own id is never returned.

    Rows are skipped if the id is null, or the vector is null, zero or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are padded with trailing zeros.
    """
    with work_tables(vectors.sparkSession) as checkpoint:
        vectors, queries = checkpoint(_clean_embeddings(vectors)), checkpoint(
            _clean_embeddings(queries)
        )
        dimension = vectors.union(queries).agg(F.max(size("embedding"))).first()[0] or 1

        # Deduplicate identical vectors into one node. Ties go to the lower id, so only its lowest ids can be returned.
        lowest_ids = top_n_per_group(
            vectors, ["embedding"], ["vec_id"], count + 1, "place"
        )
        nodes = lowest_ids.groupBy("embedding").agg(
            collect_list("vec_id").alias("vec_ids")
        )
        nodes = checkpoint(
            with_row_number(nodes, [xxhash64("embedding")], "node").withColumn(
                "node", col("node") - 1
            )
        )
        node_vectors = checkpoint(_normalise_vectors(nodes, "node", dimension))
        graph_nodes = Nodes(node_vectors, nodes.count(), dimension)
        graph = build_graph(
            graph_nodes, settings.degree, settings.build_tolerance, checkpoint
        )

        entry_points = lookup(queries, nodes, "embedding", how="left").selectExpr(
            "vec_id", "node AS entry"
        )
        query_vectors = (
            _normalise_vectors(queries, "vec_id", dimension)
            .join(entry_points, "vec_id")
            .toDF("seeker", "vector", "entry")
        )
        beam_width = max(settings.beam, count + 1)
        neighbours = checkpoint(
            start_search(
                checkpoint(query_vectors), graph_nodes, beam_width, settings.degree
            )
        )
        while True:
            neighbours = search_graph(
                neighbours,
                graph,
                graph_nodes,
                beam_width,
                settings.search_tolerance,
                checkpoint,
            )
            results = materialize(_rerank_exact(neighbours, queries, nodes, count))
            recall = _estimate_recall(
                results, vectors, queries, count, dimension, settings.audited_queries
            )
            level = (
                logging.INFO if recall >= settings.target_recall else logging.WARNING
            )
            _log.log(
                level,
                "Recall is %.3f with a beam of %d over %d distinct vectors.",
                recall,
                beam_width,
                graph_nodes.size,
            )
            if recall >= settings.target_recall:
                return results
            if beam_width >= min(graph_nodes.size, settings.max_beam):
                _log.warning("The beam cannot grow, so all vectors are scanned.")
                return materialize(
                    _rerank_exact(
                        _brute_force_search(queries, node_vectors, count, dimension),
                        queries,
                        nodes,
                        count,
                    )
                )
            neighbours, beam_width = mark_entries_new(neighbours), 2 * beam_width


def _dot(left: str, right: str) -> Column:
    products = f"zip_with({left}, {right}, (x, y) -> coalesce(x * y, 0D))"
    return expr(f"aggregate({products}, 0D, (total, product) -> total + product)")


def _clean_embeddings(rows: DataFrame) -> DataFrame:
    rows = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    squared_norm = _dot("embedding", "embedding")
    is_valid = (
        forall("embedding", isnotnull)
        & (squared_norm > 0)
        & (squared_norm < float("inf"))
    )
    valid_rows = rows.where(col("vec_id").isNotNull() & is_valid)
    return valid_rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_unit_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    rows = RaggedArray.from_lists(embeddings)
    matrix = np.zeros((len(rows), dimension))
    matrix[rows.owners, concat_ranges(0, rows.lengths)] = rows.values
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalise_vectors(rows: DataFrame, key: str, dimension: int) -> DataFrame:
    def normalise(batch: pa.RecordBatch) -> dict:
        matrix = _to_unit_matrix(batch["embedding"], dimension).astype(np.float32)
        return {key: batch[key], "vector": RaggedArray.of_matrix(matrix).to_binary()}

    return map_batches(
        rows.select(key, "embedding"), normalise, f"{key} long, vector binary"
    )


def _brute_force_search(
    queries: DataFrame, node_vectors: DataFrame, count: int, dimension: int
) -> DataFrame:
    """Find each query's top ``nodes`` and ``scores`` by cross joining query blocks with node blocks."""

    def group_into_blocks(rows: DataFrame, key: str, block: Column) -> DataFrame:
        return (
            rows.groupBy(block)
            .agg(collect_list(struct(key, "vector")).alias(key))
            .select(key)
        )

    def unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        keys, vectors = block.values.flatten()
        return keys.to_numpy(), RaggedArray.from_binary(
            vectors, np.float32
        ).values.reshape(-1, dimension)

    def search_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for tile in (
            tile
            for batch in batches
            for tile in zip(batch["seeker"], batch["node"], strict=True)
        ):
            (query_ids, query_matrix), (node_ids, node_matrix) = map(unpack_block, tile)
            scores = query_matrix @ node_matrix.T
            kth = max(len(node_ids) - count - 1, 0)
            row, column = np.nonzero(
                scores >= np.partition(scores, kth, axis=1)[:, [kth]] - _SINGLE_ERROR
            )
            yield pa.record_batch(
                {
                    "seeker": query_ids[row],
                    "node": node_ids[column],
                    "score": scores[row, column],
                }
            )

    query_block_id = pmod(xxhash64("seeker"), lit(queries.count() // _SCAN_BLOCK + 1))
    query_blocks = group_into_blocks(
        _normalise_vectors(queries, "vec_id", dimension).toDF("seeker", "vector"),
        "seeker",
        query_block_id,
    )
    tiles = group_into_blocks(
        node_vectors, "node", expr(f"node DIV {_SCAN_BLOCK}")
    ).crossJoin(query_blocks)
    entries = sort_array(collect_list(struct("score", "node")), asc=False).alias(
        "entries"
    )
    neighbours = (
        map_partitions(tiles, search_tiles, "seeker long, node long, score float")
        .groupBy("seeker")
        .agg(entries)
    )
    return neighbours.selectExpr(
        "seeker", "entries.node AS nodes", "entries.score AS scores"
    )


def _rerank_exact(
    neighbours: DataFrame, queries: DataFrame, nodes: DataFrame, count: int
) -> DataFrame:
    """Rerank candidates by exact score, skipping those already ruled out by their single-precision score."""
    threshold = f"coalesce(get(scores, {count}), -1) - {_SINGLE_ERROR}"
    candidates = f"filter(nodes, (node, place) -> scores[place] >= {threshold})"
    pairs = lookup(
        neighbours.selectExpr("seeker AS query_id", f"explode({candidates}) AS node"),
        nodes,
        "node",
    )
    pairs = pairs.join(queries.toDF("query_id", "query"), "query_id")
    cosine = _dot("query", "embedding") / (
        sqrt(_dot("query", "query")) * sqrt(_dot("embedding", "embedding"))
    )
    scored = pairs.select(
        "query_id", cosine.alias("score"), explode("vec_ids").alias("vec_id")
    )
    non_self_matches = scored.where("vec_id != query_id")
    top_k = top_n_per_group(
        non_self_matches, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _estimate_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    dimension: int,
    sample_size: int,
) -> float:
    """Estimate recall on ``sample_size`` random queries, computing the ground truth in one scan of ``vectors``."""
    sample = queries.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_matrix = _to_unit_matrix(sample["embedding"].combine_chunks(), dimension)

    def get_top_scores(batch: pa.RecordBatch) -> dict:
        scores = query_matrix @ _to_unit_matrix(batch["embedding"], dimension).T
        scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
        top_scores = np.sort(scores, axis=1)[:, -count:]
        return {
            "query_id": query_ids[np.nonzero(top_scores > -np.inf)[0]],
            "score": top_scores[top_scores > -np.inf],
        }

    batch_top_scores = map_batches(
        vectors, get_top_scores, "query_id long, score double"
    )
    ground_truth = top_n_per_group(
        batch_top_scores, ["query_id"], [desc("score")], count, "rank"
    ).groupBy("query_id")
    ground_truth = ground_truth.agg(
        F.count("*").alias("wanted"), (F.min("score") - _DOUBLE_ERROR).alias("bar")
    )
    by_query = ground_truth.join(results, "query_id", "left").groupBy(
        "query_id", "wanted"
    )
    hits = by_query.agg(expr("count_if(score >= bar) AS hits"))
    return hits.selectExpr("coalesce(sum(hits) / sum(wanted), 1D)").first()[0]

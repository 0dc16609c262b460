"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011), and greedy graph search.

Both maintain a list of the best ``nodes`` and their ``scores`` for each query (the ``seeker`` column), and refine it
with the same step: join new entries to the graph to get their neighbours, score those candidates and keep the top k.
In NN-descent the queries are the graph's own nodes, and the graph is their lists from the previous iteration.

Nodes are numbered from 0 in random order. Their unit vectors are partitioned into the fewest blocks that use all cores
and each fit in a task. A query vector is shuffled once to each block that contains candidates for it, which avoids
both per-pair vector copies and broadcasts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    map_partitions,
    is_run_start,
    run_bounds,
    rebatch_by_key,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import top_n_per_group
from tillhouse.scratch import Materializer

_BLOCK_BYTES = 64 << 20
# A batch row index and a node id are packed into one integer sort key, with the node id in the low bits.
_NODE_BITS = 42
_PAIR_BATCH_SIZE = 2048

_NEIGHBOUR_LISTS_SCHEMA = "seeker long, vector binary, nodes array<long>, scores array<float>, is_new array<boolean>, links binary"


@dataclass(frozen=True)
class Nodes:
    """Graph nodes. ``rows`` holds ``size`` records of ``node`` and a float32 ``vector`` of length ``dimension``."""

    rows: DataFrame
    size: int
    dimension: int

    @property
    def blocks(self) -> int:
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(cores, math.ceil(self.size * self.dimension * 4 / _BLOCK_BYTES))

    @property
    def block_size(self) -> int:
        return math.ceil(self.size / self.blocks) or 1


def build_graph(
    nodes: Nodes, degree: int, tolerance: float, checkpoint: Materializer
) -> DataFrame:
    """Build a list of ``degree`` neighbours for every node.

    Starts from random lists and iterates until the fraction of new entries is at most ``tolerance``.
    """
    neighbours = _init_empty_lists(nodes.rows.selectExpr("node AS seeker", "vector"))
    candidates = neighbours.select(
        "seeker", _random_nodes(nodes.size, degree + 1).alias("offered")
    )
    neighbours = checkpoint(
        _merge_candidates(
            neighbours,
            _score_candidates(neighbours, candidates, nodes, degree),
            degree,
            loops=False,
        )
    )
    while _new_entry_fraction(neighbours) > tolerance:
        scored = _score_candidates(
            neighbours, _expand_new_entries(neighbours, neighbours), nodes, degree
        )
        neighbours = checkpoint(
            _merge_candidates(
                neighbours,
                scored.unionByName(_reverse_new_edges(neighbours, degree)),
                degree,
                loops=False,
            )
        )
    return neighbours


def start_search(
    queries: DataFrame, nodes: Nodes, beam_width: int, num_random_nodes: int
) -> DataFrame:
    """Seed a list for each query (``seeker``, ``vector``, ``entry``) from random nodes and ``entry``, if not null."""
    neighbours = _init_empty_lists(queries.select("seeker", "vector"))
    entry_points = array_compact(
        array_append(_random_nodes(nodes.size, num_random_nodes), col("entry"))
    )
    return _merge_candidates(
        neighbours,
        _score_candidates(
            neighbours,
            queries.select("seeker", entry_points.alias("offered")),
            nodes,
            beam_width,
        ),
        beam_width,
    )


def search_graph(
    neighbours: DataFrame,
    graph: DataFrame,
    nodes: Nodes,
    beam_width: int,
    tolerance: float,
    checkpoint: Materializer,
) -> DataFrame:
    """Expand each query's top ``beam_width`` nodes until the fraction of new entries is at most ``tolerance``."""
    while _new_entry_fraction(neighbours) > tolerance:
        neighbours = checkpoint(
            _merge_candidates(
                neighbours,
                _score_candidates(
                    neighbours,
                    _expand_new_entries(neighbours, graph),
                    nodes,
                    beam_width,
                ),
                beam_width,
            )
        )
    return neighbours


def mark_entries_new(neighbours: DataFrame) -> DataFrame:
    """Mark every entry as new so the search can resume with a wider beam."""
    return neighbours.withColumn("is_new", array_repeat(lit(True), F.size("nodes")))


def _init_empty_lists(queries: DataFrame) -> DataFrame:
    return queries.selectExpr(
        "*",
        "CAST(array() AS array<long>) AS nodes",
        "CAST(array() AS array<float>) AS scores",
    )


def _random_nodes(num_nodes: int, count: int) -> Column:
    start = pmod(xxhash64("seeker"), lit(max(num_nodes, 1)))
    return transform(
        sequence(start, start + count - 1), lambda node: node % max(num_nodes, 1)
    )


def _new_entry_fraction(neighbours: DataFrame) -> float:
    return (
        neighbours.selectExpr(
            "try_divide(sum(size(array_remove(is_new, false))), sum(size(is_new)))"
        ).first()[0]
        or 0.0
    )


def _get_new_entries(neighbours: DataFrame) -> DataFrame:
    entries = neighbours.select(
        "seeker", inline(arrays_zip("nodes", "scores", "is_new"))
    )
    return entries.where("is_new").selectExpr(
        "seeker", "nodes AS node", "scores AS score"
    )


def _expand_new_entries(neighbours: DataFrame, graph: DataFrame) -> DataFrame:
    return lookup(
        _get_new_entries(neighbours),
        graph.selectExpr("seeker AS node", "links"),
        "node",
    ).select("seeker", "links")


def _reverse_new_edges(neighbours: DataFrame, degree: int) -> DataFrame:
    """Reverse each new edge into a candidate for its target node. Only the top ``degree`` can enter a node's list."""
    top_edges = top_n_per_group(
        _get_new_entries(neighbours),
        ["node"],
        [desc("score"), "seeker"],
        degree,
        "place",
    )
    candidates = top_edges.groupBy("node").agg(
        collect_list(struct("seeker", "score")).alias("links")
    )
    return candidates.selectExpr(
        "node AS seeker", "links.seeker AS nodes", "links.score AS scores"
    )


def _partition_by_query(neighbours: DataFrame, candidates: DataFrame) -> DataFrame:
    """Co-locate each query's neighbour list with its ``candidates``. Only the neighbour list row has a vector."""
    rows = union_by_name(
        neighbours.select("seeker", "vector", "nodes", "scores"), candidates
    )
    return rows.repartition("seeker").sortWithinPartitions("seeker")


def _score_candidates(
    neighbours: DataFrame, candidates: DataFrame, nodes: Nodes, capacity: int
) -> DataFrame:
    """Score ``candidates`` (an ``offered`` array or binary ``links``) and keep those that qualify for their list."""
    schema = "block long, seeker long, vector binary, floor float, candidates binary"
    size_kwargs = {"capacity": capacity, "block_size": nodes.block_size}
    requests = map_partitions(
        _partition_by_query(neighbours, candidates),
        _build_score_requests,
        schema,
        **size_kwargs,
    )
    vectors = nodes.rows.selectExpr(
        f"node DIV {nodes.block_size} AS block", "node", "vector"
    )
    rows = union_by_name(vectors, requests).repartitionById(
        nodes.blocks, col("block").cast("int")
    )
    rows = rows.sortWithinPartitions("block", asc_nulls_last("node"))
    return map_partitions(
        rows,
        _process_score_requests,
        "seeker long, nodes array<long>, scores array<float>",
        **size_kwargs,
    )


def _merge_candidates(
    neighbours: DataFrame, scored: DataFrame, capacity: int, loops: bool = True
) -> DataFrame:
    return map_partitions(
        _partition_by_query(neighbours, scored),
        _select_top_neighbours,
        _NEIGHBOUR_LISTS_SCHEMA,
        capacity=capacity,
        loops=loops,
    )


def _index_query_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's query index within the batch, and a mask of the neighbour list rows."""
    is_list = batch["vector"].is_valid().to_numpy(zero_copy_only=False)
    return np.cumsum(is_run_start(batch["seeker"].to_numpy())) - 1, is_list


def _build_score_requests(
    batches: Batches, capacity: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one request per query and block, with distinct ``candidates`` as block offsets and a score threshold."""
    for batch in rebatch_by_key(batches, "seeker"):
        query_index, is_list = _index_query_rows(batch)
        neighbours, has_links = batch.filter(is_list), "links" in batch.schema.names
        candidate_ids = (
            RaggedArray.from_binary(batch["links"], np.int64)
            if has_links
            else RaggedArray.from_lists(batch["offered"])
        )
        num_blocks = candidate_ids.values.max(initial=0) // block_size + 1
        pair_keys = np.sort(
            np.repeat(query_index * num_blocks * block_size, candidate_ids.lengths)
            + candidate_ids.values
        )
        pair_keys = pair_keys[is_run_start(pair_keys)]
        request_keys = pair_keys // block_size
        candidates = RaggedArray(
            (pair_keys - request_keys * block_size).astype(
                np.min_scalar_type(block_size)
            ),
            run_bounds(request_keys),
        )

        scores = RaggedArray.from_lists(neighbours["scores"])
        thresholds = np.full(len(neighbours), -np.inf, np.float32)
        is_full = scores.lengths >= capacity
        thresholds[is_full] = scores.values[scores.offsets[1:][is_full] - 1]
        query_row, block = np.divmod(request_keys[candidates.offsets[:-1]], num_blocks)
        yield pa.record_batch(
            {"block": block}
            | {name: neighbours[name].take(query_row) for name in ("seeker", "vector")}
            | {"floor": thresholds[query_row], "candidates": candidates.to_binary()}
        )


def _process_score_requests(
    batches: Batches, capacity: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Cache each block's vectors and score its requests. Rows must be sorted by block, vectors before requests."""
    cached_block, vectors = None, None
    for batch in batches:
        block = batch["block"].to_numpy()
        is_node = batch["node"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_bounds(block, is_node)):
            rows = batch.slice(start, end - start)
            first_node = block[start] * block_size
            matrix = RaggedArray.from_binary(rows["vector"], np.float32).values.reshape(
                len(rows), -1
            )
            if is_node[start]:
                if block[start] != cached_block:
                    cached_block = block[start]
                    vectors = np.empty((block_size, matrix.shape[1]), np.float32)
                vectors[rows["node"].to_numpy() - first_node] = matrix
            elif block[start] == cached_block:
                yield _score_block(rows, matrix, vectors, first_node, capacity)


def _score_block(
    requests: pa.RecordBatch,
    queries: np.ndarray,
    vectors: np.ndarray,
    first_node: np.int64,
    capacity: int,
) -> pa.RecordBatch:
    """Return each request's top ``capacity`` candidates above ``floor``, plus one in case the query matches itself."""
    candidates = RaggedArray.from_binary(
        requests["candidates"], np.min_scalar_type(len(vectors))
    )
    scores = np.empty(len(candidates.values), np.float32)
    for chunk in (
        slice(start, start + _PAIR_BATCH_SIZE)
        for start in range(0, len(scores), _PAIR_BATCH_SIZE)
    ):
        scores[chunk] = np.vecdot(
            vectors.take(candidates.values[chunk], axis=0),
            queries.take(candidates.owners[chunk], axis=0),
        )
    above_threshold = np.flatnonzero(
        scores > np.repeat(requests["floor"].to_numpy(), candidates.lengths)
    )
    top_k = _top_k_indices(
        candidates.owners[above_threshold],
        scores[above_threshold],
        False,
        len(requests),
        capacity + 1,
    )
    selected = above_threshold[top_k.values]
    columns = {
        "nodes": first_node + candidates.values[selected],
        "scores": scores[selected],
    }
    list_columns = {
        name: RaggedArray(values, top_k.offsets).to_lists()
        for name, values in columns.items()
    }
    return pa.record_batch({"seeker": requests["seeker"]} | list_columns).filter(
        top_k.lengths > 0
    )


def _top_k_indices(
    group_ids: np.ndarray,
    scores: np.ndarray,
    loses_ties: np.ndarray | bool,
    num_groups: int,
    k: int,
) -> RaggedArray:
    """Return the indices of the ``k`` highest scores in each group, in descending score order."""
    # Cosine similarities lie in [-1, 1], so a 32-bit sort key has finer resolution than the computed scores.
    distance = ((2 - scores.astype(np.float64)) * 2**30).astype(np.int64)
    order = np.argsort(group_ids << 33 | distance << 1 | loses_ties, kind="stable")
    ranked = RaggedArray.of_lengths(order, np.bincount(group_ids, minlength=num_groups))
    return ranked.cut(np.arange(num_groups), 0, np.minimum(ranked.lengths, k))


def _select_top_neighbours(
    batches: Batches, capacity: int, loops: bool
) -> Iterator[pa.RecordBatch]:
    """Select each query's top ``capacity`` distinct nodes. Existing entries win ties."""
    for batch in rebatch_by_key(batches, "seeker"):
        query_index, is_list = _index_query_rows(batch)
        nodes = RaggedArray.from_lists(batch["nodes"])
        scores = RaggedArray.from_lists(batch["scores"]).values
        group_ids = query_index[nodes.owners]
        is_new = ~is_list[nodes.owners]
        pair_keys = group_ids << _NODE_BITS | nodes.values
        order = np.argsort(pair_keys << 1 | is_new)
        order = order[is_run_start(pair_keys[order])]
        if not loops:
            order = order[
                (nodes.values != batch["seeker"].to_numpy()[nodes.owners])[order]
            ]
        top_k = _top_k_indices(
            group_ids[order], scores[order], is_new[order], is_list.sum(), capacity
        )
        selected, lengths = order[top_k.values], top_k.lengths

        columns = {
            "nodes": nodes.values[selected],
            "scores": scores[selected],
            "is_new": is_new[selected],
        }
        yield pa.record_batch(
            {name: batch[name].filter(is_list) for name in ("seeker", "vector")}
            | {
                name: RaggedArray.of_lengths(values, lengths).to_lists()
                for name, values in columns.items()
            }
            | {"links": RaggedArray.of_lengths(columns["nodes"], lengths).to_binary()}
        )

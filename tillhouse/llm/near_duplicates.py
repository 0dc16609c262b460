"""Near-duplicate detection using LSH banding of SetSketch registers, verified against the full shingle sets.

Documents with identical shingle sets are collapsed into one node. Nodes that match on a band of registers share a
bucket and are compared in two passes, neither of which materializes all pairs in a bucket:

1. The lowest node id in a bucket is its pivot, and each node is compared with the pivots it shares the most buckets
   with. This connects a group of very similar documents in linear time, regardless of its size.
2. Buckets that still span multiple components are split into bounded-size tiles, skipping pairs within the largest
   component and nodes with too many shingles unique to them. Sketches select the candidates, which are then verified
   in tiles of full shingle sets.

Every pair that shares a bucket is therefore checked, unless it is already connected or cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    map_batches,
    map_partitions,
    mix64,
    columns_to_numpy,
    is_run_start,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
)
from tillhouse.llm.rows import ROW_TYPE, with_row_identity, row_identity
from tillhouse.llm.setsketch import SetSketch
from tillhouse.llm.words import ngram_hashes, word_hashes
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import top_n_per_group
from tillhouse.scratch import Materializer, work_tables, materialize

_EDGES_SCHEMA = "node long, neighbour long"
# A node's remaining pivots are deferred to the second pass, by which point most are already connected to it.
_FIRST_PASS_PIVOTS = 3
# Per-task batch sizes: sketch pairs, and columns of a tile's shingle matrix.
_PAIRS_AT_ONCE = 1 << 15
_SHINGLES_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class SimilaritySettings:
    """Matching settings. Two sets match if their Jaccard similarity, as a percentage, is at least ``percent``.

    With 48 bands of five registers, the probability that a pair shares no bucket is 2e-6 at exactly 75% similarity
    and 5e-9 at 80%. A tile is a pair of blocks, each limited to roughly ``block_nodes`` and ``block_shingles``.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch: SetSketch = SetSketch()
    band_registers: int = 5
    block_nodes: int = 128
    block_shingles: int = 1 << 19

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingle hashes, sorted. A short, non-empty text is padded to one shingle."""
        words = word_hashes(texts)
        lengths = np.where(
            words.lengths > 0, np.maximum(words.lengths, self.shingle_words), 0
        )
        padded = RaggedArray.of_lengths(np.zeros(lengths.sum(), np.uint64), lengths)
        padded.values[concat_ranges(padded.offsets[:-1], words.lengths)] = words.values
        shingles = ngram_hashes(padded, self.shingle_words)
        for row in shingles:
            row.sort()
        return shingles.where(is_run_start(shingles.values, shingles.owners))

    def registers(self, column: pa.Array) -> np.ndarray:
        return RaggedArray.from_binary(column).values.reshape(-1, self.sketch.registers)

    def links(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (left_sizes + right_sizes - overlap)


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (lowest id in its component) and ``kept``.

    Matching is case-insensitive for ASCII letters. Null texts and texts without words match nothing. Each row is
    matched on its own text, even if ids are duplicated. Null ids sort last. Other columns are ignored.
    """
    return _mark_representatives(documents, similarity).selectExpr(
        "row.doc_id",
        "n_shingles",
        "survivor.doc_id AS component_id",
        "row.doc_id <=> survivor.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest id and preserving all columns."""
    duplicates = (
        _mark_representatives(documents, similarity)
        .where("row != survivor")
        .select("row")
        .distinct()
    )
    distinct_rows = with_row_identity(documents, "text").dropDuplicates(["row"])
    return distinct_rows.join(duplicates, "row", "left_anti").select("document.*")


def _mark_representatives(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    texts = documents.select(row_identity("text"), "text")
    with work_tables(documents.sparkSession) as checkpoint:
        schema = f"row {ROW_TYPE}, digest binary, n_shingles long, registers binary"
        rows = checkpoint(
            map_batches(texts, _sketch_texts, schema, similarity=similarity)
        )
        rank = struct(col("row.doc_id").isNull().alias("unnumbered"), "row")
        nodes = (
            rows.where("n_shingles > 0")
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min(rank).alias("rank"))
        )
        nodes = checkpoint(nodes.withColumn("node", monotonically_increasing_id()))

        members = checkpoint(_shared_buckets(nodes, similarity))
        sets = checkpoint(
            _build_shingle_sets(
                texts, nodes.join(members, "node", "left_semi"), similarity
            )
        )
        components = checkpoint(
            connected_components(
                checkpoint(_find_pivot_edges(members, sets, similarity))
            )
        )
        cross_edges = _find_cross_component_edges(
            checkpoint(_join_component_labels(members, components)),
            sets,
            similarity,
            checkpoint,
        )
        merged_components = connected_components(checkpoint(cross_edges))

        first_pass_labels = _join_component_labels(nodes, components).selectExpr(
            "component AS node", "digest", "rank"
        )
        labelled = checkpoint(
            _join_component_labels(first_pass_labels, merged_components)
        )
        representatives = labelled.groupBy("component").agg(
            F.min("rank")["row"].alias("survivor")
        )
        representative_by_digest = lookup(
            labelled, representatives, "component"
        ).select("digest", "survivor")
        marked_rows = lookup(rows, representative_by_digest, "digest", how="left")
        return materialize(
            marked_rows.selectExpr(
                "row", "n_shingles", "coalesce(survivor, row) AS survivor"
            )
        )


def _join_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(df, components, "node", how="left").withColumn(
        "component", coalesce("component", "node")
    )


def _sketch_texts(batch: pa.RecordBatch, similarity: SimilaritySettings) -> dict:
    sets = similarity.sets(batch["text"])

    def sum_per_set(values: np.ndarray) -> np.ndarray:
        return np.diff(np.cumulative_sum(values, include_initial=True)[sets.offsets])

    return {
        "row": batch["row"],
        "digest": RaggedArray.of_matrix(
            np.column_stack([sum_per_set(sets.values), sum_per_set(mix64(sets.values))])
        ).to_binary(),
        "n_shingles": sets.lengths,
        "registers": RaggedArray.of_matrix(similarity.sketch.of_sets(sets)).to_binary(),
    }


def _shared_buckets(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` (the bucket's lowest node id) for buckets with at least two nodes."""
    band_width = similarity.band_registers
    band_starts = range(1, similarity.sketch.registers - band_width + 2, band_width)
    band_keys = ", ".join(
        f"xxhash64({start}, substring(registers, {start}, {band_width}))"
        for start in band_starts
    )
    banded = nodes.selectExpr(f"explode(array({band_keys})) AS bucket", "node")
    shared = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .where("size > 1")
    )
    return lookup(banded, shared.drop("size"), "bucket")


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def with_shingles(batch: pa.RecordBatch) -> dict:
        passthrough = {
            name: batch[name] for name in ("node", "n_shingles", "registers")
        }
        return passthrough | {"shingles": similarity.sets(batch["text"]).to_binary()}

    node_texts = lookup(
        texts, nodes.select("rank.row", "node", "n_shingles", "registers"), "row"
    ).dropDuplicates(["node"])
    schema = "node long, n_shingles long, registers binary, shingles binary"
    return map_batches(node_texts.drop("row"), with_shingles, schema)


def _find_pivot_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def verify_pairs(batch: pa.RecordBatch) -> dict:
        left, right = (
            RaggedArray.from_binary(batch[name], np.uint64)
            for name in ("shingles", "pivot_shingles")
        )
        sketches = (
            similarity.registers(batch[name])
            for name in ("registers", "pivot_registers")
        )
        is_candidate = similarity.sketch.may_reach(
            similarity.percent / 100, *sketches, left.lengths, right.lengths
        )
        overlap = np.zeros(len(batch), np.int64)
        for pair in np.flatnonzero(is_candidate):
            overlap[pair] = len(
                np.intersect1d(left[pair], right[pair], assume_unique=True)
            )
        is_match = similarity.links(overlap, left.lengths, right.lengths)
        return {
            "node": batch["node"].filter(is_match),
            "neighbour": batch["pivot"].filter(is_match),
        }

    pivots = sets.selectExpr(
        "node AS pivot", "registers AS pivot_registers", "shingles AS pivot_shingles"
    )
    collision_counts = (
        members.where("node != pivot")
        .repartition("node")
        .groupBy("node", "pivot")
        .count()
    )
    top_pivots = top_n_per_group(
        collision_counts,
        ["node"],
        [desc("count"), "pivot"],
        _FIRST_PASS_PIVOTS,
        "place",
    )
    pairs = lookup(
        top_pivots.select("node", "pivot").join(sets, "node"), pivots, "pivot"
    )
    return map_batches(pairs, verify_pairs, _EDGES_SCHEMA)


def _find_cross_component_edges(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
    checkpoint: Materializer,
) -> DataFrame:
    """Find edges between component labels in buckets whose ``members`` span multiple components."""
    mixed_buckets = checkpoint(
        _filter_multi_component_buckets(members).select(*members.columns)
    )
    candidates = checkpoint(
        _filter_by_overlap_bound(
            sets.join(mixed_buckets, "node", "left_semi"), similarity
        )
    )
    members = checkpoint(
        _filter_multi_component_buckets(
            mixed_buckets.join(candidates, "node", "left_semi")
        )
    )

    # Verification blocks are the same across bands, so each set is shuffled once per block it is compared with.
    pivot_groups = (
        members.groupBy("node", "component")
        .agg(F.min("pivot").alias("home"))
        .join(candidates, "node")
    )
    load = greatest(
        col("n_shingles") / similarity.block_shingles, lit(1 / similarity.block_nodes)
    )
    pivot_groups = lookup(
        pivot_groups,
        pivot_groups.groupBy("home").agg(ceil(F.sum(load)).alias("blocks")),
        "home",
    )
    nodes = checkpoint(
        pivot_groups.withColumn(
            "block", xxhash64("home", _hash_to_block(col("blocks")))
        ).drop("home", "blocks")
    )

    sketches = _build_sketch_tiles(
        lookup(members.drop("component"), nodes, "node"), similarity.block_nodes
    )
    node_tiles = map_partitions(
        _partition_by_tile(sketches),
        _screen_tiles,
        "node long, tiles array<long>",
        similarity=similarity,
    )
    node_tiles = node_tiles.groupBy("node").agg(
        array_distinct(flatten(collect_list("tiles"))).alias("tiles")
    )
    node_tiles = node_tiles.join(nodes.select("node", "component"), "node").join(
        sets, "node"
    )
    full_sets = node_tiles.select(
        explode("tiles").alias("tile"), "component", "shingles"
    )
    return map_partitions(
        _partition_by_tile(full_sets),
        _verify_tiles,
        _EDGES_SCHEMA,
        similarity=similarity,
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the bucket's ``size`` and ``largest`` component."""
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .where("largest.count < size")
    )
    return lookup(members, buckets, "bucket")


def _filter_by_overlap_bound(
    sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the sketch and ``n_shared`` of each set with enough shared shingles to reach the threshold.

    ``n_shared`` counts the shingles that occur in any other set, an upper bound on any pairwise intersection. This
    prunes documents that collide only on a common line or passage, in linear time and with no false negatives.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingles = RaggedArray.from_binary(batch["shingles"], np.int64)
        return {"node": batch["node"].take(shingles.owners), "shingle": shingles.values}

    shingles = map_batches(
        sets.select("node", "shingles"), explode_shingles, "node long, shingle long"
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unshared_counts = frequencies.where("holders = 1").groupBy("node").count()
    with_counts = sets.join(unshared_counts, "node", "left").withColumn(
        "n_shared", col("n_shingles") - coalesce("count", lit(0))
    )
    candidates = with_counts.where(
        100 * col("n_shared") >= similarity.percent * col("n_shingles")
    )
    return candidates.select("node", "n_shingles", "n_shared", "registers")


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")


def _build_sketch_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Pair each block outside a bucket's largest component with every block in the bucket, one ``tile`` per pair."""
    num_outer = ceil((col("size") - col("largest.count")) / block_nodes)
    num_inner = ceil(col("largest.count") / block_nodes)
    in_largest = col("component") == col("largest.component")
    block_id = when(in_largest, num_outer + _hash_to_block(num_inner)).otherwise(
        _hash_to_block(num_outer)
    )
    num_pairs = when(in_largest, num_outer).otherwise(num_outer + num_inner)
    member = struct("component", "node", "n_shingles", "n_shared", "block", "registers")
    blocks = members.groupBy(
        "bucket", block_id.alias("own"), num_pairs.alias("partners")
    )
    blocks = blocks.agg(collect_list(member).alias("members"))
    block_pairs = blocks.selectExpr("*", "explode(sequence(0, partners - 1)) AS other")
    return block_pairs.selectExpr(
        "members", "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
    )


def _screen_tiles(
    batches: Batches, similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """For each node, yield the verification tiles that contain a candidate match from another component."""
    for nested_batch in rebatch_by_key(batches, "tile"):
        batch = pa.RecordBatch.from_struct_array(nested_batch["members"].flatten())
        batch = batch.append_column(
            "tile",
            nested_batch["tile"].take(nested_batch["members"].value_parent_indices()),
        )
        batch = batch.sort_by([("tile", "ascending"), ("component", "ascending")])
        tile, component, node, sizes, block = columns_to_numpy(
            batch, "tile", "component", "node", "n_shingles", "block"
        )
        registers = similarity.registers(batch["registers"])
        n_shared = batch["n_shared"].to_numpy()
        _, first_row, node_index = np.unique(
            node, return_index=True, return_inverse=True
        )
        blocks, block_index = np.unique(block, return_inverse=True)
        pair_keys = [np.empty(0, np.int64)]
        for left, right in _pairs_across_components(tile, component):
            can_match = similarity.links(
                np.minimum(n_shared[left], n_shared[right]), sizes[left], sizes[right]
            )
            left, right = left[can_match], right[can_match]
            sketches = registers[left], registers[right], sizes[left], sizes[right]
            is_candidate = similarity.sketch.may_reach(
                similarity.percent / 100, *sketches
            )
            for src, dst in (
                (left[is_candidate], right[is_candidate]),
                (right[is_candidate], left[is_candidate]),
            ):
                pair_keys.append(
                    np.unique(node_index[src] * len(blocks) + block_index[dst])
                )
        src_node_index, dst_block_index = np.divmod(
            np.unique(np.concatenate(pair_keys)), len(blocks)
        )
        row = first_row[src_node_index]
        bounds = run_bounds(src_node_index)
        tiles = RaggedArray(block[row] + blocks[dst_block_index], bounds)
        yield pa.record_batch(
            {"node": node[row[bounds[:-1]]], "tiles": tiles.to_lists()}
        )


def _pairs_across_components(
    tile: np.ndarray, component: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def run_ends(*columns: np.ndarray) -> np.ndarray:
        bounds = run_bounds(*columns)
        return np.repeat(bounds[1:], np.diff(bounds))

    right_starts = run_ends(tile, component)
    pair_counts = run_ends(tile) - right_starts
    for start, end in pairwise(run_bounds(np.cumsum(pair_counts) // _PAIRS_AT_ONCE)):
        rows = np.arange(start, end)
        yield np.repeat(rows, pair_counts[rows]), concat_ranges(
            right_starts[rows], pair_counts[rows]
        )


def _verify_tiles(
    batches: Batches, similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Link each component to the lowest component reachable within its tile, emitting at most one edge per node."""
    for batch in rebatch_by_key(batches, "tile"):
        tile, component = columns_to_numpy(batch, "tile", "component")
        sets = RaggedArray.from_binary(batch["shingles"], np.uint64)
        min_labels = component.copy()
        for start, end in pairwise(run_bounds(tile)):
            tile_sets = sets.take(np.arange(start, end))
            labels = min_labels[start:end]
            adjacency = similarity.links(
                _count_intersections(tile_sets),
                tile_sets.lengths[:, None],
                tile_sets.lengths,
            )
            while (
                (propagated := np.where(adjacency, labels, labels[:, None]).min(axis=1))
                < labels
            ).any():
                np.minimum(labels, propagated, out=labels)
        yield pa.record_batch({"node": component, "neighbour": min_labels}).filter(
            component != min_labels
        )


def _count_intersections(sets: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    _, shingle_index, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared = RaggedArray(
        (np.cumsum(frequencies > 1) - 1)[shingle_index], sets.offsets
    ).where(frequencies[shingle_index] > 1)
    chunk, column = np.divmod(shared.values, _SHINGLES_AT_ONCE)
    overlap = np.zeros((len(sets), len(sets)))
    for in_chunk in (chunk == index for index in range(chunk.max(initial=-1) + 1)):
        matrix = np.zeros((len(sets), column[in_chunk].max() + 1), np.float32)
        matrix[shared.owners[in_chunk], column[in_chunk]] = 1
        overlap += matrix @ matrix.T
    return overlap

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)
from tillhouse.llm import packing, queries
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.packing import (
    CorpusStatistics,
    ShardIndex,
    compute_corpus_statistics,
    pack_documents,
    compute_retrieval_order,
)


def group_and_check_sequences(pieces, window):
    """Group pieces by sequence and assert that each sequence is contiguous and fits in the window."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, size = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and size <= window
    return list(sequences.values())


def test_index_scores_match_bm25_with_corpus_wide_statistics(spark):
    rng = np.random.default_rng(0)
    corpus = [[*(rng.zipf(1.3, rng.integers(0, 60)) % 500 + 1), 0] for _ in range(120)]
    encoded_df = spark.createDataFrame(
        [(np.array(ids, np.uint16).tobytes(),) for ids in corpus], "ids binary"
    )
    index = ShardIndex(
        RaggedArray.of_rows(corpus[:80], np.uint16),
        compute_corpus_statistics(encoded_df, 501, 0, np.dtype("u2")),
    )

    doc_freqs = Counter(term for ids in corpus for term in set(ids))
    avg_length = np.mean([len(ids) for ids in corpus])

    def bm25_weight(term, ids):
        idf = math.log(
            1 + (len(corpus) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * ids.count(term)
            * 2.2
            / (ids.count(term) + 1.2 * (0.25 + 0.75 * len(ids) / avg_length))
        )

    for seed in (0, 17, 79):
        expected = [
            sum(bm25_weight(term, ids) for term in set(corpus[seed]))
            for ids in corpus[:80]
        ]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)


def test_window_is_filled_with_seed_neighbours_and_split_document_becomes_next_seed():
    shard = RaggedArray.of_rows(
        [[1, 2, 3], [9, 9, 9], [3, 6, 7], [1, 2, 4], [6, 7, 8]], np.uint16
    )
    index = ShardIndex(shard, CorpusStatistics(np.ones(10), 3.0))
    assert compute_retrieval_order(index, shard.lengths, window=8).tolist() == [
        0,
        3,
        2,
        4,
        1,
    ]


def test_packs_each_token_of_edge_case_rows_exactly_once(
    spark, settings, word_tokenizer, library_ids
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = make_edge_case_rows()
    documents_df = make_documents_df(
        spark, rows, clashing=["ids", "route", "row", "offset"]
    )
    sequences = group_and_check_sequences(
        pack_documents(
            documents_df, word_tokenizer, 1, window=100, shard_tokens=200
        ).collect(),
        100,
    )

    reconstructed = []
    for piece in (piece for sequence in sequences for piece in sequence):
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(unpack_token_ids(piece.ids))
    assert Counter(
        (doc_id, size, tuple(ids)) for doc_id, size, ids in reconstructed
    ) == Counter(
        (doc_id, len(library_ids(text)) + 1, (*library_ids(text), 1))
        for doc_id, text in rows
    )
    assert (
        sum(sum(piece.length for piece in sequence) < 100 for sequence in sequences)
        <= 1
    )


def test_packs_documents_on_the_same_topic_together(spark, word_tokenizer):
    topics = [
        ["cat ", "dog ", "horse "],
        ["bank ", "loan ", "tax "],
        ["rain ", "snow ", "wind "],
        ["red ", "blue "],
    ]
    rows = [
        (doc_id, generate_text(12, doc_id, [*topics[doc_id % 4], "the ", "of "]))
        for doc_id in range(200)
    ]
    sequences = group_and_check_sequences(
        pack_documents(
            make_documents_df(spark, rows), word_tokenizer, 1, window=128
        ).collect(),
        128,
    )
    same_topic = [
        left.doc_id % 4 == right.doc_id % 4
        for sequence in sequences
        for left, right in pairwise(sequence)
    ]
    assert np.mean(same_topic) > 0.95


@pytest.mark.parametrize("listed", [2, 1024])
def test_retrieves_top_unused_neighbours_across_all_shards(
    spark, settings, monkeypatch, word_tokenizer, library_ids, listed
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr(packing, "_NEIGHBOURS", listed, raising=False)
    rows = [(doc_id, generate_text(8 + doc_id, doc_id)) for doc_id in range(14)]
    ids = RaggedArray.of_rows([[*library_ids(text), 1] for _, text in rows], np.uint16)
    doc_freqs = np.bincount(np.concatenate([np.unique(ids[row]) for row in range(14)]))
    global_index = ShardIndex(
        ids,
        CorpusStatistics(
            np.log1p((14.5 - doc_freqs) / (doc_freqs + 0.5)), ids.lengths.mean()
        ),
    )

    pieces = pack_documents(
        make_documents_df(spark, rows), word_tokenizer, 1, window=200, shard_tokens=60
    ).collect()
    order = [
        piece.doc_id
        for sequence in group_and_check_sequences(pieces, 200)
        for piece in sequence
        if piece.start == 0
    ]
    assert order == compute_retrieval_order(global_index, ids.lengths, 200).tolist()


def test_multiple_lanes_pack_each_token_once_without_gaps(
    spark, word_tokenizer, library_ids
):
    rows = [
        (doc_id, generate_text(5 + doc_id % 20, doc_id % 50)) for doc_id in range(80)
    ]
    pieces = pack_documents(
        make_documents_df(spark, rows), word_tokenizer, 1, window=256, shard_tokens=300
    ).collect()
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += unpack_token_ids(piece.ids)
    assert reconstructed == {doc_id: [*library_ids(text), 1] for doc_id, text in rows}
    assert {
        sum(piece.length for piece in sequence)
        for sequence in group_and_check_sequences(pieces, 256)[:-1]
    } == {256}


@pytest.mark.parametrize("count", [1, 7, 500])
def test_top_k_merged_across_shards_and_tasks_matches_single_index(count):
    rng = np.random.default_rng(1)
    ids = RaggedArray.of_rows(
        [[*rng.integers(1, 90, rng.integers(0, 40)), 0] for _ in range(200)], np.uint16
    )
    corpus_stats = CorpusStatistics(rng.uniform(0.1, 3, 90), ids.lengths.mean())
    seeds = RaggedArray.of_rows(
        [np.unique(ids[3]), [], np.unique(ids[150]), [5]], np.uint16
    )

    def make_shard(rows):
        counts = packing.TermCounts.of(ids.take(rows))
        postings = (
            counts.terms.to_binary(),
            RaggedArray(counts.frequencies, counts.terms.offsets).to_binary(),
        )
        return pa.record_batch(
            [rows, counts.lengths, *postings],
            names=["number", "tokens", "terms", "frequencies"],
        )

    used = np.arange(200) % 5 == 0
    broadcast_state = SimpleNamespace(
        value=(seeds, np.packbits(used, bitorder="little"))
    )
    task_results = []
    for task_shards in rng.permutation(200).reshape(2, 20, 5):
        task_results += packing._search_shards(
            map(make_shard, task_shards),
            broadcast_state,
            corpus_stats,
            np.dtype("u2"),
            1,
            count,
        )
    merged = packing._merge_top_k(
        [pa.concat_batches(task_results).sort_by("lane")], count
    )

    neighbours = [
        ~np.sort(np.frombuffer(row["ranks"][0].as_py(), np.uint64))[::-1] % 2**33
        for row in merged
    ]
    for top_k, scores in zip(
        neighbours, ShardIndex(ids, corpus_stats).search(seeds), strict=True
    ):
        assert not used[top_k].any() and len(set(top_k)) == len(top_k)
        assert scores[top_k] == pytest.approx(
            np.sort(scores[~used])[::-1][:count], rel=1e-5
        )
    assert neighbours[1].tolist() == np.flatnonzero(~used)[:count].tolist()


def test_empty_input_returns_no_pieces(spark, word_tokenizer):
    assert pack_documents(make_documents_df(spark, []), word_tokenizer, 1).count() == 0


def test_query_covers_the_corpus_with_little_padding(
    spark, sample_dir, sample_texts, library_ids
):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    ids_by_doc = {
        doc_id: np.array([*library_ids(text), 1], "<u4")
        for doc_id, text in sample_texts.items()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.99 * 2048 * len(group_and_check_sequences(pieces, 2048))
    )


def test_search_and_merge_use_default_parallelism_regardless_of_input_splits(
    spark, settings, monkeypatch, word_tokenizer
):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    partition_counts = []
    original_map_partitions = packing.map_partitions

    def map_partitions_spy(df, function, schema, **kwargs):
        if "ranks" in schema:
            partition_counts.append(df.rdd.getNumPartitions())
        return original_map_partitions(df, function, schema, **kwargs)

    monkeypatch.setattr(packing, "map_partitions", map_partitions_spy)
    documents_df = make_documents_df(
        spark, [(doc_id, generate_text(10, doc_id)) for doc_id in range(64)]
    ).repartition(12)
    pieces = pack_documents(documents_df, word_tokenizer, 1, shard_tokens=100).collect()
    assert {piece.doc_id for piece in pieces} == set(range(64))
    assert set(partition_counts) == {spark.sparkContext.defaultParallelism}


def test_search_prunes_only_shards_that_cannot_improve_top_k(monkeypatch):
    ids = RaggedArray.of_rows(
        [[1, 2, 3, 4], [1, 2, 3, 5], [1], [2], [7], [6], [4, 3, 2, 1], [8]], np.uint16
    )
    seeds = RaggedArray.of_rows([[1, 2, 3, 4], [7]], np.uint16)
    query_counts = []
    original_search = ShardIndex.search

    def search_spy(index, queries):
        query_counts.append(len(queries))
        return original_search(index, queries)

    def make_shard(rows):
        counts = packing.TermCounts.of(ids.take(rows))
        postings = (
            counts.terms.to_binary(),
            RaggedArray(counts.frequencies, counts.terms.offsets).to_binary(),
        )
        return pa.record_batch(
            [rows, counts.lengths, *postings],
            names=["number", "tokens", "terms", "frequencies"],
        )

    monkeypatch.setattr(ShardIndex, "search", search_spy)
    broadcast_state = SimpleNamespace(value=(seeds, np.zeros(2, np.uint8)))
    shards = map(make_shard, np.arange(8).reshape(4, 2))
    (result,) = packing._search_shards(
        shards, broadcast_state, CorpusStatistics(np.ones(9), 2.0), np.dtype("u2"), 1, 2
    )
    neighbours = [
        ~np.sort(np.frombuffer(ranks, np.uint64))[::-1] % 2**33
        for ranks in result["ranks"].to_pylist()
    ]
    assert np.array(neighbours).tolist() == [[0, 6], [4, 0]]
    assert query_counts == [2, 1, 1, 2]


def test_merged_top_k_is_truncated_where_task_results_may_be_incomplete():
    def make_neighbours_batch(ranks):
        return packing._Neighbours(
            np.array([ranks], np.uint64), np.array([ranks], np.int32)
        ).to_batch()

    (merged,) = packing._merge_top_k(
        map(make_neighbours_batch, ([90, 70, 80], [85, 20, 10], [95, 75])),
        count=7,
        share=3,
    )
    assert sorted(np.frombuffer(merged["ranks"][0].as_py(), np.uint64)) == [
        70,
        75,
        80,
        85,
        90,
        95,
    ]


def generate_multilingual_token_ids(rng, num_docs, num_languages):
    """Generate synthetic token IDs with a vocabulary of 200 per language. Every tenth document mixes in IDs from any language."""
    rows = [
        1 + 200 * (row % num_languages) + rng.integers(0, 200, rng.integers(40, 80))
        for row in range(num_docs)
    ]
    mixed_ids = [
        rng.integers(1, 200 * num_languages, 9 * (row % 10 == 0))
        for row in range(num_docs)
    ]
    return RaggedArray.of_rows(
        [[*base_ids, *extra_ids, 0] for base_ids, extra_ids in zip(rows, mixed_ids)],
        np.uint16,
    )


@pytest.mark.parametrize("count", [1, 20])
def test_search_prunes_other_languages_without_losing_recall(monkeypatch, count):
    rng = np.random.default_rng(2)
    score_counts = []
    original_search = ShardIndex.search
    ids = generate_multilingual_token_ids(rng, 9000, 3)
    corpus_stats = CorpusStatistics(rng.uniform(1, 3, 601), ids.lengths.mean())
    edge_case_seeds = [[], [0], [7, 207, 407], range(0, 601, 5)]
    seeds = RaggedArray.of_rows(
        [*(np.unique(ids[row]) for row in rng.choice(9000, 300)), *edge_case_seeds],
        np.uint16,
    )
    expected = ShardIndex(ids, corpus_stats).search(seeds)

    def search_spy(index, queries):
        score_counts.append((scores := original_search(index, queries)).size)
        return scores

    def make_shard(rows):
        counts = packing.TermCounts.of(ids.take(rows))
        postings = (
            counts.terms.to_binary(),
            RaggedArray(counts.frequencies, counts.terms.offsets).to_binary(),
        )
        return pa.record_batch(
            [rows, counts.lengths, *postings],
            names=["number", "tokens", "terms", "frequencies"],
        )

    monkeypatch.setattr(ShardIndex, "search", search_spy)
    broadcast_state = SimpleNamespace(value=(seeds, np.zeros(1126, np.uint8)))
    shards = rng.permutation(9000).reshape(3, -1)
    (result,) = packing._search_shards(
        map(make_shard, shards), broadcast_state, corpus_stats, np.dtype("u2"), 1, count
    )
    for row, scores in zip(result.to_pylist(), expected, strict=True):
        top_k = ~np.frombuffer(row["ranks"], np.uint64) % 2**33
        assert len(set(top_k)) == count and np.array_equal(
            np.frombuffer(row["lengths"], np.int32), ids.lengths[top_k]
        )
        assert np.sort(scores[top_k]) == pytest.approx(
            np.sort(scores)[-count:], rel=1e-5
        )
    assert sum(score_counts) < 0.6 * expected.size


def test_packed_documents_are_pruned_from_later_scans(
    spark, monkeypatch, word_tokenizer
):
    rows_scanned = []
    original_map_partitions = packing.map_partitions

    def map_partitions_spy(df, function, schema, **kwargs):
        if function is packing._search_shards:
            rows_scanned.append(df.count())
        return original_map_partitions(df, function, schema, **kwargs)

    monkeypatch.setattr(packing, "map_partitions", map_partitions_spy)
    documents_df = make_documents_df(
        spark, [(doc_id, generate_text(10, doc_id)) for doc_id in range(160)]
    )
    pieces = pack_documents(
        documents_df, word_tokenizer, 1, window=100, shard_tokens=300
    ).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == list(
        range(160)
    )
    assert rows_scanned[0] == 160 and rows_scanned[-1] < 80


def test_frequencies_are_stored_in_one_byte_where_they_fit():
    counts = packing.TermCounts.of(
        RaggedArray.of_rows(
            [[5] * 255 + [1], [5] * 256 + [1], [1], [9] * 70000], np.uint16
        )
    )
    batch = pa.record_batch(counts.to_columns())
    assert list(map(len, batch["frequencies"].to_pylist())) == [2, 8, 1, 4]
    assert packing.TermCounts.from_batch(
        batch, np.dtype("u2")
    ).frequencies.tolist() == [1, 255, 1, 256, 1, 70000]


@pytest.mark.parametrize("count", [1, 20])
def test_search_over_vocabulary_encoded_rows_matches_brute_force(count):
    rng = np.random.default_rng(3)
    base_docs = generate_multilingual_token_ids(rng, 3000, 3)
    id_type = np.dtype("u2")
    high_frequency_docs = [
        [*base_docs[row], *[base_docs[row][0]] * repeats]
        for row, repeats in enumerate([254, 255, 256, 70000])
    ]
    outlier_docs = [[0], [700, 701, 0], [700] * 300 + [0]]
    ids = RaggedArray.of_rows(
        [*map(base_docs.__getitem__, range(3000)), *high_frequency_docs, *outlier_docs],
        id_type,
    )
    corpus_stats = CorpusStatistics(rng.uniform(1, 3, 702), ids.lengths.mean())
    counts = packing.TermCounts.of(ids)
    vocabularies = packing._build_vocabularies(counts.terms.take(np.arange(300)), 702)
    index_batch = pa.record_batch(
        {
            "number": np.arange(3007),
            **packing._build_index_columns(counts, vocabularies),
        }
    )
    assert (
        set(index_batch["vocabulary"].to_pylist()) == {-1, 0, 1, 2}
        and max(map(len, vocabularies)) <= 201
    )

    seeds = counts.terms.take(np.arange(2800, 3007))
    weights = np.zeros((3007, 702))
    weights[counts.terms.owners, counts.terms.values] = counts.weights(corpus_stats)
    broadcast_state = SimpleNamespace(
        value=(packing._SeedGroups(seeds, corpus_stats), np.zeros(376, np.uint8))
    )
    shards = map(index_batch.take, np.array_split(rng.permutation(3007), 3))
    (result,) = packing._search_shards(
        shards, broadcast_state, corpus_stats, id_type, 1, count, vocabularies
    )
    for row, scores in zip(
        result.to_pylist(), (weights[2800:] > 0) @ weights.T, strict=True
    ):
        ranks = np.frombuffer(row["ranks"], np.uint64)
        top_k = ~ranks % 2**33
        top_k_scores = (ranks // 2**33).astype(np.uint32).view(np.float32)
        assert len(set(top_k)) == count and top_k_scores == pytest.approx(
            scores[top_k], rel=1e-5
        )
        assert top_k_scores == pytest.approx(np.sort(scores)[-count:], rel=1e-5)


def test_neighbour_lists_shrink_when_lanes_use_only_top_entries(
    spark, monkeypatch, word_tokenizer
):
    max_list_lengths = []
    original_fill = packing._Lanes.fill

    def fill_spy(lanes, neighbour_lists):
        max_list_lengths.append(
            max(len(ranks) // 8 for ranks in neighbour_lists["ranks"].to_pylist())
        )
        return original_fill(lanes, neighbour_lists)

    monkeypatch.setattr(packing._Lanes, "fill", fill_spy)
    monkeypatch.setattr(packing, "_SHORTEST_LIST", 8, raising=False)
    documents_df = make_documents_df(
        spark, [(doc_id, generate_text(10, doc_id)) for doc_id in range(48)]
    )
    pieces = pack_documents(documents_df, word_tokenizer, 1, shard_tokens=100).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == list(
        range(48)
    )
    assert max_list_lengths[:3] == [48, 12, 45]


def test_truncated_neighbour_lists_give_same_placement_as_full_lists(monkeypatch):
    monkeypatch.setattr(packing, "_SHORTEST_LIST", 1)
    rng = np.random.default_rng(4)
    lengths = np.append(rng.integers(40, 90, 100), rng.integers(1, 3, 60)).astype(
        np.int32
    )
    scores = rng.integers(0, 1000, (161, 160)) + 1000 * (lengths > 2)
    ranks = (scores << 33 | 2**33 - 1 - np.arange(160)).astype(np.uint64)

    def run_passes(truncate):
        lanes = packing._Lanes(160, 50)
        while lanes.left:
            lanes.list_length = lanes.list_length if truncate else 1024
            unused = packing._is_unused(lanes.used, np.arange(160))
            neighbours = packing._Neighbours(
                ranks[lanes.seeds][:, unused],
                np.tile(lengths[unused], (len(lanes.seeds), 1)),
            )
            yield lanes.fill(
                pa.table(neighbours.best(lanes.list_length).to_batch())
            ).tolist()

    truncated_passes = list(run_passes(True))
    full_passes = list(run_passes(False))
    assert (
        [] in truncated_passes and list(filter(None, truncated_passes)) == full_passes
    )

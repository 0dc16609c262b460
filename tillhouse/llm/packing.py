"""Pack documents into training sequences so that related documents share a context window.

The first document in a window is its seed. The window is filled with the seed's top unused BM25 neighbours from the
whole corpus. The document that overflows the window is split, and its remainder seeds the next one. BM25 terms are
token ids, so the vocabulary size is fixed regardless of corpus size.

A corpus that spans several index shards is packed in lanes: chains of windows that are filled in parallel. In each
pass, the seeds of all lanes query every shard of unused documents, and the top-k results are merged across shards. A
lane that exhausts its neighbour list queries again in the next pass. Each pass shuffles one list per seed and core, and
k is reduced as long as the lanes consume only the top of their lists.

Term frequencies are computed once. Similar documents share a vocabulary of their frequent terms and are stored as dense
count vectors over it, which each pass scores against the seeds by matrix multiplication. The remaining terms are stored
and scored sparsely. The vocabularies are built from a sample of about 1,024 documents and affect only performance.

A document's score is bounded above by the sum of its term weights (its ceiling). Seeds with similar terms, such as
those in the same language, are grouped to get a tighter bound. Each core scans documents by descending upper bound, and
each seed prunes the documents that can no longer reach its top k. Pruning is lossless but skips only a fraction of the
scores, so the cost is still quadratic in corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    coalesce_batches,
    map_batches,
    map_partitions,
    columns_to_numpy,
    concat_ranges,
    run_bounds,
)
from tillhouse.llm.tokenizing import ID_TYPE, Encoder
from tillhouse.operators.frames import union_by_name
from tillhouse.scratch import Materializer, shuffle_cleanup, work_tables, materialize
from tillhouse.session import temporary_settings

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Maximum number of lanes, minimum documents per lane, and neighbours retrieved per seed in each pass.
_LANES = 1024
_LANE_DOCUMENTS = 16
_NEIGHBOURS = 1024
# Memory limits: scores held per task, and document placements buffered on the driver.
_SCORES, _PLACEMENTS = 1 << 20, 1 << 20
# Seed clustering: maximum number of groups, minimum seeds per group, terms used as features, and k-means iterations.
_GROUPS = 8
_GROUP_SEEDS = 32
_GROUP_TERMS = 512
_GROUP_STEPS = 4
# Documents in a group's first scoring block, and the number of wasted scores that cost as much as an extra block.
_BLOCK_DOCUMENTS, _SPARE_SCORES = 512, 1 << 15
# Sample size for building vocabularies, and the maximum bytes a dense count vector may use per term present.
_SAMPLE_DOCUMENTS, _ROW_BYTES = 1024, 32
# Counts converted to weights per chunk, and the cost of adding one posting, measured in matrix multiply operations.
_CHUNK_CELLS, _POSTING_COST = 1 << 16, 768
# Minimum length of a truncated neighbour list, and its headroom as a multiple of the depth needed in the previous pass.
_SHORTEST_LIST, _LIST_MARGIN = 128, 4
_TERM_COUNTS_SCHEMA = "tokens int, terms binary, frequencies binary"
_NEIGHBOUR_LISTS_SCHEMA = "lane long, ranks binary, lengths binary"
# A rank is a packed sort key: the float32 score in the high bits, the complement of the document number in the low bits.
_DOC_NUMBER_BITS = 33
_DOC_NUMBER_MASK = (1 << _DOC_NUMBER_BITS) - 1
# Prevent Spark from splitting or combining files, so each task reads exactly one file from the beginning.
_NO_FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def pack_documents(
    documents: DataFrame,
    tokenizer: Encoder,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the results into sequences of ``window`` tokens.

    Returns one row per document piece. ``ids`` holds ``length`` token ids (little-endian uint32), taken from position
    ``start`` of document ``doc_id`` and placed at ``offset`` in sequence ``sequence_id``. ``doc_tokens`` is the length
    of the whole document. The lanes' partial windows are concatenated, so only the last sequence can be incomplete.
    ``shard_tokens`` limits the size of an index shard.

    Every row is packed, including rows with a null or duplicate id. Null text is treated as empty, and other columns
    are ignored. Ties between neighbours are broken by input order.
    """
    vocab_size = max(tokenizer.vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = tokenizer.encode(batch["text"]).followed_by(end_id)
        compact_ids = RaggedArray(ids.values.astype(id_type), ids.offsets)
        return {
            "doc_id": batch["doc_id"],
            "ids": compact_ids.to_binary(),
            **TermCounts.of(compact_ids).to_columns(),
        }

    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    encoded_df, num_docs, num_tokens = _assign_row_numbers(
        map_batches(
            texts_df, encode_batch, f"doc_id long, ids binary, {_TERM_COUNTS_SCHEMA}"
        )
    )
    # Distinct terms give the same IDF as the full token ids, with far less data to scan.
    corpus = compute_corpus_statistics(
        encoded_df.selectExpr("terms AS ids"), vocab_size, end_id, id_type
    )
    corpus, tokens_df = replace(
        corpus, mean_length=num_tokens / max(num_docs, 1)
    ), encoded_df.select("doc_id", "ids", "number")

    def pack_single_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            shard = pa.concat_batches(all_batches).sort_by("number")
            ids = RaggedArray.from_binary(shard["ids"], id_type)
            order = compute_retrieval_order(
                ShardIndex(ids, corpus), ids.lengths, window
            )
            doc_ids = shard["doc_id"].take(order)
            ids = ids.take(order)
            yield pa.record_batch(
                _pieces(
                    doc_ids,
                    ids,
                    ids.offsets[:-1],
                    window,
                    np.zeros_like(order),
                    ids.lengths,
                )
            )

    if num_tokens <= shard_tokens:
        return map_partitions(tokens_df.coalesce(1), pack_single_shard, PIECES_SCHEMA)

    lanes = _Lanes(num_docs, window)
    with work_tables(documents.sparkSession) as materializer:
        placements_df = materialize(
            _assign_documents_to_lanes(
                lanes, encoded_df, corpus, id_type, shard_tokens, materializer
            )
        )
    # Output order: the full windows of every lane, followed by each lane's partial window.
    full_lengths = lanes.positions // window * window
    segment_lengths = np.append(full_lengths, lanes.positions - full_lengths)
    full_offsets, partial_offsets = np.split(
        np.cumsum(segment_lengths) - segment_lengths, 2
    )

    def split_into_pieces(batch: pa.RecordBatch) -> dict:
        ids, (lane, position) = RaggedArray.from_binary(
            batch["ids"], id_type
        ), columns_to_numpy(batch, "lane", "position")
        head_lengths = np.clip(full_lengths[lane] - position, 0, ids.lengths)
        starts = np.append(np.zeros_like(head_lengths), head_lengths)
        sizes = np.append(head_lengths, ids.lengths - head_lengths)
        global_offsets = np.append(
            full_offsets[lane] + position,
            partial_offsets[lane] + position + head_lengths - full_lengths[lane],
        )
        nonempty = np.flatnonzero(sizes)
        row = nonempty % len(batch)
        parts = ids.cut(row, starts[nonempty], sizes[nonempty])
        return _pieces(
            batch["doc_id"].take(row),
            parts,
            global_offsets[nonempty],
            window,
            starts[nonempty],
            ids.lengths[row],
        )

    return map_batches(
        tokens_df.join(placements_df, "number"), split_into_pieces, PIECES_SCHEMA
    )


def _assign_row_numbers(encoded_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize and ``number`` the rows from 0; return them with row and token counts. Collects one row per task."""
    local_index = monotonically_increasing_id().bitwiseAND(_DOC_NUMBER_MASK)
    materialized_df = materialize(
        encoded_df.withColumns({"task": spark_partition_id(), "index": local_index})
    )
    totals = (
        materialized_df.groupBy("task").agg(F.count("*"), F.sum("tokens")).collect()
    )
    partition_ids, row_counts, token_counts = (
        np.array(totals, np.int64).reshape(-1, 3).T
    )
    partition_sizes = np.bincount(partition_ids, row_counts, 1).astype(np.int64)
    offsets_sql = ", ".join(
        f"{offset}L" for offset in np.cumsum(partition_sizes) - partition_sizes
    )
    numbered_df = materialized_df.selectExpr(
        *encoded_df.columns, f"array({offsets_sql})[task] + index AS number"
    )
    return numbered_df, int(row_counts.sum()), int(token_counts.sum())


@dataclass(frozen=True)
class CorpusStatistics:
    inverse_frequency: np.ndarray
    mean_length: float

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the BM25 length norm for ``lengths``: the frequency at which a term reaches half its maximum weight."""
        return _K1 * (1 - _B + _B * lengths / self.mean_length)


def compute_corpus_statistics(
    encoded_df: DataFrame, terms: int, end_id: int, id_type: np.dtype
) -> CorpusStatistics:
    """Compute IDF and mean document length from the ``ids`` column. Collects one row per vocabulary token."""

    def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(terms, np.int64)
        token_counts = np.zeros(terms, np.int64)
        for batch in batches:
            _, term, frequency = _term_frequencies(
                RaggedArray.from_binary(batch["ids"], id_type)
            )
            doc_counts += np.bincount(term, minlength=terms)
            token_counts += np.bincount(term, frequency, minlength=terms).astype(
                np.int64
            )
        seen_terms = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {
                "term": seen_terms,
                "documents": doc_counts[seen_terms],
                "tokens": token_counts[seen_terms],
            }
        )

    counts_df = map_partitions(
        encoded_df.select("ids"), count_terms, "term long, documents long, tokens long"
    )
    totals = np.array(
        counts_df.groupBy("term").sum("documents", "tokens").collect(), np.int64
    ).reshape(-1, 3)
    doc_freq = np.zeros(terms)
    doc_freq[totals[:, 0]] = totals[:, 1]
    num_docs = max(doc_freq[end_id], 1)
    return CorpusStatistics(
        np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)),
        totals[:, 2].sum() / num_docs,
    )


@dataclass(frozen=True)
class TermCounts:
    """Sparse bag of words: distinct ``terms`` per document, their ``frequencies``, and the document ``lengths``."""

    terms: RaggedArray
    frequencies: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, documents: RaggedArray) -> TermCounts:
        doc_indices, term, frequency = _term_frequencies(documents)
        terms = RaggedArray.of_lengths(
            term.astype(documents.values.dtype),
            np.bincount(doc_indices, minlength=len(documents)),
        )
        return cls(terms, frequency.astype(np.int32), documents.lengths)

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch, id_type: np.dtype) -> TermCounts:
        terms = RaggedArray.from_binary(batch["terms"], id_type)
        frequency_column = batch["frequencies"]
        is_wide = pc.binary_length(frequency_column).to_numpy() > terms.lengths
        frequencies = np.empty(len(terms.values), np.int32)
        for row_mask, dtype in ((~is_wide, np.uint8), (is_wide, np.int32)):
            frequencies[np.repeat(row_mask, terms.lengths)] = RaggedArray.from_binary(
                frequency_column.filter(row_mask), dtype
            ).values
        return cls(terms, frequencies, batch["tokens"].to_numpy())

    def to_columns(self) -> dict:
        """Serialize to columns. A document's frequencies are stored as uint8, or as int32 if any would overflow."""
        wide = RaggedArray(self.frequencies, self.terms.offsets)
        narrow = RaggedArray(wide.values.astype(np.uint8), wide.offsets)
        is_wide = wide.where(wide.values != narrow.values).lengths > 0
        frequencies = pc.if_else(is_wide, wide.to_binary(), narrow.to_binary())
        return {
            "tokens": self.lengths.astype(np.int32),
            "terms": self.terms.to_binary(),
            "frequencies": frequencies,
        }

    def __len__(self) -> int:
        return len(self.lengths)

    def weights(self, corpus: CorpusStatistics) -> np.ndarray:
        """Return the BM25 weight of each term in each document."""
        norm = np.repeat(corpus.damping(self.lengths), self.terms.lengths)
        norm += self.frequencies
        weights = corpus.inverse_frequency[self.terms.values]
        weights *= self.frequencies
        weights *= _K1 + 1
        weights /= norm
        return weights


@dataclass(frozen=True, eq=False)
class _Vocabulary:
    """A mapping from ``terms``, a subset of the ``size`` possible term ids, to matrix columns."""

    terms: np.ndarray
    size: int

    @classmethod
    def usual_in(
        cls, documents: RaggedArray, size: int, frequency_divisor: int = 16
    ) -> _Vocabulary:
        """Select the terms in more than 1/``frequency_divisor`` of ``documents``, given as rows of distinct terms."""
        return cls(
            np.flatnonzero(
                frequency_divisor * np.bincount(documents.values) > len(documents)
            ),
            size,
        )

    def __len__(self) -> int:
        return len(self.terms)

    @cached_property
    def columns(self) -> np.ndarray:
        """The column index of each term. Out-of-vocabulary terms share an extra column, which is faster than filtering."""
        columns = np.full(self.size, len(self))
        columns[self.terms] = np.arange(len(self))
        return columns

    def columns_of(self, terms: RaggedArray) -> RaggedArray:
        return RaggedArray(self.columns.take(terms.values), terms.offsets)

    def spread(
        self, terms: RaggedArray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scatter the ``values`` of ``terms`` into a dense matrix. Return it with a mask of out-of-vocabulary terms."""
        matrix = np.zeros((len(terms), len(self) + 1), values.dtype)
        flat_indices = self.columns.take(terms.values)
        is_oov = flat_indices == len(self)
        flat_indices += np.repeat(
            np.arange(len(terms)) * (len(self) + 1), terms.lengths
        )
        matrix.ravel()[flat_indices] = values
        return matrix[:, :-1], is_oov


@dataclass(frozen=True)
class _Queries:
    """Queries split into a boolean matrix of vocabulary terms (``asked``) and out-of-vocabulary terms (``others``)."""

    asked: np.ndarray
    others: RaggedArray

    @classmethod
    def of(cls, terms: RaggedArray, vocabulary: _Vocabulary) -> _Queries:
        query_matrix, is_oov = vocabulary.spread(terms, np.True_)
        return cls(query_matrix, terms.where(is_oov))

    def __len__(self) -> int:
        return len(self.asked)

    def take(self, rows: np.ndarray) -> _Queries:
        return _Queries(self.asked[rows], self.others.take(rows))


@dataclass(frozen=True)
class _TermCountMatrix:
    """A dense document-term matrix of ``counts`` over a ``vocabulary``."""

    vocabulary: _Vocabulary
    counts: np.ndarray

    def weights(self, lengths: np.ndarray, corpus: CorpusStatistics) -> np.ndarray:
        """Return the BM25 weight matrix, processing rows in chunks that fit the CPU cache."""
        weights = np.empty(self.counts.shape, np.float32)
        damping = corpus.damping(lengths).astype(np.float32)
        max_weights = (
            (_K1 + 1) * corpus.inverse_frequency[self.vocabulary.terms]
        ).astype(np.float32)
        chunk_size = max(_CHUNK_CELLS // len(self.vocabulary), 1)
        for start in range(0, len(weights), chunk_size):
            rows = slice(start, start + chunk_size)
            chunk = weights[rows]
            chunk[:] = self.counts[rows]
            chunk /= chunk + damping[rows, None]
            chunk *= max_weights
        return weights


@dataclass(frozen=True)
class _Postings:
    """Sparse postings for rare terms: each document's ``columns`` in ``vocabulary`` and their ``weights``."""

    vocabulary: _Vocabulary
    columns: RaggedArray
    weights: np.ndarray

    @classmethod
    def of(cls, terms: RaggedArray, weights: np.ndarray, size: int) -> _Postings:
        vocabulary = _Vocabulary(np.flatnonzero(np.bincount(terms.values) > 0), size)
        return cls(vocabulary, vocabulary.columns_of(terms), weights)

    def take(self, documents: np.ndarray) -> _Postings:
        weights = RaggedArray(self.weights, self.columns.offsets).take(documents).values
        return _Postings(self.vocabulary, self.columns.take(documents), weights)

    def sums(self, term_masks: np.ndarray) -> np.ndarray:
        """Sum each document's weights under each of ``term_masks``, which span all term ids."""
        sums = np.zeros((len(term_masks), len(self.columns)))
        nonempty_docs = np.flatnonzero(self.columns.lengths)
        weights = (
            term_masks.take(self.vocabulary.terms, axis=1).take(
                self.columns.values, axis=1
            )
            * self.weights
        )
        sums[:, nonempty_docs] = np.add.reduceat(
            weights, self.columns.offsets[nonempty_docs], axis=1
        )
        return sums

    def scores(self, seed: int) -> np.ndarray:
        postings = self._by_column.take(self.columns[seed]).values
        return np.bincount(
            self.columns.owners[postings], self.weights[postings], len(self.columns)
        )

    def add_to(self, scores: np.ndarray, queries: RaggedArray) -> None:
        """Add each query's term weights to ``scores`` in place, using a matrix product for frequently matched terms."""
        query_cols = self.vocabulary.columns_of(queries)
        doc_cols = self.columns
        size = len(self.vocabulary) + 1
        match_counts = np.bincount(query_cols.values, minlength=size) * np.bincount(
            doc_cols.values, minlength=size
        )
        weights = self.weights.astype(np.float32)
        is_dense = _POSTING_COST * match_counts > scores.size
        if is_dense.any():
            num_dense = min(np.count_nonzero(is_dense), _SCORES // max(scores.shape))
            dense_vocab = _Vocabulary(np.argsort(-match_counts)[:num_dense], size)
            scores += (
                dense_vocab.spread(query_cols, np.float32(1))[0]
                @ dense_vocab.spread(doc_cols, weights)[0].T
            )
            match_counts[dense_vocab.terms] = 0
        remaining = np.flatnonzero((match_counts > 0).take(doc_cols.values))
        query_cols = query_cols.where((match_counts > 0).take(query_cols.values))
        inverted_index = _positions_by_value(doc_cols.values[remaining], size)
        hit_counts = inverted_index.lengths[query_cols.values]
        postings = remaining[inverted_index.values]
        hits = concat_ranges(inverted_index.offsets[query_cols.values], hit_counts)
        flat_indices = (
            np.repeat(query_cols.owners * len(doc_cols), hit_counts)
            + doc_cols.owners[postings][hits]
        )
        np.add.at(scores.ravel(), flat_indices, weights[postings][hits])

    @cached_property
    def _by_column(self) -> RaggedArray:
        return _positions_by_value(self.columns.values, len(self.vocabulary))


def _positions_by_value(values: np.ndarray, size: int) -> RaggedArray:
    """Build an inverted index from each integer in ``range(size)`` to its positions in ``values``."""
    order = np.argsort(values.astype(np.min_scalar_type(size)), kind="stable")
    return RaggedArray.of_lengths(order, np.bincount(values, minlength=size))


class ShardIndex:
    """BM25 index for one shard: a dense weight matrix for ``vocabulary`` terms and sparse postings for the rest.

    The vocabulary comes from ``rows`` if given. Otherwise it holds the terms in more than 1/``dense_from`` of documents.
    """

    def __init__(
        self,
        documents: RaggedArray | TermCounts,
        corpus: CorpusStatistics,
        dense_from: int = 16,
        rows: _TermCountMatrix | None = None,
    ) -> None:
        counts = (
            documents if isinstance(documents, TermCounts) else TermCounts.of(documents)
        )
        terms = counts.terms
        weights = counts.weights(corpus)
        vocab_size = len(corpus.inverse_frequency)
        if rows is None:
            self.vocabulary = _Vocabulary.usual_in(terms, vocab_size, dense_from)
            self._dense = np.zeros((len(counts), len(self.vocabulary)), np.float32)
        else:
            self.vocabulary = rows.vocabulary
            self._dense = rows.weights(counts.lengths, corpus)
        column = self.vocabulary.columns.take(terms.values)
        in_vocab = column < len(self.vocabulary)
        self._dense[terms.owners[in_vocab], column[in_vocab]] = weights[in_vocab]
        self._postings = _Postings.of(
            terms.where(~in_vocab), weights[~in_vocab], vocab_size
        )

    def __len__(self) -> int:
        return len(self._dense)

    @property
    def rounding(self) -> float:
        """The factor by which float32 rounding error can make two sums of a document's weights differ."""
        max_terms = len(self.vocabulary) + int(self._postings.columns.lengths.max())
        return 1 + 2 * (max_terms + 4) * float(np.finfo(np.float32).eps)

    def part(self, documents: np.ndarray) -> ShardIndex:
        """Return an index restricted to ``documents``, which must be in ascending order."""
        subindex = copy(self)
        start = documents[0]
        end = documents[-1] + 1
        subindex._dense = (
            self._dense[start:end]
            if end - start == len(documents)
            else self._dense[documents]
        )
        subindex._postings = self._postings.take(documents)
        return subindex

    def ceilings(self, term_masks: np.ndarray) -> np.ndarray:
        """Return score upper bounds: each document's total weight under each of ``term_masks``, which span all term ids."""
        return (
            self._postings.sums(term_masks)
            + (self._dense @ term_masks.T[self.vocabulary.terms].astype(np.float32)).T
        )

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using the terms of document ``seed`` as the query."""
        return self._postings.scores(seed) + self._dense.T[
            np.flatnonzero(self._dense[seed])
        ].sum(axis=0)

    def search(self, queries: RaggedArray | _Queries) -> np.ndarray:
        """Return the float32 score of every document for each query, given as a row of distinct terms."""
        queries = (
            queries
            if isinstance(queries, _Queries)
            else _Queries.of(queries, self.vocabulary)
        )
        scores = queries.asked.astype(np.float32) @ self._dense.T
        self._postings.add_to(scores, queries.others)
        return scores


def compute_retrieval_order(
    index: ShardIndex, lengths: np.ndarray, window: int, window_offset: int = 0
) -> np.ndarray:
    """Return the packing order of a shard's documents, starting ``window_offset`` tokens into the first window."""
    unused = np.ones(len(lengths), bool)
    order = np.empty(len(lengths), np.int64)
    seed = scores = None
    for position in range(len(lengths)):
        if seed is None:
            next_doc = seed = unused.argmax()
        else:
            if scores is None:
                scores = np.where(unused, index.scores(seed), -1)
            next_doc = scores.argmax()
            scores[next_doc] = -1
        order[position], unused[next_doc] = next_doc, False
        window_offset += lengths[next_doc]
        if window_offset >= window:
            window_offset %= window
            seed = next_doc if window_offset else None
            scores = None
    return order


@dataclass(frozen=True)
class _Neighbours:
    """Neighbour lists holding document ``ranks`` and ``lengths``, one row per seed. Higher ranks are better matches."""

    ranks: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> _Neighbours:
        return cls(
            np.frombuffer(row["ranks"], np.uint64)[None],
            np.frombuffer(row["lengths"], np.int32)[None],
        )

    def to_batch(self, first_lane: int = 0) -> pa.RecordBatch:
        ranks, lengths = (
            RaggedArray.of_matrix(values).to_binary()
            for values in (self.ranks, self.lengths)
        )
        return pa.record_batch(
            {
                "lane": first_lane + np.arange(len(ranks)),
                "ranks": ranks,
                "lengths": lengths,
            }
        )

    def beside(self, *others: _Neighbours) -> _Neighbours:
        parts = (self, *others)
        return _Neighbours(
            np.hstack([part.ranks for part in parts]),
            np.hstack([part.lengths for part in parts]),
        )

    def best(self, count: int) -> _Neighbours:
        if self.ranks.shape[1] <= count:
            return self
        top_indices = np.argpartition(self.ranks, -count, axis=1)[:, -count:]
        return _Neighbours(
            *(
                np.take_along_axis(values, top_indices, axis=1)
                for values in (self.ranks, self.lengths)
            )
        )


class _Lanes:
    """Packing state: each lane's token count (``positions``) and current seed (or -1), plus a bitmap of used documents."""

    def __init__(self, documents: int, window: int) -> None:
        num_lanes = min(max(documents // _LANE_DOCUMENTS, 1), _LANES)
        self.positions = np.zeros(num_lanes, np.int64)
        self.seeds = np.full(num_lanes, -1)
        self.used = np.zeros(documents // 8 + 1, np.uint8)
        self.left = documents
        self._window = window
        self.list_length = _NEIGHBOURS

    def fill(self, neighbour_lists: pa.Table) -> np.ndarray:
        """Assign each lane its top unused neighbours until its seed changes. Return (number, lane, position) rows.

        Each list has up to ``list_length`` entries. If a truncated list is exhausted, the whole pass is discarded and
        the next one requests full-length lists, so truncation never affects where a document is placed.
        """
        placements, max_depth = [], 0
        positions = self.positions.copy()
        seeds = self.seeds.copy()
        used = self.used.copy()
        for lane, row in enumerate(np.argsort(neighbour_lists["lane"].to_numpy())):
            neighbours = _Neighbours.from_row(
                *neighbour_lists.slice(row, 1).to_pylist()
            )
            (ranks,), (lengths,) = neighbours.ranks, neighbours.lengths
            candidates = _ranks_to_doc_numbers(ranks[order := np.argsort(~ranks)])
            for depth in np.flatnonzero(_is_unused(used, candidates)):
                number = int(candidates[depth])
                position = int(positions[lane])
                placements.append((number, lane, position))
                used[number >> 3] |= 1 << (number & 7)
                positions[lane] = end = position + int(lengths[order[depth]])
                if seeds[lane] < 0 or end // self._window > position // self._window:
                    seeds[lane], max_depth = number if end % self._window else -1, max(
                        max_depth, int(depth) + 1
                    )
                    break
            else:
                max_depth = _NEIGHBOURS
                if self.list_length < _NEIGHBOURS and len(placements) < self.left:
                    self.list_length = _NEIGHBOURS
                    return np.empty((0, 3), np.int64)
        self.positions, self.seeds, self.used, self.left = (
            positions,
            seeds,
            used,
            self.left - len(placements),
        )
        self.list_length = min(
            max(_LIST_MARGIN * max_depth, _SHORTEST_LIST), _NEIGHBOURS
        )
        return np.array(placements, np.int64)


def _is_unused(used_bitmap: np.ndarray, number: np.ndarray) -> np.ndarray:
    return used_bitmap[number >> 3] >> (number & 7) & 1 == 0


def _assign_documents_to_lanes(
    lanes: _Lanes,
    encoded_df: DataFrame,
    corpus: CorpusStatistics,
    id_type: np.dtype,
    shard_tokens: int,
    materializer: Materializer,
) -> DataFrame:
    """Assign each document ``number`` a ``lane`` and a token ``position`` within that lane."""
    spark = encoded_df.sparkSession
    placement_dfs = []
    placement_buffer = []
    num_cores = spark.sparkContext.defaultParallelism
    vocabularies = _build_vocabularies(
        _sample_document_terms(encoded_df, lanes.left, id_type),
        len(corpus.inverse_frequency),
    )
    index_rows_df = _build_index_rows(encoded_df, corpus, vocabularies, id_type)
    partitioned_df = index_rows_df.repartitionById(
        num_cores, pmod(F.hash("number"), lit(num_cores))
    )
    index_kwargs = {
        "corpus": corpus,
        "vocabularies": vocabularies,
        "id_type": id_type,
        "shard_tokens": shard_tokens,
    }
    with ExitStack() as table_stack:
        index_df = _replace_work_table(
            table_stack,
            partitioned_df.sortWithinPartitions(desc("ceiling"), "number").drop(
                "ceiling"
            ),
        )
        num_stored = lanes.left
        while lanes.left:
            # Compact the table once half of its documents are used, so later passes don't keep scanning them.
            if 2 * (num_needed := lanes.left + len(lanes.seeds)) <= num_stored:
                index_df, num_stored = (
                    _drop_used_documents(table_stack, index_df, lanes, num_cores),
                    num_needed,
                )
            groups = _SeedGroups(
                _seed_terms(index_df, lanes.seeds, vocabularies, id_type), corpus
            )
            state = spark.sparkContext.broadcast((groups, lanes.used))
            per_task_k = _per_task_top_k(lanes.list_length, num_cores)
            with temporary_settings(spark, _NO_FILE_SPLIT_CONF), shuffle_cleanup(spark):
                shards_df = index_df.coalesce(num_cores)
                neighbours_df = map_partitions(
                    shards_df,
                    _search_shards,
                    _NEIGHBOUR_LISTS_SCHEMA,
                    state=state,
                    count=per_task_k,
                    **index_kwargs,
                )
                by_lane_df = neighbours_df.repartitionById(
                    num_cores, col("lane").cast("int")
                ).sortWithinPartitions("lane")
                merged = map_partitions(
                    by_lane_df,
                    _merge_top_k,
                    _NEIGHBOUR_LISTS_SCHEMA,
                    count=lanes.list_length,
                    share=per_task_k,
                ).toArrow()
            placement_buffer.append(lanes.fill(merged))
            state.destroy()
            if not lanes.left or sum(map(len, placement_buffer)) >= _PLACEMENTS:
                table = pa.table(
                    list(np.concatenate(placement_buffer).T.copy()),
                    names=["number", "lane", "position"],
                )
                placement_dfs.append(materializer(spark.createDataFrame(table)))
                placement_buffer = []
    return union_by_name(*placement_dfs)


def _replace_work_table(table_stack: ExitStack, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as the only work table in ``table_stack``, then delete the previous one.

    The table is left uncompressed because every pass reads it.
    """
    with table_stack.pop_all():
        return table_stack.enter_context(
            work_tables(rows.sparkSession, compression="uncompressed")
        )(rows)


def _drop_used_documents(
    table_stack: ExitStack, index_df: DataFrame, lanes: _Lanes, num_cores: int
) -> DataFrame:
    """Rewrite ``index_df`` with only the unused documents and current seeds, preserving row order."""
    spark, seeds = index_df.sparkSession, lanes.seeds
    used_broadcast = spark.sparkContext.broadcast(lanes.used)

    def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_numbers = batch["number"].to_numpy()
            yield batch.filter(
                _is_unused(used_broadcast.value, doc_numbers)
                | np.isin(doc_numbers, seeds)
            )

    with temporary_settings(spark, _NO_FILE_SPLIT_CONF):
        index_df = _replace_work_table(
            table_stack,
            map_partitions(
                index_df.coalesce(num_cores), filter_batches, index_df.schema
            ),
        )
    used_broadcast.destroy()
    return index_df


def _per_task_top_k(count: int, num_tasks: int) -> int:
    """Return a probabilistic upper bound on how many of a seed's top ``count`` neighbours land in one hash partition."""
    return min(math.ceil(count / num_tasks + 6 * math.sqrt(count / num_tasks)), count)


def _build_index_rows(
    encoded_df: DataFrame,
    corpus: CorpusStatistics,
    vocabularies: Sequence[_Vocabulary],
    id_type: np.dtype,
) -> DataFrame:
    """Build one row per document ``number`` with its token count, term counts and score upper bound (``ceiling``)."""

    def build_batch(batch: pa.RecordBatch) -> dict:
        counts = TermCounts.from_batch(batch, id_type)
        upper_bounds = np.add.reduceat(
            counts.weights(corpus), counts.terms.offsets[:-1]
        )
        return {
            "number": batch["number"],
            **_build_index_columns(counts, vocabularies),
            "ceiling": upper_bounds,
        }

    schema = f"number long, vocabulary int, counts binary, {_TERM_COUNTS_SCHEMA}, ceiling double"
    return map_batches(encoded_df.drop("doc_id", "ids"), build_batch, schema)


def _seed_terms(
    index_df: DataFrame,
    seeds: np.ndarray,
    vocabularies: Sequence[_Vocabulary],
    id_type: np.dtype,
) -> RaggedArray:
    """Collect each seed's distinct terms. A lane with no seed gets an empty query, which returns the first unused documents."""
    seeds_df = index_df.where(f"number IN ({', '.join(map(str, seeds))})").drop(
        "tokens", "frequencies"
    )
    terms_by_seed = {}
    for row in seeds_df.toArrow().to_pylist():
        terms = np.frombuffer(row["terms"], id_type)
        if row["vocabulary"] >= 0:
            terms = np.append(
                terms,
                vocabularies[row["vocabulary"]].terms[
                    np.frombuffer(row["counts"], np.uint8) > 0
                ],
            )
        terms_by_seed[row["number"]] = terms.astype(id_type)
    terms = [terms_by_seed.get(seed, np.empty(0, id_type)) for seed in seeds.tolist()]
    return RaggedArray.of_lengths(np.concatenate(terms), list(map(len, terms)))


def _sample_document_terms(
    encoded_df: DataFrame, documents: int, id_type: np.dtype
) -> RaggedArray:
    """Collect the distinct terms of a document sample whose size does not grow with the corpus."""
    sample_df = encoded_df.where(
        pmod(xxhash64("number"), lit(documents)) < _SAMPLE_DOCUMENTS
    ).select("number", "terms")
    return RaggedArray.from_binary(
        sample_df.toArrow().sort_by("number")["terms"].combine_chunks(), id_type
    )


def _build_vocabularies(sample: RaggedArray, size: int) -> list[_Vocabulary]:
    """Cluster the documents in ``sample`` and build a vocabulary of frequent terms for each cluster."""
    labels = _cluster_documents(sample)
    return [
        _Vocabulary.usual_in(sample.take(np.flatnonzero(labels == label)), size)
        for label in np.unique(labels)
    ]


def _build_index_columns(
    counts: TermCounts, vocabularies: Sequence[_Vocabulary]
) -> dict:
    """Encode each document as its best-matching ``vocabulary``, dense ``counts`` over it, and the remaining sparse terms.

    Dense counts are uint8, so a term whose count overflows is stored sparsely. A document whose dense vector would be
    nearly empty gets null ``counts`` and a ``vocabulary`` of -1.
    """
    terms = counts.terms
    fits_uint8 = counts.frequencies < 256
    coverage = np.array(
        [
            terms.where((vocab.columns < len(vocab)).take(terms.values)).lengths
            for vocab in vocabularies
        ]
    )
    gains = _ROW_BYTES * coverage - np.array(list(map(len, vocabularies)))[:, None]
    vocab_ids = np.where(gains.max(axis=0) > 0, gains.argmax(axis=0), -1)
    dense_rows = pa.nulls(len(counts), pa.binary())
    is_sparse = np.ones(len(fits_uint8), bool)
    uint8_counts = (counts.frequencies * fits_uint8).astype(np.uint8)
    for vocab_id, vocabulary in enumerate(vocabularies):
        lengths = terms.lengths[doc_mask := vocab_ids == vocab_id]
        positions = concat_ranges(terms.offsets[:-1][doc_mask], lengths)
        matrix, is_sparse[positions] = vocabulary.spread(
            RaggedArray.of_lengths(terms.values[positions], lengths),
            uint8_counts[positions],
        )
        dense_rows = pc.replace_with_mask(
            dense_rows, doc_mask, RaggedArray.of_matrix(matrix).to_binary()
        )
    is_sparse |= ~fits_uint8
    sparse_counts = TermCounts(
        terms.where(is_sparse), counts.frequencies[is_sparse], counts.lengths
    )
    return {
        "vocabulary": vocab_ids.astype(np.int32),
        "counts": dense_rows,
        **sparse_counts.to_columns(),
    }


def _build_shard_indexes(
    shard: pa.RecordBatch,
    vocabularies: Sequence[_Vocabulary],
    corpus: CorpusStatistics,
    id_type: np.dtype,
) -> Iterator[tuple[ShardIndex, np.ndarray]]:
    """Yield an (index, document numbers) pair per vocabulary in ``shard``, including one for documents without any."""
    vocab_ids = (
        shard["vocabulary"].to_numpy() if vocabularies else np.full(len(shard), -1)
    )
    for vocab_id in np.unique(vocab_ids):
        rows = shard.take(np.flatnonzero(vocab_ids == vocab_id))
        sparse_counts = TermCounts.from_batch(rows, id_type)
        doc_numbers = rows["number"].to_numpy()
        if vocab_id < 0:
            yield ShardIndex(sparse_counts, corpus, dense_from=32), doc_numbers
        else:
            dense_counts = RaggedArray.from_binary(rows["counts"]).values.reshape(
                len(rows), -1
            )
            yield ShardIndex(
                sparse_counts,
                corpus,
                rows=_TermCountMatrix(vocabularies[vocab_id], dense_counts),
            ), doc_numbers


def _search_shards(
    batches: Batches,
    state: Broadcast[tuple[RaggedArray | _SeedGroups, np.ndarray]],
    corpus: CorpusStatistics,
    id_type: np.dtype,
    shard_tokens: int,
    count: int,
    vocabularies: Sequence[_Vocabulary] = (),
) -> Iterator[pa.RecordBatch]:
    """Yield one row per lane with its seed's top ``count`` unused documents in this partition, or nothing if all are used."""
    seeds, used_bitmap = state.value
    search = _TopKSearch(
        seeds if isinstance(seeds, _SeedGroups) else _SeedGroups(seeds, corpus), count
    )
    length_lookup = np.empty((2, 0), np.int64)
    unused_batches = (
        batch.filter(_is_unused(used_bitmap, batch["number"].to_numpy()))
        for batch in batches
    )
    for shard in coalesce_batches(
        filter(len, unused_batches), shard_tokens * id_type.itemsize // 2
    ):
        search.read(
            *zip(
                *_build_shard_indexes(shard, vocabularies, corpus, id_type), strict=True
            )
        )
        length_lookup = np.hstack(
            [length_lookup, columns_to_numpy(shard, "number", "tokens")]
        )
        if length_lookup.shape[1] > 2 * search.ranks.size:
            length_lookup = length_lookup[
                :, np.isin(length_lookup[0], _ranks_to_doc_numbers(search.ranks))
            ]
    if length_lookup.size:
        ranks = np.sort(search.ranks, axis=1)[:, -length_lookup.shape[1] :]
        lengths = length_lookup[
            1,
            pc.index_in(
                _ranks_to_doc_numbers(ranks).ravel(), pa.array(length_lookup[0])
            ).to_numpy(),
        ]
        yield _Neighbours(
            ranks, lengths.astype(np.int32).reshape(ranks.shape)
        ).to_batch()


class _SeedGroups:
    """Clusters of non-empty ``seeds``. A term is frequent in a group if more than 1/16 of its ``members`` contain it.

    A document's score is bounded by its weight in the frequent terms plus ``rest``, the maximum weight of the seed's
    other terms. The bound holds for any grouping, so clustering affects only how much work is pruned.
    """

    def __init__(self, seeds: RaggedArray, corpus: CorpusStatistics) -> None:
        self.seeds = seeds
        labels = np.where(seeds.lengths, _cluster_documents(seeds), -1)
        vocab_size = len(corpus.inverse_frequency)
        self.members = [
            np.flatnonzero(labels == label) for label in np.unique(labels[labels >= 0])
        ]
        # One mask of frequent terms per group, plus a final mask that selects all terms.
        self.masks = np.ones((len(self.members) + 1, vocab_size), bool)
        self.rest = np.zeros(len(seeds))
        for group, members in enumerate(self.members):
            terms = seeds.take(members)
            self.masks[group] = is_frequent = 16 * np.bincount(
                terms.values, minlength=vocab_size
            ) > len(members)
            max_weights = ((_K1 + 1) * corpus.inverse_frequency * ~is_frequent).take(
                terms.values
            )
            self.rest[members] = np.add.reduceat(max_weights, terms.offsets[:-1])


class _TopKSearch:
    """Track the ``ranks`` of each seed's top-k documents seen so far. Empty slots have rank 0."""

    def __init__(self, groups: _SeedGroups, count: int) -> None:
        self.ranks = np.zeros((len(groups.seeds), count), np.uint64)
        self._groups = groups
        # Pruning thresholds: the lowest score in each top-k list, or 0 until the list is full.
        self._floors = np.zeros(len(groups.seeds), np.float32)
        self._queries: WeakKeyDictionary[_Vocabulary, _Queries] = WeakKeyDictionary()

    def read(
        self, indexes: Sequence[ShardIndex], numbers_by_index: Sequence[np.ndarray]
    ) -> None:
        """Update the top-k lists from one shard. Each group searches its most similar index first."""
        groups = self._groups
        deferred_by_index = [[] for _ in indexes]
        upper_bounds = [index.ceilings(groups.masks) for index in indexes]
        for group, members in enumerate(groups.members):
            for i in np.argsort([-bounds[group].mean() for bounds in upper_bounds]):
                deferred_by_index[i].extend(
                    self._read_bounded(
                        members,
                        indexes[i],
                        numbers_by_index[i],
                        *upper_bounds[i][[group, -1]],
                    )
                )
        for index, doc_numbers, deferred in zip(
            indexes, numbers_by_index, deferred_by_index, strict=True
        ):
            if deferred:
                self._read_rest(deferred, index, doc_numbers)
        unseeded_lanes = np.flatnonzero(groups.seeds.lengths == 0)
        first_docs = np.sort(np.concatenate(numbers_by_index))
        first_docs = first_docs[: self.ranks.shape[1]]
        self._enter(
            unseeded_lanes,
            np.zeros((len(unseeded_lanes), len(first_docs)), np.float32),
            first_docs,
        )

    def _read_bounded(
        self,
        members: np.ndarray,
        index: ShardIndex,
        number: np.ndarray,
        group_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Score a group's candidates by descending bound. If few seeds stay active, return them with their candidates."""
        seeds = members
        candidates = np.arange(len(index))
        rounding = index.rounding
        while len(candidates):
            thresholds = self._floors[seeds].astype(np.float64) / rounding
            group_thresholds = thresholds - self._groups.rest[seeds]
            is_active = (thresholds <= upper_bounds[candidates].max()) & (
                group_thresholds <= group_bounds[candidates].max()
            )
            seeds = seeds[is_active]
            thresholds = thresholds[is_active]
            group_thresholds = group_thresholds[is_active]
            if not len(seeds):
                break
            candidates = candidates[
                (upper_bounds[candidates] >= thresholds.min())
                & (group_bounds[candidates] >= group_thresholds.min())
            ]
            if not len(candidates):
                break
            if 16 * len(seeds) < len(members) and 4 * len(candidates) > len(index):
                return [(seeds, candidates)]
            candidates = candidates[np.argsort(-group_bounds[candidates])]
            block_size = _BLOCK_DOCUMENTS
            if thresholds.any():
                # Once the top-k lists are full, size each block to limit the number of wasted scores.
                active_by_group_bound = np.sort(group_thresholds).searchsorted(
                    group_bounds[candidates], "right"
                )
                active_by_upper_bound = np.sort(thresholds).searchsorted(
                    np.maximum.accumulate(upper_bounds[candidates[::-1]]), "right"
                )[::-1]
                block_size = (
                    np.cumsum(
                        len(seeds)
                        - np.minimum(active_by_group_bound, active_by_upper_bound)
                    ).searchsorted(_SPARE_SCORES)
                    + 1
                )
            block, candidates = map(
                np.sort, np.split(candidates, [min(block_size, _SCORES // len(seeds))])
            )
            self._enter(
                seeds,
                index.part(block).search(self._asking(seeds, index)),
                number[block],
            )
        return []

    def _read_rest(
        self,
        deferred: list[tuple[np.ndarray, np.ndarray]],
        index: ShardIndex,
        number: np.ndarray,
    ) -> None:
        """Score the deferred seeds of all groups together against the whole index, which is faster than more blocks."""
        seeds = np.concatenate([group_seeds for group_seeds, _ in deferred])
        group_ids = np.repeat(
            np.arange(len(deferred)), [len(group_seeds) for group_seeds, _ in deferred]
        )
        is_done = np.ones((len(deferred), len(index)), bool)
        chunk_size = max(_SCORES // len(index), 1)
        for row, (_, candidates) in zip(is_done, deferred, strict=True):
            row[candidates] = False
        for start in range(0, len(seeds), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores = index.search(self._asking(seeds[chunk], index))
            scores[is_done[group_ids[chunk]]] = -1
            self._enter(seeds[chunk], scores, number)

    def _asking(self, seeds: np.ndarray, index: ShardIndex) -> _Queries:
        if index.vocabulary not in self._queries:
            self._queries[index.vocabulary] = _Queries.of(
                self._groups.seeds, index.vocabulary
            )
        return self._queries[index.vocabulary].take(seeds)

    def _enter(self, seeds: np.ndarray, scores: np.ndarray, number: np.ndarray) -> None:
        """Merge the scored documents into the top-k lists of ``seeds`` and update their pruning thresholds."""
        k = self.ranks.shape[1]
        is_candidate = scores >= self._floors[seeds, None]
        if np.count_nonzero(is_candidate) > 2 * k * len(seeds):
            is_candidate &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        flat_indices = np.flatnonzero(is_candidate)
        if not len(flat_indices):
            return
        hit_counts = np.diff(
            flat_indices.searchsorted(np.arange(len(seeds) + 1) * len(number))
        )
        rows = np.flatnonzero(hit_counts)
        seeds, hit_counts, max_hits = seeds[rows], hit_counts[rows], hit_counts.max()
        new_ranks = scores.ravel()[flat_indices].view(np.uint32).astype(np.uint64)
        new_ranks <<= np.uint64(_DOC_NUMBER_BITS)
        new_ranks |= (_DOC_NUMBER_MASK - number).astype(np.uint64)[
            flat_indices - np.repeat(rows * len(number), hit_counts)
        ]
        merged = np.zeros((len(seeds), max_hits + k), np.uint64)
        merged.ravel()[
            concat_ranges(np.arange(len(seeds)) * (max_hits + k), hit_counts)
        ] = new_ranks
        merged[:, max_hits:] = self.ranks[seeds]
        merged.partition(max_hits, axis=1)
        self.ranks[seeds] = merged[:, max_hits:]
        self._floors[seeds] = (
            (merged[:, max_hits] >> np.uint64(_DOC_NUMBER_BITS))
            .astype(np.uint32)
            .view(np.float32)
        )


def _cluster_documents(documents: RaggedArray) -> np.ndarray:
    """Label each document using spherical k-means on the most frequent terms, merging similar clusters."""
    doc_freq = np.bincount(documents.values)
    feature_vocab = _Vocabulary(
        np.argsort(-doc_freq, kind="stable")[:_GROUP_TERMS], len(doc_freq)
    )
    points = feature_vocab.spread(documents, np.True_)[0].astype(np.float32)
    cluster_ids = np.arange(min(max(len(documents) // _GROUP_SEEDS, 1), _GROUPS))
    # Greedy initialisation: add the candidate that maximises the documents' total similarity to their nearest centroid.
    candidates = points[:: max(len(points) // (_GROUPS * len(cluster_ids)), 1)]
    similarity = (
        candidates
        / np.maximum(np.linalg.norm(candidates, axis=1, keepdims=True), 1)
        @ points.T
    )
    initial_indices = []
    for _ in cluster_ids:
        initial_indices.append(
            np.maximum(similarity, similarity[initial_indices].max(axis=0, initial=0))
            .sum(axis=1)
            .argmax()
        )
    labels = similarity[initial_indices].argmax(axis=0)
    for _ in range(_GROUP_STEPS):
        centroids = (labels == cluster_ids[:, None]).astype(np.float32) @ points
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
        labels = (points @ centroids.T).argmax(axis=1)
    return (centroids @ centroids.T > 0.8).argmax(axis=1)[labels]


def _ranks_to_doc_numbers(ranks: np.ndarray) -> np.ndarray:
    """Decode the document numbers packed into ``ranks``."""
    return (~ranks & np.uint64(_DOC_NUMBER_MASK)).astype(np.int64)


def _merge_top_k(
    batches: Batches, count: int, share: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Merge each lane's per-task lists into one row of its top ``count`` neighbours. Input must be grouped by lane.

    A task that reached its limit of ``share`` results may have more. The merged list is truncated at that task's lowest
    rank, so no neighbour is skipped.
    """
    for lane, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("lane")
    ):
        task_lists = list(map(_Neighbours.from_row, rows))
        top_k = _Neighbours.beside(*task_lists).best(count)
        is_exact = top_k.ranks >= max(
            (part.ranks.min() for part in task_lists if part.ranks.size == share),
            default=0,
        )
        yield _Neighbours(
            top_k.ranks[is_exact][None], top_k.lengths[is_exact][None]
        ).to_batch(lane)


def _term_frequencies(
    documents: RaggedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, term and frequency of every distinct (document, term) pair."""
    term_bits = int(documents.values.max(initial=0)).bit_length()
    dtype = np.int32 if len(documents) << term_bits < 1 << 31 else np.int64
    pairs = np.repeat(
        np.arange(len(documents), dtype=dtype) << term_bits, documents.lengths
    )
    pairs |= documents.values
    pairs.sort()
    bounds = run_bounds(pairs)
    distinct_pairs = pairs[bounds[:-1]]
    return (
        distinct_pairs >> term_bits,
        distinct_pairs & ((1 << term_bits) - 1),
        np.diff(bounds),
    )


def _pieces(
    doc_ids: pa.Array,
    ids: RaggedArray,
    global_offsets: np.ndarray,
    window: int,
    starts: np.ndarray,
    doc_tokens: np.ndarray,
) -> dict:
    """Split ``ids`` at window boundaries. Rows begin at ``starts`` in their documents and ``global_offsets`` in the output."""
    piece_counts = (
        (global_offsets + ids.lengths - 1) // window - global_offsets // window + 1
    )
    row = np.repeat(np.arange(len(ids)), piece_counts)
    sequence_ids = concat_ranges(global_offsets // window, piece_counts)
    offset_in_row = np.maximum(sequence_ids * window - global_offsets[row], 0)
    bounds = np.append(ids.offsets[row] + offset_in_row, len(ids.values))
    return {
        "doc_id": doc_ids.take(row),
        "start": starts[row] + offset_in_row,
        "length": np.diff(bounds),
        "doc_tokens": doc_tokens[row],
        "sequence_id": sequence_ids,
        "offset": (global_offsets[row] + offset_in_row) % window,
        "ids": RaggedArray(ids.values.astype(ID_TYPE), bounds).to_binary(),
    }

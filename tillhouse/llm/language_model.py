"""Score whole documents with a GRU language model trained on the corpus itself.

Each text is tokenised into words, with ASCII letters lowercased, followed by an end token. The network predicts the
most frequent words individually and the rest by frequency class. Each class has its own embedding, and its probability
is divided among its words in proportion to their smoothed counts. The model therefore has the same support as the
unigram baseline (every training word plus one out-of-vocabulary token), so their scores are comparable.

Training runs for one epoch, in phases of increasing size. In each phase, every task starts from the same weights and
trains on its own partition, and the resulting weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    coalesce_batches,
    map_batches,
    map_partitions,
)
from tillhouse.llm.gru import Gru, Trainer
from tillhouse.llm.words import word_hashes
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import work_tables, materialize

# The additive smoothing constant and the end token's key. Words are keyed by their 64-bit hash.
SMOOTHING = 0.1
_END_KEY = 0
# The number of shards for weight averaging, and the size of each task's token buffer in bytes.
_WEIGHT_SHARDS = 64
_TOKEN_BYTES = 12 << 20
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>"


@dataclass(frozen=True)
class ModelSettings:
    """Vocabulary sizes and training hyperparameters.

    The network models the top ``network_words`` individually. Counts for the top ``broadcast_words`` are broadcast;
    the rest are joined. The remaining broadcast words are bucketed into up to ``rare_classes`` classes of roughly
    equal weight. The joined words, which are the rarest, share one more class with out-of-vocabulary words.

    Each entry in ``phases`` is a (relative share of training documents, learning rate) pair.
    """

    network_words: int = 4096
    broadcast_words: int = 1 << 18
    width: int = 16
    window: int = 16
    phases: tuple[tuple[int, float], ...] = ((1, 0.03), (3, 0.02), (12, 0.01))
    rare_classes: int = 1024


@dataclass(frozen=True)
class Vocabulary:
    """The ``keys`` and ``counts`` of the end token and the most frequent words, and the totals over all words."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    network_words: int
    rare_classes: int

    @property
    def total_weight(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)

    @cached_property
    def network_tokens(self) -> np.ndarray:
        """The network token ID for each of ``keys``, followed by the ID shared by all other words."""
        word_ids = np.arange(len(self.keys))[: self.network_words]
        weights = self.counts[self.network_words :] + SMOOTHING
        cumulative_shares = (np.cumsum(weights) - weights) / weights.sum()
        _, classes = np.unique(
            (cumulative_shares * self.rare_classes).astype(np.int64),
            return_inverse=True,
        )
        token_ids = np.append(word_ids, len(word_ids) + classes)
        return np.append(token_ids, token_ids[-1] + 1).astype(np.int32)

    @cached_property
    def network_weights(self) -> np.ndarray:
        """The smoothed count of each network token. The last entry covers the words not in ``keys``."""
        known_weights = np.bincount(self.network_tokens[:-1], self.counts + SMOOTHING)
        return np.append(
            known_weights, max(self.total_weight - known_weights.sum(), SMOOTHING)
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def look_up(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray, RaggedArray]:
        """Tokenise ``texts`` and return the token keys, their indices in ``keys`` (or -1) and their network IDs."""
        keys = _hash_tokens(texts)
        indices = self._index.get_indexer(keys.values)
        return keys, indices, RaggedArray(self.network_tokens[indices], keys.offsets)


def score_documents(
    documents: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row with the log10 probability of its full text.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the unigram
    ``base_score`` and the model's ``score``.

    A null text is treated as empty, so it has only the end token. A null ``held_out`` is treated as true. Duplicate
    rows are trained on and scored once per occurrence, and other columns are ignored. Without training rows, the
    scores are finite but meaningless. The trained weights, and hence the last digits of ``score``, depend on the
    input partitioning.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(True)).alias("held_out"),
        "text",
    )
    train_df = texts.where("NOT held_out")
    with work_tables(spark) as persist:
        counts = map_batches(
            train_df.select("text"), _count_tokens, "key long, count long"
        )
        counts = persist(counts.groupBy("key").agg(F.sum("count").alias("count")))
        vocabulary = spark.sparkContext.broadcast(_build_vocabulary(counts, settings))
        model = train_model(train_df, vocabulary, settings)

        scored = map_partitions(
            texts,
            _score_frequent_words,
            _SCORES_SCHEMA,
            vocabulary=vocabulary,
            model=model,
        )
        scored = persist(scored.withColumn("row", monotonically_increasing_id()))
        rare_adjustments = (
            lookup(scored.select("row", explode("rare").alias("key")), counts, "key")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(1 + col("count") / SMOOTHING)).alias("rare_gain"),
            )
        )
        return materialize(
            scored.join(rare_adjustments, "row", "left").selectExpr(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known + coalesce(rare_known, 0) AS n_known",
                f"{vocabulary.value.tokens}L AS train_tokens",
                "base + coalesce(rare_gain, 0) AS base_score",
                "score + coalesce(rare_gain, 0) AS score",
            )
        )


def train_model(
    train_df: DataFrame, vocabulary: Broadcast[Vocabulary], settings: ModelSettings
) -> Gru:
    """Train the model in phases. The driver collects only the averaged weights, whose size is bounded by ``settings``."""
    model = Gru.untrained(vocabulary.value.network_weights, settings.width)
    bounds = list(accumulate((share for share, _ in settings.phases), initial=0))
    bucket = pmod(xxhash64("doc_id"), lit(bounds[-1]))
    for first_bucket, (share, rate) in zip(bounds, settings.phases):
        texts = train_df.where(
            bucket.between(first_bucket, first_bucket + share - 1)
        ).select("text")
        arguments = {
            "vocabulary": vocabulary,
            "start": model,
            "rate": rate,
            "window": settings.window,
        }
        replicas = map_partitions(
            texts, _train_replica, "part int, tokens long, weights binary", **arguments
        )
        averaged = map_partitions(
            replicas.repartition("part"),
            _average_weight_shards,
            "part int, weights binary",
        ).collect()
        if averaged:
            weights = np.frombuffer(
                b"".join(row.weights for row in sorted(averaged)), np.float32
            )
            model = Gru(model.class_bounds, model.width, weights)
    return model


def _hash_tokens(texts: pa.Array) -> RaggedArray:
    hashes = word_hashes(texts)
    return RaggedArray(hashes.values.view(np.int64), hashes.offsets).followed_by(
        _END_KEY
    )


def _count_tokens(batch: pa.RecordBatch) -> dict:
    keys, counts = np.unique(_hash_tokens(batch["text"]).values, return_counts=True)
    return {"key": keys, "count": counts}


def _build_vocabulary(counts: DataFrame, settings: ModelSettings) -> Vocabulary:
    is_end = col("key") == _END_KEY
    num_tokens, num_distinct, end_count = counts.agg(
        F.sum("count"), count("*"), F.sum(when(is_end, col("count")))
    ).first()
    max_words = max(settings.broadcast_words, settings.network_words) - 1
    top_words = (
        counts.where(~is_end).orderBy(desc("count"), "key").limit(max_words).toArrow()
    )
    keys = np.append(_END_KEY, top_words["key"].to_numpy())
    frequencies = np.append(end_count or 0, top_words["count"].to_numpy())
    return Vocabulary(
        keys,
        frequencies,
        num_tokens or 0,
        num_distinct,
        settings.network_words,
        settings.rare_classes,
    )


def _train_replica(
    batches: Batches,
    vocabulary: Broadcast[Vocabulary],
    start: Gru,
    rate: float,
    window: int,
) -> Iterator[pa.RecordBatch]:
    model = Gru(start.class_bounds, start.width, start.weights)
    num_tokens = 0
    trainer = Trainer(model, rate, window)
    for batch in batches:
        _, _, tokens = vocabulary.value.look_up(batch["text"])
        trainer.learn(tokens.values)
        num_tokens += len(tokens.values)
    if num_tokens:
        shards = [
            shard.tobytes() for shard in np.array_split(model.weights, _WEIGHT_SHARDS)
        ]
        yield pa.record_batch(
            {
                "part": np.arange(_WEIGHT_SHARDS, dtype=np.int32),
                "tokens": [num_tokens] * _WEIGHT_SHARDS,
                "weights": shards,
            }
        )


def _average_weight_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Average each shard weighted by token count, keeping one running sum per shard regardless of replica count."""
    running_sums: dict[int, tuple[int, np.ndarray]] = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        num_tokens, weighted_sum = running_sums.get(row["part"], (0, 0.0))
        weights = np.frombuffer(row["weights"], np.float32).astype(np.float64)
        running_sums[row["part"]] = (
            num_tokens + row["tokens"],
            weighted_sum + row["tokens"] * weights,
        )
    for shard_id, (num_tokens, weighted_sum) in running_sums.items():
        yield pa.record_batch(
            {
                "part": np.int32([shard_id]),
                "weights": [np.float32(weighted_sum / num_tokens).tobytes()],
            }
        )


def _score_frequent_words(
    batches: Batches, vocabulary: Broadcast[Vocabulary], model: Gru
) -> Iterator[pa.RecordBatch]:
    """Score documents, treating words outside the broadcast vocabulary as unseen and listing their keys in ``rare``."""
    vocab = vocabulary.value
    counts = np.append(vocab.counts, 0)
    log_weights = np.log10(counts + SMOOTHING)
    within_class_log_probs = (
        log_weights - np.log10(vocab.network_weights)[vocab.network_tokens]
    )
    word_metrics = {
        "n_known": np.sign(counts),
        "base": log_weights - math.log10(vocab.total_weight),
        "score": within_class_log_probs,
    }

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, indices, tokens = vocab.look_up(batch["text"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": keys.lengths,
            }
            | {
                name: np.add.reduceat(values[indices], keys.offsets[:-1])
                for name, values in word_metrics.items()
            }
            | {"rare": keys.where(indices < 0).to_lists(), "tokens": tokens.to_lists()}
        )

    for batch in coalesce_batches(map(encode_batch, batches), _TOKEN_BYTES):
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        network_scores = model.log_likelihoods(
            RaggedArray.from_lists(columns.pop("tokens"))
        ) / math.log(10)
        yield pa.record_batch(
            columns | {"score": batch["score"].to_numpy() + network_scores}
        )

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    split_on_whitespace,
)
from tillhouse.llm import gru, queries
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.gru import END_TOKEN_ID, Gru
from tillhouse.llm.language_model import ModelSettings, score_documents


@pytest.fixture
def model():
    untrained = Gru.untrained(1 / np.arange(1, 31), width=4)
    untrained.weights += (
        np.random.default_rng(1)
        .normal(0, 0.5, len(untrained.weights))
        .astype(np.float32)
    )
    return untrained


def make_token_sequences(*rows):
    return RaggedArray.of_rows(rows, np.int32).followed_by(END_TOKEN_ID)


def test_gradient_matches_finite_differences(model):
    sequences = make_token_sequences([3, 17, 29], [8], [1, 1, 22, 5, 12])
    inputs, targets = (
        tokens.reshape(2, 6).T
        for tokens in (np.roll(sequences.values, 1), sequences.values)
    )
    model.gradient(
        inputs,
        targets,
        np.zeros((4, 2), np.float32),
        gradient := Gru(model.class_bounds, 4),
    )

    def loss(step):
        return (
            -Gru(model.class_bounds, 4, model.weights + step)
            .log_likelihoods(sequences)
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 0.02 for step in 0.01 * np.eye(len(model.weights))
    ]
    assert gradient.weights.tolist() == pytest.approx(numerical_gradient, abs=1e-3)


def test_probabilities_sum_to_one(model):
    log_probs, _ = model._predict(
        np.tile(np.float32([0.5, -0.2, 0.9, 0.1]), (30, 1)), np.arange(30)
    )
    assert len(model.class_bounds) > 3 and np.exp(log_probs).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_scores_are_independent_of_windowing_and_batching(model, monkeypatch):
    rng = np.random.default_rng(0)
    rows = [rng.integers(1, 30, length) for length in (0, 300, 7, 41, 300)]
    unbatched_scores = [
        model.log_likelihoods(make_token_sequences(row))[0] for row in rows
    ]
    monkeypatch.setattr(gru, "_SCORING_TOKENS", 9)
    monkeypatch.setattr(gru, "_SCORING_LANES", 3)
    assert model.log_likelihoods(make_token_sequences(*rows)).tolist() == pytest.approx(
        unbatched_scores, rel=1e-5
    )


def test_counts_match_brute_force_and_untrained_model_matches_baseline(spark):
    rows = make_edge_case_rows()
    token_lists = [
        [*split_on_whitespace(lowercase_ascii(text)), None] for _, text in rows
    ]
    held_out_mask = [doc_id is None or doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(token_lists, held_out_mask)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            str(doc_id),
            held_out,
            len(tokens),
            sum(map(counts.__contains__, tokens)),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        * 2
        for (doc_id, _), tokens, held_out in zip(rows, token_lists, held_out_mask)
    ]

    settings = ModelSettings(network_words=20, broadcast_words=50, width=4, phases=())
    docs_df = make_documents_df(
        spark, rows, clashing=["held_out", "score", "row", "key"]
    )
    actual = [
        (str(row[0]), *row[1:])
        for row in score_documents(docs_df, col("doc_id") % 3 == 0, settings).collect()
    ]
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row == (
            *expected_row[:5],
            pytest.approx(expected_row[5], rel=1e-11),
            pytest.approx(expected_row[6], rel=1e-5),
        )


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(f"w{(doc_id + step) % 30}" for step in range(200)))
        for doc_id in range(400)
    ]
    rows += [(-1, rows[0][1]), (-2, " ".join(rng.sample(rows[0][1].split(), 200)))]
    scores = {
        row.doc_id: row
        for row in score_documents(
            make_documents_df(spark, rows), col("doc_id") < 0
        ).collect()
    }
    assert scores[-1].base_score == pytest.approx(scores[-2].base_score)
    assert (
        scores[-1].score > scores[-1].base_score / 4
        and scores[-2].score < scores[-2].base_score
    )


def test_model_learns_order_of_words_outside_network_vocabulary(spark):
    rows = [
        (doc_id, " ".join(f"the w{(doc_id + step) % 30}" for step in range(200)))
        for doc_id in range(400)
    ]
    shuffled = random.Random(0).sample(rows[0][1].split()[1::2], 200)
    rows += [(-1, rows[0][1]), (-2, " ".join(f"the {word}" for word in shuffled))]
    results = score_documents(
        make_documents_df(spark, rows),
        col("doc_id") < 0,
        ModelSettings(network_words=2),
    ).collect()
    scores = {row.doc_id: row for row in results}
    assert scores[-1].base_score == pytest.approx(scores[-2].base_score)
    assert scores[-1].score > scores[-2].score / 2


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "a b")]), lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0,
    ) and math.isfinite(row.score)
    assert score_documents(make_documents_df(spark, []), lit(False)).count() == 0


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8


def test_large_weights_do_not_overflow(model):
    model.outputs *= 200
    assert np.isfinite(model.log_likelihoods(make_token_sequences([3, 17, 29]))).all()

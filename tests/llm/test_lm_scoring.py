"""Test the attention model's gradients and invariants, and corpus scores against pure Python."""

from collections import Counter
from dataclasses import replace
from math import log, log10
from zlib import crc32

import numpy as np
import pytest

from ledgermatch.llm import queries
from ledgermatch.llm.attention import ModelConfig, AttentionModel
from ledgermatch.llm.lm_scoring import score_documents
from ledgermatch.llm.token_tree import BRANCHING_FACTOR, rough_exp
from ledgermatch.llm.words import Ragged
from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    read_parquet_rows,
    split_on_whitespace,
)
from tests.support import collect_dicts

SMALL_ARCHITECTURE = ModelConfig(width=6, window=8, overlap=3, windows_per_step=1000)
VOCAB_SIZE = 300


def make_ragged(rows):
    return Ragged.of_lengths(
        np.array(list(map(len, rows))), np.concatenate(rows).astype("u2")
    )


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    untrained = AttentionModel.untrained(
        SMALL_ARCHITECTURE, rng.zipf(1.3, VOCAB_SIZE) % 10_000
    )
    return replace(
        untrained, weights=0.5 * rng.standard_normal(untrained.weights.shape)
    )


def next_token_score(model, context, token):
    """Compute the log10 probability of one token without batching, masking or sorting."""
    slot_weights, token_embeddings, position_embeddings, query, value = model._parts
    x = (
        token_embeddings[model.tree.leaves[context]]
        + position_embeddings[: len(context)]
    )
    attention = np.exp(x @ (x[-1] @ query))
    hidden_state = np.append((x[-1] + attention / attention.sum() @ x @ value)[:-1], 1)
    leaf = model.tree.leaves[token]
    exp_logits = np.exp(slot_weights @ hidden_state).reshape(-1, BRANCHING_FACTOR)
    path = model.tree.slots[model.tree.first_leaves <= leaf, leaf]
    return np.log10(
        (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel()[path]
    ).sum()


def assert_matches_baseline(scored_rows, input_rows, is_held_out):
    tokenized_docs = [
        [*split_on_whitespace((text or "").encode().lower().decode()), None]
        for _, text in input_rows
    ]
    counts = Counter(
        t
        for (doc_id, _), tokens in zip(input_rows, tokenized_docs)
        if not is_held_out(doc_id)
        for t in tokens
    )
    num_train_tokens = counts.total()
    smoothed_total = num_train_tokens + 0.1 * (len(counts) + 1)
    expected = sorted(
        (
            (
                str(doc_id),
                is_held_out(doc_id),
                len(tokens),
                sum(t in counts for t in tokens),
                num_train_tokens,
            ),
            sum(log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
        )
        for (doc_id, _), tokens in zip(input_rows, tokenized_docs)
    )
    exact_columns = ("held_out", "n_tokens", "n_known", "train_tokens")
    actual = sorted(
        ((str(row["doc_id"]), *map(row.get, exact_columns)), row["base_score"])
        for row in scored_rows
    )
    assert actual == [(key, pytest.approx(score, rel=1e-10)) for key, score in expected]


def test_probabilities_sum_to_one(model):
    scores = model.score(
        make_ragged([[4, 9]] + [[4, 9, token] for token in range(VOCAB_SIZE)])
    )
    assert (10 ** (scores[1:] - scores[0])).sum() == pytest.approx(1, abs=1e-3)


def test_overlapping_windows_score_each_token_once_with_causal_context(model):
    rows = [
        np.random.default_rng(size).integers(0, VOCAB_SIZE, size) for size in range(30)
    ]
    expected = []
    for row in rows:
        inputs = [VOCAB_SIZE - 1, *row]
        starts = [max(position - 3, 0) // 5 * 5 for position in range(len(row))]
        scores = (
            next_token_score(model, inputs[s : p + 1], row[p])
            for p, s in enumerate(starts)
        )
        expected.append(sum(scores))
    assert model.score(make_ragged(rows)) == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(2)
    model = replace(model, shape=replace(SMALL_ARCHITECTURE, overlap=0))
    docs = make_ragged([rng.integers(0, VOCAB_SIZE, size) for size in (3, 8, 21)])
    rows, gradient = model.gradient(*model.windows(docs, 0))
    assert len(set(rows)) == len(rows)
    for row, row_gradient in zip(rows, gradient):
        step = np.zeros_like(model.weights)
        step[row] = 1e-6 * rng.standard_normal(SMALL_ARCHITECTURE.width)
        score_minus, score_plus = (
            replace(model, weights=model.weights + s).score(docs).sum()
            for s in (-step, step)
        )
        assert (score_minus - score_plus) * log(10) / 2 == pytest.approx(
            row_gradient @ step[row], rel=1e-4, abs=1e-11
        )


def test_exp_approximation_is_within_tolerance():
    logits = np.linspace(-40, 40, 10_001, dtype=np.float32)
    assert rough_exp(logits.copy()) / np.exp(logits) == pytest.approx(1.03, abs=0.035)


def test_attention_learns_context_beyond_previous_token():
    """Each synthetic document alternates two random tokens, so token i - 2 predicts token i."""
    rng = np.random.default_rng(3)
    train, test = (
        make_ragged(np.tile(rng.integers(0, 12, (n, 2)), 8)) for n in (30_000, 200)
    )
    model = AttentionModel.untrained(ModelConfig(windows_per_step=64), np.ones(13))
    model.learn(train)
    assert model.score(test).mean() > 0.3 * 16 * log10(1 / 12)


@pytest.mark.parametrize("frequent_words", [0, 200])
def test_scores_edge_case_rows_regardless_of_broadcast_size(spark, frequent_words):
    scored_rows = collect_dicts(
        score_documents(
            edge_case_documents(spark), "doc_id % 2 = 0", frequent_words=frequent_words
        )
    )
    assert_matches_baseline(
        scored_rows, edge_case_rows(), lambda doc_id: doc_id is None or doc_id % 2 == 0
    )
    assert all(-12 * row["n_subwords"] < row["score"] < 0 for row in scored_rows)


def test_token_distribution_is_uniform_without_training_rows(spark):
    (row,) = collect_dicts(
        score_documents(documents(spark, ["two words"]), held_out="true")
    )
    assert row["score"] == pytest.approx(-3 * log10(49_409), rel=1e-4)
    assert score_documents(documents(spark, [])).isEmpty()


def test_model_outperforms_unigram_baseline_on_holdout(spark, large_book):
    scored_rows = collect_dicts(queries.language_model_scores(spark, large_book))
    input_rows = [(doc["doc_id"], doc["text"]) for doc in read_parquet_rows(large_book)]
    assert_matches_baseline(
        scored_rows, input_rows, lambda doc_id: crc32(str(doc_id).encode()) % 10 == 0
    )
    assert (
        sum(row["score"] - row["base_score"] for row in scored_rows if row["held_out"])
        > 0
    )

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_text,
)
from tests.support import data_dir, create_df, collect_row_multiset
from vaultloom.llm import language_model, ordinal, quality, queries
from vaultloom.llm.log_bilinear import LogBilinear


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8000, 4))
    weights = [2, -1, 0, 0.5]
    thresholds = [-2, 0, 1.5]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    sparse_features = ordinal.SparseRows(
        4 * np.arange(8001), np.tile(np.arange(4), 8000), features.ravel()
    )
    fitted_params = ordinal.fit(sparse_features, grades, np.ones(4, bool), penalty=0.5)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.12
    )


def test_quality_model_drops_junk_and_toxic_and_keeps_clean_held_out_documents(spark):
    docs, labels_df = (
        spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored_df = queries.grade_documents(docs, labels_df.filter("doc_id % 3 > 0")).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    by_grade = scored_df.selectExpr(
        "(1 - toxic) * (1 + quality) AS grade", "int(keep)", "expected_grade"
    ).groupBy("grade")
    toxic, junk, clean = (
        row[1:]
        for row in collect_sorted_by_id(by_grade.avg("keep", "expected_grade"), "grade")
    )
    assert toxic[0] < 0.05 and junk[0] < 0.05 and clean[0] > 0.98
    assert [round(mean_grade) for _, mean_grade in (toxic, junk, clean)] == [0, 1, 2]


def test_quality_training_caps_examples_and_ignores_invalid_ratings(spark):
    rng = random.Random(2)
    docs = create_documents_df(
        spark, [random_text(rng, 30) + " spam0" * (i % 2) for i in range(200)]
    )
    ratings = [(i, 10 if i % 2 else 50) for i in range(200)] * 2 + [
        (None, 10),
        (0, None),
        (1, 50),
        (999, 70),
    ]
    model = quality.train_quality_model(
        docs.union(docs), create_df(spark, ratings, "doc_id long, grade int"), 80
    )
    assert model.examples == 80 and model.grades.tolist() == [10, 50]

    rows = collect_sorted_by_id(
        model.score(
            create_documents_df(
                spark,
                [None, " ", "w1 spam0", random_text(rng, 300_000) + " spam0", "w1 w2"],
            )
        )
    )
    assert [row.keep for row in rows] == [False, False, False, False, True]
    assert [row.expected_grade for row in rows] == pytest.approx(
        [10, 10, 10, 10, 50], abs=3
    )


def test_quality_model_with_fewer_than_two_grades_keeps_all_texts_with_words(spark):
    docs = create_documents_df(spark, ["a", "b", ""])
    for ratings in ([], [(0, 3)]):
        model = quality.train_quality_model(
            docs, create_df(spark, ratings, "doc_id long, grade int")
        )
        assert [row.keep for row in collect_sorted_by_id(model.score(docs))] == [
            True,
            True,
            False,
        ]


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    frequencies = np.array([0.1, 0.2, 0.3, 0.4])
    network = LogBilinear(frequencies, context=2, width=3)
    network = network.with_weights(rng.normal(0, 0.5, len(network.weights)))
    contexts = rng.integers(4, size=(6, 2))
    targets = rng.integers(4, size=6)
    noise = rng.integers(4, size=(2, 5))

    def compute_loss(weights: np.ndarray) -> float:
        input_embeddings, output_embeddings, context_weights, biases = network._parts(
            weights
        )
        logits = (
            input_embeddings[contexts].reshape(6, -1)
            @ context_weights
            @ output_embeddings.T
            + biases
            - np.log(5 * frequencies)
        )
        target_logits = logits[np.arange(6), targets]
        noise_logits = np.take_along_axis(logits, noise.repeat(3, axis=0), axis=1)
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        )

    perturbations = 1e-5 * np.eye(len(network.weights))
    expected = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-5
        for delta in perturbations
    ]
    assert network.gradient(contexts, targets, noise) == pytest.approx(
        expected, abs=1e-3
    )
    assert np.exp(
        network.log_probabilities(contexts[[0] * 4], np.arange(4))
    ).sum() == pytest.approx(1)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


@pytest.mark.parametrize("common_words", [2**21, 20], ids=["broadcast", "joined"])
def test_token_counts_and_unigram_scores_match_reference(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr(language_model, "_COMMON_WORDS", common_words)
    rng = random.Random(4)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x" * 5000,
        random_text(rng, 20_000, 900) + " the" * 5000,
    ]
    texts = [*train_texts, "never seen", random_text(rng, 50, 2000).upper()]
    counts = Counter(token for text in train_texts for token in tokens(text))
    model = language_model.train_language_model(create_documents_df(spark, train_texts))
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    for doc_tokens, row in zip(
        map(tokens, texts),
        collect_sorted_by_id(model.score(create_documents_df(spark, texts))),
        strict=True,
    ):
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (model.tokens + model.types + 1))
            for token in doc_tokens
        )
        assert (
            row.base_score == pytest.approx(unigram_score, rel=1e-10)
            and -math.inf < row.score < 0
        )


def test_language_model_learns_word_order_and_probabilities_sum_to_one(spark):
    rng = random.Random(5)
    cycle = [f"{stem}{suffix}" for stem in "abcd" for suffix in ("ed", "ly", "um")]
    texts = [" ".join((cycle * 4)[rng.randrange(12) :][:30]) for _ in range(3000)]
    model = language_model.train_language_model(
        create_documents_df(spark, texts), words=6, endings=2
    )
    forward, backward = collect_sorted_by_id(
        model.score(
            create_documents_df(spark, [" ".join(cycle * 5), " ".join(cycle[::-1] * 5)])
        )
    )
    assert (
        forward.score > forward.base_score / 2 and backward.score < backward.base_score
    )

    # After dividing out each one-word text's EOS probability, the first-token probabilities must sum to one.
    first_words = [
        *cycle,
        "unseen",
        *(f"unseen{suffix.decode()}" for suffix in model.symbols.endings.to_pylist()),
    ]
    symbols = model.symbols.of(
        language_model.pa.array([word.encode() for word in first_words])
    )
    eos_log_probs = model.network.log_probabilities(
        np.outer(symbols, [0, 0, 1]), np.zeros_like(symbols)
    )
    scores = np.array(
        [
            row.score
            for row in collect_sorted_by_id(
                model.score(create_documents_df(spark, [*first_words, ""]))
            )
        ]
    )
    assert (10**scores / np.exp([*eos_log_probs, 0])).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_language_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scored_df = language_model.train_language_model(
        create_documents_df(spark, [])
    ).score(create_documents_df(spark, ["a b"]))
    assert collect_row_multiset(scored_df, "n_tokens", "n_known", "base_score") == {
        (3, 0, 0.0): 1
    }


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark):
    scored_df = queries.language_model_scores(spark, data_dir("sf0.01")).filter(
        "held_out"
    )
    score, unigram_score, win_rate = scored_df.selectExpr(
        "sum(score)", "sum(base_score)", "avg(int(score > base_score))"
    ).first()
    assert score > 0.95 * unigram_score and win_rate > 0.85

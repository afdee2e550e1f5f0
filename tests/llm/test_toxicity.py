"""Tests for the toxicity model, evaluated on held-out data. All labelled texts are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, when

from cohortlens.llm import factorization
from cohortlens.llm.jobs import train_toxicity_model, toxicity_scores
from cohortlens.llm.toxicity import ToxicityModel
from tests.llm.rows import documents, generate_words, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, toxic int"


def collect_scores(model: ToxicityModel, df) -> list[float]:
    return [
        row[1] for row in df.select("doc_id", model.score()).orderBy("doc_id").collect()
    ]


def test_precision_and_recall_on_held_out_documents(spark, shared_tables):
    data_dir = shared_tables("sf0.1")
    labels = {
        r["doc_id"]: r["toxic"]
        for r in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.85 * (
        true_positives + outcomes.count((0, 1))
    ) and true_positives > 0.97 * (true_positives + outcomes.count((1, 0)))


def test_learns_pairwise_interactions_when_no_single_word_is_predictive(spark):
    rng = random.Random(5)
    filler = generate_words(1, 40)
    texts = {}
    labels = []
    for doc_id in range(1200):
        verb, target = rng.randrange(2), rng.randrange(2)
        words = [
            ("crush", "cheer")[verb],
            ("martians", "vandals")[target],
            *rng.sample(filler, 8),
        ]
        texts[doc_id] = " ".join(rng.sample(words, len(words)))
        labels.append((doc_id, int(verb == target)))
    docs_df = documents(spark, texts)
    train_labels_df = spark.createDataFrame(labels[:1000], LABELS_SCHEMA)

    def compute_accuracy(rank: int) -> float:
        scores = collect_scores(
            ToxicityModel.train(docs_df, train_labels_df, rank=rank), docs_df
        )
        return sum((scores[i] >= 0.5) == toxic for i, toxic in labels[1000:]) / 200

    assert compute_accuracy(rank=8) > 0.97 and compute_accuracy(rank=0) < 0.8


def test_learns_large_toxic_vocabulary(spark):
    rng = random.Random(1)
    filler = generate_words(1, 300)
    insults = ["".join(rng.choices("klmnopqrstuvwxyz", k=9)) for _ in range(2000)]
    texts = {
        i: " ".join(
            [*rng.sample(filler, 20), *rng.sample(insults if i % 2 else filler, 4)]
        )
        for i in range(20_000)
    }
    labels_df = spark.createDataFrame([(i, i % 2) for i in texts], LABELS_SCHEMA)
    model = ToxicityModel.train(documents(spark, texts), labels_df)
    eval_suffixes = [insults[start : start + 4] for start in range(0, 2000, 4)] + [
        filler[:4]
    ] * 500
    texts = {
        i: " ".join(rng.sample(filler, 20) + words)
        for i, words in enumerate(eval_suffixes)
    }
    predicted_toxic = np.array(collect_scores(model, documents(spark, texts))) >= 0.7
    assert predicted_toxic[:500].mean() >= 0.95 and not predicted_toxic[500:].any()


def test_scores_match_explicit_sum_over_term_pairs():
    parameters = np.random.default_rng(0).normal(0, 0.3, (factorization.N_TERMS, 4))
    model = factorization.FactorizationMachine(-0.5, parameters)
    texts = ["", " ".join(generate_words(1, 12) * 2), "", "one", ""]
    for text, score in zip(texts, model.probabilities(pa.array(texts))):
        features = factorization.term_bags(pa.array([text]))
        rows = [
            parameters[term] * value
            for term, value in zip(features.terms, features.values)
        ]
        interaction_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(rows, 2)
        )
        margin = -0.5 + sum(row[0] for row in rows) + interaction_sum
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = factorization.SparseRows(
        np.array([0, 3, 3, 5]), np.array([0, 1, 3, 1, 2]), rng.random(5)
    )
    batch = (features, np.array([1, 0, 0]), rng.random(3))
    parameters = rng.normal(size=(3, 4))
    loss, bias_gradient, gradient = factorization.compute_loss_and_gradient(
        0.2, parameters, *batch
    )

    def estimate_derivative(bias: float, perturbed: np.ndarray) -> float:
        return (
            factorization.compute_loss_and_gradient(bias, perturbed, *batch)[0] - loss
        ) / 1e-7

    steps = 1e-7 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    assert gradient.ravel() == pytest.approx(
        [estimate_derivative(0.2, parameters + step) for step in steps], abs=1e-5
    )
    assert bias_gradient == pytest.approx(
        estimate_derivative(0.2 + 1e-7, parameters), abs=1e-5
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{corpus_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    assert collect_scores(
        train_toxicity_model(docs_df, labels_df), docs_df
    ) == collect_scores(train_toxicity_model(docs_df, flipped_labels_df), docs_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (i, " ".join(generate_words(i, 20) + ["nitwit"] * 3 * (i % 2)))
        for i in range(80)
    ]
    labels = [(i, i % 2) for i in range(80)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (4, 7),
        (999, 1),
    ]
    long_toxic_text = " ".join(generate_words(1, 100_000) + ["Nitwit!"] * 500)
    edge_cases = [
        (100, None),
        (101, ""),
        (102, long_toxic_text),
        (None, "nitwit nitwit"),
        (None, "fine"),
        (0, rows[0][1]),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + edge_cases))
    model = ToxicityModel.train(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows_per_class=30
    )
    filtered_df = model.remove(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(r.doc_id for r in filtered_df.collect() if r.doc_id is not None) == [
        0,
        *range(0, 80, 2),
        100,
        101,
    ]
    assert [row.text for row in filtered_df.filter("doc_id is null").collect()] == [
        "fine"
    ]
    untrained_model = ToxicityModel.train(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert set(collect_scores(untrained_model, docs_df)) == {0.5}
    assert model.remove(docs_df.limit(0)).count() == 0

"""Tests for the attention-based quality classifier: gradients, held-out accuracy and edge cases."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridsentry.llm.passages import PassageBags
from gridsentry.llm.quality_classifier import TrainingConfig, fit_quality_model
from gridsentry.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_table,
)

# Synthetic low-quality text.
SPAM = " ".join(f"{word}$$$" for word in generate_text("spam", 70).split())


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on documents whose negative examples differ only by one spam passage."""
    texts = [
        f"{generate_text(i, 20 * i % 500)} {SPAM * (i % 2)} {generate_text(-i, 400)}"
        for i in range(200)
    ]
    labels_df = labels(spark, [(i, 1 - i % 2) for i in range(200)])
    return fit_quality_model(documents(spark, texts), labels_df)


def test_predicts_held_out_labels(spark, medium_export):
    scored_df = quality_scores(spark, medium_export)
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    scores = index_by_id(scored_df)
    assert len(scores) == len(read_sample_table(medium_export, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    labelled_rows = [
        (scores[r["doc_id"]], r["quality"])
        for r in read_sample_table(medium_export, "labels")
    ]
    for quality in (0, 1):
        is_correct = [
            row.predicted == label
            for row, label in labelled_rows
            if row.held_out and label == quality
        ]
        assert np.mean(is_correct) >= 0.9


def test_attention_detects_spam_passage_at_end_of_long_text(spark, model):
    clean_text = generate_text("unseen", 3000)
    scores = index_by_id(
        documents(spark, [clean_text, f"{clean_text} {SPAM}"]).select(
            "doc_id", model.score("text")
        )
    )
    assert scores[0][1] > 0.9 and scores[1][1] < 0.3
    attention = model.forward(
        PassageBags.of(pa.array([f"{clean_text} {SPAM}"]), 64)
    ).attention
    assert attention[-2:].sum() > 0.5


def test_learns_low_quality_words_without_surface_cues(spark):
    def make_text(doc_id: int) -> str:
        words = generate_text(doc_id, 150).split()
        if doc_id % 2:
            words[3:60:7] = np.random.default_rng(doc_id).choice(
                generate_text("rude", 6).split(), 9
            )
        return " ".join(words)

    docs_df = documents(spark, map(make_text, range(500)))
    model = fit_quality_model(
        docs_df, labels(spark, [(i, 1 - i % 2) for i in range(400)])
    )
    held_out_scores = (
        docs_df.where("doc_id >= 400").select("doc_id", model.score("text")).collect()
    )
    assert (
        np.mean([(score < 0.5) == doc_id % 2 for doc_id, score in held_out_scores])
        >= 0.95
    )


def test_gradients_match_finite_differences(model):
    bags = PassageBags.of(pa.array([generate_text(1, 200), SPAM * 2, ""]), 64)
    targets = np.array([0, 1, 1])

    def compute_loss() -> float:
        score = model.forward(bags).score
        return -np.log(np.where(targets, score, 1 - score)).mean()

    for name, gradient in model.gradients(bags, targets).items():
        perturbation = np.random.default_rng(0).normal(size=gradient.shape) * 1e-6
        baseline_loss = compute_loss()
        model.weights[name] += perturbation
        loss_delta = compute_loss() - baseline_loss
        model.weights[name] -= perturbation
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2, abs=1e-11
        ), name


def test_edge_case_scores_are_independent_of_batch_position(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    docs_df = documents(spark, texts + texts[::-1])
    scores = [
        row[1]
        for row in sorted(docs_df.select("doc_id", model.score("text")).collect())
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores == pytest.approx(scores[::-1], abs=1e-8)


def test_handles_edge_case_labels_and_column_collisions(spark):
    rows = [
        (None, "a"),
        (1, None),
        (2, SPAM),
        (2, SPAM),
        (3, generate_text(3, 99)),
        (4, "b"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "label", F.lit("x")
    )
    labels_df = labels(
        spark, [(None, 1), (1, 1), (2, 0), (3, 1), (3, 0), (4, None), (9, 1)]
    )
    scores = index_by_id(
        docs_df.select("doc_id", fit_quality_model(docs_df, labels_df).score("text"))
    )
    assert (
        scores[1][1] > 0.9
        and scores[2][1] < 0.1
        and scores[3][1] == pytest.approx(0.5, abs=0.1)
    )


def test_scores_default_to_one_half_without_training_data(spark):
    for texts, label_rows in ((EDGE_CASE_TEXTS, []), ([], [(0, 1)])):
        untrained_model = fit_quality_model(
            documents(spark, texts), labels(spark, label_rows)
        )
        assert documents(spark, texts).select(
            untrained_model.score("text")
        ).collect() == [(0.5,)] * len(texts)


def test_training_sample_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [generate_text(i, 50) for i in range(100)])
    labels_df = labels(spark, [(i, i % 2) for i in range(100)])
    config = TrainingConfig(max_documents=30, max_bytes=6000, steps=5)
    first_model, second_model = (
        fit_quality_model(docs_df.repartition(n), labels_df, config) for n in (1, 7)
    )
    assert np.array_equal(
        first_model.weights["encoder"], second_model.weights["encoder"]
    )

"""Tests for the recurrent language model: token counts, normalization, gradients and training."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridsentry.llm.batches import Ragged
from gridsentry.llm.gru import END, Network
from gridsentry.llm.language_model import LanguageModelConfig, fit_language_model
from gridsentry.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_sample_table,
    split_words,
)


def tokenize(text: str | None) -> list[str | None]:
    return [*split_words(text, fold=True), None]


def assert_score_matches_counts(row, text, counts: Counter):
    tokens = tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    assert (row.n_tokens, row.n_known) == (
        len(tokens),
        sum(token in counts for token in tokens),
    )
    expected = math.fsum(
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens
    )
    assert row.base_score == pytest.approx(expected, rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def network() -> Network:
    """Return a small network with random double-precision weights."""
    untrained = Network.of_counts(np.arange(12, 0, -1) ** 2, units=5, classes=4, seed=1)
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(size=value.shape) for name, value in untrained.weights.items()
    }
    return Network(weights, untrained.class_starts)


def test_sample_corpus_counts_are_exact_and_model_beats_baseline(spark, medium_export):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(medium_export, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    rows = index_by_id(language_model_scores(spark, medium_export))
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            counts.total(),
        )
        assert_score_matches_counts(row, texts[doc_id], counts)
    assert (
        np.mean(
            [rows[doc_id].score > rows[doc_id].base_score for doc_id in held_out_ids]
        )
        > 0.9
    )


def test_probabilities_sum_to_one(network):
    window = np.array([[END] * 12, [3] * 12, range(12)])
    log_probs, _ = network.predict(window, network.blank_state(12))
    assert np.exp(log_probs[-1]).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    window = rng.integers(12, size=(9, 6))
    state = rng.normal(size=(5, 6))
    gradients, _ = network.gradients(window, state)
    for name, gradient in gradients.items():
        perturbation = rng.normal(size=gradient.shape) * 1e-7
        perturbed_weights = {name: network.weights[name] + perturbation}
        perturbed_network = replace(
            network, weights=network.weights | perturbed_weights
        )
        loss_delta = (
            network.predict(window, state)[0].mean()
            - perturbed_network.predict(window, state)[0].mean()
        )
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_hidden_state_persists_across_windows_and_resets_between_texts(spark, network):
    predictor = replace(
        fit_language_model(documents(spark, [])).predictor, network=network
    )
    rng = np.random.default_rng(4)
    sequences = [
        [*rng.integers(1, 12, size), END] for size in (0, 1, 15, 16, 17, 3, 90, 40)
    ]
    batch = Ragged.of_sizes(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    initial_state = network.blank_state(1)
    expected = [
        network.predict(np.c_[[END, *sequence]], initial_state)[0].sum()
        for sequence in sequences
    ]
    assert predictor.log_likelihoods(batch) == pytest.approx(expected, rel=1e-5)


def test_learns_word_order(spark):
    sentences = [generate_text(i, 8) for i in range(10)]
    samples = (np.random.default_rng(i).choice(sentences, 30) for i in range(300))
    texts = [f"{i} {' '.join(sample)}" for i, sample in enumerate(samples)]
    model = fit_language_model(documents(spark, texts).coalesce(2))
    text = " ".join(sentences)
    rows = index_by_id(
        model.score(documents(spark, [text, " ".join(reversed(text.split()))]))
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[0].base_score + 10
    assert rows[0].score > rows[1].score + 10


def test_training_is_independent_of_partitioning_row_order_and_batch_size(
    spark, configure
):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(i % 40, 700) for i in range(300))]
    )
    config = LanguageModelConfig(vocabulary=500, rounds=2)
    first_network = fit_language_model(docs_df.coalesce(1), config).predictor.network
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    shuffled_df = docs_df.repartition(5).sortWithinPartitions(F.desc("doc_id"))
    second_network = fit_language_model(shuffled_df, config).predictor.network
    assert first_network.weights["class"][:, :-1].any()
    assert np.array_equal(first_network.flat(), second_network.flat())


def test_trains_on_every_token_of_multi_block_shard(spark, monkeypatch):
    texts = [generate_text(i, 150) for i in range(9)] + [None]
    predictor = fit_language_model(
        documents(spark, texts), LanguageModelConfig(rounds=0)
    ).predictor
    batches = pa.table({"symbols": predictor.encoded(pa.array(texts))}).to_batches(4)
    monkeypatch.setattr("gridsentry.llm.language_model._BLOCK_SYMBOLS", 97)
    (result_batch,) = predictor.improved(iter(batches), 0.01)
    assert result_batch["tokens"].unique().to_pylist() == [9 * 151 + 1]


def test_edge_case_counts_are_exact_when_most_words_are_out_of_vocabulary(spark):
    train_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 500)]
    model = fit_language_model(
        documents(spark, train_texts), LanguageModelConfig(vocabulary=3, listed_words=6)
    )
    counts = Counter(token for text in train_texts for token in tokenize(text))
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    docs_df = documents(spark, texts).withColumns(
        dict.fromkeys(["row", "given", "score", "count"], F.lit(None).cast("string"))
    )
    rows = model.score(docs_df.union(docs_df)).collect()
    assert Counter(row.doc_id for row in rows) == dict.fromkeys(range(len(texts)), 2)
    for row in rows:
        assert_score_matches_counts(row, texts[row.doc_id], counts)
        assert -math.inf < row.score < 0 and row.row is None


def test_untrained_network_matches_base_score(spark):
    docs_df = documents(spark, [generate_text(i % 7, 40 + i) for i in range(20)])
    model = fit_language_model(
        docs_df, LanguageModelConfig(vocabulary=20, listed_words=50, rounds=0)
    )
    for row in model.score(
        documents(spark, [generate_text(1, 80), "never seen", None])
    ).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, ["two words"])).collect()
    assert_score_matches_counts(row, "two words", Counter())
    assert row.score == pytest.approx(3 * math.log10(0.5))

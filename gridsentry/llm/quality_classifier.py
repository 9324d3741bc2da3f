"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Labels are per document, but low quality is often confined to a few passages. Each passage is
therefore encoded independently from its surface features and learned word embeddings. A gated
attention layer learns from the document labels which passages matter, and the attention-weighted
mean of the passage encodings is scored.
"""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.batches import batched_udf
from gridsentry.llm.passages import (
    PACKED_SCHEMA,
    SURFACE_FEATURES,
    WORD_BUCKETS,
    PassageBags,
)
from gridsentry.llm.training import Adam, Weights, bounded_sample, sigmoid


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for training the classifier.

    Training uses a sample of at most ``max_documents`` labelled documents and at most
    ``max_bytes`` of text. Passage features are collected to the driver; the text is not.
    """

    max_documents: int = 8000
    max_bytes: int = 32 << 20
    passage_words: int = 64
    width: int = 16
    embedding_width: int = 2
    steps: int = 1000
    batch_documents: int = 64
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    weight_decay: float = 0.15
    seed: int = 0


class Activations(NamedTuple):
    """Forward pass activations: ``pooled`` and ``score`` per document, the rest per passage."""

    described: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A passage encoder followed by gated attention pooling and a logistic output layer."""

    weights: Weights
    passage_words: int

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using every passage of the text without truncation.

        A null or empty text is scored as one empty passage. Rows are scored independently.
        """
        return batched_udf(self._quality_scores, "double")(text)

    def forward(self, bags: PassageBags) -> Activations:
        """Run the forward pass on a batch of documents."""
        weights = self.weights
        starts = bags.surface.offsets[:-1]
        doc_idx = bags.surface.owners
        words = bags.words.values.astype(np.intp)
        passage_idx = bags.words.owners
        sums = [
            np.bincount(passage_idx, row[words], len(doc_idx))
            for row in weights["embedding"]
        ]
        features = np.column_stack([bags.surface.values, *sums])
        features[:, SURFACE_FEATURES:] /= self.passage_words**0.5
        encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[doc_idx]
        )
        attention /= np.add.reduceat(attention, starts)[doc_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        score = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(features, encoded, content, gate, attention, pooled, score)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over a batch of documents."""
        weights = self.weights
        doc_idx = bags.surface.owners
        features, encoded, content, gate, attention, pooled, score = self.forward(bags)
        error = (score - labels) / len(labels)
        d_pooled = np.outer(error, weights["output"])[doc_idx]
        d_attn_logits = attention * (d_pooled * (encoded - pooled[doc_idx])).sum(axis=1)
        d_gated = np.outer(d_attn_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (1 - encoded**2) * (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_sums = (
            weights["encoder"][SURFACE_FEATURES:]
            @ d_encoded.T
            / self.passage_words**0.5
        )
        words = bags.words.values
        d_words = np.repeat(d_sums, bags.words.sizes, axis=1)
        return {
            "embedding": np.array(
                [np.bincount(words, row, WORD_BUCKETS) for row in d_words]
            ),
            "encoder": features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logits @ (content * gate),
            "output": error @ pooled,
            "output_bias": error.sum(keepdims=True),
        }

    def _quality_scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.forward(PassageBags.of(texts, self.passage_words)).score.round(9)
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model to predict ``labels`` (``doc_id``, 0/1 ``label``) from the ``text`` of ``docs``.

    Null labels and ids are dropped, multiple labels for a document are averaged, and duplicate
    rows count once. Other columns are ignored. If there are no labelled documents, the model
    scores everything 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return PassageBags.of(texts, config.passage_words).pack()

    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_documents)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = bounded_sample(
        labelled_docs, "text", config.max_documents, config.max_bytes
    )
    examples = sample.select(
        "ticket", "label", batched_udf(featurize, PACKED_SCHEMA)("text").alias("bag")
    )
    model = _fit(examples.toArrow(), config)
    pa.default_memory_pool().release_unused()
    return model


def _fit(examples: pa.Table, config: TrainingConfig) -> QualityModel:
    """Train on surface features, then add word embeddings only if they reduce validation error."""
    bags = PassageBags.unpack(examples["bag"].combine_chunks())
    labels = examples["label"].to_numpy()
    sorted_idx = np.argsort(examples["ticket"].to_numpy())
    val_idx, train_idx = np.split(sorted_idx, [len(sorted_idx) // 6])

    def train(
        initial_model: QualityModel, doc_idx: np.ndarray, embedding_lr: float
    ) -> QualityModel:
        model = deepcopy(initial_model)
        rng = np.random.default_rng(config.seed)
        optimiser = Adam(model.weights, config.weight_decay)
        for lr_scale in np.linspace(1, 0, config.steps if len(doc_idx) else 0):
            batch = rng.choice(doc_idx, config.batch_documents)
            gradients = model.gradients(bags.take(batch), labels[batch])
            # Use SGD for embeddings: Adam would update rare words as much as common ones and overfit.
            model.weights["embedding"] -= (
                lr_scale * embedding_lr * gradients.pop("embedding")
            )
            optimiser.step(gradients, lr_scale * config.learning_rate)
        return model

    def compute_val_error(model: QualityModel) -> float:
        batches = np.array_split(val_idx, 1 + len(val_idx) // config.batch_documents)
        return sum(
            ((model.forward(bags.take(idx)).score - labels[idx]) ** 2).sum()
            for idx in batches
        )

    baseline = train(_init_model(config), sorted_idx, embedding_lr=0)
    if not len(val_idx):
        return baseline
    return min(
        baseline,
        train(baseline, train_idx, config.embedding_rate),
        key=compute_val_error,
    )


def _init_model(config: TrainingConfig) -> QualityModel:
    rng = np.random.default_rng(config.seed)
    width = config.width
    weights = {
        "embedding": np.zeros((config.embedding_width, WORD_BUCKETS)),
        "encoder": rng.normal(
            0, 0.2, (SURFACE_FEATURES + config.embedding_width, width)
        ),
        "encoder_bias": np.zeros(width),
        "content": rng.normal(0, width**-0.5, (width, width)),
        "gate": rng.normal(0, width**-0.5, (width, width)),
        "attention": rng.normal(0, width**-0.5, width),
        "output": np.zeros(width),
        "output_bias": np.zeros(1),
    }
    return QualityModel(weights, config.passage_words)

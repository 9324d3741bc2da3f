"""Extract a page's main text with a conditional random field (CRF) over its DOM tree.

Every node has one of three states. ``CONTENT`` marks the smallest element containing all the main
text, and its descendants that contain any of it. ``FRAME`` marks that element's ancestors.
``CLUTTER`` marks boilerplate nodes with no main text. Node potentials score a node's state from its
features, and edge potentials, one per child kind, score it jointly with its parent's state. Upward
and downward sum-product passes give exact marginals, so the surrounding nodes can cause a short
paragraph to be kept or a long comment to be dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gridsentry.llm.batches import batched_udf
from gridsentry.llm.page_trees import (
    CLUTTER_HINT,
    FEATURE_VALUES,
    Forest,
    node_features,
)
from gridsentry.llm.training import Adam, Weights, bounded_sample

FRAME, CONTENT, CLUTTER = STATES = range(3)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_pages`` and ``max_bytes`` cap the labelled sample's size."""

    max_pages: int = 2400
    max_bytes: int = 24 << 20
    batch_pages: int = 40
    steps: int = 600
    learning_rate: float = 0.08
    weight_decay: float = 0.02


@dataclass(frozen=True)
class ContentModel:
    """A tree CRF whose weights are log potentials.

    ``node`` is indexed by feature and state; ``edge`` by child kind, parent state and child state.
    """

    weights: Weights

    def main_text(self, html_col: Column | str) -> Column:
        """Extract the text blocks with content probability above 0.5, space-joined in page order.

        Character references are decoded and whitespace is collapsed. Pages are parsed in full
        regardless of length or depth, and malformed HTML is handled as in a browser. A null page,
        or one without content, produces an empty string. Rows are processed independently.
        """
        return batched_udf(self._main_texts, "string")(html_col)

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and its joint (parent, node) state marginals."""
        upward = self.weights["node"][features].sum(axis=1)
        edge_probs = np.zeros((len(upward), len(STATES), len(STATES)))
        for level in reversed(forest.levels[1:]):
            scores = self.weights["edge"][forest.kind[level]] + upward[level, None, :]
            edge_probs[level], message = _softmax_with_logsumexp(scores)
            np.add.at(upward, forest.parent[level], message)
        node_probs, _ = _softmax_with_logsumexp(upward)
        for level in forest.levels[1:]:
            edge_probs[level] *= node_probs[forest.parent[level], :, None]
            node_probs[level] = edge_probs[level].sum(axis=1)
        return node_probs, edge_probs

    def gradients(
        self, forest: Forest, features: np.ndarray, states: np.ndarray
    ) -> Weights:
        """Compute the negative log-likelihood gradients, ignoring unlabelled nodes (state -1)."""
        node_probs, edge_probs = self.marginals(forest, features)
        labelled = np.flatnonzero(states >= 0)
        children = labelled[forest.parent[labelled] != labelled]
        node_probs[labelled, states[labelled]] -= 1
        edge_probs[children, states[forest.parent[children]], states[children]] -= 1
        grads = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for state in STATES:
            errors = np.repeat(node_probs[labelled, state], features.shape[1])
            np.add.at(grads["node"][:, state], features[labelled].ravel(), errors)
        np.add.at(grads["edge"], forest.kind[children], edge_probs[children])
        # Share the mean gradient so that common patterns generalize to all kinds, even unseen ones.
        grads["edge"] += grads["edge"].mean(axis=0)
        return grads

    def _main_texts(self, pages: pa.Array) -> pa.Array:
        forest = Forest.parse(pages.to_pylist())
        node_probs, _ = self.marginals(forest, node_features(forest))
        is_main = node_probs[forest.is_leaf, CONTENT] > 0.5
        blocks = [[] for _ in range(len(pages))]
        page_indices = forest.page[forest.is_leaf].tolist()
        for page, text in compress(zip(page_indices, forest.texts), is_main):
            blocks[page].append(text)
        return pa.array(map(" ".join, blocks), pa.string())


def fit_content_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ContentModel:
    """Fit the CRF on the ``html`` of the pages for which :func:`labelled_states` finds labels.

    Unlabelled pages and other columns are ignored, and pages are deduplicated. A model trained
    without any labels extracts no content.
    """
    sample_df = bounded_sample(
        labelled_df.select("html"), "html", config.max_pages, config.max_bytes
    )
    pages = sample_df.toArrow().sort_by("ticket")["html"].to_pylist() or [""]
    starts = range(0, len(pages), config.batch_pages)
    forests = (
        Forest.parse(pages[start : start + config.batch_pages]) for start in starts
    )
    batches = [
        (forest, node_features(forest), labelled_states(forest)) for forest in forests
    ]
    weights = {
        "node": np.zeros((FEATURE_VALUES * batches[0][1].shape[1], len(STATES))),
        "edge": np.zeros((FEATURE_VALUES, len(STATES), len(STATES))),
    }
    model = ContentModel(weights)
    optimizer = Adam(weights, config.weight_decay)
    for step in range(config.steps):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        optimizer.step(model.gradients(*batches[step % len(batches)]), learning_rate)
    return model


def labelled_states(forest: Forest) -> np.ndarray:
    """Derive each node's target state from its page's labels, or -1 if the page is unlabelled.

    The main text is everything under ``data-main="1"`` and not under a closer ``data-main="0"``.
    A page without that attribute is weakly labelled if it has exactly one ``article`` element and
    that element contains an ``h1``. Its main text is then the headline and the rest of the article,
    excluding subtrees with a clutter hint.
    """

    def count_per_page(mask: np.ndarray) -> np.ndarray:
        return forest.of_page(forest.total_below(mask))

    is_article = forest.is_tag("article")
    is_headline = forest.is_tag("h1")
    in_article = forest.is_under(is_article)
    is_annotated = count_per_page(forest.label >= 0) > 0
    has_weak_labels = (count_per_page(is_article) == 1) & (
        count_per_page(is_headline & in_article) > 0
    )
    is_candidate = forest.is_under(is_headline) | ~forest.is_under(
        (forest.hint >= CLUTTER_HINT) & in_article & ~is_article
    )
    is_main = np.where(is_annotated, forest.label == 1, in_article & is_candidate)

    n_main_leaves = forest.total_below(is_main & forest.is_leaf)
    has_all_content = (n_main_leaves > 0) & (
        n_main_leaves == forest.of_page(n_main_leaves)
    )
    is_frame = forest.total_below(has_all_content & ~forest.is_leaf) > 1
    states = np.select([is_frame, n_main_leaves > 0], [FRAME, CONTENT], CLUTTER)
    return np.where(is_annotated | has_weak_labels, states, -1)


def _softmax_with_logsumexp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and the log-sum-exp over the last axis."""
    max_score = scores.max(axis=-1, keepdims=True)
    exp_scores = np.exp(scores - max_score)
    normalizer = exp_scores.sum(axis=-1, keepdims=True)
    return exp_scores / normalizer, (max_score + np.log(normalizer))[..., 0]

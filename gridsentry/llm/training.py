"""Shared model training utilities: holdout folds, bounded sampling and an optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def in_fold(key_column: str, num_folds: int, fold: int) -> Column:
    """Check whether the key's CRC-32 modulo ``num_folds`` is ``fold``. Null keys are in no fold."""
    return (
        F.crc32(F.col(key_column).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def bounded_sample(
    df: DataFrame, text_column: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct rows in hash order up to a row or byte limit, adding the hash as ``ticket``.

    ``max_bytes`` limits the total size of ``text_column``. Texts are never truncated, so any text
    larger than a quarter of that limit is excluded.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0))
    df = df.where(size <= max_bytes // 4).withColumn("ticket", F.xxhash64(*df.columns))
    candidates = (
        df.select("ticket", size.alias("size"))
        .distinct()
        .orderBy("ticket")
        .limit(max_rows)
    )
    candidates = candidates.toArrow()
    sampled_hashes = candidates["ticket"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    if not len(sampled_hashes):
        return df.limit(0)
    return df.where(F.col("ticket") <= int(sampled_hashes[-1])).dropDuplicates(
        ["ticket"]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class Adam:
    """Adam with decoupled weight decay (AdamW). Updates the ``weights`` arrays in place."""

    def __init__(self, weights: Weights, decay: float = 0.0) -> None:
        self._weights = weights
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using the gradients of the loss."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            weight = self._weights[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            weight *= 1 - learning_rate * self._decay
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

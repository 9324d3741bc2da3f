"""Voltage change point detection by binary segmentation of each sensor's hourly medians."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.operators.quantiles import (
    LEVELS_PER_VOLT,
    compute_hourly_voltage_levels,
)

_SPLIT_SCHEMA = "struct<position int, depth int, gain double, mean_before double, mean_after double>"


def voltage_change_points(
    readings_df: DataFrame, min_gain: float = 100, min_hours: int = 6
) -> DataFrame:
    """Return one row per change point, timestamped with the first hour after the change.

    A split's gain is the reduction in its segment's squared error, in volts squared. Both sides
    need at least ``min_hours`` points, so transient disturbances are not reported.
    """

    @F.pandas_udf(f"array<{_SPLIT_SCHEMA}>")
    def find_splits(series: pd.Series) -> pd.Series:
        return series.map(
            lambda levels: list(_binary_segmentation(levels, min_gain, min_hours))
        )

    return (
        compute_hourly_voltage_levels(readings_df)
        .select("sensor_id", "hours", F.inline(find_splits("levels")))
        .selectExpr(
            "sensor_id",
            "timestamp_seconds(hours[position] * 3600) AS bucket",
            "depth",
            "gain",
            "mean_before",
            "mean_after",
        )
    )


def _binary_segmentation(
    levels: np.ndarray, min_gain: float, min_size: int
) -> Iterator[dict]:
    segments = [(0, len(levels), 1)]
    while segments:
        start, end, depth = segments.pop()
        if end - start < 2 * min_size:
            continue
        gain, left_size = _best_split(levels[start:end], min_size)
        if gain > min_gain:
            position = start + left_size
            segments += [(start, position, depth + 1), (position, end, depth + 1)]
            yield {
                "position": position,
                "depth": depth,
                "gain": float(gain),
                "mean_before": levels[start:position].mean() / LEVELS_PER_VOLT,
                "mean_after": levels[position:end].mean() / LEVELS_PER_VOLT,
            }


def _best_split(levels: np.ndarray, min_size: int) -> tuple[Fraction, int]:
    """Return the best gain and its split index, using fractions for floating-point near-ties."""
    size, prefix_sums = len(levels), np.cumsum(levels)
    left_sizes = np.arange(min_size, size - min_size + 1)
    contrast = size * prefix_sums[left_sizes - 1] - left_sizes * prefix_sums[-1]
    scale = left_sizes * (size - left_sizes) * size
    approx_gains = contrast.astype(float) ** 2 / scale
    candidates = np.flatnonzero(approx_gains >= approx_gains.max() * (1 - 1e-9))
    gains = [Fraction(int(contrast[i]) ** 2, int(scale[i])) for i in candidates]
    best_gain = max(gains)
    return best_gain / LEVELS_PER_VOLT**2, int(
        left_sizes[candidates[gains.index(best_gain)]]
    )

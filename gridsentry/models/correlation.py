"""Find pairs of sensors in a zone whose hourly voltage levels are correlated.

Each pair overlaps on a different set of hours, so signature-based pruning would miss some pairs.
To avoid materializing every pair as a row, a zone's sensors are hashed into blocks of bounded size.
Each block pair is evaluated in one task with a few matrix products, emitting only correlated pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.operators.joins import look_up
from gridsentry.operators.quantiles import compute_hourly_voltage_levels
from gridsentry.operators.rollups import with_zone
from gridsentry.sources.files import materialize_to_scratch

_PAIR_SCHEMA = "grid_zone string, one string, other string, shared_hours bigint, correlation double"


def correlated_sensors(
    readings: DataFrame,
    sensors: DataFrame,
    min_correlation: float = 0.8,
    min_shared_hours: int = 12,
    block_size: int = 1024,
) -> DataFrame:
    """Return sensor pairs that meet both ``min_correlation`` (Pearson) and ``min_shared_hours``."""

    def correlate_block_pair(
        key: tuple, left: pd.DataFrame, right: pd.DataFrame
    ) -> pd.DataFrame:
        zone, left_block, right_block = key
        if left.empty or right.empty:
            return pd.DataFrame()
        hours = np.unique(np.concatenate([*left["hours"], *right["hours"]]))
        shared_hours, correlation = _correlations(
            _to_centred_matrix(left, hours), _to_centred_matrix(right, hours)
        )
        rows, columns = np.nonzero(
            (shared_hours >= min_shared_hours) & (correlation >= min_correlation)
        )
        pairs = pd.DataFrame(
            {
                "grid_zone": zone,
                "one": left["sensor_id"].to_numpy()[rows],
                "other": right["sensor_id"].to_numpy()[columns],
                "shared_hours": shared_hours[rows, columns].astype(np.int64),
                "correlation": correlation[rows, columns],
            }
        )
        return (
            pairs[pairs["one"] < pairs["other"]] if left_block == right_block else pairs
        )

    block_counts = sensors.groupBy("grid_zone").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    levels = compute_hourly_voltage_levels(readings).where(
        F.size("hours") >= min_shared_hours
    )
    series = look_up(with_zone(levels, sensors), block_counts, ["grid_zone"])
    series = materialize_to_scratch(
        series.withColumn("block", F.pmod(F.xxhash64("sensor_id"), "blocks"))
    )
    left = _replicate_to_block_pairs(
        series, low="block", high="explode(sequence(block, blocks - 1))"
    )
    right = _replicate_to_block_pairs(
        series, low="explode(sequence(0, block))", high="block"
    )
    cogroup_keys = ["grid_zone", "low", "high"]
    return (
        left.groupBy(*cogroup_keys)
        .cogroup(right.groupBy(*cogroup_keys))
        .applyInPandas(correlate_block_pair, _PAIR_SCHEMA)
        .selectExpr(
            "grid_zone",
            "least(one, other) AS sensor_a",
            "greatest(one, other) AS sensor_b",
            "shared_hours",
            "correlation",
        )
    )


def _replicate_to_block_pairs(series: DataFrame, low: str, high: str) -> DataFrame:
    """Replicate each series to every block pair it belongs to, for one side of the cogroup."""
    # Re-alias the columns, or Spark cannot disambiguate the two sides of the cogroup.
    columns = (
        f"{name} AS {name}" for name in ("grid_zone", "sensor_id", "hours", "levels")
    )
    return series.selectExpr(*columns, f"{low} AS low", f"{high} AS high")


def _to_centred_matrix(series: pd.DataFrame, hours: np.ndarray) -> np.ndarray:
    """Build a sensor-by-hour matrix centred on each sensor's median, with NaN for missing hours."""
    matrix = np.full((len(series), len(hours)), np.nan)
    for row, (sensor_hours, levels) in enumerate(
        zip(series["hours"], series["levels"])
    ):
        matrix[row, hours.searchsorted(sensor_hours)] = levels - np.median(levels)
    return matrix


def _correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return shared-hour counts and correlations (NaN if a row is constant) for all row pairs."""
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    shared_hours = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x = shared_hours * (x**2 @ has_y)
    squares_y = shared_hours * (has_x @ y**2)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (shared_hours * (x @ y) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
        # Recompute pairs affected by catastrophic cancellation, centring on their shared hours.
        has_cancellation = (scaled_var_x < 1e-7 * squares_x) | (
            scaled_var_y < 1e-7 * squares_y
        )
        is_inexact = np.maximum(squares_x, squares_y) >= 2**51
        is_unstable = has_cancellation & is_inexact & (shared_hours > 1)
        for row in np.flatnonzero(is_unstable.any(axis=1)):
            correlation[row, is_unstable[row]] = _centred_correlations(
                left[row], right[is_unstable[row]]
            )
    return shared_hours, np.minimum(correlation, 1)


def _centred_correlations(left_row: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
    """Correlate ``left_row`` with each of ``right_rows``, mean-centring over their shared hours."""
    nan_mask = (left_row + right_rows) * 0
    x, y = (side + nan_mask for side in (left_row, right_rows))
    x, y = (side - np.nanmean(side, axis=1, keepdims=True) for side in (x, y))
    return np.nansum(x * y, axis=1) / np.sqrt(
        np.nansum(x**2, axis=1) * np.nansum(y**2, axis=1)
    )

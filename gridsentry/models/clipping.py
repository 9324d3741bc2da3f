"""Per-sensor baseline mean and standard deviation, computed by iterative sigma clipping.

Clipping takes a dozen or more iterations, so it runs within a task wherever the data is known to
fit in memory. A high-volume sensor's values are first aggregated into a histogram, which is almost
always small enough. Groups that are still too large use one Spark aggregation per iteration.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.functions import moments
from gridsentry.functions.exact import to_thousandths
from gridsentry.functions.shapes import explode_metrics
from gridsentry.operators.joins import look_up
from gridsentry.operators.slices import Slices
from gridsentry.schemas import METRICS
from gridsentry.session import checkpoint

_KEYS = ["sensor_id", "metric"]
_RESULT_TYPES = {
    "rounds": "int",
    "kept_count": "bigint",
    "removed_count": "bigint",
    "baseline_mean": "double",
    "baseline_stddev": "double",
}


def clipped_baselines(readings_df: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per sensor and metric.

    ``rounds`` counts the iterations that removed at least one value.
    """
    if sigmas < 1:
        raise ValueError("a limit below one deviation could remove every value")
    sensor_slices = Slices.plan(readings_df, ["sensor_id"], "time", in_memory=True)
    small_groups_df = (
        sensor_slices.quiet_rows(readings_df)
        .groupBy("sensor_id")
        .agg(
            *(
                F.collect_list(to_thousandths(metric)).alias(metric)
                for metric in METRICS
            )
        )
        .select(
            "sensor_id",
            explode_metrics(METRICS, lambda metric: {"values": F.col(metric)}),
        )
    )
    baselines_df = _clip_in_tasks(small_groups_df, F.expr("array(1L)"), sigmas)
    if not sensor_slices.has_cuts:
        return baselines_df

    value_counts_df = checkpoint(
        sensor_slices.busy_rows(readings_df)
        .select(
            "sensor_id",
            explode_metrics(METRICS, lambda metric: {"value": to_thousandths(metric)}),
        )
        .groupBy(*_KEYS, "value")
        .agg(F.count("*").alias("copies"))
    )
    value_slices = Slices.plan(value_counts_df, _KEYS, "value", in_memory=True)
    histograms_df = (
        value_slices.quiet_rows(value_counts_df)
        .groupBy(*_KEYS)
        .agg(F.collect_list(F.struct("value", "copies")).alias("bars"))
        .withColumn("values", F.col("bars.value"))
    )
    baselines_df = baselines_df.unionByName(
        _clip_in_tasks(histograms_df, F.col("bars.copies"), sigmas)
    )
    if not value_slices.has_cuts:
        return baselines_df
    return baselines_df.unionByName(
        _clip_by_aggregation(value_slices.busy_rows(value_counts_df), sigmas)
    )


def _clip_in_tasks(
    groups_df: DataFrame, frequencies: Column, sigmas: float
) -> DataFrame:
    sigmas_squared = Fraction(str(sigmas)) ** 2

    @F.pandas_udf(", ".join(map(" ".join, _RESULT_TYPES.items())))
    def clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        results = [_clip(*group, sigmas_squared) for group in zip(values, counts)]
        return pd.DataFrame(results, columns=list(_RESULT_TYPES))

    return groups_df.withColumn("result", clip("values", frequencies)).select(
        *_KEYS, "result.*"
    )


def _clip(
    values: np.ndarray, frequencies: np.ndarray, sigmas_squared: Fraction
) -> tuple:
    """Sigma-clip a group. Sorted inliers are contiguous, so an iteration is two binary searches."""
    order = np.argsort(values)
    values, weights = values[order], np.broadcast_to(frequencies, values.shape)[
        order
    ].astype(object)
    terms = (weights, weights * values, weights * (values * values))
    counts, sums, square_sums = (np.append(0, np.cumsum(term)) for term in terms)
    low, high, iterations = 0, len(values), 0
    while True:
        count = counts[high] - counts[low]
        total = sums[high] - sums[low]
        scaled_variance = count * (square_sums[high] - square_sums[low]) - total**2
        scaled_threshold = math.isqrt(
            sigmas_squared * count * scaled_variance // max(count - 1, 1)
        )
        new_low = max(low, values.searchsorted(-((scaled_threshold - total) // count)))
        new_high = min(
            high, values.searchsorted((total + scaled_threshold) // count, side="right")
        )
        if (new_low, new_high) == (low, high):
            stddev = (
                math.sqrt(scaled_variance / (count * (count - 1))) / 1000
                if count > 1
                else None
            )
            return iterations, count, counts[-1] - count, total / count / 1000, stddev
        low = new_low
        high = new_high
        iterations = iterations + 1


def _clip_by_aggregation(value_counts_df: DataFrame, sigmas: float) -> DataFrame:
    terms = moments.moment_terms(["value"])
    is_outlier = moments.exceeds_sigmas("value", sigmas)
    active_df, converged_dfs = value_counts_df, []
    while not converged_dfs or not active_df.isEmpty():
        moments_df = active_df.groupBy(*_KEYS).agg(
            *(F.sum(term * F.col("copies")).alias(name) for name, term in terms.items())
        )
        grouped = look_up(active_df, moments_df, _KEYS).groupBy(*moments_df.columns)
        status_df = checkpoint(grouped.agg(F.bool_or(is_outlier).alias("goes_on")))
        converged_dfs.append(
            status_df.where("NOT goes_on").withColumn(
                "rounds", F.lit(len(converged_dfs))
            )
        )
        inliers_df = look_up(active_df, status_df.where("goes_on"), _KEYS).where(
            ~is_outlier
        )
        active_df = checkpoint(inliers_df.select(*value_counts_df.columns))
    sizes_df = value_counts_df.groupBy(*_KEYS).agg(F.sum("copies").alias("size"))
    return (
        reduce(DataFrame.unionByName, converged_dfs)
        .join(sizes_df, _KEYS)
        .select(
            *_KEYS,
            "rounds",
            F.col(moments.COUNT).alias("kept_count"),
            (F.col("size") - F.col(moments.COUNT)).alias("removed_count"),
            moments.mean("value").alias("baseline_mean"),
            moments.stddev("value").alias("baseline_stddev"),
        )
    )

"""Exponential smoothing of unevenly spaced readings, as a running sum instead of a recurrence."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.exact import to_thousandths
from gridsentry.functions.times import MINUTE, micros
from gridsentry.operators.running import Total, with_neighbours, with_running_totals
from gridsentry.operators.slices import Slices

# Lengths in half-lives. Weights of 2^800 still fit a double, and 2^-100 is far below its precision.
_SEGMENT_HALF_LIVES = 800
_WARMUP_HALF_LIVES = 100


def compute_ewma(
    readings: DataFrame, metric: str = "voltage", half_life: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute the metric's mean and exponentially weighted moving average per sensor and time.

    Unrolling ``s = w * s_prev + (1 - w) * x`` gives each point an initial weight of ``1 - w``
    that halves every half-life. Scaling by ``2^t`` turns this into a running sum. To avoid
    overflow, the scale is reset in each time segment (``era``). Each segment warms up on the end
    of the previous one, so the result is accurate to double precision.
    """
    half_life_micros = micros(half_life)
    segment_micros = _SEGMENT_HALF_LIVES * half_life_micros
    warmup_micros = _WARMUP_HALF_LIVES * half_life_micros
    segmented_df = (
        readings.select("sensor_id", F.unix_micros("time").alias("at"), metric)
        .withColumn("own_era", F.expr(f"at - pmod(at, {segment_micros})"))
        .withColumn(
            "era", F.expr(f"explode(array(own_era, own_era + {segment_micros}))")
        )
        .where(f"at >= era - {warmup_micros}")
    )
    slices = Slices.plan(segmented_df, ["sensor_id", "era"], "at")
    mean = F.sum(to_thousandths(metric)) / F.count("*") / 1000
    means_df = with_neighbours(
        slices.per_position(segmented_df, mean.alias("mean")), slices
    )
    alpha = F.expr(f"nvl(-expm1(ln(2) * (previous.at - at) / {half_life_micros}), 1)")
    scale = F.expr(f"pow(2, (at - era) / {half_life_micros})")
    return (
        with_running_totals(
            means_df, slices, {"scaled": Total(F.sum, F.col("mean") * alpha * scale)}
        )
        .where("at >= era")
        .select(
            "sensor_id",
            F.timestamp_micros("at").alias("time"),
            F.col("mean").alias(f"mean_{metric}"),
            (F.col("scaled") / scale).alias("smoothed"),
        )
    )

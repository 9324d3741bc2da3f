"""Exact order statistics. Avoids Spark's ``percentile``, which buffers each group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.times import HOUR
from gridsentry.operators.rollups import bucket
from gridsentry.operators.running import Span, Total, with_running_totals
from gridsentry.operators.slices import Slices

# Voltages have three decimal places, so their median is an exact integer at this scale.
LEVELS_PER_VOLT = 10_000


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's size ``n`` and the non-null value of ``value_col`` at each named rank.

    Ranks are 1-based, in ascending order, and given as SQL expressions in terms of ``n``.
    """
    df = df.select(*keys, value_col)
    slices = Slices.plan(df, keys, value_col)
    value_counts = slices.per_position(df, F.count("*").alias("copies"))
    count_specs = {
        "reached": Total(F.sum, "copies"),
        "n": Total(F.sum, "copies", Span.WHOLE),
    }
    aggregates = (
        F.expr(f"min({value_col}) FILTER (WHERE reached >= {rank}) AS {name}")
        for name, rank in ranks.items()
    )
    return (
        with_running_totals(value_counts, slices, count_specs)
        .groupBy(*keys, "n")
        .agg(*aggregates)
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's size ``n`` and ``median``, averaging the middle two if ``n`` is even."""
    middle_values = compute_order_statistics(
        df, keys, value_col, {"low": "(n + 1) div 2", "high": "n div 2 + 1"}
    )
    return middle_values.selectExpr(*keys, "n", "(low + high) * 0.5 AS median")


def compute_hourly_voltage_levels(readings: DataFrame) -> DataFrame:
    """Compute each sensor's series of hourly median voltages, which is robust to isolated spikes.

    ``hours`` holds the sorted epoch hours, and ``levels`` the medians as integers in units of
    0.0001 V. A series has one point per hour regardless of reading volume, so it fits in one row.
    """
    hourly = readings.select("sensor_id", bucket(HOUR), "voltage")
    point = F.struct(
        F.expr("unix_seconds(bucket) div 3600 AS hour"),
        F.expr(f"bigint(median * {LEVELS_PER_VOLT}) AS level"),
    )
    return (
        compute_medians(hourly, ["sensor_id", "bucket"], "voltage")
        .groupBy("sensor_id")
        .agg(F.sort_array(F.collect_list(point)).alias("series"))
        .selectExpr("sensor_id", "series.hour AS hours", "series.level AS levels")
    )

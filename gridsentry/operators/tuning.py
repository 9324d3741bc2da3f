"""Detector tuning: parameter sweeps and evaluation against inspection findings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.times import MINUTE
from gridsentry.operators.anomaly import (
    DEFAULT_DETECTOR,
    DetectorConfig,
    find_outliers,
    plan_time_slices,
    trailing_baselines,
)
from gridsentry.operators.joins import filter_near_periods
from gridsentry.operators.running import period_sums
from gridsentry.schemas import METRICS
from gridsentry.sources.files import materialize_to_scratch


def sweep_thresholds(
    readings: DataFrame,
    lookbacks_mins: Sequence[int] = (15, 60, 360),
    thresholds: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count flagged readings and sensors for each lookback, sigma threshold and metric."""
    slices = plan_time_slices(
        readings, *(minutes * MINUTE for minutes in lookbacks_mins)
    )

    def find_outliers_for_lookback(minutes: int) -> DataFrame:
        baselines_df = trailing_baselines(
            readings, DetectorConfig(lookback=minutes * MINUTE), slices
        )
        return find_outliers(baselines_df, METRICS, thresholds).withColumn(
            "lookback_mins", F.lit(minutes)
        )

    outlier_counts_df = (
        reduce(DataFrame.unionByName, map(find_outliers_for_lookback, lookbacks_mins))
        .groupBy(
            "lookback_mins", "metric", "sensor_id", F.col("sigmas").alias("highest")
        )
        .count()
    )
    # Placeholder rows keep settings with no outliers in the report without affecting the counts.
    param_grid_df = (
        readings.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(lookbacks_mins))).alias("lookback_mins"))
        .withColumn("metric", F.explode(F.lit(list(METRICS))))
    )
    return (
        outlier_counts_df.unionByName(param_grid_df, allowMissingColumns=True)
        .withColumn("sigmas", F.explode(F.lit(list(thresholds))))
        .where("highest IS NULL OR highest >= sigmas")
        .groupBy("lookback_mins", "sigmas", "metric")
        .agg(
            F.zeroifnull(F.sum("count")).alias("flagged_readings"),
            F.count_distinct("sensor_id").alias("flagged_sensors"),
        )
    )


def build_scorecard(
    readings: DataFrame,
    inspections: DataFrame,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> DataFrame:
    """Count the inspected periods in which the detector fired, by finding type."""
    inspections = inspections.where("finding IS NOT NULL")
    metrics_df = readings.select("sensor_id", "time", *METRICS)
    readings = filter_near_periods(metrics_df, inspections, detector.lookback)
    thresholds = [detector.warning_sigmas, detector.critical_sigmas]
    outliers_df = find_outliers(
        trailing_baselines(readings, detector), detector.metrics, thresholds
    )
    events_df = readings.select(
        "sensor_id", "time", F.lit(0).alias("sigmas")
    ).unionByName(
        materialize_to_scratch(outliers_df.select("sensor_id", "time", "sigmas"))
    )
    levels = {
        "with_readings": 0,
        "with_alert": thresholds[0],
        "with_critical": thresholds[1],
    }
    terms = {
        name: (F.col("sigmas") >= level).cast("int") for name, level in levels.items()
    }
    return (
        period_sums(events_df, inspections, "sensor_id", terms)
        .groupBy("finding")
        .agg(
            F.count("*").alias("inspection_count"),
            *(F.count_if(F.col(name) > 0).alias(name) for name in terms),
        )
        .withColumn("alert_rate", F.try_divide("with_alert", "with_readings"))
    )

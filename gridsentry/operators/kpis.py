"""Hourly KPIs that combine each sensor's readings and alerts, and reports derived from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.exact import exact_ratio
from gridsentry.functions.times import DAY, HOUR, time_bucket, micros
from gridsentry.operators.rollups import (
    SENSOR_BUCKET_KEYS,
    bucket,
    hourly_summary,
    with_zone,
)
from gridsentry.schemas import AVERAGED_MEASUREMENTS, KPIS, MEASUREMENTS, METRICS


def count_hourly_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts per sensor and UTC hour, regardless of metric, severity or state."""
    per_hour = alerts.groupBy(bucket(HOUR, "detected_at"), "sensor_id")
    return per_hour.agg(F.count("*").alias("alert_count"))


def compute_hourly_kpis(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute one KPI row per sensor and hour with readings. Hours with only alerts are omitted."""
    joined = hourly_summary(readings).join(
        count_hourly_alerts(alerts), SENSOR_BUCKET_KEYS, "left"
    )
    return KPIS.conform(joined.fillna(0, "alert_count"))


def compute_trends(kpis: DataFrame) -> DataFrame:
    """Compute hour-over-hour changes and rolling 24-hour aggregates for each KPI row.

    A sensor has one KPI row per hour regardless of volume, so its window partition stays small.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("_at")
    previous_hour = sensor_window.rangeBetween(-micros(HOUR), -micros(HOUR))
    trailing_day = sensor_window.rangeBetween(1 - micros(DAY), 0)
    return kpis.withColumn("_at", F.unix_micros("bucket")).select(
        "bucket",
        "sensor_id",
        "avg_voltage",
        *(
            (F.col(f"avg_{name}") - F.max(f"avg_{name}").over(previous_hour)).alias(
                f"{name}_change"
            )
            for name in METRICS
        ),
        F.count("*").over(trailing_day).alias("hours_24h"),
        F.sum(F.zeroifnull("alert_count")).over(trailing_day).alias("alerts_24h"),
        _weighted_mean("voltage", lambda term: F.sum(term).over(trailing_day)).alias(
            "voltage_24h"
        ),
    )


def build_executive_report(kpis: DataFrame, sensors: DataFrame) -> DataFrame:
    """Roll up daily KPIs per zone and sensor type, per zone, and for the whole grid."""
    terms = {name: F.zeroifnull(name) for name in ("reading_count", "alert_count")}
    for name in AVERAGED_MEASUREMENTS:
        terms[f"{name}_total"], terms[f"{name}_weight"] = _weighted_terms(name)
    day = time_bucket("bucket", DAY).alias("day_start")
    per_sensor = kpis.groupBy(day, "sensor_id").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    group_keys = ["day_start", "grid_zone", "sensor_type"]
    rollup_level = F.grouping("grid_zone") + F.grouping("sensor_type")
    means = {
        f"avg_{name}": exact_ratio(
            F.sum(f"{name}_total"), F.sum(f"{name}_weight"), MEASUREMENTS[name]
        )
        for name in AVERAGED_MEASUREMENTS
    }
    return (
        with_zone(per_sensor, sensors, "sensor_type")
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            F.get(F.lit(["type", "zone", "grid"]), rollup_level).alias("report_level"),
            F.count("*").alias("sensor_count"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("alert_count").alias("alert_count"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .select(
            "day_start",
            "report_level",
            "grid_zone",
            "sensor_type",
            "sensor_count",
            "reading_count",
            "alert_count",
            *means,
        )
    )


def _weighted_terms(measurement: str) -> tuple[Column, Column]:
    """Return ``(average * weight, weight)``, both null if the row has no average or no readings."""
    average = F.col(f"avg_{measurement}")
    weight = F.when(
        average.isNotNull() & (F.col("reading_count") > 0), F.col("reading_count")
    )
    return average * weight, weight


def _weighted_mean(measurement: str, sum_fn: Callable[[Column], Column]) -> Column:
    return exact_ratio(
        *map(sum_fn, _weighted_terms(measurement)), MEASUREMENTS[measurement]
    )

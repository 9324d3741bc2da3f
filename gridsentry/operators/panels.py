"""Queries for the monitoring dashboard panels."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.shapes import first_matching_label
from gridsentry.functions.times import HOUR, MINUTE, is_recent
from gridsentry.operators.rollups import bucket
from gridsentry.operators.running import Span, Total, running_totals
from gridsentry.schemas import CRITICAL, METRICS, WARNING
from gridsentry.sources.files import materialize_to_scratch

_ALERT_SUMMARY_COLUMNS = [
    "alert_id",
    "detected_at",
    "sensor_id",
    "metric",
    "value",
    "severity",
]


def get_recent_readings(
    readings: DataFrame,
    now: datetime,
    lookback: timedelta = 10 * MINUTE,
    limit: int = 100,
) -> DataFrame:
    """Return each sensor's latest ``limit`` readings in the lookback window, ranked from 1.

    Spark also applies the limit before the shuffle, so a high-volume sensor shuffles few rows.
    """
    recency_window = Window.partitionBy("sensor_id").orderBy(
        *map(F.desc, ("time", *METRICS))
    )
    rank = F.row_number().over(recency_window).alias("recency_rank")
    return (
        readings.where(is_recent("time", now, lookback))
        .select("sensor_id", rank, "time", *METRICS)
        .where(F.col("recency_rank") <= limit)
    )


def get_recent_alerts(
    alerts: DataFrame, now: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return all alerts in the lookback window, newest first."""
    return _sort_newest_first(alerts.where(is_recent("detected_at", now, lookback)))


def get_active_alerts(alerts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent unresolved alerts, newest first."""
    return _sort_newest_first(alerts.where("NOT resolved")).limit(limit)


def get_latest_readings_with_traffic(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest reading, last arrival time and reading count.

    Supports both batch and streaming DataFrames.
    """
    reading = F.struct(F.col("time").alias("last_reading_at"), "batch_id", *METRICS)
    return (
        readings.groupBy("sensor_id")
        .agg(
            F.max(reading).alias("latest"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("reading_count"),
        )
        .select("sensor_id", "latest.*", "last_received_at", "reading_count")
        .drop("batch_id")
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest reading, breaking ties by highest batch ID, then measurements."""
    latest = F.max(F.struct("time", "batch_id", *METRICS)).alias("newest")
    return readings.groupBy("sensor_id").agg(latest).select("sensor_id", "newest.*")


def filter_to_latest_time(readings: DataFrame) -> DataFrame:
    """Keep the readings at each sensor's latest timestamp, including ties, without sorting."""
    latest_times = materialize_to_scratch(
        readings.groupBy("sensor_id").agg(F.max("time").alias("time"))
    )
    return readings.join(latest_times, ["sensor_id", "time"], "semi")


def sensor_status(
    sensors: DataFrame,
    latest_readings: DataFrame,
    alerts: DataFrame,
    now: datetime,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return each registered sensor with its status and its :func:`get_latest_readings` row."""
    alert_stats = (
        alerts.where(is_recent("detected_at", now, lookback))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("alert_count"),
            F.bool_or(F.col("severity") == CRITICAL).alias("has_critical"),
        )
    )
    status = first_matching_label(
        {
            CRITICAL: F.col("has_critical"),
            WARNING: F.col("alert_count") > 0,
            "ok": is_recent("last_reading_at", now, lookback),
            "silent": F.lit(True),
        }
    )
    output_columns = [
        "sensor_id",
        "grid_zone",
        "is_active",
        "last_reading_at",
        *METRICS,
        "alert_count",
    ]
    return (
        sensors.join(
            latest_readings.withColumnRenamed("time", "last_reading_at"),
            "sensor_id",
            "left",
        )
        .join(alert_stats, "sensor_id", "left")
        .fillna(0, "alert_count")
        .select(*output_columns, status.alias("status"))
    )


def build_anomaly_timeline(alerts: DataFrame) -> DataFrame:
    """Count alerts, open alerts and distinct alerting sensors per hour, metric and severity."""
    return alerts.groupBy(bucket(HOUR, "detected_at"), "metric", "severity").agg(
        F.count("*").alias("alert_count"),
        F.count_if(~F.col("resolved")).alias("open_count"),
        F.count_distinct("sensor_id").alias("sensor_count"),
    )


def rank_unresolved_alerts(alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Rank all unresolved alerts, newest first, without a single-partition window."""
    unresolved = alerts.where("NOT resolved").select(
        *_ALERT_SUMMARY_COLUMNS,
        F.expr("try_divide(double(value - mean_1h), double(stddev_1h)) AS sigmas"),
        F.struct("detected_at", "alert_id").alias("recency"),
    )
    recency_rank = Total(F.sum, F.lit(1), Span.FROM)
    return (
        running_totals(unresolved, [], "recency", {"recency_rank": recency_rank})
        .join(sensors, "sensor_id", "left")
        .select(
            *_ALERT_SUMMARY_COLUMNS, "recency_rank", "location", "grid_zone", "sigmas"
        )
    )


def downsample(
    readings: DataFrame, step: timedelta = HOUR, metric: str = "voltage"
) -> DataFrame:
    """Downsample to the first, last, minimum and maximum point per sensor and time bucket.

    A line chart of these points looks the same as one of all points (M4; Jugel et al., 2014).
    """
    point = F.struct("time", metric)
    aggregates = {
        "first": F.min(point),
        "last": F.max(point),
        "min": F.min(F.struct(metric, point.alias("point")))["point"],
        "max": F.min(F.struct(-F.col(metric), point.alias("point")))["point"],
    }
    return (
        readings.groupBy("sensor_id", bucket(step))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumn("point", F.explode(F.array_distinct(F.array(*aggregates))))
        .select(
            "sensor_id",
            "point.*",
            *(
                (F.col("point") == F.col(name)).alias(f"is_{name}")
                for name in aggregates
            ),
        )
    )


def _sort_newest_first(alerts: DataFrame) -> DataFrame:
    return alerts.select(*_ALERT_SUMMARY_COLUMNS).orderBy(
        F.desc("detected_at"), F.desc("alert_id")
    )

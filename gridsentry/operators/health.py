"""Sensor health snapshots: averages, reading counts and alert counts over a lookback window."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.exact import integer_divide
from gridsentry.functions.times import MINUTE, is_recent, micros
from gridsentry.operators.joins import look_up
from gridsentry.operators.rollups import totals, with_means
from gridsentry.schemas import HEALTH_PRECISION, HEALTH_REQUESTS, METRICS

DEFAULT_LOOKBACK_MINS = 60

_MEAN_COLUMNS = [f"avg_{name}" for name in METRICS]
_SNAPSHOT_COLUMNS = [*_MEAN_COLUMNS, "reading_count", "alert_count", "last_reading_at"]


def compute_snapshots(
    readings: DataFrame,
    alerts: DataFrame,
    now: datetime,
    lookback_mins: int = DEFAULT_LOOKBACK_MINS,
) -> DataFrame:
    """Compute a health snapshot for each sensor with readings in the lookback window."""
    lookback = lookback_mins * MINUTE
    recent_totals = totals(
        readings.where(is_recent("time", now, lookback)), "sensor_id"
    )
    alert_counts = (
        alerts.where(is_recent("detected_at", now, lookback))
        .groupBy("sensor_id")
        .agg(F.count("*").alias("alert_count"))
    )
    return _finalize_snapshots(
        recent_totals.join(alert_counts, "sensor_id", "left"), "sensor_id"
    )


def get_max_lookback(requests: DataFrame) -> timedelta:
    """Return the longest lookback across all requests."""
    minutes = F.coalesce("lookback_mins", F.lit(DEFAULT_LOOKBACK_MINS))
    return (requests.agg(F.max(minutes)).first()[0] or 0) * MINUTE


def compute_requested_snapshots(
    requests: DataFrame, readings: DataFrame, alerts: DataFrame, now: datetime
) -> DataFrame:
    """Compute a snapshot for each request's sensor and lookback, omitting those with no readings.

    Requests are never joined to raw readings. Readings within each sensor's longest lookback are
    pre-aggregated by age in minutes, and each distinct (sensor, lookback) pair is resolved from
    the running totals. A window partition therefore holds only a few rows per minute of lookback,
    regardless of the sensor's reading or request volume.
    """
    requests = HEALTH_REQUESTS.conform(requests).fillna(
        DEFAULT_LOOKBACK_MINS, "lookback_mins"
    )
    max_lookbacks = requests.groupBy("sensor_id").agg(
        F.max("lookback_mins").alias("longest")
    )

    def filter_to_max_lookback(df: DataFrame, time_col: str) -> DataFrame:
        with_age = df.select("*", _age_minutes(time_col, now))
        return look_up(with_age, max_lookbacks, ["sensor_id"]).where("age < longest")

    request_keys = ["sensor_id", "lookback_mins"]
    distinct_requests = requests.selectExpr(
        *request_keys, "lookback_mins - 1L AS age"
    ).distinct()
    readings_by_age = totals(
        filter_to_max_lookback(readings, "time"), "sensor_id", "age"
    )
    alerts_by_age = (
        filter_to_max_lookback(alerts, "detected_at")
        .groupBy("sensor_id", "age")
        .agg(F.count("*").alias("alert_count"))
    )

    age_window = Window.partitionBy("sensor_id").orderBy("age")
    sum_columns = [
        "reading_count",
        "alert_count",
        *(f"{name}_total" for name in METRICS),
    ]
    request_totals = (
        distinct_requests.unionByName(readings_by_age, allowMissingColumns=True)
        .unionByName(alerts_by_age, allowMissingColumns=True)
        .select(
            *request_keys,
            *(F.sum(name).over(age_window).alias(name) for name in sum_columns),
            F.max("last_reading_at").over(age_window).alias("last_reading_at"),
        )
        .where("reading_count > 0")
    )
    return look_up(
        requests, _finalize_snapshots(request_totals, *request_keys), request_keys
    ).select("request_id", *request_keys, *_SNAPSHOT_COLUMNS)


def _age_minutes(time_col: str, now: datetime) -> Column:
    """Return the minutes from ``time_col`` to ``now``, rounded down (negative for future times)."""
    age = micros(now) - F.unix_micros(time_col)
    return integer_divide(
        age - F.pmod(age, F.lit(micros(MINUTE))), micros(MINUTE)
    ).alias("age")


def _finalize_snapshots(totals_df: DataFrame, *keys: str) -> DataFrame:
    return (
        with_means(totals_df, HEALTH_PRECISION)
        .fillna(0, "alert_count")
        .select(*keys, *_SNAPSHOT_COLUMNS)
    )

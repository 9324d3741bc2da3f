"""Alert triage: episodes, incidents, alert storms and noisy sensors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.exact import exact_ratio
from gridsentry.functions.times import MINUTE, elapsed_micros, micros, window_starts
from gridsentry.operators.components import find_connected_components
from gridsentry.operators.joins import look_up
from gridsentry.operators.rollups import bucket, with_zone
from gridsentry.session import checkpoint


def find_episodes(alerts: DataFrame, max_gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Sessionize alerts by sensor and metric into episodes with gaps of at most ``max_gap``."""
    keys = ["sensor_id", "metric"]
    aggregates = [
        F.expr("count(*) AS alert_count"),
        F.expr("count_if(severity = 'critical') AS critical_count"),
        F.expr("count_if(NOT resolved) AS open_count"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    ]
    return (
        _sessionize_buckets(alerts, keys, max_gap, aggregates)
        .groupBy(*keys, "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("alert_count", "critical_count", "open_count")
            ),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def assign_incidents(
    alerts: DataFrame,
    sensors: DataFrame,
    sensor_gap: timedelta = 15 * MINUTE,
    zone_gap: timedelta = MINUTE,
) -> DataFrame:
    """Assign each alert to an incident: a connected component of related alerts.

    Alerts are related within ``sensor_gap`` on the same sensor, or within ``zone_gap`` for the
    same metric and zone. Each rule defines sessions, so no self-join is needed: sensor sessions
    are the graph nodes, and each zone session connects its nodes to the one with the lowest ID.
    """
    zones_df = sensors.select("sensor_id", "grid_zone")
    alerts = alerts.select("alert_id", "sensor_id", "metric", "detected_at")
    nodes_df = _with_session_min(alerts, ["sensor_id"], sensor_gap, "alert_id", "node")
    nodes_df = checkpoint(look_up(nodes_df, zones_df, ["sensor_id"], "left"))
    edges_df = _with_session_min(
        nodes_df, ["grid_zone", "metric"], zone_gap, "node", "root"
    )
    components_df = find_connected_components(edges_df.select("node", "root"))
    incident_alerts_df = look_up(nodes_df, components_df, ["node"], "left").withColumn(
        "incident_id", F.coalesce("root", "node")
    )
    incident_stats_df = incident_alerts_df.groupBy("incident_id").agg(
        F.count("*").alias("alert_count"),
        F.count_distinct("sensor_id").alias("sensor_count"),
        F.min("detected_at").alias("started_at"),
        F.max("detected_at").alias("ended_at"),
    )
    return look_up(incident_alerts_df, incident_stats_df, ["incident_id"]).select(
        "alert_id", *incident_stats_df.columns
    )


def find_zone_storms(
    alerts: DataFrame,
    sensors: DataFrame,
    length: timedelta = 10 * MINUTE,
    step: timedelta = 5 * MINUTE,
    min_sensors: int = 3,
    min_fraction: float = 0.25,
) -> DataFrame:
    """Find sliding windows in which a large fraction of a zone's sensors raised alerts."""
    bucket_counts_df = alerts.groupBy("sensor_id", bucket(step, "detected_at")).agg(
        F.count("*").alias("alert_count"), F.min("detected_at").alias("first_alert_at")
    )
    zone_sizes_df = sensors.groupBy("grid_zone").agg(F.count("*").alias("zone_sensors"))
    sensor_threshold = F.greatest(
        F.lit(min_sensors), F.col("zone_sensors") * min_fraction
    )
    return (
        with_zone(bucket_counts_df, sensors)
        .withColumn("window_start", window_starts("bucket", length, step))
        .groupBy("grid_zone", "window_start")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            F.count_distinct("sensor_id").alias("alerting_sensors"),
            F.min("first_alert_at").alias("first_alert_at"),
        )
        .join(zone_sizes_df, "grid_zone")
        .where(F.col("alerting_sensors") >= sensor_threshold)
        .select(
            "grid_zone",
            "window_start",
            "alert_count",
            "alerting_sensors",
            "zone_sensors",
            "first_alert_at",
        )
    )


def find_noisiest_sensors(
    sensors: DataFrame, readings: DataFrame, alerts: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` sensors in each zone, ranked by alerts per reading."""
    reading_counts_df = readings.groupBy("sensor_id").agg(
        F.count("*").alias("reading_count")
    )
    alert_counts_df = alerts.groupBy("sensor_id").agg(
        F.expr("count(*) AS alert_count"),
        F.expr("count_if(NOT resolved) AS open_count"),
        F.expr("min(detected_at) FILTER (WHERE NOT resolved) AS oldest_open_at"),
    )
    rate = exact_ratio(
        F.col("alert_count") * 1000, F.col("reading_count"), "decimal(18,3)"
    )
    alert_rates_df = reading_counts_df.join(alert_counts_df, "sensor_id").withColumn(
        "alerts_per_1000", rate
    )
    rank_window = Window.partitionBy("grid_zone").orderBy(
        F.desc("alerts_per_1000"), F.desc("alert_count"), "sensor_id"
    )
    rank = F.row_number().over(rank_window).alias("zone_rank")
    return (
        with_zone(alert_rates_df, sensors)
        .select("grid_zone", rank, *alert_rates_df.columns)
        .where(F.col("zone_rank") <= top_n)
    )


def _sessionize_buckets(
    alerts: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate alerts into ``max_gap``-wide buckets, each with its session's ``started_at``.

    All alerts in a bucket belong to the same session, so only buckets need sorting, and their
    count depends on the time range covered rather than on the number of alerts.
    """
    window = Window.partitionBy(*keys).orderBy("bucket")
    time_bounds = F.min("detected_at").alias("first_at"), F.max("detected_at").alias(
        "last_at"
    )
    is_same_session = elapsed_micros(
        F.lag("last_at").over(window), "first_at"
    ) <= micros(max_gap)
    return (
        alerts.groupBy(*keys, bucket(max_gap, "detected_at"))
        .agg(*time_bounds, *aggregates)
        .withColumn(
            "started_at", F.when(is_same_session, None).otherwise(F.col("first_at"))
        )
        .withColumn("started_at", F.max("started_at").over(window))
    )


def _with_session_min(
    alerts: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the session minimum of ``value_col`` as ``output_col``, dropping rows with null keys."""
    session_window = Window.partitionBy(*keys, "started_at")
    session_min_df = _sessionize_buckets(
        alerts, keys, max_gap, [F.min(value_col).alias(output_col)]
    ).select(*keys, "bucket", F.min(output_col).over(session_window).alias(output_col))
    bucketed_df = alerts.select("*", bucket(max_gap, "detected_at"))
    return look_up(bucketed_df, session_min_df, [*keys, "bucket"]).drop("bucket")

"""Lookups, panels and extracts for dashboards."""

from __future__ import annotations

from contextlib import closing
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions.times import DAY, EPOCH, HOUR, MINUTE, is_recent, micros
from gridsentry.jobs.history import read_latest_readings
from gridsentry.jobs.ingest import ingest
from gridsentry.jobs.loading import create_temp_store
from gridsentry.jobs.refresh import refresh_hourly
from gridsentry.operators import health, kpis, panels
from gridsentry.operators.anomaly import DEFAULT_DETECTOR
from gridsentry.operators.rollups import with_zone
from gridsentry.operators.sampling import sample_per_group
from gridsentry.plans.clock import EXPORTED_AT, FEED_ENDS_AT, open_tables_at
from gridsentry.schemas import (
    ALERTS,
    FEED,
    HEALTH_REQUESTS,
    HOURLY_SUMMARY,
    KPIS,
    METRICS,
    READINGS,
    SENSORS,
    ZONE_EXTRACT,
)
from gridsentry.sources.exports import Export, open_tables, write_extract
from gridsentry.sources.files import create_scratch_folder
from gridsentry.sources.store import Store
from gridsentry.sql import SqlViewRegistry, build_since_predicate

_LOOKUPS_PER_SENSOR = f"""
    SELECT timestamp_micros(:now) AS asked_at, sensor_id, nvl(readings_10m, 0) AS readings_10m,
           nvl(hours_24h, 0) AS hours_24h, nvl(alerts_1h, 0) AS alerts_1h, hourly_voltage,
           avg_voltage, avg_current, avg_temperature, reading_count, alert_count, last_reading_at
    FROM sensors
    LEFT JOIN (
        SELECT sensor_id, count(*) AS readings_10m
        FROM sensor_readings WHERE {build_since_predicate(READINGS, f":now - {micros(10 * MINUTE)}")}
        GROUP BY sensor_id
    ) USING (sensor_id)
    LEFT JOIN (
        SELECT sensor_id, count(*) AS hours_24h, max_by(avg_voltage, bucket) AS hourly_voltage
        FROM sensor_hourly_summary WHERE {build_since_predicate(HOURLY_SUMMARY, f":now - {micros(DAY)}")}
        GROUP BY sensor_id
    ) USING (sensor_id)
    LEFT JOIN (
        SELECT sensor_id, count(*) AS alerts_1h
        FROM alert_log WHERE {build_since_predicate(ALERTS, f":now - {micros(HOUR)}")}
        GROUP BY sensor_id
    ) USING (sensor_id)
    LEFT JOIN fleet_health(as_of => timestamp_micros(:now)) USING (sensor_id)
"""


def sensor_health(
    spark: SparkSession,
    folder: str,
    now: datetime | None = None,
    lookback_mins: int = health.DEFAULT_LOOKBACK_MINS,
) -> DataFrame:
    """Compute each reporting sensor's averages, reading count and alert count over the lookback."""
    tables, now = open_tables_at(spark, folder, now)
    start = now - lookback_mins * MINUTE
    readings = tables.read(READINGS, start)
    alerts = tables.read(ALERTS, start)
    return health.compute_snapshots(readings, alerts, now, lookback_mins)


def sensor_health_calls(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Process all pending health requests and register ``sensor_health()`` for later SQL queries."""
    tables, as_of = open_tables_at(spark, folder, now)
    SqlViewRegistry(spark, folder, as_of if isinstance(tables, Export) else now)
    requests = tables.read(HEALTH_REQUESTS)
    max_lookback = health.get_max_lookback(requests)
    start = as_of - max_lookback if max_lookback < as_of - EPOCH else None
    readings = tables.read(READINGS, start)
    alerts = tables.read(ALERTS, start)
    return health.compute_requested_snapshots(requests, readings, alerts, as_of)


def live_sql_dashboard(
    spark: SparkSession,
    folder: str,
    before: datetime = EXPORTED_AT,
    now: datetime = FEED_ENDS_AT,
) -> DataFrame:
    """Run the per-sensor lookups on one SQL view registry before and after ingesting the feed."""
    export = Export(spark, folder)
    store = create_temp_store(export, SENSORS, READINGS, ALERTS)
    refresh_hourly(store)
    with closing(SqlViewRegistry(spark, store.folder.location)) as registry:
        before_ingest = registry.sql(_LOOKUPS_PER_SENSOR, now=micros(before))
        ingest(store, export.read(FEED), detector=DEFAULT_DETECTOR)
        refresh_hourly(store)
        return before_ingest.union(registry.sql(_LOOKUPS_PER_SENSOR, now=micros(now)))


def recent_readings(
    spark: SparkSession, folder: str, now: datetime | None = None, minutes: int = 10
) -> DataFrame:
    """Return each sensor's latest readings in the last ``minutes``. Sensor filters are pushed down."""
    tables, now = open_tables_at(spark, folder, now)
    readings = tables.read(READINGS, now - minutes * MINUTE)
    return panels.get_recent_readings(readings, now, minutes * MINUTE)


def recent_hourly_voltage(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Return the last day's hourly mean voltages from the stored rollup, newest first.

    An export contains no rollup, so one is built from its readings first.
    """
    tables, now = open_tables_at(spark, folder, now)
    if isinstance(tables, Export):
        store = Store.temporary(spark)
        refresh_hourly(store, now - DAY, source=tables)
        tables = store.snapshot()
    return (
        tables.read(HOURLY_SUMMARY, now - DAY)
        .where(is_recent("bucket", now, DAY))
        .select("bucket", "sensor_id", "avg_voltage")
        .orderBy(F.desc("bucket"), "sensor_id")
    )


def recent_alerts(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Return all alerts from the last hour, newest first."""
    tables, now = open_tables_at(spark, folder, now)
    return panels.get_recent_alerts(tables.read(ALERTS, now - HOUR), now, HOUR)


def active_alerts(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return the most recent unresolved alerts, newest first."""
    return panels.get_active_alerts(open_tables(spark, folder).read(ALERTS), limit)


def sensor_status(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Return each registered sensor's latest reading and whether it is ok, silent or alerting."""
    tables, now = open_tables_at(spark, folder, now)
    alerts = tables.read(ALERTS, now - HOUR)
    return panels.sensor_status(
        tables.read(SENSORS), read_latest_readings(tables), alerts, now, HOUR
    )


def anomaly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts per hour, metric and severity."""
    return panels.build_anomaly_timeline(open_tables(spark, folder).read(ALERTS))


def sensor_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts per sensor and hour, including hours without readings, which the KPIs omit."""
    return kpis.count_hourly_alerts(open_tables(spark, folder).read(ALERTS))


def kpi_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hour-over-hour changes and trailing 24-hour aggregates for each KPI row."""
    return kpis.compute_trends(open_tables(spark, folder).read(KPIS))


def kpi_executive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily KPIs for each sensor type, each zone and the whole grid."""
    tables = open_tables(spark, folder)
    return kpis.build_executive_report(tables.read(KPIS), tables.read(SENSORS))


def alert_log_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return all unresolved alerts, ranked for pagination, with their location and z-score."""
    tables = open_tables(spark, folder)
    return panels.rank_unresolved_alerts(tables.read(ALERTS), tables.read(SENSORS))


def chart_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample voltage to at most four points per sensor and hour, preserving the min and max."""
    return panels.downsample(open_tables(spark, folder).read(READINGS))


def reading_sample(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """Draw a reproducible random sample of equal size from each sensor's readings."""
    readings = open_tables(spark, folder).read(READINGS)
    return sample_per_group(readings, "sensor_id", ["time", *METRICS], size)


def readings_with_zone(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write readings enriched with sensor details to ``target``, overwriting the previous extract."""
    tables = open_tables(spark, folder)
    target = target or create_scratch_folder(spark).path(ZONE_EXTRACT.name)
    extract = with_zone(
        tables.read(READINGS), tables.read(SENSORS), "location", "sensor_type"
    )
    write_extract(ZONE_EXTRACT.conform(extract), target)
    return spark.read.schema(ZONE_EXTRACT.ddl).parquet(target)

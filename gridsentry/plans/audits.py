"""Audits of the stored data's integrity, completeness and ingestion."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions.times import HOUR, format_utc
from gridsentry.jobs.refresh import HOURLY_POLICY, ZONE_POLICY, refresh_sketches
from gridsentry.operators import audits, minute_grid, sketches
from gridsentry.operators.rollups import bucket
from gridsentry.plans.clock import open_tables_at
from gridsentry.schemas import (
    ALERT_IMPORTS,
    ALERTS,
    KPIS,
    READINGS,
    REGISTRATIONS,
    REPORTING_SKETCHES,
    SENSORS,
)
from gridsentry.sources.exports import Export, open_tables
from gridsentry.sources.store import Store


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings stored more than once because of retries."""
    return audits.find_duplicate_readings(open_tables(spark, folder).read(READINGS))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the registry, alert and KPI keys that appending the incoming rows would duplicate."""
    tables = open_tables(spark, folder)
    sensor_hours = tables.read(READINGS).select(bucket(HOUR), "sensor_id").distinct()
    checks = [
        (SENSORS, tables.read(REGISTRATIONS), F.col("sensor_id")),
        (ALERTS, tables.read(ALERT_IMPORTS), F.col("alert_id")),
        (KPIS, sensor_hours, F.concat_ws("|", format_utc("bucket"), "sensor_id")),
    ]
    violations = (
        audits.find_key_violations(table, tables.read(table), *args)
        for table, *args in checks
    )
    return reduce(DataFrame.unionByName, violations)


def unregistered_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors referenced by readings, alerts or KPI rows but missing from the registry."""
    tables = open_tables(spark, folder)
    dfs_by_table = {table: tables.read(table) for table in (READINGS, ALERTS, KPIS)}
    return audits.find_unregistered_sensors(dfs_by_table, tables.read(SENSORS))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensor-hours with stale rollups because readings arrived after the refresh window."""
    readings = open_tables(spark, folder).read(READINGS)
    return audits.find_late_readings(
        readings, HOURLY_POLICY.start_offset, ZONE_POLICY.start_offset
    )


def ingest_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly row counts, batch counts and arrival lag."""
    return audits.compute_ingest_throughput(open_tables(spark, folder).read(READINGS))


def chunk_catalog(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """List the latest chunks of readings with their time ranges and sizes, newest first."""
    tables = open_tables(spark, folder)
    latest_chunks = tables.chunks(READINGS)[::-1][:limit]
    return audits.build_chunk_catalog(tables.read_chunks(READINGS, latest_chunks))


def sensor_minute_grid(
    spark: SparkSession,
    folder: str,
    now: datetime | None = None,
    span: timedelta = 48 * HOUR,
) -> DataFrame:
    """Resample each active sensor's voltage to one-minute intervals and forward-fill the gaps."""
    tables, now = open_tables_at(spark, folder, now)
    readings = tables.read(READINGS, now - span)
    return minute_grid.forward_fill_grid(
        tables.read(SENSORS), readings, now - span, now
    )


def reading_gaps(
    spark: SparkSession,
    folder: str,
    now: datetime | None = None,
    span: timedelta = 48 * HOUR,
) -> DataFrame:
    """Find gaps of at least twenty minutes in each active sensor's readings."""
    tables, now = open_tables_at(spark, folder, now)
    readings = tables.read(READINGS, now - span)
    return minute_grid.find_gaps(tables.read(SENSORS), readings, now - span, now)


def approx_reporting_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct reporting sensors per hour, day and week from the stored hourly sketches.

    An export contains no sketches, so they are built from its readings first.
    """
    tables = open_tables(spark, folder)
    if isinstance(tables, Export):
        store = Store.temporary(spark)
        refresh_sketches(store, source=tables)
        tables = store.snapshot()
    return sketches.estimate_reporting_sensors(tables.read(REPORTING_SKETCHES))

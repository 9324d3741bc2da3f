"""Entry points for the write path: loads, ingestion, alert imports and the monitoring cycle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.jobs.alerting import import_alerts
from gridsentry.jobs.cycle import run_cycle
from gridsentry.jobs.ingest import batch_report, ingest, replay_quarantine
from gridsentry.jobs.loading import (
    bootstrap,
    load_history,
    register_sensors,
    create_temp_store,
)
from gridsentry.jobs.refresh import last_completed_hour
from gridsentry.operators.anomaly import ALERT_DETAILS, DEFAULT_DETECTOR
from gridsentry.operators.rollups import build_load_receipt
from gridsentry.operators.validation import validate_registrations
from gridsentry.plans.clock import EXPORTED_AT, FEED_ENDS_AT
from gridsentry.schemas import (
    ALERT_IMPORTS,
    ALERTS,
    CRITICAL,
    FEED,
    HOURLY_SUMMARY,
    KPIS,
    MEASUREMENTS,
    READINGS,
    REGISTRATIONS,
    REJECTED_LINES,
    SENSORS,
    WARNING,
    ZONE_SUMMARY,
    Table,
)
from gridsentry.sources.exports import Export
from gridsentry.sources.store import Store


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load sensors and historical readings into a new store and return a per-sensor receipt."""
    export = Export(spark, folder)
    store = Store.temporary(spark)
    load_history(store, export.read(SENSORS), export.read(READINGS))
    return build_load_receipt(store.read(READINGS))


def history_bootstrap(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Bootstrap alerts, rollups and KPIs from historical data and return per-sensor counts."""
    store = Store.temporary(spark)
    bootstrap(spark, store.folder.location, now, Export(spark, folder))

    def aggregate_by(key: str, table: Table, **aggregates: Column) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return store.read(table).groupBy(key).agg(*agg_exprs)

    row_count = F.count("*")
    severity = F.col("severity")
    severity_counts = {
        f"{level}_count": F.count_if(severity == level) for level in (WARNING, CRITICAL)
    }
    kpis = aggregate_by(
        "sensor_id", KPIS, kpi_rows=row_count, kpi_alerts=F.sum("alert_count")
    )
    zones = aggregate_by(
        "grid_zone", ZONE_SUMMARY, zone_readings=F.sum("reading_count")
    )
    summary_columns = ["hourly_rows", "kpi_rows", "zone_readings", "kpi_alerts"]
    return (
        store.read(SENSORS)
        .join(
            aggregate_by("sensor_id", READINGS, stored_readings=row_count),
            "sensor_id",
            "left",
        )
        .join(aggregate_by("sensor_id", ALERTS, **severity_counts), "sensor_id", "left")
        .join(
            aggregate_by("sensor_id", HOURLY_SUMMARY, hourly_rows=row_count),
            "sensor_id",
            "left",
        )
        .join(kpis, "sensor_id", "left")
        .join(zones, "grid_zone", "left")
        .select("sensor_id", "stored_readings", *severity_counts, *summary_columns)
        .fillna(0)
    )


def registry_load(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Apply pending registrations and return the updated sensor registry."""
    export = Export(spark, folder)
    store = create_temp_store(export, SENSORS)
    register_sensors(store, export.read(REGISTRATIONS), now)
    return store.read(SENSORS)


def registry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending registration's validation outcome and invalid column, if any."""
    export = Export(spark, folder)
    validated = validate_registrations(export.read(REGISTRATIONS), export.read(SENSORS))
    return validated.select("registration_id", "sensor_id", "outcome", "bad_column")


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed and return the stored readings."""
    readings = _ingest_into_store(Export(spark, folder)).read(READINGS)
    return readings.select("line_id", "batch_id", "time", "sensor_id", *MEASUREMENTS)


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed and return the quarantined lines with their rejection reasons."""
    rejected = _ingest_into_store(Export(spark, folder)).read(REJECTED_LINES)
    return rejected.select("line_id", "batch_id", "reason", "payload")


def ingest_atomic_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest only batches with no invalid lines and return a receipt for every batch."""
    return batch_report(_ingest_into_store(Export(spark, folder), all_or_nothing=True))


def ingest_and_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed into a store seeded with historical data and return the new alerts."""
    export = Export(spark, folder)
    store = create_temp_store(export, SENSORS, READINGS, ALERTS)
    ingest(store, export.read(FEED), detector=DEFAULT_DETECTOR)
    new_alerts = store.read(ALERTS).where("line_id IS NOT NULL")
    return new_alerts.select("line_id", "detected_at", *ALERT_DETAILS)


def quarantine_replay(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Ingest the feed, register the new sensors and replay the quarantined lines.

    Returns each line's initial and final rejection reasons and, if stored, its reading and alert count.
    """
    export = Export(spark, folder)
    store = create_temp_store(export, SENSORS, READINGS, ALERTS)
    ingest(store, export.read(FEED), detector=DEFAULT_DETECTOR)
    rejected_before = store.read(REJECTED_LINES).selectExpr(
        "line_id", "batch_id", "reason AS first_reason"
    )
    register_sensors(store, export.read(REGISTRATIONS), now)
    replay_quarantine(store, detector=DEFAULT_DETECTOR)

    rejected_after = store.read(REJECTED_LINES).selectExpr(
        "line_id", "reason AS final_reason"
    )
    readings, alerts = (
        store.read(table).where("line_id IS NOT NULL") for table in (READINGS, ALERTS)
    )
    ingested = (
        readings.select("line_id", "sensor_id", "time")
        .join(
            alerts.groupBy("line_id").agg(F.count("*").alias("alert_count")),
            "line_id",
            "left",
        )
        .fillna(0, "alert_count")
    )
    return rejected_before.join(rejected_after, "line_id", "left").join(
        ingested, "line_id", "left"
    )


def alert_log_append(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Import pending alerts into the alert log and return the accepted rows as stored."""
    export = Export(spark, folder)
    store = create_temp_store(export, SENSORS, ALERTS)
    import_alerts(store, export.read(ALERT_IMPORTS), now)
    return (
        store.read(ALERTS)
        .where("import_id IS NOT NULL")
        .select("import_id", *ALERTS.columns)
    )


def monitoring_cycle(
    spark: SparkSession, folder: str, now: datetime = FEED_ENDS_AT
) -> DataFrame:
    """Run one full monitoring cycle over the feed and return the upserted KPI rows."""
    export = Export(spark, folder)
    store = create_temp_store(export, SENSORS, READINGS, ALERTS, KPIS)
    run_cycle(spark, store.folder.location, now, export.read(FEED))
    hour_range = last_completed_hour(now)
    reporting_sensors = store.read(READINGS, *hour_range).select("sensor_id").distinct()
    kpis = store.read(KPIS, *hour_range)
    return (
        kpis.where(kpis.bucket == hour_range[0])
        .join(reporting_sensors, "sensor_id")
        .select(*KPIS.columns)
    )


def _ingest_into_store(export: Export, all_or_nothing: bool = False) -> Store:
    store = create_temp_store(export, SENSORS)
    ingest(store, export.read(FEED), all_or_nothing=all_or_nothing)
    return store

"""Store setup and loading: initial load, restore from an export, and sensor registration."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions.times import HOUR, floor_timestamp
from gridsentry.jobs import refresh
from gridsentry.jobs.alerting import log_alerts, reserve_alert_ids
from gridsentry.jobs.history import rebuild_newest
from gridsentry.operators.anomaly import DEFAULT_DETECTOR, DetectorConfig, bulk_alerts
from gridsentry.operators.validation import (
    INSERTED,
    UNKNOWN_SENSOR,
    validate_registrations,
)
from gridsentry.schemas import (
    ALERTS,
    CORE_TABLES,
    READINGS,
    REJECTED_READINGS,
    REJECTED_REGISTRATIONS,
    SENSORS,
    Table,
)
from gridsentry.session import cached, run_concurrently
from gridsentry.sources.exports import Export, TableSource
from gridsentry.sources.files import materialize_to_scratch
from gridsentry.sources.store import Transaction, Store

HISTORY_LOADED = "history_loaded"


def create_tables(store: Store) -> None:
    """Create the registry, readings, alert, KPI and rollup tables if they do not exist."""
    with store.change() as txn:
        for table in CORE_TABLES:
            txn.create(table)


def bootstrap(
    spark: SparkSession,
    location: str,
    now: datetime,
    source: TableSource,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> None:
    """Build a dashboard-ready store from historical data.

    Loads the history, logs its alerts as detected at ``now``, and builds both rollups and the KPIs
    up to the end of the current hour. Safe to rerun after an interruption at any step.
    """
    store = Store(spark, location)
    load_history(store, source.read(SENSORS), source.read(READINGS), now, detector)
    refresh.refresh_hourly(store)
    run_concurrently(
        spark,
        lambda: refresh.refresh_zones(store, from_hourly=True),
        lambda: refresh.upsert_kpis(
            store, end=floor_timestamp(now, HOUR) + HOUR, from_hourly=True
        ),
    )


def load_history(
    store: Store,
    sensors: DataFrame,
    readings: DataFrame,
    scored_at: datetime | None = None,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> None:
    """Load the sensor registry and historical readings into a store. Later calls are no-ops.

    Readings from unregistered sensors are quarantined. All others are loaded, including duplicates.
    If ``scored_at`` is given, they are scored as one batch and alerts use it as ``detected_at``.
    """
    create_tables(store)
    with store.change() as txn:
        if txn.marks.get(HISTORY_LOADED):
            return
        _insert_new_sensors(txn, sensors)
        # The set of unregistered ids is usually small enough to broadcast, even if the registry is not.
        sensor_ids = readings.select("sensor_id").distinct()
        unregistered_ids = materialize_to_scratch(
            sensor_ids.join(txn.read(SENSORS), "sensor_id", "anti")
        )
        valid_df = readings.join(unregistered_ids, "sensor_id", "anti")
        rejected_df = readings.join(unregistered_ids, "sensor_id", "semi")
        rejected_df = rejected_df.withColumn("reason", F.lit(UNKNOWN_SENSOR))
        all_readings = READINGS.conform(valid_df).union(txn.read(READINGS))
        steps = [
            lambda: txn.append(READINGS, valid_df, count=readings.count()),
            lambda: txn.append(REJECTED_READINGS, rejected_df),
            lambda: rebuild_newest(txn, all_readings),
        ]
        if scored_at:
            alerts = bulk_alerts(valid_df, detector).withColumn(
                "detected_at", F.lit(scored_at)
            )
            steps.append(lambda: log_alerts(txn, alerts))
        run_concurrently(store.spark, *steps)
        txn.marks[HISTORY_LOADED] = True


def restore(store: Store, source: TableSource, tables: Iterable[Table]) -> None:
    """Overwrite the given tables with their copies in ``source``, as is and without validation."""
    source_dfs = {table: source.read(table) for table in tables}
    restore_hooks = {ALERTS: reserve_alert_ids, READINGS: rebuild_newest}
    with store.change() as txn:
        run_concurrently(
            store.spark,
            *(
                partial(
                    txn.replace, table, df, count=df.count() if table is READINGS else 0
                )
                for table, df in source_dfs.items()
            ),
            *(
                partial(restore_hooks[table], txn, source_dfs[table])
                for table in source_dfs.keys() & restore_hooks
            ),
        )


def create_temp_store(export: Export, *tables: Table) -> Store:
    """Create a temporary store from the given tables of an export, for trying out jobs."""
    store = Store.temporary(export.spark)
    restore(store, export, tables)
    return store


def register_sensors(store: Store, registrations: DataFrame, now: datetime) -> None:
    """Add new sensors to the registry and quarantine invalid registrations.

    Existing sensors are never overwritten. New sensors default to active and installed at ``now``.
    """
    with store.change() as txn:
        with cached(
            validate_registrations(registrations, txn.read(SENSORS))
        ) as validated_df:
            txn.upsert(
                REJECTED_REGISTRATIONS, validated_df.where("bad_column IS NOT NULL")
            )
            new_sensors = (
                validated_df.where(F.col("outcome") == INSERTED)
                .withColumn("installed_at", F.coalesce("installed_at", F.lit(now)))
                .fillna(True, "is_active")
            )
            _insert_new_sensors(txn, new_sensors)


def _insert_new_sensors(txn: Transaction, sensors: DataFrame) -> None:
    def insert_if_absent(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(
            incoming_df.join(existing_df, "sensor_id", "anti")
        )

    txn.merge(SENSORS, sensors, insert_if_absent)

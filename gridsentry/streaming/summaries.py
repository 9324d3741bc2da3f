"""Incrementally updated summaries that handle out-of-order and arbitrarily late readings.

A streaming aggregation without a watermark would keep every historical bucket in state. Instead,
each micro-batch is aggregated and merged into the stored totals of only the affected chunks.
Maintain a table with either a stream or the batch refresh, not both: a refresh would include
readings that the stream has yet to add, double-counting them.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridsentry.functions.times import DAY, HOUR, MINUTE
from gridsentry.operators import rollups
from gridsentry.operators.panels import get_latest_readings_with_traffic
from gridsentry.schemas import (
    AVERAGED_MEASUREMENTS,
    HEALTH_PRECISION,
    HOURLY_SUMMARY,
    KPI_TOTALS,
    KPIS,
    LATEST_READINGS,
    MEASUREMENTS,
    SENSOR_DAY_TOTALS,
    SENSORS,
    SLIDING_HEALTH,
    ZONE_SUMMARY,
    Table,
)
from gridsentry.sources.commits import Part
from gridsentry.sources.store import Transaction, Store
from gridsentry.streaming.runner import follow


def start_hourly_summary_stream(
    store: Store, readings: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Incrementally update the hourly rollup per sensor."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        _merge_totals(txn, HOURLY_SUMMARY, _aggregate_by_sensor(batch, HOUR))

    return follow(
        store,
        HOURLY_SUMMARY.name,
        _select_measurement_columns(readings),
        process_batch,
        interval,
    )


def start_zone_summary_stream(
    store: Store, readings: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Incrementally update the daily rollup per zone.

    Totals are stored per sensor and day so that the sensor count is exact.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        updated_parts = _merge_totals(
            txn, SENSOR_DAY_TOTALS, _aggregate_by_sensor(batch, DAY)
        )
        daily_totals = txn.read_parts(SENSOR_DAY_TOTALS, updated_parts)
        txn.upsert(
            ZONE_SUMMARY, rollups.summarize_zones(daily_totals, txn.read(SENSORS))
        )

    return follow(
        store,
        ZONE_SUMMARY.name,
        _select_measurement_columns(readings),
        process_batch,
        interval,
    )


def start_kpi_stream(
    store: Store,
    readings: DataFrame,
    alerts: DataFrame,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update the hourly KPIs from the reading and alert streams.

    Alerts that arrive before their hour's first reading are held in the stored totals.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        hour = rollups.bucket(HOUR)
        alert_count = F.count("alert_id")
        batch_totals = rollups.totals(batch, hour, "sensor_id", alert_count=alert_count)
        hourly_totals = txn.read_parts(
            KPI_TOTALS, _merge_totals(txn, KPI_TOTALS, batch_totals)
        )
        kpis = rollups.with_means(hourly_totals.where("reading_count > 0")).fillna(
            0, "alert_count"
        )
        txn.upsert(KPIS, kpis)

    events = _select_measurement_columns(readings).unionByName(
        alerts.selectExpr("alert_id", "sensor_id", "detected_at AS time"),
        allowMissingColumns=True,
    )
    return follow(store, KPIS.name, events, process_batch, interval)


def start_sliding_health_stream(
    store: Store,
    readings: DataFrame,
    interval: timedelta | None = None,
    window_duration: timedelta = HOUR,
    slide_duration: timedelta = 15 * MINUTE,
) -> StreamingQuery:
    """Incrementally update each sensor's health averages over sliding windows."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        window_totals = rollups.compute_sliding_totals(
            batch, window_duration, slide_duration
        )
        _merge_totals(txn, SLIDING_HEALTH, window_totals, HEALTH_PRECISION)

    return follow(
        store,
        SLIDING_HEALTH.name,
        _select_measurement_columns(readings),
        process_batch,
        interval,
    )


def start_latest_readings_stream(
    store: Store, readings: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert each sensor's latest reading; a late row never replaces a newer one.

    State is one row per sensor and does not grow with history, so Spark's state store holds it.
    """

    def process_batch(txn: Transaction, updates: DataFrame) -> None:
        txn.upsert(LATEST_READINGS, updates)

    latest = get_latest_readings_with_traffic(readings)
    return follow(
        store,
        LATEST_READINGS.name,
        latest,
        process_batch,
        interval,
        output_mode="update",
    )


def _select_measurement_columns(readings: DataFrame) -> DataFrame:
    """Prune columns explicitly, since Spark cannot infer which ones a micro-batch will need."""
    return readings.select("time", "sensor_id", *AVERAGED_MEASUREMENTS)


def _aggregate_by_sensor(readings: DataFrame, bucket_width: timedelta) -> DataFrame:
    return rollups.totals(readings, rollups.bucket(bucket_width), "sensor_id")


def _merge_totals(
    txn: Transaction,
    table: Table,
    totals: DataFrame,
    precision: Mapping[str, str] = MEASUREMENTS,
) -> set[Part]:
    def combine_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return rollups.with_means(
            rollups.merge_totals(table.key, existing, incoming), precision
        )

    return txn.merge(table, rollups.with_means(totals, precision), combine_totals)

"""Voltage, load and energy reports, including faults that the anomaly detector misses."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridsentry.functions.times import HOUR
from gridsentry.operators import minute_grid, power, sketches, smoothing, voltage_runs
from gridsentry.plans.clock import open_tables_at
from gridsentry.schemas import EXPECTED_SIGNAL, READINGS, SENSORS
from gridsentry.sources.exports import open_tables
from gridsentry.sources.store import Store


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of constant voltage, during which the detector raises no alerts on any metric."""
    return voltage_runs.find_stuck_runs(open_tables(spark, folder).read(READINGS))


def voltage_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Find sags and swells that deviate from the nominal voltage by more than 10%."""
    return voltage_runs.find_excursions(open_tables(spark, folder).read(READINGS))


def smoothed_voltage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the EWMA of each sensor's voltage with a 10-minute half-life."""
    return smoothing.compute_ewma(open_tables(spark, folder).read(READINGS))


def signal_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute residuals against the nominal curves per sensor and day."""
    return power.compute_nominal_residuals(open_tables(spark, folder).read(READINGS))


def zone_peer_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensor-hours whose average voltage deviates from the zone median."""
    return power.find_peer_deviations(*_load_readings_and_sensors(spark, folder))


def power_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of values within the nominal range per measurement, zone and day."""
    return power.compute_daily_quality(*_load_readings_and_sensors(spark, folder))


def zone_energy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the measured energy per zone and day."""
    return power.compute_daily_energy(*_load_readings_and_sensors(spark, folder))


def zone_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Find each zone's daily 15-minute peak load and the sensor that contributed most to it."""
    return power.compute_peak_load(*_load_readings_and_sensors(spark, folder))


def approx_metric_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each metric per zone and day."""
    return sketches.compute_metric_percentiles(
        *_load_readings_and_sensors(spark, folder)
    )


def expected_signal(
    spark: SparkSession,
    folder: str,
    now: datetime | None = None,
    span: timedelta = 48 * HOUR,
    test_sensor: str = "HUB-0001",
) -> DataFrame:
    """Store per-minute nominal curves for every active sensor, for use as chart baselines."""
    tables, now = open_tables_at(spark, folder, now)
    sensors = tables.read(SENSORS)
    store = Store.temporary(spark)
    curves = minute_grid.generate_expected_signal(sensors, now - span, now, test_sensor)
    store.replace(EXPECTED_SIGNAL, curves)
    return store.read(EXPECTED_SIGNAL)


def _load_readings_and_sensors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, folder)
    return tables.read(READINGS), tables.read(SENSORS)

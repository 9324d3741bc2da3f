"""Triage reports that summarise the alert log for grid operators."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions.times import MINUTE
from gridsentry.operators import context, triage
from gridsentry.schemas import ALERTS, CRITICAL, READINGS, SENSORS
from gridsentry.sources.exports import TableSource, open_tables


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per episode, a burst of alerts on the same sensor and metric."""
    return triage.find_episodes(open_tables(spark, folder).read(ALERTS))


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each critical alert to an incident, linking alerts by sensor and by zone."""
    tables = open_tables(spark, folder)
    return triage.assign_incidents(_read_critical_alerts(tables), tables.read(SENSORS))


def zone_alert_storms(spark: SparkSession, folder: str) -> DataFrame:
    """Find time windows in which enough of a zone's sensors alerted to suggest a grid fault."""
    tables = open_tables(spark, folder)
    return triage.find_zone_storms(tables.read(ALERTS), tables.read(SENSORS))


def alert_context(
    spark: SparkSession, folder: str, reach: timedelta = 10 * MINUTE
) -> DataFrame:
    """Summarise the sensor's readings within ``reach`` before and after each critical alert."""
    tables = open_tables(spark, folder)
    return context.build_alert_context(
        _read_critical_alerts(tables), tables.read(READINGS), reach
    )


def noisiest_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's top five sensors by alerts per reading, as a maintenance shortlist."""
    tables = open_tables(spark, folder)
    return triage.find_noisiest_sensors(
        tables.read(SENSORS), tables.read(READINGS), tables.read(ALERTS)
    )


def _read_critical_alerts(tables: TableSource) -> DataFrame:
    return tables.read(ALERTS).where(F.col("severity") == CRITICAL)

"""Anomaly detection over stored history, and reports for tuning the detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridsentry.functions.times import HOUR
from gridsentry.jobs.alerting import log_alerts
from gridsentry.operators import anomaly, tuning
from gridsentry.operators.anomaly import ALERT_DETAILS, DEFAULT_DETECTOR, DetectorConfig
from gridsentry.schemas import ALERTS, INSPECTIONS, READINGS
from gridsentry.sources.exports import open_tables
from gridsentry.sources.store import Store


def anomaly_alerts(
    spark: SparkSession, folder: str, detector: DetectorConfig = DEFAULT_DETECTOR
) -> DataFrame:
    """Replay history in event time and log outliers from the trailing baseline (default: one hour)."""
    alerts = anomaly.replayed_alerts(
        open_tables(spark, folder).read(READINGS), detector
    )
    return _write_and_read_alerts(alerts).select("detected_at", *ALERT_DETAILS)


def slow_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay history with a six-hour baseline to catch drift that a one-hour baseline misses."""
    alerts = anomaly_alerts(spark, folder, DetectorConfig(lookback=6 * HOUR))
    return alerts.withColumnsRenamed({"mean_1h": "mean_6h", "stddev_1h": "stddev_6h"})


def anomaly_alerts_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the alerts raised on arrival, using only the data stored as of each batch."""
    alerts = anomaly.arrival_alerts(open_tables(spark, folder).read(READINGS))
    return _write_and_read_alerts(alerts).select(
        "batch_id", "detected_at", "time", *ALERT_DETAILS
    )


def bulk_load_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Log alerts for history loaded as one batch, where baselines also include later readings."""
    alerts = anomaly.bulk_alerts(open_tables(spark, folder).read(READINGS))
    return _write_and_read_alerts(alerts).select("time", *ALERT_DETAILS)


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing one-hour means and standard deviations per reading time, for control bands."""
    readings = open_tables(spark, folder).read(READINGS)
    return anomaly.compute_baseline_statistics(anomaly.trailing_baselines(readings))


def bulk_load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control bands for bulk-load alerts over the preceding hour and all later readings."""
    readings = open_tables(spark, folder).read(READINGS)
    return anomaly.compute_baseline_statistics(
        anomaly.compute_open_ended_baselines(readings)
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the readings and sensors that alternative lookbacks and thresholds would flag."""
    return tuning.sweep_thresholds(open_tables(spark, folder).read(READINGS))


def detector_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the detector's alert rate over inspected periods, grouped by inspection finding."""
    tables = open_tables(spark, folder)
    return tuning.build_scorecard(tables.read(READINGS), tables.read(INSPECTIONS))


def _write_and_read_alerts(alerts: DataFrame) -> DataFrame:
    store = Store.temporary(alerts.sparkSession)
    with store.change() as transaction:
        log_alerts(transaction, alerts)
    return store.read(ALERTS)

"""Unit tests for the anomaly detection rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridsentry.functions import moments
from gridsentry.functions.exact import exact_mean
from gridsentry.functions.times import MINUTE
from gridsentry.operators import anomaly
from gridsentry.operators.anomaly import DetectorConfig
from gridsentry.operators.minute_grid import generate_expected_signal
from gridsentry.schemas import READINGS, SENSORS
from tests.compare import assert_rows_equal
from tests.rows import at, make_df, reading, sensor


def make_readings_with_outlier(
    count: int, sensor_id: str, **outlier_fields
) -> list[dict]:
    """Build ``count`` constant readings one minute apart, followed by an outlier."""
    rows = [reading(at(minute), sensor_id=sensor_id) for minute in range(count)]
    return [
        *rows,
        reading(**{"time": at(count), "sensor_id": sensor_id, **outlier_fields}),
    ]


def select_alert_severities(alerts):
    return alerts.select("sensor_id", "metric", "severity")


def test_outlier_is_included_in_baseline_and_needs_enough_samples_to_alert(spark):
    rows = [
        row
        for n in (0, 4, 5, 9, 10)
        for row in make_readings_with_outlier(n, f"{n}", voltage=999)
    ]
    alerts = anomaly.replayed_alerts(make_df(spark, READINGS, rows)).select(
        "sensor_id", "severity"
    )
    assert_rows_equal(alerts, [("5", "warning"), ("9", "warning"), ("10", "critical")])


def test_constant_voltage_suppresses_alerts_for_all_metrics(spark):
    rows = make_readings_with_outlier(20, "flat", temperature=99)
    rows += make_readings_with_outlier(20, "alive", temperature=99, voltage=230.001)
    expected = [("alive", "voltage", "critical"), ("alive", "temperature", "critical")]
    assert_rows_equal(
        select_alert_severities(
            anomaly.replayed_alerts(make_df(spark, READINGS, rows))
        ),
        expected,
    )


def test_sigma_thresholds_are_exclusive(spark):
    # Offsets of +k and -k plus 2k^2 - 1 zeros have a sample standard deviation of exactly 1.
    rows = [
        reading(voltage=65535.1 + offset / 10, sensor_id=f"{k}")
        for k in (2, 3)
        for offset in (k, -k, *[0] * (2 * k * k - 1))
    ]
    alerts = anomaly.replayed_alerts(make_df(spark, READINGS, rows))
    expected = [("3", "warning", Decimal("65535.100"), Decimal("0.100"))] * 2
    assert_rows_equal(
        alerts.select("sensor_id", "severity", "mean_1h", "stddev_1h"), expected
    )


@pytest.mark.parametrize(
    "score", [anomaly.replayed_alerts, anomaly.arrival_alerts, anomaly.bulk_alerts]
)
def test_baseline_excludes_reading_exactly_one_hour_old(spark, score):
    rows = make_readings_with_outlier(5, "gone", time=at(60), voltage=999)
    rows += make_readings_with_outlier(5, "kept", time=at(60, -1), voltage=999)
    assert_rows_equal(
        select_alert_severities(score(make_df(spark, READINGS, rows))),
        [("kept", "voltage", "warning")],
    )


def test_baseline_includes_later_readings_only_if_already_received(spark):
    rows = make_readings_with_outlier(5, "same batch", time=at(-1), voltage=999)
    rows += make_readings_with_outlier(
        5, "earlier batch", time=at(-1), voltage=999, batch_id=0
    )
    readings = make_df(spark, READINGS, rows)
    assert anomaly.replayed_alerts(readings).isEmpty()
    assert_rows_equal(
        anomaly.arrival_alerts(readings).select("sensor_id"), [("same batch",)]
    )
    assert anomaly.bulk_alerts(readings).count() == 2


def test_spikes_injected_into_expected_signal_raise_critical_alerts(spark):
    sensors = make_df(spark, SENSORS, [sensor("plain"), sensor("test")])
    signals = generate_expected_signal(sensors, at(-120), at(24 * 60), "test")
    alerts = anomaly.replayed_alerts(signals.withColumnRenamed("grid_time", "time"))
    control_alerts, spiked_alerts = (
        alerts.where(f"sensor_id = '{name}' AND severity = 'critical'").select(
            "time", "metric"
        )
        for name in ("plain", "test")
    )
    spikes = [(at(60 * hour), "voltage") for hour in (4, 12, 20)]
    spikes += [(at(minute), "temperature") for minute in (0, 1, 720, 721, 1440)]
    # Subtract the control: even without spikes, a noise-free signal alerts after a plateau.
    assert_rows_equal(spiked_alerts.subtract(control_alerts), spikes)


def test_lookback_thresholds_and_metrics_are_configurable(spark):
    rows = make_readings_with_outlier(30, "a", voltage=999, current=99, temperature=99)
    config = DetectorConfig(
        4 * MINUTE, warning_sigmas=1.25, critical_sigmas=1.5, metrics=("current",)
    )
    alerts = anomaly.replayed_alerts(make_df(spark, READINGS, rows), config)
    assert_rows_equal(
        alerts.select("metric", "severity", "mean_1h"), [("current", "warning", 36)]
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"lookback": 0 * MINUTE},
        {"warning_sigmas": 4},
        {"metrics": ()},
        {"metrics": ("frequency",)},
    ],
)
def test_invalid_config_raises_value_error(settings):
    with pytest.raises(ValueError):
        DetectorConfig(**settings)


def test_moment_sums_handle_trillions_of_readings_without_overflow_or_precision_loss(
    spark,
):
    value_counts = spark.createDataFrame(
        [(229_999, 10**12), (230_001, 10**12)], "x long, copies long"
    )
    terms = moments.moment_terms(["x"])
    sums = value_counts.agg(
        *(F.sum(term * F.col("copies")).alias(name) for name, term in terms.items())
    )
    scored = sums.withColumn(
        "x", F.explode(F.lit([230_002, 230_003, 99_999_999]))
    ).select(
        "x",
        (moments.may_exceed_sigmas("x", 2) & moments.exceeds_sigmas("x", 2)).alias(
            "is_beyond"
        ),
        moments.stddev("x").alias("stddev"),
        moments.rounded_stddev("x").alias("thousandths"),
    )
    expected = [
        (230_002, False, 0.001, 1),
        (230_003, True, 0.001, 1),
        (99_999_999, True, 0.001, 1),
    ]
    assert_rows_equal(scored, expected)


def test_stddev_rounds_half_up_to_thousandths(spark):
    # Three equal values and one that differs by d have a sample standard deviation of d / 2.
    values = spark.createDataFrame([(-99_999_000,)] * 3 + [(-99_999_003,)], "x long")
    terms = moments.moment_terms(["x"])
    sums = values.agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    rounded = sums.select(moments.rounded_mean("x"), moments.rounded_stddev("x"))
    assert tuple(rounded.first()) == (-99_999_001, 2)


def test_exact_mean_rounds_half_away_from_zero_without_double_rounding(spark):
    values = {
        "up": [1, 2],
        "down": [-1, -2],
        "once": [10_000] + [0] * 20_000,
        "none": [None],
    }
    df = spark.createDataFrame(
        values.items(), "name string, thousandths array<int>"
    ).selectExpr("name", "explode(thousandths) AS x")
    mean = exact_mean(F.expr("CAST(x * 0.001 AS decimal(8,3))"), "decimal(8,3)").alias(
        "mean"
    )
    expected = [
        ("up", Decimal("0.002")),
        ("down", Decimal("-0.002")),
        ("once", 0),
        ("none", None),
    ]
    assert_rows_equal(df.groupBy("name").agg(mean), expected)

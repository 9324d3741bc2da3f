"""Test models and estimates against brute-force references or for accuracy on holdout data."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsentry.functions.times import DAY, HOUR, SECOND, floor_timestamp
from gridsentry.models import faults, load_profiles
from gridsentry.models.change_points import voltage_change_points
from gridsentry.models.correlation import correlated_sensors
from gridsentry.models.covariance import thermal_fits
from gridsentry.models.load_forecast import forecast_day
from gridsentry.models.power_factor import impute_power_factor
from gridsentry.operators import sketches
from gridsentry.operators.sampling import sample_per_group
from gridsentry.operators.smoothing import compute_ewma
from gridsentry.plans import dashboard, learning_sql, power, triage
from gridsentry.schemas import ALERTS, INSPECTIONS, METRICS, READINGS, SENSORS
from gridsentry.sources.exports import Export
from tests import brute_force
from tests.brute_force import SENSOR_KEY, group_by
from tests.compare import assert_rows_equal, run_sql
from tests.rows import (
    NOON,
    NOW,
    at,
    collect_dicts,
    make_df,
    read_export,
    reading,
    sensor,
)

MIDNIGHT = floor_timestamp(NOW, DAY)


@pytest.mark.parametrize(
    ("run", "slow"),
    [
        (power.smoothed_voltage, brute_force.smoothed_voltage),
    ],
)
def test_query_matches_brute_force(spark, export, run, slow):
    expected = list(slow(read_export(export, READINGS)))
    assert expected
    assert_rows_equal(run(spark, export), expected)


def test_incidents_match_brute_force(spark, export):
    expected = brute_force.group_alerts_into_incidents(
        read_export(export, ALERTS), read_export(export, SENSORS)
    )
    assert_rows_equal(triage.alert_incidents(spark, export), expected)


def test_ewma_stays_accurate_across_thousands_of_half_lives(spark, awkward_export):
    expected = brute_force.smoothed_voltage(read_export(awkward_export, READINGS), 5)
    readings = Export(spark, awkward_export).read(READINGS)
    assert_rows_equal(compute_ewma(readings, half_life=5 * SECOND), expected)


def test_change_points_break_gain_ties_by_earliest_hour(spark):
    voltages = [230] * 6 + [250] * 6 + [230] * 6
    readings = make_df(
        spark, READINGS, [reading(at(60 * n), v) for n, v in enumerate(voltages)]
    )
    actual = voltage_change_points(readings).select("bucket", "depth")
    assert_rows_equal(actual, [(at(6 * 60), 1), (at(12 * 60), 2)])


def test_perfect_thermal_fit_has_zero_error(spark):
    rows = [
        reading(current=c, temperature=3 * c - 9000) for c in (0.01, 1777.77, 5999.99)
    ]
    assert_rows_equal(
        thermal_fits(make_df(spark, READINGS, rows)), [("a", 3, 3.0, -9000.0, 0.0, 1.0)]
    )


def test_correlated_pairs_are_independent_of_block_size(spark, awkward_export):
    export = Export(spark, awkward_export)
    pairs = correlated_sensors(
        export.read(READINGS), export.read(SENSORS), block_size=2
    )
    assert_rows_equal(pairs, run_sql(awkward_export, learning_sql.CORRELATED_PAIRS))


def test_correlation_excludes_pairs_with_zero_variance_in_overlapping_hours(spark):
    rows = []
    for sign, sensor_id in ((1, "a"), (-1, "b")):
        rows += [
            reading(at(60 * hour), 65535.017, sensor_id=sensor_id)
            for hour in range(-20, 21)
        ]
        rows += [
            reading(at(60 * sign * h), 230 + h % 7, sensor_id=sensor_id)
            for h in range(21, 90)
        ]
    sensors = make_df(spark, SENSORS, [sensor("a"), sensor("b")])
    assert correlated_sensors(
        make_df(spark, READINGS, rows), sensors, min_correlation=-1
    ).isEmpty()


def test_approx_percentiles_are_observed_values_within_rank_error(spark, export):
    zone_by_sensor = {
        row["sensor_id"]: row["grid_zone"] for row in read_export(export, SENSORS)
    }
    registered_readings = (
        row
        for row in read_export(export, READINGS)
        if SENSOR_KEY(row) in zone_by_sensor
    )
    by_day_and_zone = group_by(
        registered_readings,
        lambda row: (
            floor_timestamp(row["time"], DAY),
            zone_by_sensor[SENSOR_KEY(row)],
        ),
    )
    estimates = collect_dicts(power.approx_metric_percentiles(spark, export))
    assert len(estimates) == len(by_day_and_zone) * len(METRICS)
    for row in estimates:
        values = np.array(
            [r[row["metric"]] for r in by_day_and_zone[row["bucket"], row["grid_zone"]]]
        )
        assert row["reading_count"] == len(values)
        for name, quantile in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert row[name] in values
            assert np.mean(values < row[name]) <= quantile + 0.002
            assert np.mean(values <= row[name]) >= quantile - 0.002


def test_large_group_percentiles_stay_within_rank_error(spark):
    metric_exprs = [
        f"CAST(id / 1000 AS decimal(8,3)) AS {metric}" for metric in METRICS
    ]
    readings = (
        spark.range(200_000)
        .repartition(16)
        .selectExpr("'a' AS sensor_id", *metric_exprs)
    )
    readings = readings.withColumn("time", F.lit(NOON))
    sensors = make_df(spark, SENSORS, [sensor("a")])
    for row in collect_dicts(sketches.compute_metric_percentiles(readings, sensors)):
        ranks = [float(row[name]) / 200 for name in sketches.PERCENTILES]
        assert ranks == pytest.approx(list(sketches.PERCENTILES.values()), abs=0.0005)


def test_approx_distinct_count_is_accurate_and_invariant_to_duplicates_and_partitioning(
    spark,
):
    readings = spark.range(20_000, numPartitions=1).selectExpr(
        "string(id) AS sensor_id"
    )
    readings = readings.withColumn("time", F.lit(NOON))
    estimate, estimate_with_duplicates = (
        collect_dicts(
            sketches.estimate_reporting_sensors(
                sketches.build_hourly_sensor_sketches(df)
            )
        )[0]["sensors_7d"]
        for df in (readings, readings.union(readings).repartition(40))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(20_000, rel=0.03)


def test_stratified_sample_is_a_capped_weighted_subset_per_sensor(spark, export):
    get_values = itemgetter("sensor_id", "time", *METRICS)
    samples_by_sensor = group_by(
        collect_dicts(dashboard.reading_sample(spark, export)), SENSOR_KEY
    )
    for sensor_id, rows in group_by(read_export(export, READINGS), SENSOR_KEY).items():
        sample = samples_by_sensor[sensor_id]
        assert len(sample) == min(len(rows), 100)
        assert Counter(map(get_values, sample)) <= Counter(map(get_values, rows))
        assert {(r["population"], r["weight"]) for r in sample} == {
            (len(rows), len(rows) / len(sample))
        }


def test_duplicates_are_sampled_proportionally_regardless_of_partitioning(spark):
    df = spark.range(40_000).selectExpr(
        "id % 200 AS key", "if(id < 12000, -1, id) AS value"
    )
    sample = sample_per_group(df, "key", ["value"], 20).toArrow()
    assert np.mean(sample["value"].to_numpy() == -1) == pytest.approx(0.3, abs=0.025)
    assert_rows_equal(sample, sample_per_group(df.repartition(5), "key", ["value"], 20))


@pytest.mark.parametrize("shapes", [1, 3, 6])
def test_clusters_do_not_collapse_when_sensors_share_a_peak_hour(spark, shapes):
    rows = [
        reading(
            at(60 * hour),
            sensor_id=f"{peak}/{scale}",
            current=scale * (1 if hour else peak),
        )
        for peak in range(2, 2 + shapes)
        for scale in (1, 7)
        for hour in range(24)
    ]
    clusters = collect_dicts(
        load_profiles.cluster_profiles(make_df(spark, READINGS, rows))
    )
    assert len({row["cluster_id"] for row in clusters}) == min(shapes, 4)


def test_forecast_does_not_leak_future_data(spark):
    history = [
        reading(NOON - n * HOUR, current=n % 24) for n in range(1, 49) if n % 24 != 20
    ]
    short_history = [reading(NOON - n * HOUR, sensor_id="short") for n in range(-5, 24)]
    readings = make_df(
        spark, READINGS, [*history, *short_history, reading(NOON, current=999)]
    )
    baseline = statistics.mean(row["current"] for row in history)
    expected = [
        ("a", at(60 * n), -n % 24, None if n else 999, baseline) for n in range(24)
    ]
    assert_rows_equal(forecast_day(readings, NOON), expected)


@pytest.mark.parametrize("known", [None, "sag"])
def test_fault_classifier_handles_zero_or_one_training_label(spark, known):
    period = {"sensor_id": "a", "ends_at": at(60)}
    inspections = [
        {"inspection_id": 1, "starts_at": at(-60), "finding": known, **period},
        {"inspection_id": 2, "starts_at": NOON, "finding": "swell", **period},
    ]
    predictions = faults.classify_faults(
        make_df(spark, INSPECTIONS, inspections),
        make_df(spark, READINGS, [reading()]),
        NOON,
    )
    assert_rows_equal(predictions, [(2, "swell", 1, known)])


@pytest.mark.parametrize("reported", [None, -5, 0.9])
def test_power_factor_is_imputed_without_usable_training_data(spark, reported):
    training_df = make_df(spark, READINGS, [reading(current=0, power_factor=reported)])
    readings = make_df(
        spark, READINGS, [reading(current=99999), reading(sensor_id="new")]
    )
    imputed_df = impute_power_factor(training_df, readings)
    assert imputed_df.where("estimated_power_factor BETWEEN 0 AND 1").count() == 2

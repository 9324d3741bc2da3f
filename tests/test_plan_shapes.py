"""Test the physical plan properties that the Spark jobs need in order to scale."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from gridsentry.functions.times import HOUR
from gridsentry.operators import anomaly, rollups
from gridsentry.operators.validation import validate_lines
from gridsentry.plans import audits, dashboard, detection, power, triage
from gridsentry.schemas import FEED, READINGS, SENSORS
from gridsentry.sources.exports import Export


@pytest.fixture
def explain(configure, capsys) -> Callable[[DataFrame], str]:
    """Disable automatic broadcast joins and return a function that captures a physical plan."""

    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return get_physical_plan


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "run",
    [
        audits.sensor_minute_grid,
        audits.unregistered_sensors,
        dashboard.sensor_health_calls,
        dashboard.sensor_status,
        detection.threshold_sweep,
        power.zone_energy_daily,
        power.approx_metric_percentiles,
        triage.alert_context,
        triage.zone_alert_storms,
    ],
)
def test_plan_has_no_cartesian_product_broadcast_or_single_partition(
    spark, small_export, explain, run
):
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition", explain(run(spark, small_export))
    )


@pytest.mark.parametrize("score", [anomaly.replayed_alerts, anomaly.bulk_alerts])
def test_batch_scoring_uses_one_scan_one_shuffle_and_no_python_udfs(
    spark, small_export, explain, score
):
    plan = explain(score(Export(spark, small_export).read(READINGS)))
    assert [
        steps(plan).count(operator) for operator in ("Scan", "Exchange", "Sort")
    ] == [1, 1, 1]
    assert not re.search("Python|Arrow|power_factor", plan)


@pytest.mark.parametrize(
    "run", [power.stuck_sensors, power.voltage_excursions, power.smoothed_voltage]
)
def test_window_operations_share_one_shuffle(spark, small_export, explain, run):
    assert steps(explain(run(spark, small_export))).count("Exchange") == 1


def test_skew_handling_pushes_down_hot_key_filter(
    spark, awkward_export, explain, thin_slices
):
    assert re.search(
        r"PushedFilters: \[In\(sensor_id, \[[^]]*HUB-0001",
        explain(detection.rolling_stats(spark, awkward_export)),
    )


def test_lookup_pushes_down_filters_and_limits_before_shuffle(
    spark, small_export, explain
):
    plan = explain(
        dashboard.recent_readings(spark, small_export).where("sensor_id = 'a'")
    )
    assert "GreaterThan(time" in plan and "EqualTo(sensor_id,a)" in plan
    assert steps(plan).index("WindowGroupLimit") < steps(plan).index("Exchange")


@pytest.mark.parametrize("run", [dashboard.reading_sample, triage.noisiest_sensors])
def test_top_n_per_group_limits_before_and_after_shuffle(
    spark, small_export, explain, run
):
    assert steps(explain(run(spark, small_export))).count("WindowGroupLimit") == 2


def test_active_alerts_query_avoids_global_sort(spark, small_export, explain):
    assert "TakeOrderedAndProject" in steps(
        explain(dashboard.active_alerts(spark, small_export))
    )


def test_feed_json_is_parsed_once(spark, small_export, explain):
    export = Export(spark, small_export)
    assert (
        explain(validate_lines(export.read(FEED), export.read(SENSORS))).count(
            "from_json"
        )
        == 1
    )


def test_sliding_windows_scale_partitions_with_input_and_avoid_hash_aggregation_by_window(
    spark, small_export, explain, monkeypatch
):
    readings = Export(spark, small_export).read(READINGS)
    monkeypatch.setattr(rollups, "READINGS_PER_TASK", 10)
    plan = explain(rollups.compute_sliding_totals(readings, HOUR, HOUR / 4))
    assert re.search(
        rf"hashpartitioning\(sensor_id#\d+, {readings.count() // 10}\)", plan
    )
    assert not re.search(r"Keys .*window_start", plan)

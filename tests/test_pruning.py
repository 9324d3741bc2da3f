"""Test that queries over a small part of the history prune their input before expensive steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType
from unittest import mock

import pytest

from gridsentry.functions.times import MINUTE
from gridsentry.jobs import refresh
from gridsentry.models import faults
from gridsentry.operators import context, sampling, tuning
from gridsentry.schemas import ALERTS, INSPECTIONS, READINGS
from tests.rows import alert, at, make_df, reading

INSPECTION = {
    "inspection_id": 1,
    "sensor_id": "a",
    "starts_at": at(600),
    "ends_at": at(630),
}


@pytest.fixture(scope="module")
def readings(spark):
    """Return one day of per-minute readings for two sensors."""
    rows = [
        reading(at(minute), sensor_id=sensor_id)
        for sensor_id in "ab"
        for minute in range(1440)
    ]
    return make_df(spark, READINGS, rows)


@contextmanager
def passing(rows: int, module: ModuleType, step: str) -> Iterator[None]:
    """Assert that the last call to `step` in the block receives between 1 and `rows` input rows."""
    with mock.patch.object(module, step, wraps=getattr(module, step)) as spy:
        yield
    assert 0 < spy.call_args.args[0].count() <= rows


def test_alert_context_sorts_only_time_buckets_near_alerts(spark, readings):
    with passing(34, context, "running_totals"):
        context.build_alert_context(
            make_df(spark, ALERTS, [alert(1, at(605))]), readings, 10 * MINUTE
        )


def test_scorecard_scores_only_inspected_hours_and_lookback(spark, readings):
    with passing(120, tuning, "trailing_baselines"):
        tuning.build_scorecard(
            readings, make_df(spark, INSPECTIONS, [INSPECTION | {"finding": "sag"}])
        )


def test_feature_extraction_uses_only_inspected_and_surrounding_hours(spark, readings):
    with passing(300, faults, "period_sums"):
        faults.extract_period_features(
            make_df(spark, INSPECTIONS, [INSPECTION]), readings
        )


def test_sampling_ranks_only_rows_in_selected_buckets(readings):
    with passing(2880 // 10, sampling, "_draw"):
        sampling.sample_per_group(readings, "sensor_id", ["time"], 10)


def test_repair_recomputes_only_changed_sensor_hours(spark, store, readings):
    late_readings = make_df(spark, READINGS, [reading(at(5), received_at=at(2000))])
    store.replace(READINGS, readings.union(late_readings))
    with passing(61, refresh, "hourly_summary"):
        refresh.repair_hourly(store, at(1500))

"""Test report boundary conditions against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from gridsentry.plans import dashboard, loading, power, triage
from gridsentry.schemas import ALERTS, KPIS, READINGS, REGISTRATIONS, SENSORS
from tests.compare import assert_rows_equal
from tests.rows import alert, at, reading, sensor, write_export

MIDNIGHT, NEXT_MIDNIGHT = at(-720), at(720)


@pytest.fixture
def report(spark, tmp_path):
    """Run a report on the given tables."""
    return lambda report_fn, tables: report_fn(spark, write_export(tmp_path, tables))


def test_stuck_sensor_requires_three_timestamps_spanning_30_minutes_without_hour_gap(
    report,
):
    times = {
        "enough": [at(0), at(0), at(1), at(30)],
        "too short": [at(0), at(1), at(30, -1)],
        "too few": [at(0), at(45)],
        "bridged": [at(0), at(1), at(61, -1)],
        "broken": [at(0), at(1), at(61)],
        "unsteady": [at(0), at(15), at(30)],
    }
    rows = [reading(time, sensor_id=name) for name in times for time in times[name]]
    rows.append(reading(at(15), 231, sensor_id="unsteady"))
    rows.append(reading(sensor_id="enough", temperature=55))
    expected = [
        ("enough", at(0), at(30), 230, 5, 55),
        ("bridged", at(0), at(61, -1), 230, 3, 40),
    ]
    assert_rows_equal(report(power.stuck_sensors, {READINGS: rows}), expected)


def test_excursions_require_over_ten_percent_deviation_and_sag_takes_precedence(report):
    samples = [
        (0, 207),
        (1, 206),
        (2, 200),
        (2, 300),
        (3, 253),
        (4, 254),
        (64, 260),
        (65, 100),
    ]
    rows = [reading(at(minute), voltage) for minute, voltage in [*samples, (125, 230)]]
    expected = [
        ("a", at(1), at(2), "sag", 3, 200, at(3)),
        ("a", at(4), at(4), "swell", 1, 254, None),
        ("a", at(64), at(64), "swell", 1, 260, None),
        ("a", at(65), at(65), "sag", 1, 100, None),
    ]
    assert_rows_equal(report(power.voltage_excursions, {READINGS: rows}), expected)


def test_alert_episode_allows_gap_of_exactly_ten_minutes(report):
    rows = [
        alert(1, at(0), value=250, severity="warning"),
        alert(2, at(10), resolved=True),
        alert(3, at(10)),
        alert(4, at(20, 1)),
        alert(5, at(15), metric="current"),
    ]
    expected = [
        ("a", "voltage", at(0), at(10), 3, 2, 2, 250, 260),
        ("a", "voltage", at(20, 1), at(20, 1), 1, 1, 1, 260, 260),
        ("a", "current", at(15), at(15), 1, 1, 1, 260, 260),
    ]
    assert_rows_equal(report(triage.alert_episodes, {ALERTS: rows}), expected)


def test_alert_storm_requires_three_sensors_and_quarter_of_zone(report):
    zone_sizes = {"quarter": 12, "less": 13, "pair": 2}
    sensors = [
        sensor(f"{zone}{n}", zone)
        for zone in zone_sizes
        for n in range(zone_sizes[zone])
    ]
    events = [(0, at(0)), (1, at(6)), (1, at(7)), (2, at(10, -1)), (1, at(10))]
    alerts = [
        alert(0, time, sensor_id=f"{zone}{n}")
        for zone in zone_sizes
        for n, time in events
    ]
    storms = report(triage.zone_alert_storms, {SENSORS: sensors, ALERTS: alerts})
    assert_rows_equal(storms, [("quarter", at(0), 4, 3, 12, at(0))])


def test_energy_interval_is_capped_at_15_minutes_and_attributed_to_start_day(report):
    rows = [
        reading(at(0), 200, current=10),
        reading(at(0), 200, current=10, power_factor=0.2),
        reading(at(717), 100, current=10, power_factor=0.5),
        reading(at(723), 999, current=99),
    ]
    energy = report(power.zone_energy_daily, {SENSORS: [sensor()], READINGS: rows})
    kilowatt_hours = 1.2 * 0.25 + 0.5 * 0.1
    expected = [
        (MIDNIGHT, "north", kilowatt_hours, 0.35, 1),
        (NEXT_MIDNIGHT, "north", 0, 0, 1),
    ]
    assert_rows_equal(energy, expected)


def test_peak_load_breaks_ties_by_earliest_time_and_smallest_id(report):
    loads = [
        (0, "a", 5),
        (1, "a", 5.001),
        (14, "B", 5.001),
        (15, "a", 10.002),
        (30, "a", 1),
    ]
    rows = [
        reading(at(minute), sensor_id=name, current=amps)
        for minute, name, amps in loads
    ]
    peaks = report(power.zone_peak_load, {SENSORS: map(sensor, "aB"), READINGS: rows})
    assert_rows_equal(
        peaks, [(MIDNIGHT, "north", at(0), Decimal("10.002"), 2, "B", Decimal("7.001"))]
    )


def test_kpi_trends_use_exact_one_hour_lag_and_exclusive_24_hour_window(report):
    columns = ("bucket", "avg_voltage", "reading_count", "alert_count")
    hourly_kpis = [(at(0), 230, 1, 2), (at(60), 234, 3, None), (at(1440), 100, 0, 1)]
    rows = [dict(zip(columns, values), sensor_id="a") for values in hourly_kpis]
    expected = [
        (at(0), "a", 230, None, None, None, 1, 2, 230),
        (at(60), "a", 234, 4, None, None, 2, 2, 233),
        (at(1440), "a", 100, None, None, None, 2, 1, 234),
    ]
    assert_rows_equal(report(dashboard.kpi_trends, {KPIS: rows}), expected)


def test_first_valid_registration_of_new_id_is_inserted(report):
    cases = [
        (sensor("new", "z" * 11, sensor_type=None), "missing_value", "sensor_type"),
        (sensor("new", "z" * 11), "too_long", "grid_zone"),
        (sensor("new", "😀" * 10), "inserted", None),
        (sensor("new"), "repeated", None),
        (sensor("a"), "already_registered", None),
        (sensor("A"), "inserted", None),
        (sensor(""), "inserted", None),
    ]
    registrations = [
        row | {"registration_id": n} for n, (row, _, _) in enumerate(cases)
    ]
    outcomes = report(
        loading.registry_outcomes, {SENSORS: [sensor()], REGISTRATIONS: registrations}
    )
    assert_rows_equal(
        outcomes, [(n, row["sensor_id"], *rest) for n, (row, *rest) in enumerate(cases)]
    )

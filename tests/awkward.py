"""Generate a synthetic export with the most extreme edge cases the column types allow.

One hot sensor has a third of the readings, another sends hundreds of duplicates, and a third sends
hundreds of distinct readings with one timestamp. Batch ids are unrelated to time. Timestamps fall
on or one microsecond off every boundary, values reach the limits of their types, and ids differ
only in case, in whitespace or in characters outside Unicode's Basic Multilingual Plane.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from gridsentry import schemas
from gridsentry.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_timestamp,
    utc,
)
from tests.rows import NOW, alert, line, reading, sensor

# Small enough that the skewed groups in these tables are split as they would be at scale.
SMALL_SLICE_ROWS = "100"

HOT_SENSOR_ID = "HUB-0001"
REGULAR_SENSOR_IDS = ["", " a", "a", "A", "é", "￮", "\U0001f50c", "m1", "m2", "m3"]
REGISTERED_SENSOR_IDS = [
    HOT_SENSOR_ID,
    *REGULAR_SENSOR_IDS,
    "flood",
    "burst",
    "frozen",
    "wild",
    "lone",
    "never",
]
SENSOR_ID_POOL = [
    *REGISTERED_SENSOR_IDS,
    HOT_SENSOR_ID,
    HOT_SENSOR_ID,
    HOT_SENSOR_ID,
    "ghost",
]


def generate_edge_case_tables(seed: int = 0) -> dict[schemas.Table, list[dict]]:
    """Generate the rows of every input table."""
    rng = random.Random(seed)
    return {
        schemas.SENSORS: _generate_sensors(),
        schemas.READINGS: _generate_readings(rng),
        schemas.ALERTS: _generate_alerts(rng),
        schemas.KPIS: _generate_kpis(rng),
        schemas.FEED: _generate_feed(rng),
        schemas.REGISTRATIONS: _generate_registrations(rng),
        schemas.ALERT_IMPORTS: _generate_alert_imports(rng),
        schemas.HEALTH_REQUESTS: _generate_requests(rng),
        schemas.INSPECTIONS: _generate_inspections(rng),
    }


def _random_timestamp(
    rng: random.Random, lookback_hours: int = 6, step: timedelta = 5 * MINUTE
) -> datetime:
    aligned_time = NOW - rng.randrange(-3, lookback_hours * HOUR // step) * step
    return aligned_time + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND


def _generate_sensors() -> list[dict]:
    return [
        sensor(
            sensor_id,
            ["north", "north", ""][i % 3],
            is_active=i % 7 != 5,
            sensor_type="ab"[: i % 2],
        )
        for i, sensor_id in enumerate(REGISTERED_SENSOR_IDS)
    ]


def _generate_readings(rng: random.Random) -> list[dict]:
    def make_reading(
        sensor_id: str,
        time: datetime,
        base_voltage: float = 230,
        base_current: float = 15,
        **overrides,
    ) -> dict:
        close_time = floor_timestamp(time, HOUR) + 3 * HOUR
        arrival_times = [time] * 8 + [
            close_time,
            close_time + MICROSECOND,
            time + 4 * DAY,
            time - HOUR,
        ]
        defaults = {
            "voltage": base_voltage
            + rng.gauss(0, 1)
            + rng.choice([0] * 20 + [-30, 30]),
            "current": base_current + rng.gauss(0, 0.5),
            "temperature": 30 + base_current / 2 + rng.gauss(0, 1),
            "power_factor": rng.choice([None, 0.85, 0.98, 0.5, 0.9]),
            "frequency": rng.choice([None, 49.8, 50.2, 50.21]),
            "batch_id": rng.choice([7, rng.randrange(-5, 300), rng.randrange(2**62)]),
            "received_at": rng.choice(arrival_times),
        }
        return reading(time, sensor_id=sensor_id, **defaults | overrides)

    rows = [
        make_reading(HOT_SENSOR_ID, _random_timestamp(rng, step=30 * SECOND))
        for _ in range(1000)
    ]
    rows += [
        make_reading(HOT_SENSOR_ID, NOW - 9 * HOUR + i * 10 * SECOND, voltage=200)
        for i in range(700)
    ]
    rows += [make_reading("flood", NOW - HOUR)] * 700 + [
        make_reading("flood", _random_timestamp(rng)) for _ in range(60)
    ]
    rows += [make_reading("burst", NOW) for _ in range(600)]
    rows += [make_reading("burst", _random_timestamp(rng)) for _ in range(60)]
    rows += [
        make_reading("frozen", _random_timestamp(rng), voltage=253, current=0)
        for _ in range(40)
    ]
    rows += [
        make_reading("ghost", _random_timestamp(rng), temperature=20) for _ in range(40)
    ] + [make_reading("lone", NOW)]
    for _ in range(60):
        voltage, current = rng.choices(
            [99999.999, -99999.999, 0, -0.001, 207, 230], k=2
        )
        extremes = {
            "voltage": voltage,
            "current": current,
            "temperature": -9999.99 * rng.random(),
        }
        rows.append(
            make_reading(
                "wild", _random_timestamp(rng), power_factor=-9.999, **extremes
            )
        )
    for i, sensor_id in enumerate(REGULAR_SENSOR_IDS):
        for minutes_ago in range(0, 42 * 60, 20):
            base_voltage = (
                230
                + 5 * math.sin(minutes_ago / 200 + i // 4)
                + 12 * (minutes_ago > 1200 and i < 3)
            )
            base_current = 15 + 8 * math.sin(minutes_ago * math.tau / 1440 + i % 3)
            rows.append(
                make_reading(
                    sensor_id, NOW - minutes_ago * MINUTE, base_voltage, base_current
                )
            )
    for boundary in (
        NOW - 48 * HOUR,
        NOW - 90 * DAY,
        NOW - 90 * DAY - 20 * MINUTE,
        utc("1970-01-01"),
    ):
        rows += [
            make_reading("a", boundary + offset * MICROSECOND) for offset in (-1, 0, 1)
        ]
    rng.shuffle(rows)
    return rows


def _generate_alerts(rng: random.Random) -> list[dict]:
    alert_ids = [2**63 - 1, -(2**63), 0, *rng.sample(range(1, 5000), 900)]
    return [
        alert(
            alert_id,
            (
                NOW - HOUR
                if rng.random() < 0.3
                else _random_timestamp(rng, 30, rng.choice([1, 5]) * MINUTE)
            ),
            sensor_id=rng.choice(SENSOR_ID_POOL),
            metric=rng.choice(schemas.METRICS),
            value=rng.choice([-9999999.999, rng.uniform(0, 300)]),
            mean_1h=rng.choice([None, 230]),
            stddev_1h=rng.choice([None, 0, 1.5]),
            severity=rng.choice(["critical", "critical", "warning", "Critical"]),
            resolved=rng.random() < 0.3,
        )
        for alert_id in alert_ids
    ]


def _generate_kpis(rng: random.Random) -> list[dict]:
    hours = [
        floor_timestamp(NOW, HOUR) - hours_ago * HOUR for hours_ago in range(-2, 30)
    ]
    return [
        {
            "bucket": hour,
            "sensor_id": sensor_id,
            "avg_voltage": rng.choice(
                [None, -99999.999, 99999.999, rng.uniform(220, 240)]
            ),
            "avg_current": rng.choice([None, 0.001, -0.002]),
            "avg_temperature": rng.choice([None, 40.01, 40.02]),
            "avg_power_factor": rng.choice([None, 0.9]),
            "reading_count": rng.choice([None, 0, -3, 1, 1, 2**31 - 1]),
            "alert_count": rng.choice([None, 0, 2**31 - 1]),
        }
        for hour in [*hours, NOW - HOUR]
        for sensor_id in ("a", "", HOT_SENSOR_ID, "never", "ghost")
        if rng.random() < 0.8
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    faults = [
        {"voltage": None},
        {"voltage": "230"},
        {"current": 99999.9995},
        {"frequency": True},
        {"sensor_id": 7},
        {"power_factor": -0.0005, "extra": {"voltage": "x"}},
    ]
    lines = []
    for line_id in range(1200):
        fields = {"sensor_id": rng.choice([HOT_SENSOR_ID, rng.choice(SENSOR_ID_POOL)])}
        fields["voltage"] = round(rng.gauss(230, 1) + rng.choice([0] * 15 + [40]), 4)
        fields |= rng.choice(faults) if rng.random() < 0.1 else {}
        batch_id = rng.choice([3, rng.randrange(-20, 900), rng.randrange(900)])
        lines.append(
            line(line_id, batch_id, _random_timestamp(rng) + 3 * HOUR, **fields)
        )
    for malformed_line, payload in zip(
        lines, [None, "", "[]", "null", lines[9]["payload"] + "}"]
    ):
        malformed_line["payload"] = payload
    return lines


def _generate_registrations(rng: random.Random) -> list[dict]:
    return [
        {
            "registration_id": 50 - i,
            "sensor_id": rng.choice(
                [None, "", "a", "new", "New", "\U0001f50c" * 20, "x" * 21]
            ),
            "location": rng.choice([None, "", "ü" * 100, "ü" * 101, "here", "there"]),
            "grid_zone": rng.choice([None, "north", "south", " " * 10, " " * 11]),
            "sensor_type": rng.choice(["meter"] * 5 + [None, "t" * 51]),
            "installed_at": rng.choice([None, NOW - DAY]),
            "is_active": rng.choice([None, True, False]),
        }
        for i in range(100)
    ]


def _generate_alert_imports(rng: random.Random) -> list[dict]:
    decimal_values = [1.0005, -1.0005, 9999999.9994, 250, 250, 250, None, -9999999.9995]
    return [
        alert(
            rng.choice([None, None, 0, 5001, 5002, 2**63 - 2, rng.randrange(10_000)]),
            rng.choice([None, _random_timestamp(rng)]),
            import_id=import_id,
            sensor_id=rng.choice([None, *SENSOR_ID_POOL]),
            metric=rng.choice(["voltage", "voltage", "", "é" * 20, "é" * 21, None]),
            severity=rng.choice(["warning", "critical"] * 3 + ["Warning", None]),
            resolved=rng.choice([None, True, False]),
            **{
                name: rng.choice(decimal_values)
                for name in schemas.ALERT_DECIMAL_COLUMNS
            },
        )
        for import_id in range(300)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    lookbacks = [None, 0, -5, 1, 5, 60, 61, 2880, 2**31 - 1, -(2**31)]
    return [
        {
            "request_id": request_id,
            "sensor_id": rng.choice([None, *SENSOR_ID_POOL]),
            "lookback_mins": rng.choice(lookbacks),
        }
        for request_id in range(200)
    ]


def _generate_inspections(rng: random.Random) -> list[dict]:
    start_times = [_random_timestamp(rng, rng.choice([6, 40])) for _ in range(120)]
    return [
        {
            "inspection_id": inspection_id,
            "sensor_id": rng.choice(SENSOR_ID_POOL),
            "starts_at": start,
            "ends_at": start
            + rng.choice([-HOUR, 0 * HOUR, MICROSECOND, HOUR, HOUR, 30 * DAY]),
            "finding": rng.choice([None, "none", "none", "sag", "Sag", ""]),
        }
        for inspection_id, start in enumerate(start_times)
    ]

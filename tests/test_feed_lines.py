"""Test parsing and validation of individual feed lines. The invalid records are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from gridsentry.functions.times import utc
from gridsentry.operators.validation import validate_lines
from gridsentry.schemas import FEED, SENSORS
from tests.rows import NOON, collect_dicts, make_df, sensor


def record(**overrides: str | None) -> str:
    """Build a JSON record from valid defaults and raw JSON overrides. None omits a field."""
    defaults = {"time": '"2025-04-15T12:00:00"', "sensor_id": '"a"'}
    defaults |= {"voltage": "230", "current": "15", "temperature": "40"}
    members = (
        f'"{name}": {text}'
        for name, text in (defaults | overrides).items()
        if text is not None
    )
    return "{" + ", ".join(members) + "}"


REJECTED_LINES = {
    "malformed": [
        None,
        "",
        "null",
        "17",
        '"text"',
        f"[{record()}]",
        record()[:-1],
        record() + "}",
        record() + " and more",
        record() + record(),
        record() + ', {"end": true}]}',
        record() + '], "more": [1',
        record().replace('"', "'"),
        record()[:-1] + ",}",
        record()[:-1] + ", 12: 3}",
        record(note='"\\1'),
        record(note='"a\ttab"'),
        record(frequency='"\\q"'),
        record(frequency="[1 2]"),
        *(
            record(voltage=text)
            for text in ("NaN", "-Infinity", "0230", "+1", ".5", "1.", "1e")
        ),
    ],
    "missing_field": [
        "{}",
        record(voltage=None),
        record(sensor_id="null", time='"never"'),
    ],
    "bad_time": [
        record(time="1744718400"),
        record(time='"12"', voltage='"also bad"'),
        *(
            record(time=f'"{text}"')
            for text in (
                "",
                "2025-04-15",
                "2025-04-15 12:00:00",
                "2025-02-29T12:00:00",
                "2025-04-15T24:00:00",
                "2025-04-15T23:59:60",
                "0000-01-01T00:00:00",
                "2025-04-15T12:00:00.",
                "2025-04-15T12:00:00.1234567",
                "2025-04-15T12:00:00+0200",
                "2025-04-15T12:00:00+02:60",
                "2025-04-15T12:00:00z",
                "2025-04-15T12:00:00\\n",
            )
        ),
    ],
    "bad_number": [
        record(voltage="1e9", frequency='""'),
        *(
            record(current=text)
            for text in ('"15"', '"12,5"', '"15|"', "true", "[]", '{"a": 1}')
        ),
    ],
    "out_of_range": [
        record(power_factor="9.9995", sensor_id='"ghost"'),
        *(
            record(voltage=text)
            for text in ("99999.9995", "-1e5", "1e999999999", "9" * 60)
        ),
    ],
    "unknown_sensor": [
        record(sensor_id=text) for text in ('"A"', '"a "', '""', "7", '["a"]')
    ],
}

ACCEPTED_LINES = [
    (f" \t{record()}\r\n", "power_factor", None),
    (record(frequency="null"), "frequency", None),
    (
        record(extra='{"voltage": "n/a", "note": "a \\" }] 1 \\\\"}', VOLTAGE="1"),
        "voltage",
        230,
    ),
    (record(note='"' + "long \\n " * 20_000 + '"'), "voltage", 230),
    (record()[:-1] + ', "voltage": 1}', "voltage", 1),
    (record(sensor_id='"\\u0061"'), "sensor_id", "a"),
    (record(sensor_id='"7"'), "sensor_id", "7"),
    (record(voltage="2.30005e2"), "voltage", Decimal("230.005")),
    (record(voltage="-0.0005"), "voltage", Decimal("-0.001")),
    (record(voltage="0.0004" + "9" * 50), "voltage", 0),
    (record(voltage="99999.9994"), "voltage", Decimal("99999.999")),
    (record(voltage="1e-999999999"), "voltage", 0),
    (record(voltage="0E+99"), "voltage", 0),
    (record(), "time", NOON),
    (
        record(time='"2025-04-15T11:30:00.5-00:30"'),
        "time",
        utc("2025-04-15T12:00:00.5"),
    ),
    (record(time='"2025-04-16T11:59:00+23:59"'), "time", NOON),
    (record(time='"0001-01-01T00:00:00Z"'), "time", utc("0001-01-01")),
]


@pytest.fixture(scope="module")
def checked(spark) -> dict[str | None, dict]:
    payloads = [
        *sum(REJECTED_LINES.values(), []),
        *(case[0] for case in ACCEPTED_LINES),
    ]
    lines = make_df(
        spark,
        FEED,
        ({"line_id": n, "payload": text} for n, text in enumerate(payloads)),
    )
    rows = collect_dicts(
        validate_lines(lines, make_df(spark, SENSORS, [sensor("a"), sensor("7")]))
    )
    return {payloads[row["line_id"]]: row for row in rows}


@pytest.mark.parametrize("reason", REJECTED_LINES)
def test_invalid_line_reports_first_rejection_reason_and_preserves_payload(
    checked, reason
):
    actual = [
        (checked[text]["payload"], checked[text]["reason"])
        for text in REJECTED_LINES[reason]
    ]
    assert actual == [(text, reason) for text in REJECTED_LINES[reason]]


@pytest.mark.parametrize(
    ("text", "column", "value"), ACCEPTED_LINES, ids=range(len(ACCEPTED_LINES))
)
def test_valid_line_parses_to_exact_value(checked, text, column, value):
    assert (checked[text]["reason"], checked[text][column]) == (None, value)

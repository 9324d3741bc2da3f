"""Helpers for building small test tables. All values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridsentry.plans.clock import EXPORTED_AT
from gridsentry.schemas import Table

NOW = EXPORTED_AT
NOON = NOW.replace(hour=12, minute=0)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float = 0, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from noon."""
    return NOON + timedelta(minutes=minutes, microseconds=microseconds)


def sensor(sensor_id: str = "a", zone: str = "north", **more) -> dict:
    defaults = {"location": "somewhere", "sensor_type": "meter", "installed_at": NOON}
    return {
        "sensor_id": sensor_id,
        "grid_zone": zone,
        "is_active": True,
        **defaults,
        **more,
    }


def reading(time: datetime = NOON, voltage: float = 230, **more) -> dict:
    defaults = {"sensor_id": "a", "current": 15, "temperature": 40, "batch_id": 1}
    return {"time": time, "received_at": time, "voltage": voltage, **defaults, **more}


def alert(alert_id: int | None, detected_at: datetime | None = NOON, **more) -> dict:
    defaults = {
        "sensor_id": "a",
        "metric": "voltage",
        "value": 260,
        "severity": "critical",
    }
    return {
        "alert_id": alert_id,
        "detected_at": detected_at,
        "resolved": False,
        **defaults,
        **more,
    }


def line(line_id: int, batch_id: int = 1, time: datetime = NOON, **fields) -> dict:
    record = {
        "sensor_id": "a",
        "voltage": 230,
        "current": 15,
        "temperature": 40,
        **fields,
    }
    payload = json.dumps({"time": time.isoformat(), **record})
    return {
        "line_id": line_id,
        "batch_id": batch_id,
        "received_at": time,
        "payload": payload,
    }


def make_feed_with_spike() -> list[dict]:
    """Build one batch with eleven constant readings, a critical spike and an invalid line."""
    voltages = [230] * 11 + [300, None]
    return [line(n, time=at(n), voltage=voltage) for n, voltage in enumerate(voltages)]


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of ``table``. Missing fields become null."""
    rows, columns = list(rows), {}
    for name, dtype in table.columns.items():
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            precision, scale = map(int, dtype.removeprefix("decimal(")[:-1].split(","))
            values = [
                None if v is None else round(Decimal(str(v)), scale) for v in values
            ]
            columns[name] = pa.array(values, pa.decimal128(precision, scale))
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def write_export(folder: Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def read_export(folder: str, table: Table) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()

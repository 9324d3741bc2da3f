"""Aggregate a sensor's readings in a time window around each of its alerts.

A range join would pair every alert of a high-volume sensor with all its nearby readings. Instead,
time is split into blocks as long as the window radius. An alert's window is then the tail of one
block, the alert's own block and the head of the next, so running totals within each block cover
all alerts in one pass (van Herk, 1992). Readings in other blocks are not sorted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.times import micros
from gridsentry.operators.joins import look_up
from gridsentry.operators.running import Span, Total, running_totals
from gridsentry.schemas import METRICS
from gridsentry.sources.files import materialize_to_scratch

_BLOCK_KEYS = ["sensor_id", "block"]
_EXTREMES = {
    "min_voltage": (F.min, "voltage"),
    "max_voltage": (F.max, "voltage"),
    "max_current": (F.max, "current"),
    "max_temperature": (F.max, "temperature"),
}


def build_alert_context(
    alerts: DataFrame, readings: DataFrame, radius: timedelta
) -> DataFrame:
    """Return reading counts and min/max values within ``radius`` of each alert.

    ``last_reading_at`` is the time of the sensor's latest reading at or before the alert.
    """
    alerts = _assign_blocks(
        alerts.select("alert_id", "sensor_id", "detected_at"), "detected_at", radius
    )
    readings = _assign_blocks(readings, "time", radius)
    return (
        look_up(alerts, _last_reading_before_block(alerts, readings), _BLOCK_KEYS)
        .join(_aggregate_nearby_readings(alerts, readings, micros(radius)), "alert_id")
        .select(
            "alert_id",
            "sensor_id",
            "detected_at",
            "readings_before",
            "readings_after",
            *_EXTREMES,
            F.coalesce("last_in_block", "last_before_block").alias("last_reading_at"),
        )
    )


def _assign_blocks(rows: DataFrame, time: str, block_duration: timedelta) -> DataFrame:
    timestamp_us = F.unix_micros(time)
    return rows.withColumns(
        {
            "at": timestamp_us,
            "block": timestamp_us - F.pmod(timestamp_us, F.lit(micros(block_duration))),
        }
    )


def _aggregate_nearby_readings(
    alerts: DataFrame, readings: DataFrame, radius_us: int
) -> DataFrame:
    """Aggregate readings around each alert using four probe rows: a block tail and head per side."""
    probes = alerts.selectExpr(
        "alert_id",
        "sensor_id",
        f"""stack(4,
            true, false, block - {radius_us}, at - {radius_us} + 1,
            true, true, block, at,
            false, false, block, at + 1,
            false, true, block + {radius_us}, at + {radius_us}
        ) AS (is_before, is_head, block, at)""",
    )
    aggregations = {**_EXTREMES, "count": (F.sum, F.expr("int(time IS NOT NULL)"))}
    totals = {"last_time": Total(F.max, "time")}
    for name, (agg_func, value) in aggregations.items():
        totals[f"head_{name}"] = Total(agg_func, value, Span.UP_TO)
        totals[f"tail_{name}"] = Total(agg_func, value, Span.FROM)
    nearby_readings = readings.join(
        materialize_to_scratch(probes.select(*_BLOCK_KEYS).distinct()),
        _BLOCK_KEYS,
        "semi",
    )
    nearby_readings = materialize_to_scratch(
        nearby_readings.select(*_BLOCK_KEYS, "at", "time", *METRICS)
    )
    events = nearby_readings.unionByName(probes, allowMissingColumns=True)
    return (
        running_totals(events, _BLOCK_KEYS, "at", totals)
        .where("alert_id IS NOT NULL")
        .withColumns(
            {
                name: F.expr(f"if(is_head, head_{name}, tail_{name})")
                for name in aggregations
            }
        )
        .groupBy("alert_id")
        .agg(
            F.expr("sum(count) FILTER (WHERE is_before) AS readings_before"),
            F.expr("sum(count) FILTER (WHERE NOT is_before) AS readings_after"),
            F.expr(
                "max(last_time) FILTER (WHERE is_before AND is_head) AS last_in_block"
            ),
            *(agg_func(name).alias(name) for name, (agg_func, _) in _EXTREMES.items()),
        )
    )


def _last_reading_before_block(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the sensor's last reading time before each block. The window has one row per block."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("block")
    preceding_blocks = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        readings.unionByName(alerts, allowMissingColumns=True)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.max("time").alias("time"))
        .select(
            *_BLOCK_KEYS,
            F.max("time").over(preceding_blocks).alias("last_before_block"),
        )
    )

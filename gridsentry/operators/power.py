"""Reports on power quality, energy, peak load and deviations from expected values.

Readings are aggregated per sensor first, so only summaries are joined to the sensor registry.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.exact import exact_mean
from gridsentry.functions.nominal import NOMINAL_RANGES, nominal_curves
from gridsentry.functions.shapes import explode_metrics
from gridsentry.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    time_bucket,
    elapsed_micros,
    micros,
)
from gridsentry.operators.joins import look_up
from gridsentry.operators.quantiles import compute_medians
from gridsentry.operators.rollups import (
    SENSOR_BUCKET_KEYS,
    bucket,
    hourly_summary,
    with_zone,
)
from gridsentry.operators.running import with_neighbours
from gridsentry.operators.slices import Slices
from gridsentry.schemas import MEASUREMENTS, METRICS
from gridsentry.sources.files import materialize_to_scratch

QUARTER_HOUR = 15 * MINUTE

_ZONE_DAY_KEYS = ["bucket", "grid_zone"]
_ZONE_LOAD_TYPE = "decimal(18,3)"


def compute_daily_quality(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count nulls and values below, within and above each nominal range, per zone and day."""
    conditions = {}
    for name, (low, high) in NOMINAL_RANGES.items():
        conditions[f"{name}_below"] = f"{name} < {low}"
        conditions[f"{name}_within"] = f"{name} >= {low} AND {name} <= {high}"
        conditions[f"{name}_above"] = f"{name} > {high}"
        conditions[f"{name}_missing"] = f"{name} IS NULL"

    def build_quality_columns(name: str) -> dict[str, Column]:
        categories = ("below", "within", "above", "missing")
        counts = {
            f"{category}_count": F.col(f"{name}_{category}") for category in categories
        }
        share = F.expr(
            f"try_divide({name}_within, {name}_below + {name}_within + {name}_above)"
        )
        return counts | {"within_share": share}

    per_sensor = readings.groupBy(bucket(DAY), "sensor_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    return (
        with_zone(per_sensor, sensors)
        .groupBy(*_ZONE_DAY_KEYS)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in conditions))
        .select(*_ZONE_DAY_KEYS, explode_metrics(NOMINAL_RANGES, build_quality_columns))
    )


def compute_daily_energy(
    readings: DataFrame, sensors: DataFrame, max_hold: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute energy per zone and day, holding each sensor's power constant until its next reading.

    The hold is capped at ``max_hold``, so energy stops accumulating during a sensor outage.
    """
    watts = F.expr("double(voltage) * double(current) * nvl(double(power_factor), 1)")
    slices = Slices.plan(readings, ["sensor_id"], "time")
    power_df = with_neighbours(
        slices.per_position(readings, F.avg(watts).alias("watts")), slices
    )
    hold_micros = F.least(
        F.zeroifnull(elapsed_micros("time", "next.time")), F.lit(micros(max_hold))
    )
    per_sensor = power_df.groupBy(bucket(DAY), "sensor_id").agg(
        (F.sum(F.col("watts") * hold_micros) / micros(HOUR)).alias("watt_hours"),
        (F.sum(hold_micros) / micros(HOUR)).alias("hours"),
    )
    return (
        with_zone(per_sensor, sensors)
        .groupBy(*_ZONE_DAY_KEYS)
        .agg(
            (F.sum("watt_hours") / 1000).alias("energy_kwh"),
            F.sum("hours").alias("covered_hours"),
            F.count("*").alias("sensor_count"),
        )
    )


def compute_peak_load(
    readings: DataFrame, sensors: DataFrame, step: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute each zone's daily peak total current and its top contributing sensor."""
    sensor_loads = readings.groupBy(
        time_bucket("time", step).alias("peak_at"), "sensor_id"
    ).agg(exact_mean("current", MEASUREMENTS["current"]).alias("load"))
    zone_loads = (
        with_zone(sensor_loads, sensors)
        .groupBy("peak_at", "grid_zone")
        .agg(
            F.sum("load").cast(_ZONE_LOAD_TYPE).alias("peak_load"),
            F.count("*").alias("reporting_sensors"),
            F.expr("min_by(sensor_id, (-load, sensor_id)) AS top_sensor_id"),
        )
    )
    candidate = F.struct("peak_at", "peak_load", "reporting_sensors", "top_sensor_id")
    return (
        zone_loads.groupBy(bucket(DAY, "peak_at"), "grid_zone")
        .agg(
            F.min_by(candidate, F.expr("(-peak_load, peak_at)")).alias("peak"),
            exact_mean("peak_load", _ZONE_LOAD_TYPE).alias("mean_load"),
        )
        .select(*_ZONE_DAY_KEYS, "peak.*", "mean_load")
    )


def find_peer_deviations(
    readings: DataFrame,
    sensors: DataFrame,
    threshold_volts: float = 5,
    min_sensors: int = 3,
) -> DataFrame:
    """Find sensor-hours whose mean voltage is more than ``threshold_volts`` from the zone median."""
    hourly = hourly_summary(readings).select(*SENSOR_BUCKET_KEYS, "avg_voltage")
    hourly = materialize_to_scratch(with_zone(hourly, sensors))
    zone_medians = compute_medians(
        hourly, ["bucket", "grid_zone"], "avg_voltage"
    ).where(F.col("n") >= min_sensors)
    return (
        look_up(hourly, zone_medians, ["bucket", "grid_zone"])
        .selectExpr(
            *SENSOR_BUCKET_KEYS,
            "grid_zone",
            "avg_voltage",
            "n AS zone_sensors",
            "CAST(median AS decimal(10,4)) AS zone_median",
            "CAST(avg_voltage - median AS decimal(10,4)) AS deviation",
        )
        .where(F.abs("deviation") > threshold_volts)
    )


def compute_nominal_residuals(readings: DataFrame) -> DataFrame:
    """Compute daily residual statistics against the nominal curves for each sensor and metric."""
    curves = nominal_curves("time")
    stat_templates = {
        "bias": "avg({0})",
        "rmse": "sqrt(avg({0} * {0}))",
        "max_abs_residual": "max(abs({0}))",
    }

    def build_stat_columns(metric: str) -> dict[str, Column]:
        metric_stats = {name: F.col(f"{metric}_{name}") for name in stat_templates}
        return {"reading_count": F.col("reading_count"), **metric_stats}

    return (
        readings.withColumns(
            {metric: F.col(metric) - curves[metric] for metric in METRICS}
        )
        .groupBy(bucket(DAY), "sensor_id")
        .agg(
            F.count("*").alias("reading_count"),
            *(
                F.expr(f"{template.format(metric)} AS {metric}_{name}")
                for metric in METRICS
                for name, template in stat_templates.items()
            ),
        )
        .select(*SENSOR_BUCKET_KEYS, explode_metrics(METRICS, build_stat_columns))
    )

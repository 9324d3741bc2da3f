"""Resampling of active sensors onto a one-minute grid from ``start`` to ``end``, inclusive.

Readings are first aggregated to one row per sensor and minute, so window partitions are bounded
by the grid size. The grid is generated from those rows instead of joined to them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.exact import exact_mean, integer_divide
from gridsentry.functions.nominal import TEST_SPIKES, nominal_curves
from gridsentry.functions.times import (
    MINUTE,
    elapsed_micros,
    in_range,
    micros,
    shift_time,
)
from gridsentry.schemas import MEASUREMENTS


def forward_fill_grid(
    sensors: DataFrame, readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the mean voltage at each grid point, forward-filling minutes with no readings."""
    is_observed = F.col("point") == F.col("minute")
    return (
        _observed_minutes(sensors, readings, start, end)
        .withColumn("point", F.expr("explode(sequence(minute, next_minute - 1))"))
        .where("point >= 0")
        .select(
            "sensor_id",
            _grid_time(F.col("point"), start).alias("grid_time"),
            F.when(is_observed, F.col("reading_count"))
            .otherwise(0)
            .alias("reading_count"),
            F.when(is_observed, F.col("voltage")).alias("avg_voltage"),
            F.col("voltage").alias("filled_voltage"),
            F.expr("if(minute >= 0, point - minute, NULL) AS stale_minutes"),
        )
    )


def find_gaps(
    sensors: DataFrame,
    readings: DataFrame,
    start: datetime,
    end: datetime,
    min_minutes: int = 20,
) -> DataFrame:
    """Find gaps in the readings of at least ``min_minutes``, including leading and trailing gaps."""
    return (
        _observed_minutes(sensors, readings, start, end)
        .select(
            "sensor_id",
            _grid_time(F.col("minute") + 1, start).alias("gap_start"),
            _grid_time(F.col("next_minute") - 1, start).alias("gap_end"),
            F.expr("next_minute - minute - 1 AS missing_minutes"),
        )
        .where(F.col("missing_minutes") >= min_minutes)
    )


def generate_expected_signal(
    sensors: DataFrame, start: datetime, end: datetime, test_sensor: str
) -> DataFrame:
    """Generate nominal curves for each active sensor, injecting test spikes for ``test_sensor``.

    All other sensors share one curve, so it is computed once and exploded per sensor.
    """
    grid = sensors.sparkSession.range(_point_count(start, end), numPartitions=1).select(
        _grid_time(F.col("id"), start).alias("grid_time")
    )
    baseline = _build_nominal_curve(grid, with_spikes=False)
    spiked = _build_nominal_curve(grid, with_spikes=True)
    curve = F.when(F.col("sensor_id") == test_sensor, spiked).otherwise(baseline)
    return _repartition_for_explode(_active_sensor_ids(sensors)).select(
        "sensor_id", F.inline(curve)
    )


def _build_nominal_curve(grid: DataFrame, with_spikes: bool) -> Column:
    values, flags = nominal_curves("grid_time"), []
    for metric, spike in TEST_SPIKES.items():
        is_spike = spike.is_on("grid_time") & F.lit(with_spikes)
        values[metric] += F.when(is_spike, spike.height).otherwise(0)
        flags.append(is_spike.alias(f"{metric}_spike"))
    rounded = (
        value.cast(MEASUREMENTS[name]).alias(name) for name, value in values.items()
    )
    return grid.agg(F.collect_list(F.struct("grid_time", *rounded, *flags))).scalar()


def _observed_minutes(
    sensors: DataFrame, readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Aggregate readings per active sensor and minute, adding the next observed minute.

    Each active sensor also gets a sentinel row at minute -1.
    """
    num_points = _point_count(start, end)
    active_sensors = _active_sensor_ids(sensors)
    minute = integer_divide(elapsed_micros(F.lit(start), "time"), micros(MINUTE)).cast(
        "int"
    )
    observed = (
        readings.where(in_range("time", start, start + num_points * MINUTE))
        .groupBy("sensor_id", minute.alias("minute"))
        .agg(
            F.count("*").alias("reading_count"),
            exact_mean("voltage", MEASUREMENTS["voltage"]).alias("voltage"),
        )
    )
    sentinel_rows = active_sensors.withColumn("minute", F.lit(-1))
    sensor_window = Window.partitionBy("sensor_id").orderBy("minute")
    return (
        _repartition_for_explode(
            observed.unionByName(sentinel_rows, allowMissingColumns=True)
        )
        .withColumns(
            {
                "next_minute": F.lead("minute", default=num_points).over(sensor_window),
                "is_active": F.min("minute").over(sensor_window) < 0,
            }
        )
        .where("is_active")
    )


def _active_sensor_ids(sensors: DataFrame) -> DataFrame:
    return sensors.where("is_active").select("sensor_id")


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Pin the partition count, which Spark would otherwise base on the size before the explode."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "sensor_id")


def _point_count(start: datetime, end: datetime) -> int:
    if end < start:
        raise ValueError("the grid ends before it starts")
    return (end - start) // MINUTE + 1


def _grid_time(minute_offset: Column, start: datetime) -> Column:
    return shift_time(F.lit(start), MINUTE, minute_offset)

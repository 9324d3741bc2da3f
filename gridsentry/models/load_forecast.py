"""Day-ahead hourly load forecasts based on each sensor's daily seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.exact import to_thousandths
from gridsentry.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    hour_of_day,
    in_range,
    shift_time,
)
from gridsentry.operators.rollups import bucket


def forecast_day(
    readings: DataFrame, start: datetime, min_hours: int = 24
) -> DataFrame:
    """Forecast the 24 hours from ``start``, alongside the actual load and a constant baseline.

    The forecast is the median of the sensor's historical loads at the same hour of day, which is
    robust to a past overload. An hour with no history falls back to the adjacent hours, then to
    the baseline. The median uses one value per day, regardless of the sensor's reading volume.
    """
    if start != floor_timestamp(start, HOUR):
        raise ValueError("a forecast starts on the hour")
    load = F.sum(to_thousandths("current")) / F.count("*") / 1000
    is_past = F.col("bucket") < start
    past_load = F.when(is_past, F.col("load"))
    actual_load = F.when(~is_past, F.col("load"))
    per_sensor = (
        readings.where(in_range("time", None, start + DAY))
        .groupBy("sensor_id", bucket(HOUR))
        .agg(load.alias("load"))
        .groupBy("sensor_id", hour_of_day("bucket").alias("hour"))
        .agg(
            F.median(past_load).alias("usual"),
            F.sum(past_load).alias("total"),
            F.count(past_load).alias("hours"),
            F.max(actual_load).alias("actual"),
        )
        .groupBy("sensor_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list((hour, (usual, actual)))) AS by_hour"
            ),
            F.expr("try_divide(sum(total), sum(hours)) AS baseline_current"),
            F.expr("sum(hours) AS hours"),
        )
        .where(F.col("hours") >= min_hours)
    )
    hour = hour_of_day("bucket")
    same_hour, prev_hour, next_hour = (
        F.col("by_hour")[F.pmod(hour + offset, F.lit(24))] for offset in (0, -1, 1)
    )
    interpolated = (prev_hour["usual"] + next_hour["usual"]) / 2
    candidates = (
        same_hour["usual"],
        interpolated,
        prev_hour["usual"],
        next_hour["usual"],
        "baseline_current",
    )
    return (
        per_sensor.withColumn("ahead", F.expr("explode(sequence(0, 23))"))
        .withColumn("bucket", shift_time(F.lit(start), HOUR, F.col("ahead")))
        .select(
            "sensor_id",
            "bucket",
            F.coalesce(*candidates).alias("forecast_current"),
            same_hour["actual"].alias("actual_current"),
            "baseline_current",
        )
    )

"""Rollups of readings by hour, day, sensor and zone.

Every rollup is built from *totals*: counts, exact sums, minimums and maximums. These support
map-side partial aggregation, so a high-volume sensor shuffles only a few rows, and partial totals
can be merged later without loss. Means are computed last and rounded once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.exact import exact_ratio
from gridsentry.functions.times import DAY, HOUR, time_bucket, micros, window_starts
from gridsentry.schemas import AVERAGED_MEASUREMENTS, MEASUREMENTS

SENSOR_BUCKET_KEYS = ["bucket", "sensor_id"]

# Target number of readings per task when computing sliding windows.
READINGS_PER_TASK = 500_000

# SQL aggregate function used to merge each column of partial totals.
_MERGE_FUNCTIONS = {
    "reading_count": "sum",
    "alert_count": "sum",
    "power_factor_count": "sum",
    **{f"{name}_total": "sum" for name in AVERAGED_MEASUREMENTS},
    "min_voltage": "min",
    "max_voltage": "max",
    "max_temperature": "max",
    "last_reading_at": "max",
}


def bucket(step: timedelta, time: str = "time") -> Column:
    """Return the start of the UTC bucket containing ``time``, aliased as ``bucket``."""
    return time_bucket(time, step).alias("bucket")


def totals(readings: DataFrame, *keys: Column | str, **more: Column) -> DataFrame:
    """Aggregate readings into totals per group. Spark prunes any unused aggregates.

    Input with a ``reading_count`` column is treated as finer-grained totals and merged.
    """
    extra_aggregates = [aggregate.alias(name) for name, aggregate in more.items()]
    if "reading_count" in readings.columns:
        return readings.groupBy(*keys).agg(
            *_merge_aggregates(readings), *extra_aggregates
        )
    return readings.groupBy(*keys).agg(
        F.expr("count(voltage) AS reading_count"),
        F.expr("count(power_factor) AS power_factor_count"),
        *(F.expr(f"sum({name}) AS {name}_total") for name in AVERAGED_MEASUREMENTS),
        F.expr("min(voltage) AS min_voltage"),
        F.expr("max(voltage) AS max_voltage"),
        F.expr("max(temperature) AS max_temperature"),
        F.expr("max(time) AS last_reading_at"),
        *extra_aggregates,
    )


def merge_totals(keys: Sequence[str], left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of totals into one row per key. Either side may lack some total columns."""
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(*_merge_aggregates(combined))


def with_means(
    totals_df: DataFrame, precision: Mapping[str, str] = MEASUREMENTS
) -> DataFrame:
    """Add ``avg_<measurement>`` for each measurement in ``precision`` that has a total column."""
    columns, means = set(totals_df.columns), {}
    for name, data_type in precision.items():
        if f"{name}_total" in columns:
            count_col = (
                f"{name}_count" if f"{name}_count" in columns else "reading_count"
            )
            means[f"avg_{name}"] = exact_ratio(
                F.col(f"{name}_total"), F.col(count_col), data_type
            )
    return totals_df.withColumns(means)


def with_zone(rows: DataFrame, sensors: DataFrame, *more: str) -> DataFrame:
    """Add ``grid_zone`` and the registry columns in ``more``, dropping unregistered sensors.

    The registry grows with the fleet, so broadcasting is left to Spark's size threshold.
    """
    return rows.join(sensors.select("sensor_id", "grid_zone", *more), "sensor_id")


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Compute means, min/max values and totals per sensor and UTC hour."""
    return with_means(totals(readings, bucket(HOUR), "sensor_id"))


def summarize_zones(sensor_totals: DataFrame, sensors: DataFrame) -> DataFrame:
    """Roll up per-sensor totals into means and reporting sensor counts per zone and bucket."""
    per_zone = with_zone(sensor_totals, sensors).groupBy("bucket", "grid_zone")
    return with_means(
        per_zone.agg(
            *_merge_aggregates(sensor_totals), F.count("*").alias("active_sensors")
        )
    )


def zone_daily_summary(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute means per zone and UTC day, joining only one row per sensor-day to the registry."""
    return summarize_zones(totals(readings, bucket(DAY), "sensor_id"), sensors)


def compute_sliding_totals(
    readings: DataFrame, length: timedelta, step: timedelta
) -> DataFrame:
    """Compute totals per sensor and sliding window, aggregating each ``step`` bucket only once.

    A window frame then slides over each sensor's buckets, so no task keeps a table of open windows.
    The number of buckets per sensor is bounded by the time range, regardless of reading volume.
    """
    bucket_totals = totals(readings, bucket(step), "sensor_id")
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, readings.count() // READINGS_PER_TASK)
    sensor_window = Window.partitionBy("sensor_id")
    start = F.col("window_start")
    sliding_window = sensor_window.orderBy(F.desc("_at")).rangeBetween(
        1 - micros(length), 0
    )
    total_columns = [name for name in bucket_totals.columns if name in _MERGE_FUNCTIONS]
    # Each window's row comes from its earliest bucket. To avoid double counting, the row keeps
    # that bucket's totals only if the window and bucket start at the same time.
    return (
        bucket_totals.repartition(num_partitions, "sensor_id")
        .withColumn(
            "_before", F.lead("bucket").over(sensor_window.orderBy(F.desc("bucket")))
        )
        .withColumn("window_start", window_starts("bucket", length, step))
        .where("_before IS NULL OR window_start > _before")
        .withColumns(
            {
                name: F.when(start == F.col("bucket"), F.col(name))
                for name in total_columns
            }
        )
        .withColumn("_at", F.unix_micros(start))
        .select(
            "sensor_id",
            "window_start",
            *(
                F.expr(f"{_MERGE_FUNCTIONS[name]}({name})")
                .over(sliding_window)
                .alias(name)
                for name in total_columns
            ),
        )
    )


def build_load_receipt(readings: DataFrame) -> DataFrame:
    """Return each sensor's reading count and time range, ordered by sensor ID."""
    return (
        readings.groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings_inserted"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
        .orderBy("sensor_id")
    )


def _merge_aggregates(partial_totals: DataFrame) -> list[Column]:
    """Build the aggregate expressions that merge the total columns in ``partial_totals``."""
    total_columns = [
        name for name in partial_totals.columns if name in _MERGE_FUNCTIONS
    ]
    return [
        F.expr(f"{_MERGE_FUNCTIONS[name]}({name}) AS {name}") for name in total_columns
    ]

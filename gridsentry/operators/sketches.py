"""Approximate aggregations using sketches, which merge map-side and so tolerate skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.exact import from_thousandths, to_thousandths
from gridsentry.functions.shapes import explode_metrics
from gridsentry.functions.times import DAY, HOUR, shift_time
from gridsentry.operators.rollups import bucket, with_zone
from gridsentry.schemas import METRICS

PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
TRAILING_HOURS = {"sensors_1h": 1, "sensors_24h": 24, "sensors_7d": 168}

# 2^14 HyperLogLog registers: at most 16 kB an hour, and a standard error below one percent.
SKETCH_PRECISION = 14


def compute_metric_percentiles(
    readings: DataFrame, sensors: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate 1st, 50th and 99th percentiles of each metric per zone and day."""
    # Spark's rank error can be as large as 2 / accuracy.
    quantiles = list(PERCENTILES.values())
    accuracy = round(2 / rank_error)

    def build_metric_columns(metric: str) -> dict[str, Column]:
        percentile_cols = {
            name: from_thousandths(F.col(metric)[index]).cast("decimal(10,3)")
            for index, name in enumerate(PERCENTILES)
        }
        return {"reading_count": F.col("reading_count"), **percentile_cols}

    return (
        with_zone(readings, sensors)
        .groupBy(bucket(DAY), "grid_zone")
        .agg(
            F.count("*").alias("reading_count"),
            *(
                F.percentile_approx(to_thousandths(m), quantiles, accuracy).alias(m)
                for m in METRICS
            ),
        )
        .select("bucket", "grid_zone", explode_metrics(METRICS, build_metric_columns))
    )


def build_hourly_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog sketch of sensor IDs for each hour."""
    # Hash the IDs because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), SKETCH_PRECISION)
    return readings.groupBy(bucket(HOUR)).agg(
        F.count("*").alias("reading_count"), sketch.alias("sensors")
    )


def estimate_reporting_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors over the trailing hour, day and week for each hourly sketch."""
    age = F.col("age")
    estimates = (
        _estimate_cardinality(
            F.hll_union_agg(F.when(age < hours, F.col("sensors")))
        ).alias(name)
        for name, hours in TRAILING_HOURS.items()
    )
    hour_offsets = F.sequence(F.lit(0), F.lit(max(TRAILING_HOURS.values()) - 1))
    return (
        sketches.withColumn("age", F.explode(hour_offsets))
        .select(shift_time("bucket", HOUR, age).alias("bucket"), "age", "sensors")
        .join(sketches.drop("sensors"), "bucket")
        .groupBy("bucket", "reading_count")
        .agg(*estimates)
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes it independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

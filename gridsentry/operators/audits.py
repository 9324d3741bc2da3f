"""Audits of stored data: duplicates, keys, referential integrity, late data and ingest throughput."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.functions.exact import exact_mean
from gridsentry.functions.times import (
    DAY,
    HOUR,
    time_bucket,
    elapsed_micros,
    micros,
    shift_time,
)
from gridsentry.operators.quantiles import compute_order_statistics
from gridsentry.operators.rollups import bucket
from gridsentry.schemas import MEASUREMENTS, READINGS, Table
from gridsentry.sources.files import materialize_to_scratch


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find readings that are stored more than once, within or across batches.

    The first pass shuffles only row hashes to find the duplicated ones. If there are few enough to
    broadcast, Spark filters on them during the scan and shuffles very little else. Otherwise, it
    filters after duplicates have been aggregated map-side.
    """
    key_cols = ["time", "sensor_id", *MEASUREMENTS]
    hashed_readings = readings.withColumn("fingerprint", F.xxhash64(*key_cols))
    duplicate_hashes = materialize_to_scratch(
        hashed_readings.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    batch_counts = hashed_readings.groupBy(
        "fingerprint", *key_cols, "batch_id", "received_at"
    ).count()
    return (
        batch_counts.join(duplicate_hashes, "fingerprint", "semi")
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("copies"),
            F.count_distinct("batch_id").alias("batch_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where("copies > 1")
    )


def find_key_violations(
    table: Table, stored: DataFrame, incoming: DataFrame, key_text: Column
) -> DataFrame:
    """Find duplicate keys in ``table`` if ``incoming`` were appended, formatted as ``key_text``."""
    keys = stored.select(*table.key, F.lit(True).alias("is_stored")).unionByName(
        incoming.select(*table.key, F.lit(False).alias("is_stored"))
    )
    return (
        keys.dropna()
        .groupBy(*table.key)
        .agg(
            F.expr("count_if(is_stored) AS stored_rows"),
            F.expr("count_if(NOT is_stored) AS incoming_rows"),
        )
        .where("stored_rows + incoming_rows > 1")
        .select(
            F.lit(table.name).alias("table_name"),
            key_text.cast("string").alias("key_text"),
            "stored_rows",
            "incoming_rows",
        )
    )


def find_unregistered_sensors(
    table_dfs: Mapping[Table, DataFrame], sensors: DataFrame
) -> DataFrame:
    """Find the sensors referenced by each table that are missing from the sensor registry."""
    references_per_table = (
        df.groupBy(F.lit(table.name).alias("table_name"), "sensor_id").agg(
            F.count("*").alias("row_count"),
            F.min(table.time_column).alias("first_seen"),
            F.max(table.time_column).alias("last_seen"),
        )
        for table, df in table_dfs.items()
    )
    references = reduce(DataFrame.unionByName, references_per_table)
    return references.join(sensors, "sensor_id", "anti").select(*references.columns)


def find_late_readings(
    readings: DataFrame,
    hourly_refresh_window: timedelta,
    daily_refresh_window: timedelta,
) -> DataFrame:
    """Find sensor-hours with readings that arrived after their refresh window had closed.

    A policy's refresh window is how long after its start a bucket can still be recomputed.
    """
    missed_hourly = elapsed_micros(time_bucket("time", HOUR), "received_at") > micros(
        hourly_refresh_window
    )
    missed_daily = elapsed_micros(time_bucket("time", DAY), "received_at") > micros(
        daily_refresh_window
    )
    voltage_type = MEASUREMENTS["voltage"]
    on_time_voltage = F.when(~missed_hourly, F.col("voltage"))
    return (
        readings.groupBy(bucket(HOUR), "sensor_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(missed_hourly).alias("missed_hourly"),
            F.count_if(missed_daily).alias("missed_daily"),
            exact_mean("voltage", voltage_type).alias("avg_voltage"),
            exact_mean(on_time_voltage, voltage_type).alias("timely_avg_voltage"),
        )
        .where("missed_hourly > 0")
    )


def compute_ingest_throughput(readings: DataFrame) -> DataFrame:
    """Compute row counts, batch counts and exact ingest lag percentiles per arrival hour."""
    arrivals = readings.select(
        bucket(HOUR, "received_at"),
        "batch_id",
        elapsed_micros("time", "received_at").alias("lag"),
    )
    counts = arrivals.groupBy("bucket").agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_if(F.col("lag") < 0).alias("ahead_count"),
        F.max("lag").alias("max_lag_us"),
    )
    percentiles = {
        "median_lag_us": "(n + 1) div 2",
        "p99_lag_us": "(99 * n + 99) div 100",
    }
    # An unpartitioned window is safe here: it has one row per hour, regardless of data volume.
    running_total = F.sum("reading_count").over(Window.orderBy("bucket"))
    return counts.join(
        compute_order_statistics(arrivals, ["bucket"], "lag", percentiles), "bucket"
    ).select(
        "bucket",
        "reading_count",
        "batch_count",
        running_total.alias("total_readings"),
        "ahead_count",
        *percentiles,
        "max_lag_us",
    )


def build_chunk_catalog(readings: DataFrame) -> DataFrame:
    """Return the time range and size of each chunk of readings, newest first."""
    start = time_bucket("time", READINGS.chunk)
    end = shift_time(start, READINGS.chunk)
    return (
        readings.groupBy(start.alias("range_start"), end.alias("range_end"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
        .orderBy(F.desc("range_start"))
    )

"""Entry points for periodic maintenance: rollups, KPIs, retention and compaction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions.times import DAY, HOUR, time_bucket, shift_time
from gridsentry.jobs import lifecycle, refresh
from gridsentry.jobs.loading import create_temp_store
from gridsentry.plans.clock import EXPORTED_AT
from gridsentry.schemas import HOURLY_SUMMARY, KPIS, READINGS, ZONE_SUMMARY
from gridsentry.session import checkpoint
from gridsentry.sources.exports import Export, open_tables
from gridsentry.sources.landing import assign_replay_batch
from gridsentry.sources.store import Store


def sensor_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly rollup per sensor from all readings."""
    store = Store.temporary(spark)
    refresh.refresh_hourly(store, source=open_tables(spark, folder))
    return store.read(HOURLY_SUMMARY).select(*HOURLY_SUMMARY.columns)


def zone_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily rollup per grid zone from all readings."""
    store = Store.temporary(spark)
    refresh.refresh_zones(store, source=open_tables(spark, folder))
    return store.read(ZONE_SUMMARY)


def refresh_hourly(
    spark: SparkSession,
    folder: str,
    now: datetime = EXPORTED_AT,
    age: timedelta = 2 * HOUR,
) -> DataFrame:
    """Apply the hourly refresh policy to a rollup built ``age`` ago and return the rollup."""
    store = Store.temporary(spark)
    refresh.refresh_hourly(store, source=Export(spark, folder, received_by=now - age))
    refresh.refresh_hourly(
        store, *refresh.HOURLY_POLICY.window(now), Export(spark, folder)
    )
    return store.read(HOURLY_SUMMARY).select(*HOURLY_SUMMARY.columns)


def refresh_zone_daily(
    spark: SparkSession,
    folder: str,
    now: datetime = EXPORTED_AT,
    age: timedelta = 2 * DAY,
) -> DataFrame:
    """Apply the zone refresh policy to a rollup built ``age`` ago and return the rollup."""
    store = Store.temporary(spark)
    refresh.refresh_zones(store, source=Export(spark, folder, received_by=now - age))
    refresh.refresh_zones(
        store, *refresh.ZONE_POLICY.window(now), Export(spark, folder)
    )
    return store.read(ZONE_SUMMARY)


def rollup_late_repair(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT, age: timedelta = DAY
) -> DataFrame:
    """Update an hourly rollup built ``age`` ago with later arrivals and return the changed rows."""
    store = Store.temporary(spark)
    refresh.refresh_hourly(store, source=Export(spark, folder, received_by=now - age))
    return refresh.repair_hourly(store, now - age, Export(spark, folder))


def kpi_hourly_upsert(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Upsert KPIs for the last completed hour and return the KPI table."""
    return _kpis_after_upsert(Export(spark, folder), *refresh.last_completed_hour(now))


def kpi_backfill(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Upsert KPIs for every completed hour and return the KPI table."""
    return _kpis_after_upsert(Export(spark, folder), None, now)


def retention_purge(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Expire old readings and report the remaining raw and rollup reading counts per chunk."""
    export = Export(spark, folder)
    store = create_temp_store(export, READINGS)
    refresh.refresh_hourly(store)
    lifecycle.expire_readings(store, now)
    store.reclaim()

    counts_before = (
        export.read(READINGS)
        .groupBy(_chunk_start())
        .agg(F.count("*").alias("rows_before"))
    )
    counts_after = (
        store.read(READINGS)
        .groupBy(_chunk_start())
        .agg(F.count("*").alias("rows_after"))
    )
    rollup_counts = (
        store.read(HOURLY_SUMMARY)
        .groupBy(F.col("bucket").alias("chunk_start"))
        .agg(F.sum("reading_count").alias("rollup_readings"))
    )
    return (
        counts_before.join(counts_after, "chunk_start", "left")
        .join(rollup_counts, "chunk_start", "left")
        .selectExpr(
            "chunk_start",
            "rows_after IS NULL AS dropped",
            "rows_before",
            "nvl(rows_after, 0) AS rows_after",
            "nvl(rollup_readings, 0) AS rollup_readings",
        )
    )


def chunk_compaction(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT, appends: int = 4
) -> DataFrame:
    """Append readings in arrival order, compact closed chunks and return per-chunk statistics."""
    readings = Export(spark, folder).read(READINGS)
    store = Store.temporary(spark)
    replay_batch = assign_replay_batch(readings, F.unix_micros("received_at"), appends)
    for batch_index in range(appends):
        with store.change() as txn:
            txn.append(READINGS, readings.where(replay_batch == batch_index))

    files_before = checkpoint(
        _count_files_per_chunk(store.read(READINGS), "files_before")
    )
    cutoff = now - lifecycle.CHUNKS_CLOSE_AFTER
    lifecycle.compact(store, READINGS, cutoff)
    store.reclaim()

    compacted = store.read(READINGS)
    is_closed = (
        shift_time(time_bucket("time", READINGS.chunk), READINGS.chunk) <= cutoff
    )
    return (
        compacted.groupBy(_chunk_start(), is_closed.alias("is_closed"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.sum("voltage").cast("decimal(28,3)").alias("voltage_sum"),
        )
        .join(files_before, "chunk_start")
        .join(_count_files_per_chunk(compacted, "files_after"), "chunk_start")
    )


def _kpis_after_upsert(
    export: Export, start: datetime | None, end: datetime
) -> DataFrame:
    store = create_temp_store(export, KPIS)
    refresh.upsert_kpis(store, start, end, export)
    return store.read(KPIS)


def _chunk_start() -> Column:
    return time_bucket("time", READINGS.chunk).alias("chunk_start")


def _count_files_per_chunk(readings: DataFrame, name: str) -> DataFrame:
    with_files = readings.select(_chunk_start(), F.input_file_name().alias("file"))
    return with_files.groupBy("chunk_start").agg(F.count_distinct("file").alias(name))

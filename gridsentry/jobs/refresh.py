"""Refresh jobs for the rollups, the KPI table and the hourly sketches.

Each job recomputes complete buckets from the readings, so it is idempotent.
Jobs read from the store unless another ``source`` is given. Buckets whose readings have
expired are skipped, because their aggregates can no longer be recomputed.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ceil_timestamp,
    floor_timestamp,
)
from gridsentry.jobs.lifecycle import get_expiry_cutoff
from gridsentry.operators.kpis import compute_hourly_kpis
from gridsentry.operators.rollups import (
    SENSOR_BUCKET_KEYS,
    bucket,
    hourly_summary,
    zone_daily_summary,
)
from gridsentry.operators.sketches import build_hourly_sensor_sketches
from gridsentry.schemas import (
    ALERTS,
    HOURLY_SUMMARY,
    KPIS,
    READINGS,
    REPORTING_SKETCHES,
    SENSORS,
    ZONE_SUMMARY,
)
from gridsentry.sources.exports import TableSource
from gridsentry.sources.files import materialize_to_scratch
from gridsentry.sources.store import Snapshot, Store


class RefreshPolicy(NamedTuple):
    """Refresh interval (``every``) and window (``start_offset`` to ``end_offset`` before now)."""

    start_offset: timedelta
    end_offset: timedelta
    every: timedelta

    def window(self, now: datetime) -> tuple[datetime, datetime]:
        """Return the time range to refresh at ``now``."""
        return now - self.start_offset, now - self.end_offset


HOURLY_POLICY = RefreshPolicy(start_offset=3 * HOUR, end_offset=MINUTE, every=HOUR)
ZONE_POLICY = RefreshPolicy(start_offset=3 * DAY, end_offset=HOUR, every=DAY)


def last_completed_hour(now: datetime) -> tuple[datetime, datetime]:
    """Return the bounds of the last completed hour at ``now``, used by the scheduled KPI run."""
    end = floor_timestamp(now, HOUR)
    return end - HOUR, end


def refresh_hourly(
    store: Store,
    start: datetime | None = None,
    end: datetime | None = None,
    source: TableSource | None = None,
) -> None:
    """Recompute the hourly rollup for the complete hours in ``[start, end)``."""
    with store.change() as txn:
        time_range = _align_to_complete_buckets(txn, start, end, HOUR)
        summary = hourly_summary((source or txn).read(READINGS, *time_range))
        txn.replace(HOURLY_SUMMARY, summary, txn.chunks(HOURLY_SUMMARY, *time_range))


def refresh_zones(
    store: Store,
    start: datetime | None = None,
    end: datetime | None = None,
    source: TableSource | None = None,
    from_hourly: bool = False,
) -> None:
    """Recompute the zone rollup for the complete days in ``[start, end)``.

    If ``from_hourly`` is set, reading totals come from the hourly rollup, which must be up to date.
    """
    with store.change() as txn:
        time_range, source = (
            _align_to_complete_buckets(txn, start, end, DAY),
            source or txn,
        )
        summary = zone_daily_summary(
            _read_source_readings(source, *time_range, from_hourly),
            source.read(SENSORS),
        )
        txn.replace(ZONE_SUMMARY, summary, txn.chunks(ZONE_SUMMARY, *time_range))


def upsert_kpis(
    store: Store,
    start: datetime | None = None,
    end: datetime | None = None,
    source: TableSource | None = None,
    from_hourly: bool = False,
) -> None:
    """Compute and upsert the KPIs for the complete hours in ``[start, end)``.

    If ``from_hourly`` is set, reading totals come from the hourly rollup, which must be up to date.
    """
    with store.change() as txn:
        time_range, source = (
            _align_to_complete_buckets(txn, start, end, HOUR),
            source or txn,
        )
        readings = _read_source_readings(source, *time_range, from_hourly)
        txn.upsert(
            KPIS, compute_hourly_kpis(readings, source.read(ALERTS, *time_range))
        )


def refresh_sketches(
    store: Store,
    start: datetime | None = None,
    end: datetime | None = None,
    source: TableSource | None = None,
) -> None:
    """Upsert a sketch of the reporting sensors for each complete hour in ``[start, end)``."""
    with store.change() as txn:
        readings = (source or txn).read(
            READINGS, *_align_to_complete_buckets(txn, start, end, HOUR)
        )
        txn.upsert(REPORTING_SKETCHES, build_hourly_sensor_sketches(readings))


def repair_hourly(
    store: Store, received_after: datetime, source: TableSource | None = None
) -> DataFrame:
    """Recompute only the sensor-hours with readings received after ``received_after``.

    Covers late-arriving readings of any age, provided they have not expired.
    Returns the recomputed rows, with ``previous_count`` and ``change_type`` columns.
    """
    with store.change() as txn:
        source = source or txn
        new_readings = source.read(READINGS, get_expiry_cutoff(txn))
        new_readings = new_readings.where(F.col("received_at") > received_after)
        affected_keys = materialize_to_scratch(
            new_readings.select(bucket(HOUR), "sensor_id").distinct()
        )
        affected_chunks = HOURLY_SUMMARY.chunks_of(affected_keys)
        previous_counts = txn.read_chunks(HOURLY_SUMMARY, affected_chunks).selectExpr(
            *SENSOR_BUCKET_KEYS, "reading_count AS previous_count"
        )
        readings = source.read_chunks(READINGS, affected_chunks).select(
            "*", bucket(HOUR)
        )
        summary = hourly_summary(
            readings.join(affected_keys, SENSOR_BUCKET_KEYS, "semi").drop("bucket")
        )
        parts = txn.upsert(HOURLY_SUMMARY, summary)
    return (
        txn.read_parts(HOURLY_SUMMARY, parts)
        .join(affected_keys, SENSOR_BUCKET_KEYS)
        .join(previous_counts, SENSOR_BUCKET_KEYS, "left")
        .selectExpr(
            *HOURLY_SUMMARY.columns,
            "nvl(previous_count, 0) AS previous_count",
            "if(previous_count IS NULL, 'insert', 'update') AS change_type",
        )
    )


def _read_source_readings(
    source: TableSource, start: datetime | None, end: datetime | None, from_hourly: bool
) -> DataFrame:
    if from_hourly:
        return source.read(HOURLY_SUMMARY, start, end).withColumnRenamed(
            "bucket", "time"
        )
    return source.read(READINGS, start, end)


def _align_to_complete_buckets(
    tables: Snapshot, start: datetime | None, end: datetime | None, step: timedelta
) -> tuple[datetime | None, datetime | None]:
    """Narrow a time range to the complete buckets within it that have no expired readings."""
    start = max(filter(None, (start, get_expiry_cutoff(tables))), default=None)
    return start and ceil_timestamp(start, step), end and floor_timestamp(end, step)

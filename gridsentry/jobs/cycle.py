"""Scheduler entry point for one full monitoring cycle."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridsentry.jobs import refresh
from gridsentry.jobs.history import sum_up_chunks
from gridsentry.jobs.ingest import ingest
from gridsentry.jobs.lifecycle import expire_readings
from gridsentry.operators.anomaly import DEFAULT_DETECTOR, DetectorConfig
from gridsentry.session import run_concurrently
from gridsentry.sources.store import Store

log = logging.getLogger(__name__)


def run_cycle(
    spark: SparkSession,
    store_path: str,
    now: datetime,
    lines: DataFrame,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> list[str]:
    """Ingest and score ``lines``, refresh both rollups, upsert the KPIs and expire old readings.

    Each step commits independently and is idempotent, so the whole cycle can be rerun after a
    failure at any point. Returns the directories that became unreferenced during the cycle.
    Earlier runs wrote them, so they are left for the caller to delete once readers have finished.
    """
    store = Store.existing(spark, store_path)
    initial_parts = store.snapshot().parts
    stored_count = ingest(store, lines, detector=detector)
    run_concurrently(
        spark,
        lambda: refresh.refresh_hourly(store, *refresh.HOURLY_POLICY.window(now)),
        lambda: refresh.refresh_zones(store, *refresh.ZONE_POLICY.window(now)),
        lambda: refresh.upsert_kpis(store, *refresh.last_completed_hour(now)),
    )
    expired_chunks = expire_readings(store, now)
    sum_up_chunks(store, now)
    log.info(
        "cycle at %s: %d readings stored, %d chunks expired",
        now,
        stored_count,
        len(expired_chunks),
    )
    return sorted(
        store.folder.path(part.path) for part in initial_parts - store.snapshot().parts
    )

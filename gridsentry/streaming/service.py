"""The long-running service: streaming ingestion and alerting, plus periodic maintenance."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridsentry.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_timestamp,
    utc,
    wall_clock,
)
from gridsentry.jobs import refresh
from gridsentry.jobs.history import sum_up_chunks
from gridsentry.jobs.lifecycle import APPENDED_TABLES, compact, expire_readings
from gridsentry.operators.anomaly import DEFAULT_DETECTOR, DetectorConfig
from gridsentry.session import run_concurrently
from gridsentry.sources.store import ConcurrentModificationError, Store
from gridsentry.streaming.ingest import follow_feed
from gridsentry.streaming.runner import READER_GRACE

LAST_MAINTENANCE_KEY = "last_upkeep"
COMPACTION_INTERVAL = 15 * MINUTE

# In a large fleet, every chunk from the last few days receives late rows between compactions.
COMPACTION_THRESHOLD_BYTES = 2**20

log = logging.getLogger(__name__)


def serve(
    store: Store,
    lines: DataFrame,
    interval: timedelta = 10 * SECOND,
    detector: DetectorConfig = DEFAULT_DETECTOR,
    clock: Callable[[], datetime] = wall_clock,
    until: Callable[[], bool] = lambda: False,
) -> None:
    """Ingest and score the stream of ``lines``, and run maintenance whenever it is due.

    Runs indefinitely unless ``until`` returns true. It is safe to kill at any time: restarted on
    the same store, it resumes where it left off. Dashboards can read the store throughout.
    """
    # Process the backlog first, so that maintenance sees the readings from the downtime.
    follow_feed(store, lines, detector=detector).awaitTermination()
    query = follow_feed(store, lines, interval, detector)
    try:
        while not query.awaitTermination(interval.total_seconds()):
            try:
                run_maintenance(store, clock())
            except ConcurrentModificationError as conflict:
                log.warning("upkeep will be tried again: %s", conflict)
            if until():
                break
    finally:
        query.stop()


def run_maintenance(store: Store, now: datetime) -> None:
    """Run the refresh, KPI, compaction and retention jobs that are due.

    Each job covers the time since the last maintenance run, so downtime leaves no gaps.
    """
    last_run_iso = store.snapshot().marks.get(LAST_MAINTENANCE_KEY)
    last_run = utc(last_run_iso) if last_run_iso else now
    due_jobs_by_stage = [
        [task.run for task in stage if not last_run_iso or task.is_due(last_run, now)]
        for stage in _build_maintenance_stages(store, last_run, now)
    ]
    if not any(due_jobs_by_stage):
        return
    for jobs in due_jobs_by_stage:
        run_concurrently(store.spark, *jobs)
    with store.change() as txn:
        txn.marks[LAST_MAINTENANCE_KEY] = now.isoformat()
    store.reclaim(READER_GRACE)
    log.info("upkeep done for %s", now)


class _MaintenanceTask(NamedTuple):
    """A job scheduled ``delay`` after the start of each period of length ``every``."""

    run: Callable[[], object]
    every: timedelta
    delay: timedelta = timedelta(0)

    def is_due(self, last_run: datetime, now: datetime) -> bool:
        return floor_timestamp(now - self.delay, self.every) + self.delay > last_run


def _build_maintenance_stages(
    store: Store, last_run: datetime, now: datetime
) -> list[list[_MaintenanceTask]]:
    """Return the maintenance tasks in sequential stages. Tasks in a stage can run concurrently."""

    def build_refresh_task(
        job: Callable[..., None], policy: refresh.RefreshPolicy
    ) -> _MaintenanceTask:
        time_range = last_run - policy.start_offset, now - policy.end_offset
        return _MaintenanceTask(
            partial(job, store, *time_range), policy.every, policy.end_offset
        )

    compact_table = partial(compact, store, settled_bytes=COMPACTION_THRESHOLD_BYTES)
    first_hour, _ = refresh.last_completed_hour(last_run)
    return [
        [
            build_refresh_task(refresh.refresh_hourly, refresh.HOURLY_POLICY),
            build_refresh_task(refresh.refresh_sketches, refresh.HOURLY_POLICY),
            build_refresh_task(refresh.refresh_zones, refresh.ZONE_POLICY),
            _MaintenanceTask(
                partial(refresh.upsert_kpis, store, first_hour, now), HOUR
            ),
        ],
        [_MaintenanceTask(partial(expire_readings, store, now), HOUR)],
        [
            _MaintenanceTask(partial(compact_table, table), COMPACTION_INTERVAL)
            for table in APPENDED_TABLES
        ],
        [_MaintenanceTask(partial(sum_up_chunks, store, now), COMPACTION_INTERVAL)],
    ]

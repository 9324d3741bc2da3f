"""Storage of readings, plus two small derived tables that let queries skip old chunks.

The latest reading per sensor is updated by every job that stores readings. Hourly sums per sensor
are computed later, during maintenance, and cover only the parts they were aggregated from.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame

from gridsentry.functions.times import floor_timestamp, in_range
from gridsentry.jobs.lifecycle import get_expiry_cutoff
from gridsentry.operators import anomaly
from gridsentry.operators.anomaly import DetectorConfig
from gridsentry.operators.panels import filter_to_latest_time, get_latest_readings
from gridsentry.schemas import NEWEST_READINGS, READING_SUMS, READINGS
from gridsentry.session import cached, run_concurrently
from gridsentry.sources.commits import Part
from gridsentry.sources.exports import TableSource
from gridsentry.sources.store import Transaction, Snapshot, Store

# Above this row count, finding the latest readings in two passes is faster than a single sort.
LARGE_READING_COUNT = 1_000_000


def store_readings(change: Transaction, readings: DataFrame) -> None:
    """Append readings and update the latest reading for each sensor."""
    row_count = readings.count()

    def update_latest_readings() -> None:
        source_table = (
            NEWEST_READINGS if NEWEST_READINGS.name in change.base.schemas else READINGS
        )
        candidates = (
            filter_to_latest_time(readings)
            if row_count > LARGE_READING_COUNT
            else readings
        )
        existing_readings, new_readings = map(
            NEWEST_READINGS.conform, (change.base.read(source_table), candidates)
        )
        change.replace(
            NEWEST_READINGS, get_latest_readings(new_readings.union(existing_readings))
        )

    run_concurrently(
        change.spark,
        lambda: change.append(READINGS, readings, count=row_count),
        update_latest_readings,
    )


def rebuild_newest(change: Transaction, readings: DataFrame) -> None:
    """Recompute the latest reading per sensor. ``readings`` must be all that the store will hold."""
    change.replace(
        NEWEST_READINGS, get_latest_readings(filter_to_latest_time(readings))
    )


def read_latest_readings(tables: TableSource) -> DataFrame:
    """Return the latest reading per sensor. For a store, this avoids scanning raw readings."""
    if isinstance(tables, Snapshot) and NEWEST_READINGS.name in tables.schemas:
        return tables.read(NEWEST_READINGS).where(
            in_range("time", get_expiry_cutoff(tables), None)
        )
    return get_latest_readings(filter_to_latest_time(tables.read(READINGS)))


def sum_up_chunks(store: Store, now: datetime) -> None:
    """Incrementally pre-aggregate readings from completed hours into hourly sums."""
    with store.change() as change:
        completed_chunks = change.chunks(
            READINGS, end=floor_timestamp(now, READINGS.chunk)
        )
        chunks = {*completed_chunks, *change.chunks(READING_SUMS)}
        aggregated_parts = _preaggregated_parts(change, chunks)
        change.drop(
            change.parts_in(
                READING_SUMS, chunks - {part.chunk for part in aggregated_parts}
            )
        )
        if pending_parts := change.parts_in(READINGS, chunks) - aggregated_parts:
            change.append(
                READING_SUMS,
                anomaly.compute_hourly_sums(change.read_parts(READINGS, pending_parts)),
            )
        for chunk in chunks:
            write_ids = sorted(
                part.write for part in change.parts_in(READINGS, [chunk])
            )
            change.marks[_preaggregation_key(chunk)] = write_ids or None


@contextmanager
def stored_history(
    tables: Snapshot, readings: DataFrame, detector: DetectorConfig
) -> Iterator[DataFrame | None]:
    """Yield the aggregated lookback history for new readings, or ``None`` if no readings are stored.

    Raw readings are needed only for the hours in which a lookback window starts. Late-arriving data
    therefore costs one old chunk plus some hourly sums, rather than a scan of every chunk since.
    """
    if not tables.chunks(READINGS):
        yield None
        return
    # Caching gives Spark the size of the lookback starts. If they are small enough to broadcast,
    # the stored readings are aggregated map-side.
    with cached(anomaly.get_lookback_starts(readings, detector)) as lookback_starts:
        raw_readings, hourly_sums = _read_lookback_data(tables, lookback_starts)
        with cached(
            anomaly.aggregate_history(
                raw_readings, lookback_starts, detector, hourly_sums
            )
        ) as history:
            yield history


def _read_lookback_data(
    tables: Snapshot, lookback_starts: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Read the raw readings and hourly sums that together cover all lookback windows."""
    start_hours = lookback_starts.selectExpr("explode(map_keys(starts)) AS hour")
    boundary_chunks = set(
        READINGS.chunks_of(start_hours.selectExpr("timestamp_micros(hour) AS time"))
    )
    earliest_chunk = min(boundary_chunks, default=math.inf)
    lookback_chunks = {
        chunk for chunk in tables.chunks(READINGS) if chunk >= earliest_chunk
    }
    aggregated_parts = _preaggregated_parts(tables, lookback_chunks - boundary_chunks)
    raw_readings = tables.read_parts(
        READINGS, tables.parts_in(READINGS, lookback_chunks) - aggregated_parts
    )
    hourly_sums = (
        tables.read_chunks(READING_SUMS, {part.chunk for part in aggregated_parts})
        if aggregated_parts
        else None
    )
    return raw_readings, hourly_sums


def _preaggregated_parts(tables: Snapshot, chunks: Iterable[int]) -> set[Part]:
    """Return the parts covered by stored sums. Removing a source part invalidates its chunk's sums."""
    aggregated_parts = set()
    for chunk in chunks:
        write_ids = tables.marks.get(_preaggregation_key(chunk), ())
        source_parts = {Part(READINGS.name, chunk, write_id) for write_id in write_ids}
        if source_parts <= tables.parts_in(READINGS, [chunk]):
            aggregated_parts |= source_parts
    return aggregated_parts


def _preaggregation_key(chunk: int) -> str:
    return f"summed/{chunk}"

"""Final aggregates per sensor and hour: published once when the hour closes, and never updated.

The watermark tracks ``received_at``. An event-time watermark would let one sensor whose clock
runs ahead close the hours of all sensors early, and would silently drop late rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridsentry.functions.times import HOUR, time_bucket, micros
from gridsentry.operators import rollups
from gridsentry.schemas import CLOSED_HOURS, OPEN_HOURS, TOO_LATE_READINGS
from gridsentry.session import cached
from gridsentry.sources.store import Transaction, Store
from gridsentry.streaming.runner import follow

HOUR_CLOSE_DELAY = 3 * HOUR

# The time, in epoch microseconds, up to which every reading has been received.
WATERMARK_KEY = "closed_hours/complete_up_to"
_MIN_EPOCH_MICROS = -(2**62)


def start_closed_hours_stream(
    store: Store,
    readings: DataFrame,
    interval: timedelta | None = None,
    cutoff_time: datetime | None = None,
) -> StreamingQuery:
    """Close hours as readings arrive in ``received_at`` order, but none after ``cutoff_time``.

    Readings that arrive after their hour has closed are written to a late-data table.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        max_received = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if max_received is None:
            return
        close_time = _close_time_micros(time_bucket("time", HOUR))
        is_late = (F.unix_micros("received_at") > close_time) | (
            close_time <= _get_watermark(txn)
        )
        txn.append(TOO_LATE_READINGS, batch.where(is_late))
        on_time_totals = rollups.totals(
            batch.where(~is_late), rollups.bucket(HOUR), "sensor_id"
        )
        hourly_totals = rollups.merge_totals(
            OPEN_HOURS.key, txn.read(OPEN_HOURS), OPEN_HOURS.conform(on_time_totals)
        )
        # A later batch may still contain rows received in the same microsecond as max_received.
        _close_due_hours(
            txn,
            hourly_totals,
            (
                min(max_received - 1, micros(cutoff_time))
                if cutoff_time
                else max_received - 1
            ),
        )

    return follow(store, CLOSED_HOURS.name, readings, process_batch, interval)


def close_hours(store: Store, now: datetime) -> None:
    """Close the hours due by ``now``, for when no reading has arrived to advance the watermark."""
    with store.change() as txn:
        _close_due_hours(txn, txn.read(OPEN_HOURS), micros(now))


def _close_due_hours(
    txn: Transaction, hourly_totals: DataFrame, watermark: int
) -> None:
    txn.marks[WATERMARK_KEY] = max(watermark, _get_watermark(txn))
    is_due = _close_time_micros("bucket") <= watermark
    with cached(hourly_totals):
        txn.append(CLOSED_HOURS, rollups.with_means(hourly_totals.where(is_due)))
        txn.replace(OPEN_HOURS, hourly_totals.where(~is_due))


def _close_time_micros(hour: Column | str) -> Column:
    return F.unix_micros(hour) + micros(HOUR_CLOSE_DELAY)


def _get_watermark(txn: Transaction) -> int:
    return txn.marks.get(WATERMARK_KEY, _MIN_EPOCH_MICROS)

"""Raise notices for active sensors that stop reporting, and close them when reporting resumes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridsentry.functions.times import HOUR, micros, shift_time
from gridsentry.operators.rollups import bucket
from gridsentry.schemas import LAST_HEARD, SENSORS, SILENCE_NOTICES
from gridsentry.session import cached, run_concurrently
from gridsentry.sources.store import Transaction, Store
from gridsentry.streaming.runner import follow

SILENCE_THRESHOLD = HOUR

# Watermark, in epoch microseconds, up to which silences have been reported.
CLOCK_KEY = "silence/clock"
_MIN_EPOCH_MICROS = -(2**62)


def start_silence_stream(
    store: Store,
    readings: DataFrame,
    interval: timedelta | None = None,
    cutoff_time: datetime | None = None,
) -> StreamingQuery:
    """Raise and close notices as readings arrive in ``received_at`` order.

    Each arrival advances the watermark for all sensors. Arrivals after ``cutoff_time`` are ignored.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(_aggregate_arrival_bounds(batch)) as batch_bounds:
            max_received = batch_bounds.agg(
                F.max(F.unix_micros("last_heard_at"))
            ).first()[0]
            if max_received is None:
                return
            active_bounds = batch_bounds.join(
                txn.read(SENSORS).where("is_active"), "sensor_id", "semi"
            )
            arrival_bounds = active_bounds.unionByName(_read_last_heard(txn))
            last_heard = arrival_bounds.groupBy("sensor_id").agg(
                F.max("last_heard_at").alias("last_heard_at")
            )
            run_concurrently(
                txn.spark,
                lambda: _upsert_silence_notices(txn, arrival_bounds, max_received),
                lambda: txn.replace(LAST_HEARD, last_heard),
            )

    arrivals = readings.select("sensor_id", "received_at")
    if cutoff_time:
        arrivals = arrivals.where(F.col("received_at") <= cutoff_time)
    return follow(store, SILENCE_NOTICES.name, arrivals, process_batch, interval)


def check_silence(store: Store, now: datetime) -> None:
    """Raise notices due by ``now``, for when no reading has arrived to advance the watermark."""
    with store.change() as txn:
        _upsert_silence_notices(txn, _read_last_heard(txn), micros(now))


def _aggregate_arrival_bounds(readings: DataFrame) -> DataFrame:
    """Return the first and last arrival time per sensor and time bucket.

    Buckets are ``SILENCE_THRESHOLD`` long, so no gap within one can exceed the threshold.
    """
    return (
        readings.groupBy("sensor_id", bucket(SILENCE_THRESHOLD, "received_at"))
        .agg(
            F.min("received_at").alias("first_heard_at"),
            F.max("received_at").alias("last_heard_at"),
        )
        .drop("bucket")
    )


def _read_last_heard(txn: Transaction) -> DataFrame:
    return txn.read(LAST_HEARD).withColumn("first_heard_at", F.col("last_heard_at"))


def _upsert_silence_notices(
    txn: Transaction, arrival_bounds: DataFrame, watermark: int
) -> None:
    """Upsert notices for silences that have ended or become due since the previous watermark."""
    prev_watermark = txn.marks.get(CLOCK_KEY, _MIN_EPOCH_MICROS)
    txn.marks[CLOCK_KEY] = max(prev_watermark, watermark)
    sensor_window = Window.partitionBy("sensor_id").orderBy(
        "first_heard_at", "last_heard_at"
    )
    gaps = arrival_bounds.withColumns(
        {
            "raised_at": shift_time("last_heard_at", SILENCE_THRESHOLD),
            "resumed_at": F.lead("first_heard_at").over(sensor_window),
        }
    )
    has_ended = F.col("resumed_at") > F.col("raised_at")
    is_newly_due = F.isnull("resumed_at") & F.unix_micros("raised_at").between(
        prev_watermark, watermark - 1
    )
    txn.upsert(SILENCE_NOTICES, gaps.where(has_ended | is_newly_due))

"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


def micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timestamp to epoch microseconds."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def floor_timestamp(timestamp: datetime, step: timedelta) -> datetime:
    """Round ``timestamp`` down to a multiple of ``step``."""
    return timestamp - (timestamp - EPOCH) % step


def ceil_timestamp(timestamp: datetime, step: timedelta) -> datetime:
    """Round ``timestamp`` up to a multiple of ``step``."""
    return timestamp + (EPOCH - timestamp) % step


def time_bucket(time: Column | str, step: timedelta) -> Column:
    """Return the start of the UTC bucket of length ``step`` that contains ``time``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros(step))))


def shift_time(
    time: Column | str, step: timedelta, num_steps: Column | int = 1
) -> Column:
    """Shift ``time`` by ``num_steps * step``, unaffected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(num_steps).cast("long") * micros(step)
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return (F.pmod(F.unix_micros(time), F.lit(micros(DAY))) / micros(HOUR)).cast("int")


def format_utc(time: Column | str) -> Column:
    """Format ``time`` as ``YYYY-MM-DD hh:mm:ss`` in UTC, with fractional seconds only if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")


def in_range(time: str, start: datetime | None, end: datetime | None) -> Column:
    """Return whether column ``time`` is in ``[start, end)``. ``None`` means unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(time) >= F.lit(start)
    if end is not None:
        condition &= F.col(time) < F.lit(end)
    return condition


def is_recent(time: str, now: datetime, lookback: timedelta) -> Column:
    """Return whether ``time`` is strictly after ``now - lookback``, including future timestamps."""
    return F.col(time) > F.lit(now - lookback)


def window_starts(
    pane_start: Column | str, length: timedelta, step: timedelta
) -> Column:
    """Explode a ``step``-long pane into the start times of the sliding windows that contain it."""
    if length % step:
        raise ValueError("the window length must be a multiple of its step")
    return F.explode(
        F.array(
            *(shift_time(pane_start, step, -offset) for offset in range(length // step))
        )
    )

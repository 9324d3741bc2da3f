"""Chunk lifecycle management: small-file compaction and retention of readings."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import groupby
from operator import attrgetter

from gridsentry.functions.times import DAY, HOUR, floor_timestamp, utc
from gridsentry.schemas import ALERTS, BATCH_RECEIPTS, READINGS, REJECTED_LINES, Table
from gridsentry.sources.commits import Part
from gridsentry.sources.store import Snapshot, Store

READINGS_RETENTION = 90 * DAY
CHUNKS_CLOSE_AFTER = 3 * HOUR
SMALL_FILE_BYTES = 16 * 2**20

# A part of settled_bytes or more is rewritten once its chunk's smaller parts total this fraction of it.
_COMPACTION_GROWTH_RATIO = 0.25

# Tables that accumulate files with every ingest.
APPENDED_TABLES = (READINGS, ALERTS, REJECTED_LINES, BATCH_RECEIPTS)

EXPIRED_BEFORE = "readings_expired_before"


def expire_readings(
    store: Store, now: datetime, keep: timedelta = READINGS_RETENTION
) -> list[int]:
    """Drop the readings chunks that ended at least ``keep`` ago and return their ids.

    No rows are read or rewritten. Rollups and KPIs for those hours are retained.
    """
    cutoff = floor_timestamp(now - keep, READINGS.chunk)
    with store.change() as txn:
        expired_chunks = txn.chunks(READINGS, end=cutoff)
        if expired_chunks:
            txn.drop(txn.parts_in(READINGS, expired_chunks))
            txn.marks[EXPIRED_BEFORE] = max(
                cutoff, get_expiry_cutoff(txn) or cutoff
            ).isoformat()
    return expired_chunks


def get_expiry_cutoff(snapshot: Snapshot) -> datetime | None:
    """Return the timestamp before which readings have been dropped, or None if none have."""
    mark = snapshot.marks.get(EXPIRED_BEFORE)
    return utc(mark) if mark else None


def compact(
    store: Store,
    table: Table,
    closed_by: datetime | None = None,
    small_file_bytes: int = SMALL_FILE_BYTES,
    settled_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Compact the small files in each chunk that ends by ``closed_by`` (all chunks by default).

    Large files are skipped, so a few late-arriving rows never trigger a full chunk rewrite.
    Likewise, a part of at least ``settled_bytes`` is skipped, and late rows are compacted
    separately, until they total a quarter of its size. Concurrent appends are safe.
    """
    end = closed_by and floor_timestamp(closed_by, table.chunk)
    with store.change() as txn:
        closed_parts, parts_to_compact = (
            txn.parts_in(table, txn.chunks(table, end=end)),
            set(),
        )
        for _, parts in groupby(sorted(closed_parts), attrgetter("chunk")):
            parts_to_compact |= _select_parts_to_compact(
                txn, set(parts), small_file_bytes, settled_bytes
            )
        if parts_to_compact:
            txn.append(table, txn.read_parts(table, parts_to_compact))
            txn.drop(parts_to_compact)


def _select_parts_to_compact(
    snapshot: Snapshot, parts: set[Part], small_file_bytes: int, settled_bytes: int
) -> set[Part]:
    if len(parts) < 2:
        return set()
    part_sizes = ((*snapshot.folder.file_sizes(part.path), part) for part in parts)
    candidates = sorted(
        (total, part) for total, mean, part in part_sizes if mean < small_file_bytes
    )
    while len(candidates) > 1:
        *other_sizes, largest_size = (total for total, _ in candidates)
        if (
            largest_size < settled_bytes
            or sum(other_sizes) >= largest_size * _COMPACTION_GROWTH_RATIO
        ):
            return {part for _, part in candidates}
        candidates.pop()
    return set()

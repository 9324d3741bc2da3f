"""Ingestion: validate feed lines, store and score valid readings, and quarantine the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.jobs.alerting import store_and_score
from gridsentry.jobs.history import store_readings
from gridsentry.operators import receipts
from gridsentry.operators.anomaly import DetectorConfig
from gridsentry.operators.joins import look_up
from gridsentry.operators.running import Total, running_totals
from gridsentry.operators.validation import validate_lines
from gridsentry.schemas import BATCH_RECEIPTS, REJECTED_LINES, SENSORS
from gridsentry.session import cached, ensure_parallelism, run_concurrently
from gridsentry.sources.store import Transaction, Store

LINES_INGESTED = "lines_taken"
BATCH_REJECTED = "batch_refused"
NO_BATCH = "no_batch"

# Below this line count, parsing and aggregating in a single task is faster than shuffling.
_REPARTITION_MIN_LINES = 5000

log = logging.getLogger(__name__)


def ingest(
    store: Store,
    lines: DataFrame,
    *,
    detector: DetectorConfig | None = None,
    all_or_nothing: bool = False,
) -> int:
    """Ingest feed lines and return the number of readings stored.

    If ``detector`` is given, the new readings are also scored. With ``all_or_nothing``, one invalid
    line quarantines all new lines in its batch. Readings, alerts, rejected lines and receipts are
    committed atomically. No line is ingested twice, and every new line is either stored or
    quarantined, even if its batch has been seen before.
    """
    with store.change() as txn:
        return ingest_lines(txn, lines, detector, all_or_nothing)


def ingest_lines(
    txn: Transaction,
    lines: DataFrame,
    detector: DetectorConfig | None,
    all_or_nothing: bool = False,
) -> int:
    """Run :func:`ingest` within an existing transaction."""
    batch_id = F.col("batch_id")
    line_count, min_batch_id, max_batch_id = lines.agg(
        F.count("*"), F.min(batch_id), F.max(batch_id)
    ).first()
    batch_filter = batch_id.between(min_batch_id, max_batch_id) | batch_id.isNull()
    processed_dfs = (
        txn.read(table).where(batch_filter)
        for table in (BATCH_RECEIPTS, REJECTED_LINES)
    )
    is_small_input = line_count < _REPARTITION_MIN_LINES
    lines = lines if is_small_input else ensure_parallelism(lines)
    unprocessed_df = receipts.filter_unprocessed_lines(
        receipts.with_bitmap_position(lines), *processed_dfs
    )
    with cached(_validate_batches(txn, unprocessed_df, all_or_nothing)) as cached_df:
        validated_df = cached_df.coalesce(1) if is_small_input else cached_df
        receipts_df = receipts.build_receipts(
            validated_df, F.lit(1), _is_invalid("reason")
        )

        def write_quarantine(rejected_count: int) -> None:
            txn.create(REJECTED_LINES)
            if rejected_count:
                txn.append(REJECTED_LINES, validated_df.where("reason IS NOT NULL"))

        return _write_validated_lines(
            txn, validated_df, detector, receipts_df, write_quarantine
        )


def replay_quarantine(
    store: Store,
    *,
    detector: DetectorConfig | None = None,
    all_or_nothing: bool = False,
) -> int:
    """Reprocess quarantined lines, e.g. after registering sensors, and return the number stored.

    Lines that are now valid are stored, scored and removed from quarantine in one transaction. The
    rest remain with updated reasons. Pass ``all_or_nothing`` if the original ingest used it.
    """
    with store.change() as txn:
        quarantined_df = txn.read(REJECTED_LINES).withColumnRenamed(
            "reason", "first_reason"
        )
        with cached(
            _validate_batches(
                txn, receipts.with_bitmap_position(quarantined_df), all_or_nothing
            )
        ) as validated_df:
            changed_df = validated_df.where("reason IS DISTINCT FROM first_reason")
            chunks = REJECTED_LINES.chunks_of(changed_df)
            is_still_rejected = F.isnotnull(
                "reason"
            ) & REJECTED_LINES.chunk_of_row().isin(chunks)
            invalid_delta = _is_invalid("reason") - _is_invalid("first_reason")

            def write_quarantine(_: int) -> None:
                txn.replace(
                    REJECTED_LINES, validated_df.where(is_still_rejected), chunks
                )

            receipts_df = receipts.build_receipts(changed_df, F.lit(0), invalid_delta)
            return _write_validated_lines(
                txn, changed_df, detector, receipts_df, write_quarantine
            )


def batch_report(store: Store) -> DataFrame:
    """Return the receipt of each ingested batch with a running total of stored readings."""
    aggregates = (
        F.sum(name).alias(name) for name in BATCH_RECEIPTS.columns if name != "batch_id"
    )
    batches = (
        store.read(BATCH_RECEIPTS)
        .dropna(subset="batch_id")
        .groupBy("batch_id")
        .agg(*aggregates)
    )
    return running_totals(
        batches, [], "batch_id", {"total_inserted": Total(F.sum, "inserted")}
    )


def _validate_batches(
    txn: Transaction, lines: DataFrame, all_or_nothing: bool
) -> DataFrame:
    has_no_batch = F.isnull("batch_id")
    validated_df = validate_lines(
        lines, txn.read(SENSORS), keep_payloads=has_no_batch | all_or_nothing
    )
    validated_df = validated_df.withColumn(
        "reason", F.when(has_no_batch, NO_BATCH).otherwise(F.col("reason"))
    )
    if not all_or_nothing:
        return validated_df
    invalid_batches = (
        validated_df.where("reason IS NOT NULL").select("batch_id").distinct()
    )
    batch_rejections = invalid_batches.withColumn("refusal", F.lit(BATCH_REJECTED))
    joined_df = look_up(validated_df, batch_rejections, ["batch_id"], "left")
    return joined_df.withColumn("reason", F.coalesce("reason", "refusal"))


def _is_invalid(reason_col: str) -> Column:
    return (F.col(reason_col) != BATCH_REJECTED).eqNullSafe(True).cast("int")


def _write_validated_lines(
    txn: Transaction,
    validated_df: DataFrame,
    detector: DetectorConfig | None,
    receipts_df: DataFrame,
    write_quarantine: Callable[[int], None],
) -> int:
    """Write valid lines, receipts and quarantined lines. Empty input writes nothing.

    ``write_quarantine`` is called with the number of rejected lines.
    """
    reason_counts = dict(validated_df.groupBy("reason").count().collect())
    if not reason_counts:
        return 0
    if NO_BATCH in reason_counts:
        log.error(
            "%d lines quarantined: their file's name gives no batch id",
            reason_counts[NO_BATCH],
        )
    total_count = sum(reason_counts.values())
    valid_count = reason_counts.get(None, 0)
    # Updating the mark forces a commit conflict if concurrent runs ingest the same lines.
    txn.marks[LINES_INGESTED] = txn.marks.get(LINES_INGESTED, 0) + total_count

    def write_readings() -> None:
        valid_df = validated_df.where("reason IS NULL")
        if detector:
            store_and_score(txn, valid_df, detector)
        else:
            store_readings(txn, valid_df)

    write_receipts = partial(txn.append, BATCH_RECEIPTS, receipts_df)
    run_concurrently(
        txn.spark,
        write_readings,
        partial(write_quarantine, total_count - valid_count),
        write_receipts,
    )
    return valid_count

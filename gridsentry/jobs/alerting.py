"""Alert log writes: scoring new readings, importing alerts and allocating alert ids."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridsentry.jobs.history import store_readings, stored_history
from gridsentry.operators import anomaly
from gridsentry.operators.anomaly import DEFAULT_DETECTOR, DetectorConfig
from gridsentry.operators.validation import validate_alert_imports
from gridsentry.schemas import ALERTS, REJECTED_ALERTS, SENSORS
from gridsentry.session import cached, run_concurrently
from gridsentry.sources.store import Transaction, Store

# The id space is split into a few ranges, and the store tracks a high-water mark for each.
# New ids come from the first range with headroom, so one huge imported id cannot exhaust them.
MAX_ALERT_IDS = "highest_alert_ids"
_RANGE_BITS = 56
_ID_HEADROOM_PER_WRITE = 2**54


def store_and_score(
    change: Transaction,
    readings: DataFrame,
    detector: DetectorConfig = DEFAULT_DETECTOR,
) -> None:
    """Append complete batches of readings, score them against committed history and log alerts."""

    def score_readings() -> None:
        with stored_history(change.base, readings, detector) as history:
            log_alerts(change, anomaly.arrival_alerts(readings, history, detector))

    run_concurrently(
        change.spark, score_readings, lambda: store_readings(change, readings)
    )


def log_alerts(change: Transaction, alerts: DataFrame) -> None:
    """Append detector alerts as unresolved, assigning each a new id."""
    _append_with_ids(
        change, alerts.withColumns({"alert_id": F.lit(None), "resolved": F.lit(False)})
    )


def import_alerts(store: Store, imports: DataFrame, now: datetime) -> None:
    """Append imported alerts that satisfy the log's constraints and quarantine the rest.

    Missing values default to unresolved, detected at ``now`` and a newly allocated id. Imports
    already in the log are skipped, so the job is idempotent.
    """
    with store.change() as change:
        alert_log = change.read(ALERTS)
        new_imports = imports.join(alert_log, "import_id", "anti")
        with cached(
            validate_alert_imports(new_imports, alert_log, change.read(SENSORS))
        ) as validated_imports:
            change.upsert(
                REJECTED_ALERTS, validated_imports.where("reason IS NOT NULL")
            )
            valid_alerts = (
                validated_imports.where("reason IS NULL")
                .withColumn("detected_at", F.coalesce("detected_at", F.lit(now)))
                .fillna(False, "resolved")
            )
            reserve_alert_ids(change, valid_alerts)
            _append_with_ids(change, valid_alerts)


def reserve_alert_ids(change: Transaction, alerts: DataFrame) -> None:
    """Advance the high-water marks so the ids in ``alerts`` are never allocated to new alerts."""
    grouped_by_range = alerts.where("alert_id >= 0").groupBy(
        F.shiftright("alert_id", _RANGE_BITS)
    )
    max_id_rows = grouped_by_range.agg(F.max("alert_id").alias("highest")).collect()
    _reserve_ids(change, (row.highest for row in max_id_rows))


def _reserve_ids(change: Transaction, ids: Iterable[int]) -> None:
    max_ids = _max_id_by_range([*change.marks.get(MAX_ALERT_IDS, []), *ids])
    change.marks[MAX_ALERT_IDS] = list(max_ids.values())


def _append_with_ids(change: Transaction, alerts: DataFrame) -> None:
    """Append alerts, generating missing ids per write task, so they are unique but not consecutive."""
    new_id = F.monotonically_increasing_id() + _first_free_id(change)
    observation = Observation()

    def assign_ids(df: DataFrame) -> DataFrame:
        df = df.withColumn("_new_id", new_id).observe(
            observation, F.max("_new_id").alias("id")
        )
        return df.withColumn("alert_id", F.coalesce("alert_id", "_new_id")).drop(
            "_new_id"
        )

    if change.append(ALERTS, alerts, assign_ids):
        _reserve_ids(change, observation.get.values())


def _first_free_id(change: Transaction) -> int:
    max_ids = _max_id_by_range(change.marks.get(MAX_ALERT_IDS, []))
    for range_index in range(2 ** (63 - _RANGE_BITS)):
        next_id = max_ids.get(range_index, range_index << _RANGE_BITS) + 1
        if (next_id + _ID_HEADROOM_PER_WRITE) >> _RANGE_BITS == range_index:
            return next_id
    raise OverflowError("the alert log has no ids left")


def _max_id_by_range(ids: list[int]) -> dict[int, int]:
    return {alert_id >> _RANGE_BITS: alert_id for alert_id in sorted(ids)}

"""Test that batch jobs are idempotent and can fail at any step without data loss or duplicates."""

from __future__ import annotations

from unittest import mock

import pytest

from gridsentry import schemas
from gridsentry.functions.times import DAY, HOUR, utc
from gridsentry.jobs import refresh
from gridsentry.jobs.alerting import import_alerts
from gridsentry.jobs.cycle import run_cycle
from gridsentry.jobs.ingest import batch_report, ingest, replay_quarantine
from gridsentry.jobs.lifecycle import compact, expire_readings
from gridsentry.jobs.loading import bootstrap, load_history, register_sensors, restore
from gridsentry.operators import rollups
from gridsentry.operators.anomaly import DEFAULT_DETECTOR
from gridsentry.plans import upkeep_sql
from gridsentry.schemas import (
    ALERTS,
    FEED,
    HOURLY_SUMMARY,
    KPIS,
    READINGS,
    SENSORS,
    ZONE_SUMMARY,
)
from gridsentry.sources.exports import Export
from tests.compare import assert_rows_equal, run_sql
from tests.failures import failing_after_writing
from tests.rows import (
    NOW,
    at,
    make_df,
    line,
    reading,
    sensor,
    make_feed_with_spike,
    write_export,
)


def counts(store, *tables) -> list[int]:
    return [store.read(table).count() for table in tables]


def test_initial_load_accounts_for_all_readings_and_runs_once(spark, store):
    readings = make_df(
        spark, READINGS, [reading(), reading(), reading(sensor_id="ghost")]
    )
    for name in ("a", "ghost"):
        load_history(store, make_df(spark, SENSORS, [sensor(name)]), readings)
        assert counts(store, SENSORS, READINGS, schemas.REJECTED_READINGS) == [1, 2, 1]
    assert store.snapshot().schemas.keys() >= {
        table.name for table in schemas.CORE_TABLES
    }
    assert counts(store, HOURLY_SUMMARY, ZONE_SUMMARY) == [0, 0]


@pytest.mark.parametrize(
    ("job", "offered", "changed"),
    [
        (
            register_sensors,
            schemas.REGISTRATIONS,
            (SENSORS, schemas.REJECTED_REGISTRATIONS),
        ),
        (import_alerts, schemas.ALERT_IMPORTS, (ALERTS, schemas.REJECTED_ALERTS)),
    ],
)
def test_import_jobs_are_idempotent(store, awkward_export, job, offered, changed):
    export = Export(store.spark, awkward_export)
    restore(store, export, [SENSORS, ALERTS])
    job(store, export.read(offered), NOW)
    first_snapshot = store.snapshot()
    job(store, export.read(offered), NOW + HOUR)
    for table in changed:
        assert not first_snapshot.read(table).isEmpty()
        assert_rows_equal(store.read(table), first_snapshot.read(table))


def test_empty_feed_ingests_no_rows(spark, store):
    assert ingest(store, make_df(spark, FEED, []), detector=DEFAULT_DETECTOR) == 0


def test_readings_and_alerts_are_committed_atomically_and_exactly_once(
    spark, registered
):
    lines = make_df(spark, FEED, make_feed_with_spike())
    output_tables = (READINGS, ALERTS, schemas.REJECTED_LINES)
    with failing_after_writing(READINGS):
        ingest(registered, lines, detector=DEFAULT_DETECTOR)
    assert counts(registered, *output_tables) == [0, 0, 0]
    assert [ingest(registered, lines, detector=DEFAULT_DETECTOR) for _ in range(2)] == [
        12,
        0,
    ]
    assert counts(registered, *output_tables) == [12, 1, 1]


def test_incremental_ingest_scores_against_history_and_assigns_unique_alert_ids(
    spark, registered
):
    min_timestamp_line = line(98, 2, utc("0001-01-01"), temperature=99)
    for lines in (
        make_feed_with_spike(),
        [min_timestamp_line, line(99, 3, at(30), current=99)],
    ):
        ingest(registered, make_df(spark, FEED, lines), detector=DEFAULT_DETECTOR)
    alerts = registered.read(ALERTS)
    expected = [
        (11, "voltage", False),
        (98, "temperature", False),
        (99, "current", False),
    ]
    assert_rows_equal(alerts.select("line_id", "metric", "resolved"), expected)
    assert alerts.select("alert_id").dropna().distinct().count() == 3


def test_all_lines_of_rejected_batch_are_quarantined(spark, registered):
    lines = [line(1, 1), line(2, 2), line(3, 2, voltage="high")]
    assert ingest(registered, make_df(spark, FEED, lines), all_or_nothing=True) == 1
    expected = [
        (lines[1]["payload"], "batch_refused"),
        (lines[2]["payload"], "bad_number"),
    ]
    assert_rows_equal(
        registered.read(schemas.REJECTED_LINES).select("payload", "reason"), expected
    )


@pytest.mark.parametrize("ids", [(1, 2), (3, 4)], ids=["same ids", "new ids"])
def test_rejected_batch_is_ingested_after_correction(spark, registered, ids):
    invalid = [line(1), line(2, voltage="high")]
    corrected = [line(line_id) | {"received_at": at(5)} for line_id in ids]
    feeds = [
        make_df(spark, FEED, lines)
        for lines in (invalid, invalid + corrected, invalid + corrected)
    ]
    assert [ingest(registered, lines, all_or_nothing=True) for lines in feeds] == [
        0,
        2,
        0,
    ]
    assert counts(registered, READINGS, schemas.REJECTED_LINES) == [2, 2]
    assert_rows_equal(batch_report(registered), [(1, 4, 1, 2, 2)])


def test_all_new_lines_of_existing_batch_are_ingested(spark, registered):
    ids = [0, 63, -1, 2**63 - 1, 1, 64, 127, -64, -65, -(2**63)]
    feeds = [make_df(spark, FEED, map(line, line_ids)) for line_ids in (ids[:4], ids)]
    assert [ingest(registered, lines) for lines in feeds] == [4, 6]


def test_quarantine_replay_ingests_recovered_lines_exactly_once_after_failure(
    spark, store
):
    lines = make_df(spark, FEED, make_feed_with_spike())
    output_tables = (READINGS, ALERTS, schemas.REJECTED_LINES)
    assert ingest(store, lines, detector=DEFAULT_DETECTOR) == 0
    store.replace(SENSORS, make_df(spark, SENSORS, [sensor()]))
    with failing_after_writing(ALERTS):
        replay_quarantine(store, detector=DEFAULT_DETECTOR)
    assert counts(store, *output_tables) == [0, 0, 13]
    assert [replay_quarantine(store, detector=DEFAULT_DETECTOR) for _ in range(2)] == [
        12,
        0,
    ]
    assert ingest(store, lines, detector=DEFAULT_DETECTOR) == 0
    assert counts(store, *output_tables) == [12, 1, 1]
    assert_rows_equal(batch_report(store), [(1, 13, 1, 12, 12)])


def test_bootstrap_writes_historical_alerts_exactly_once(spark, store, tmp_path):
    history = [reading(at(minute), 300 if minute == 0 else 230) for minute in range(12)]
    export = write_export(tmp_path / "export", {SENSORS: [sensor()], READINGS: history})
    args = (spark, store.folder.location, at(20), Export(spark, export))
    for table in (ALERTS, KPIS):
        with failing_after_writing(table):
            bootstrap(*args)
    bootstrap(*args)
    assert_rows_equal(
        store.read(ALERTS).select("detected_at", "resolved"), [(at(20), False)]
    )
    assert_rows_equal(
        store.read(KPIS).select("reading_count", "alert_count"), [(12, 1)]
    )


def test_cycle_returns_expired_folders(spark, registered):
    registered.replace(READINGS, make_df(spark, READINGS, [reading()]))
    unused = run_cycle(
        spark, registered.folder.location, NOW + 100 * DAY, make_df(spark, FEED, [])
    )
    assert len(unused) == 1 and unused == registered.unused_folders()


def test_cycle_retried_after_failure_at_each_step_writes_no_duplicates(
    spark, registered
):
    args = (
        spark,
        registered.folder.location,
        at(70),
        make_df(spark, FEED, make_feed_with_spike()),
    )
    for table in (ALERTS, HOURLY_SUMMARY, KPIS):
        with failing_after_writing(table):
            run_cycle(*args)
    run_cycle(*args)
    assert counts(registered, READINGS, ALERTS, HOURLY_SUMMARY) == [12, 1, 1]
    assert_rows_equal(
        registered.read(KPIS).select("reading_count", "alert_count"), [(12, 1)]
    )


def test_failed_compaction_does_not_lose_or_duplicate_rows(spark, registered):
    for batch_id in (1, 2):
        ingest(registered, make_df(spark, FEED, [line(batch_id, batch_id)]))
    with failing_after_writing(READINGS):
        compact(registered, READINGS)
    registered.reclaim()
    assert_rows_equal(registered.read(READINGS).select("line_id"), [(1,), (2,)])


def test_repaired_rollup_matches_full_rebuild(spark, store, awkward_export):
    built_at = NOW - 2 * HOUR
    refresh.refresh_hourly(
        store, source=Export(spark, awkward_export, received_by=built_at)
    )
    restore(store, Export(spark, awkward_export), [READINGS])
    for _ in range(2):
        refresh.repair_hourly(store, built_at)
        stored = store.read(HOURLY_SUMMARY).select(*HOURLY_SUMMARY.columns)
        assert_rows_equal(stored, run_sql(awkward_export, upkeep_sql.HOURLY_SUMMARY))


def test_full_refresh_preserves_summaries_of_expired_readings(spark, registered):
    def refresh_all():
        for job in (refresh.refresh_hourly, refresh.refresh_zones, refresh.upsert_kpis):
            job(registered)

    registered.replace(
        READINGS, make_df(spark, READINGS, [reading(at(m)) for m in (0, 1, 60)])
    )
    refresh_all()
    before = registered.snapshot()
    expire_readings(registered, at(60) + 90 * DAY)
    ingest(registered, make_df(spark, FEED, [line(1, time=at(2))]))
    refresh_all()
    assert refresh.repair_hourly(registered, at(1)).select("bucket").count() == 1
    for table in (HOURLY_SUMMARY, ZONE_SUMMARY, KPIS):
        assert_rows_equal(registered.read(table), before.read(table))


def test_refresh_is_noop_when_range_has_no_complete_bucket(spark, registered):
    registered.replace(READINGS, make_df(spark, READINGS, [reading(at(30))]))
    refresh.refresh_hourly(registered)
    before = registered.snapshot().parts
    refresh.refresh_hourly(registered, at(1), at(59))
    assert registered.snapshot().parts == before


def test_bootstrap_range_partitions_history_and_aggregates_it_once(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("gridsentry.sources.store.ROWS_PER_WRITER", 100)
    row_count = 200 * spark.sparkContext.defaultParallelism
    tables = {
        SENSORS: [sensor()],
        READINGS: [reading(at(0, n)) for n in range(row_count)],
    }
    export = Export(spark, write_export(tmp_path / "export", tables))
    with mock.patch.object(rollups, "totals", wraps=rollups.totals) as totals_spy:
        bootstrap(spark, store.folder.location, NOW, export)
    assert [call.args[0].count() for call in totals_spy.call_args_list] == [
        row_count,
        1,
        1,
    ]
    assert len(store.read(READINGS).inputFiles()) == row_count // 100
    for table in (HOURLY_SUMMARY, ZONE_SUMMARY, KPIS):
        assert_rows_equal(
            store.read(table).select("reading_count", "avg_voltage"), [(row_count, 230)]
        )

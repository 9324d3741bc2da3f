"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from gridsentry.functions.times import DAY, SECOND
from gridsentry.plans import (
    audits,
    dashboard,
    streams_sql,
)
from gridsentry.schemas import (
    ALERTS,
    CLOSED_HOURS,
    FEED,
    HOURLY_SUMMARY,
    KPIS,
    READINGS,
    SENSORS,
    SILENCE_NOTICES,
    TOO_LATE_READINGS,
    ZONE_SUMMARY,
    Table,
)
from gridsentry.sources.landing import read_parquet_stream
from gridsentry.sources.store import Store
from gridsentry.streaming import closed_hours, service, silence, summaries
from tests.compare import assert_rows_equal, run_sql
from tests.failures import FAILURE_MESSAGE
from tests.rows import (
    to_arrow_table,
    at,
    make_df,
    line,
    read_export,
    reading,
    make_feed_with_spike,
)


def write_landing_file(store: Store, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Add a Parquet file to the table's landing directory and return a stream of that directory."""
    landing_dir = Path(store.folder.location).with_name(table.name)
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )
    return read_parquet_stream(store.spark, table, str(landing_dir))


def split_into_thirds(rows: list[dict]) -> list[list[dict]]:
    """Split rows into up to three groups of whole batches. Edge-case data is far from time order."""
    get_batch_id = itemgetter("batch_id")
    batches = [
        list(group)
        for _, group in groupby(sorted(rows, key=get_batch_id), get_batch_id)
    ]
    return [
        sum(batch_group, []) for batch_group in batched(batches, len(batches) // 3 + 1)
    ]


@contextmanager
def failing_before_the_checkpoint() -> Iterator[None]:
    """Inject and expect a failure between commit and checkpoint, so Spark replays the micro-batch."""
    with mock.patch.object(Store, "reclaim", side_effect=OSError(FAILURE_MESSAGE)):
        with pytest.raises(StreamingQueryException, match=FAILURE_MESSAGE):
            yield


def test_kpis_are_independent_of_alert_and_reading_arrival_order(store, awkward_export):
    readings, alerts = (
        read_export(awkward_export, table) for table in (READINGS, ALERTS)
    )
    batches = [
        ([], alerts[:400]),
        (readings[:3000], []),
        (readings[3000:], []),
        ([], alerts[400:]),
    ]
    for new_readings, new_alerts in batches:
        input_streams = write_landing_file(
            store, READINGS, new_readings
        ), write_landing_file(store, ALERTS, new_alerts)
        summaries.start_kpi_stream(store, *input_streams).awaitTermination()
    assert_rows_equal(store.read(KPIS), run_sql(awkward_export, streams_sql.ALL_KPIS))


def test_hourly_window_is_emitted_once_after_allowed_lateness(store):
    def process_batch(*rows: dict) -> DataFrame:
        closed_hours.start_closed_hours_stream(
            store, write_landing_file(store, READINGS, rows)
        ).awaitTermination()
        return store.read(CLOSED_HOURS).select("bucket", "reading_count")

    at_cutoff = reading(received_at=at(180))
    after_cutoff = reading(received_at=at(180, 1))
    assert process_batch(reading(at(600), received_at=at(5)), at_cutoff).isEmpty()
    with failing_before_the_checkpoint():
        process_batch(at_cutoff, after_cutoff)
    assert_rows_equal(process_batch(reading(received_at=at(10))), [(at(0), 2)])
    assert store.read(TOO_LATE_READINGS).count() == 2
    closed_hours.close_hours(store, at(780))
    assert_rows_equal(process_batch(), [(at(0), 2), (at(600), 1)])


def test_silence_notice_opens_on_timeout_and_closes_when_readings_resume(registered):
    def process_batch(*arrivals: tuple) -> DataFrame:
        rows = [
            reading(sensor_id=sensor_id, received_at=received_at)
            for sensor_id, received_at in arrivals
        ]
        silence.start_silence_stream(
            registered, write_landing_file(registered, READINGS, rows)
        ).awaitTermination()
        return registered.read(SILENCE_NOTICES)

    assert process_batch(("a", at(0)), ("a", at(60)), ("ghost", at(120))).isEmpty()
    assert_rows_equal(
        process_batch(("ghost", at(120, 1))), [("a", at(60), at(120), None)]
    )
    with failing_before_the_checkpoint():
        process_batch(("a", at(300)))
    closed_notice = ("a", at(60), at(120), at(300))
    assert_rows_equal(process_batch(("a", at(300))), [closed_notice])
    silence.check_silence(registered, at(361))
    assert_rows_equal(
        registered.read(SILENCE_NOTICES), [closed_notice, ("a", at(300), at(360), None)]
    )


def test_service_catches_up_after_restart(spark, registered):
    def run_service_once(now, lines: list[dict]) -> None:
        store = Store(spark, registered.folder.location)
        feed = write_landing_file(registered, FEED, lines)
        service.serve(store, feed, SECOND / 5, clock=lambda: now, until=lambda: True)

    run_service_once(at(65), make_feed_with_spike())
    status = dashboard.sensor_status(spark, registered.folder.location, at(65))
    assert_rows_equal(status.select("sensor_id", "status"), [("a", "critical")])

    run_service_once(at(65) + 90 * DAY, [line(99, 2, at(300))])
    expected_hourly_counts = [(at(0), 12), (at(300), 1)]
    assert_rows_equal(
        registered.read(KPIS).select("bucket", "reading_count"), expected_hourly_counts
    )
    assert_rows_equal(
        registered.read(HOURLY_SUMMARY).select("bucket", "reading_count"),
        expected_hourly_counts,
    )
    assert_rows_equal(registered.read(ZONE_SUMMARY).select("reading_count"), [(13,)])
    assert_rows_equal(registered.read(READINGS).select("line_id"), [(99,)])
    reporting_sensors = audits.approx_reporting_sensors(
        spark, registered.folder.location
    )
    assert_rows_equal(
        reporting_sensors.select("bucket", "reading_count"), expected_hourly_counts
    )


def test_hourly_rollup_runs_as_soon_as_refresh_policy_allows(spark, registered):
    registered.replace(READINGS, make_df(spark, READINGS, [reading()]))
    rollup_counts = []
    for minute in (59, 60, 61):
        service.run_maintenance(registered, at(minute))
        rollup_counts.append(registered.read(HOURLY_SUMMARY).count())
    assert rollup_counts == [0, 0, 1]
    parts_before = registered.snapshot().parts
    service.run_maintenance(registered, at(62))
    assert registered.snapshot().parts == parts_before


def test_running_service_ingests_new_files_and_aggregates_completed_hours(registered):
    now, file_written, deadline = at(30), False, time.monotonic() + 120

    def advance_and_poll_kpis() -> bool:
        nonlocal now, file_written
        if not file_written:
            write_landing_file(registered, FEED, make_feed_with_spike())
            file_written = True
        if registered.read(ALERTS).count():
            now = at(61)
        return registered.read(KPIS).count() > 0 or time.monotonic() > deadline

    feed = write_landing_file(registered, FEED, [])
    service.serve(
        registered, feed, SECOND / 2, clock=lambda: now, until=advance_and_poll_kpis
    )
    assert_rows_equal(
        registered.read(KPIS).select("reading_count", "alert_count"), [(12, 1)]
    )

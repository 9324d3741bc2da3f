"""Test commits, snapshot isolation and file cleanup in the table store."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.times import DAY, HOUR
from gridsentry.jobs.lifecycle import compact, expire_readings
from gridsentry.jobs.loading import restore
from gridsentry.schemas import KPIS, READINGS, SENSORS
from gridsentry.sources.exports import Export
from gridsentry.sources.store import ConcurrentModificationError, Store
from gridsentry.streaming.service import run_maintenance
from tests.compare import assert_rows_equal
from tests.rows import NOON, at, make_df, reading, sensor, write_export


def append_readings(store: Store, *minutes: float) -> None:
    with store.change() as txn:
        txn.append(
            READINGS, make_df(store.spark, READINGS, map(reading, map(at, minutes)))
        )


def make_kpis_df(store: Store, *rows: tuple[int, str, int | None]) -> DataFrame:
    records = (
        {"bucket": at(m), "sensor_id": sensor_id, "reading_count": n}
        for m, sensor_id, n in rows
    )
    return make_df(store.spark, KPIS, records)


def list_data_files(store: Store) -> set[Path]:
    return set(Path(store.folder.location).rglob("part-*.parquet"))


def test_time_range_read_prunes_chunks(store):
    append_readings(store, -1, 0, 59, 60, 120)
    df = store.read(READINGS, at(30), at(120))
    assert len(df.inputFiles()) == 2
    assert_rows_equal(df.select("time"), [(at(59),), (at(60),)])


def test_failed_transaction_commits_no_tables(spark, store):
    failing_df = make_df(spark, READINGS, [reading()]).withColumn(
        "batch_id", F.raise_error("lost")
    )
    with pytest.raises(PySparkException), store.change() as txn:
        txn.append(SENSORS, make_df(spark, SENSORS, [sensor()]))
        txn.append(READINGS, failing_df)
    assert store.read(SENSORS).isEmpty()
    store.reclaim()
    assert not list_data_files(store)


def test_reads_are_snapshot_isolated(store):
    append_readings(store, 0)
    snapshot_df = store.read(READINGS)
    expire_readings(store, NOON + 100 * DAY)
    store.reclaim(grace=HOUR)
    assert (snapshot_df.count(), store.read(READINGS).count()) == (1, 0)


def test_upsert_rewrites_only_affected_chunks(store):
    store.replace(KPIS, make_kpis_df(store, (0, "a", 1), (60, "a", 2), (60, "b", 3)))
    unaffected_files = store.read(KPIS, end=at(60)).inputFiles()
    with store.change() as txn:
        txn.upsert(KPIS, make_kpis_df(store, (60, "a", None)))
    expected = [(at(0), "a", 1), (at(60), "a", None), (at(60), "b", 3)]
    assert_rows_equal(
        store.read(KPIS).select("bucket", "sensor_id", "reading_count"), expected
    )
    assert store.read(KPIS, end=at(60)).inputFiles() == unaffected_files


def test_upsert_writes_each_chunk_once(store):
    store.replace(KPIS, make_kpis_df(store, (0, "a", 1)))
    files_before = list_data_files(store)
    with store.change() as txn:
        txn.upsert(KPIS, make_kpis_df(store, (0, "b", 2), (60, "b", 3)))
    assert len(list_data_files(store) - files_before) == 2


def test_concurrent_appends_both_commit(spark, store):
    with store.change() as txn:
        txn.append(READINGS, make_df(spark, READINGS, [reading()]))
        append_readings(Store(spark, store.folder.location), 1)
    assert store.read(READINGS).count() == 2


def test_conflicting_upserts_fail_on_second_commit(store):
    with pytest.raises(ConcurrentModificationError), store.change() as txn:
        txn.upsert(KPIS, make_kpis_df(store, (0, "a", 1)))
        with store.change() as concurrent_txn:
            concurrent_txn.upsert(KPIS, make_kpis_df(store, (0, "a", 2)))
    assert_rows_equal(store.read(KPIS).select("reading_count"), [(2,)])


def test_concurrent_updates_to_same_progress_marker_conflict(store):
    with pytest.raises(ConcurrentModificationError), store.change() as txn:
        txn.marks["progress"] = 1
        with store.change() as concurrent_txn:
            concurrent_txn.marks["progress"] = 1


def test_write_rejects_schema_mismatch(spark, store):
    sensors = make_df(spark, SENSORS, [sensor()])
    store.replace(SENSORS, sensors)
    with pytest.raises(ValueError, match="other columns"):
        store.replace(replace(SENSORS, columns={"sensor_id": "string"}), sensors)


def test_compaction_skips_open_chunks_and_large_files(store):
    append_readings(store, 0, 60)
    append_readings(store, 0, 60)
    original_df = store.read(READINGS)
    compact(store, READINGS, small_file_bytes=1)
    assert sorted(store.read(READINGS).inputFiles()) == sorted(original_df.inputFiles())
    compact(store, READINGS, closed_by=at(119))
    assert len(store.read(READINGS).inputFiles()) == 3
    assert_rows_equal(store.read(READINGS), original_df)


def test_store_instance_reclaims_only_files_it_wrote(spark, store):
    append_readings(store, 0, 60)
    written_files = list_data_files(store)
    other_store = Store(spark, store.folder.location)
    assert len(expire_readings(other_store, at(119) + 90 * DAY)) == 1
    assert not expire_readings(other_store, at(119) + 90 * DAY)
    other_store.reclaim()
    assert (
        list_data_files(store) == written_files
        and len(other_store.unused_folders()) == 1
    )
    store.reclaim()
    assert len(list_data_files(store)) == 1 and not other_store.unused_folders()


def test_restore_writes_single_partition_input_in_parallel(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("gridsentry.sources.store.ROWS_PER_WRITER", 100)
    row_count = 200 * spark.sparkContext.defaultParallelism
    rows = [reading(at(0, i)) for i in range(row_count)]
    export = Export(spark, write_export(tmp_path / "export", {READINGS: rows}))
    restore(store, export, [READINGS])
    rows_by_file = (
        store.read(READINGS).select(F.input_file_name().alias("file")).groupBy("file")
    )
    assert rows_by_file.count().agg(F.max("count")).first()[0] < 200
    assert_rows_equal(
        store.read(READINGS).select(*READINGS.columns), export.read(READINGS)
    )


def test_maintenance_compacts_late_rows_without_rewriting_entire_chunk(spark, store):
    def append_large_batch() -> None:
        df = spark.range(200_000).crossJoin(make_df(spark, READINGS, [reading()]))
        with store.change() as txn:
            txn.append(READINGS, df.withColumn("batch_id", F.xxhash64("id")))

    append_large_batch()
    (large_file,) = store.read(READINGS).inputFiles()
    append_readings(store, 1)
    append_readings(store, 2)
    run_maintenance(store, at(5))
    files = store.read(READINGS).inputFiles()
    assert large_file in files and len(files) == 2
    append_large_batch()
    run_maintenance(store, at(20))
    assert len(store.read(READINGS).inputFiles()) == 1
    assert store.read(READINGS).count() == 400_002

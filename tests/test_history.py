"""Test that scoring, the status panel and period reports scan only the history they need."""

from __future__ import annotations

from collections import Counter
from unittest import mock

from pyspark.sql import functions as F

from gridsentry.functions.times import DAY, HOUR, utc
from gridsentry.jobs.alerting import store_and_score
from gridsentry.jobs.history import stored_history, sum_up_chunks
from gridsentry.jobs.ingest import ingest
from gridsentry.jobs.lifecycle import compact, expire_readings
from gridsentry.jobs.loading import restore
from gridsentry.operators import anomaly
from gridsentry.operators.anomaly import DEFAULT_DETECTOR
from gridsentry.operators.joins import look_up, filter_near_periods
from gridsentry.plans import dashboard, dashboard_sql, detection_sql
from gridsentry.schemas import ALERTS, FEED, READING_SUMS, READINGS, SENSORS
from gridsentry.sources.exports import Export
from tests.compare import assert_rows_equal, run_sql
from tests.rows import NOW, at, make_df, line, read_export, reading
from tests.test_streams import split_into_thirds


def get_input_files(df, table) -> list[str]:
    return [path for path in df.inputFiles() if f"/{table.name}/" in path]


def test_many_late_sensors_do_not_extend_lookback_of_other_sensors(spark):
    late_ids = [f"late {n}" for n in range(4500)]
    old_rows = [
        reading(at(m), sensor_id=name)
        for name in (*late_ids, "punctual")
        for m in (-600, -10)
    ]
    stored = make_df(spark, READINGS, old_rows)
    new_rows = [reading(at(-590), sensor_id=name) for name in late_ids] + [
        reading(sensor_id="punctual")
    ]
    lookback_starts = anomaly.get_lookback_starts(make_df(spark, READINGS, new_rows))
    # Force an overflow if the on-time sensor's old reading is aggregated.
    is_outside_lookback = (F.col("sensor_id") == "punctual") & (
        F.col("time") == at(-600)
    )
    overflow_sums = anomaly.compute_hourly_sums(stored.where(is_outside_lookback))
    overflow_sums = overflow_sums.withColumn("window_count", F.lit(2**63 - 1))
    history = anomaly.aggregate_history(
        stored, lookback_starts, DEFAULT_DETECTOR, overflow_sums
    )
    assert history.agg(F.sum("window_count")).first()[0] == 2 * len(late_ids) + 1


def test_late_reading_scans_one_old_chunk_and_uses_precomputed_sums(spark, store):
    store.replace(
        READINGS,
        make_df(spark, READINGS, [reading(at(-20 * step)) for step in range(30)]),
    )
    sum_up_chunks(store, at(5))
    new_readings = make_df(spark, READINGS, [reading(at(-410))])
    with stored_history(store.snapshot(), new_readings, DEFAULT_DETECTOR) as history:
        assert history.agg(F.sum("window_count")).first()[0] == 24
    assert len(get_input_files(history.select("*"), READINGS)) == 2


def test_stored_readings_are_aggregated_before_shuffle(spark, store, capsys):
    old_rows = [
        reading(at(-step), sensor_id=name) for name in "ab" for step in range(90)
    ]
    store.replace(READINGS, make_df(spark, READINGS, old_rows))
    # As with a micro-batch, Spark has no size statistics for this DataFrame's source.
    new_readings = spark.createDataFrame(
        [("a", at(0))], "sensor_id string, time timestamp"
    )
    with stored_history(store.snapshot(), new_readings, DEFAULT_DETECTOR) as history:
        history.explain()
        assert history.agg(F.sum("window_count")).first()[0] == 60
    plan = capsys.readouterr().out
    assert "Inner, BuildRight" in plan and "SortMergeJoin" not in plan


def test_scoring_is_unaffected_by_preaggregation_and_compaction(
    spark, store, awkward_export
):
    for batch_index, rows in enumerate(
        split_into_thirds(read_export(awkward_export, READINGS))
    ):
        with store.change() as transaction:
            store_and_score(transaction, make_df(spark, READINGS, rows))
        if batch_index == 0:
            sum_up_chunks(store, NOW)
        else:
            compact(store, READINGS, closed_by=NOW - 6 * HOUR)
    expected = run_sql(awkward_export, detection_sql.ARRIVAL_ALERTS)
    assert_rows_equal(store.read(ALERTS).select(*expected.column_names), expected)

    expire_readings(store, NOW, keep=3 * HOUR)
    sum_up_chunks(store, NOW + 10_000 * DAY)
    aggregated_count = store.read(READING_SUMS).agg(F.sum("window_count")).first()[0]
    assert aggregated_count == store.read(READINGS).count()


def test_status_panel_on_store_does_not_scan_readings(spark, store, awkward_export):
    restore(store, Export(spark, awkward_export), [SENSORS, READINGS, ALERTS])
    status = dashboard.sensor_status(spark, store.folder.location, NOW)
    assert not get_input_files(status, READINGS)
    assert_rows_equal(status, run_sql(awkward_export, dashboard_sql.SENSOR_STATUS))


def test_status_panel_handles_late_readings_and_retention(spark, registered):
    def get_status():
        status = dashboard.sensor_status(spark, registered.folder.location)
        return status.select("voltage", "status")

    registered.replace(READINGS, make_df(spark, READINGS, [reading(voltage=231)]))
    ingest(registered, make_df(spark, FEED, [line(1, 2, at(-5), voltage=232)]))
    assert_rows_equal(get_status(), [(231, "silent")])
    ingest(registered, make_df(spark, FEED, [line(2, 3, voltage=229)]))
    assert_rows_equal(get_status(), [(229, "silent")])
    expire_readings(registered, NOW + 100 * DAY)
    assert_rows_equal(get_status(), [(None, "silent")])


def test_filter_near_periods_keeps_only_nearby_hours_per_sensor(spark):
    rows = [
        reading(at(60 * hour), sensor_id=name) for name in "abc" for hour in range(10)
    ]
    periods = [
        ("a", at(130), at(150)),
        ("a", at(420), at(0)),
        ("b", utc("1900-01-01"), at(9000)),
    ]
    periods = spark.createDataFrame(periods, ["sensor_id", "starts_at", "ends_at"])
    filtered = filter_near_periods(
        make_df(spark, READINGS, rows).select("sensor_id", "time"), periods, HOUR
    )
    hours = {"a": (1, 2, 6, 7), "b": range(10)}
    assert_rows_equal(
        filtered, [(name, at(60 * hour)) for name in hours for hour in hours[name]]
    )


def test_skewed_sensor_history_is_distributed_across_partitions_without_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stored = make_df(spark, READINGS, [reading(at(-minute)) for minute in range(2400)])
    late_readings = make_df(
        spark, READINGS, [reading(at(-minute)) for minute in range(0, 2400, 20)]
    )

    class PartitionTrackingConfig(anomaly.DetectorConfig):
        terms = {"window_count": F.lit(1), "voltage_sum": F.col("_task")}

    def look_up_with_partition_id(*args):
        return look_up(*args).withColumn("_task", F.spark_partition_id())

    with mock.patch.object(anomaly, "look_up", look_up_with_partition_id):
        history = anomaly.aggregate_history(
            stored,
            anomaly.get_lookback_starts(late_readings),
            PartitionTrackingConfig(),
        )
    sums = history.collect()
    assert sum(row.window_count for row in sums) == 2400
    rows_per_partition = Counter(
        row.voltage_sum for row in sums if row.window_count == 1
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2

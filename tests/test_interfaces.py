"""Test the command-line and SQL interfaces."""

from __future__ import annotations

import re
from contextlib import closing

import pytest

from gridsentry.cli import main
from gridsentry.functions.times import MINUTE, wall_clock
from gridsentry.plans import dashboard, dashboard_sql
from gridsentry.schemas import (
    ALERTS,
    HEALTH_REQUESTS,
    KPIS,
    READINGS,
    SENSORS,
    ZONE_SUMMARY,
)
from gridsentry.sql import SqlViewRegistry
from tests.compare import assert_rows_equal, run_sql
from tests.rows import (
    NOW,
    alert,
    at,
    make_df,
    reading,
    sensor,
    make_feed_with_spike,
    write_export,
)


def test_cli_manages_store_end_to_end(store, tmp_path, capsys):
    def run_cli(*args) -> str:
        main(["--now", at(65).isoformat(), *map(str, args)])
        return capsys.readouterr().out

    export = write_export(
        tmp_path / "export", {SENSORS: [sensor()], READINGS: [reading(at(-1))]}
    )
    location = store.folder.location
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "0007.jsonl").write_text(
        "\n".join(row["payload"] for row in make_feed_with_spike())
    )

    with pytest.raises(FileNotFoundError, match="no store"):
        run_cli("rebuild", location)
    assert "readings_inserted" in run_cli("load", location, export)
    assert (
        run_cli("ingest", location, feed_dir, "--format", "jsonl")
        == "12 readings stored\n"
    )
    run_cli("cycle", location, feed_dir, "--format", "jsonl")
    assert_rows_equal(
        store.read(READINGS).groupBy("batch_id").count(), [(1, 1), (7, 12)]
    )
    assert "critical" in run_cli(
        "report", "sensor_status", location, "--where", "sensor_id = 'a'"
    )
    assert "235.833" in run_cli("report", "recent_hourly_voltage", location)

    run_cli("rebuild", location)
    assert (store.read(KPIS).count(), store.read(ZONE_SUMMARY).count()) == (2, 1)
    assert "kpi_summary" in run_cli("tidy", location)
    run_cli("restore", location, export, READINGS.name)
    assert store.read(READINGS).count() == 1


@pytest.mark.parametrize("name", ["HUB-0001", "", "never"])
def test_health_function_returns_snapshot_for_one_sensor(spark, awkward_export, name):
    SqlViewRegistry(spark, awkward_export, NOW)
    expected_sql = f"FROM ({dashboard_sql.SENSOR_HEALTH}) WHERE sensor_id = '{name}'"
    actual = spark.sql(f"SELECT * FROM sensor_health('{name}')")
    assert_rows_equal(actual, run_sql(awkward_export, expected_sql))


def test_health_function_applies_lookback_from_current_time(spark, store):
    rows = [reading(wall_clock() - minutes * MINUTE) for minutes in (5, 30, 90)]
    store.replace(READINGS, make_df(spark, READINGS, rows))
    SqlViewRegistry(spark, store.folder.location)
    query = """
    SELECT (SELECT reading_count FROM sensor_health(sensor => 'a', lookback_mins => 20)) AS short,
           (SELECT reading_count FROM sensor_health('a')) AS usual,
           (SELECT reading_count FROM sensor_health('a', NULL)) AS unstated,
           (SELECT count(*) FROM sensor_readings) AS whole"""
    assert_rows_equal(spark.sql(query), [(1, 2, 2, 3)])


def test_health_function_matches_batch_report_for_all_requests(spark, awkward_export):
    registry = SqlViewRegistry(spark, awkward_export, NOW, [HEALTH_REQUESTS])
    actual = registry.sql("""
        SELECT request_id, health.*
        FROM health_requests AS asked,
             LATERAL sensor_health(asked.sensor_id, asked.lookback_mins) AS health""")
    assert_rows_equal(
        actual,
        dashboard.sensor_health_calls(spark, awkward_export).drop("lookback_mins"),
    )


def test_sql_views_include_rows_written_after_registration(spark, registered):
    def append_reading() -> None:
        with registered.change() as transaction:
            transaction.append(READINGS, make_df(spark, READINGS, [reading()]))

    query = "SELECT reading_count, (SELECT count(*) FROM sensor_readings) FROM sensor_health('a')"
    with closing(SqlViewRegistry(spark, registered.folder.location, at(5))) as registry:
        append_reading()
        assert_rows_equal(spark.sql(query), [(1, 1)])
    # A closed registry is not notified of writes, which simulates a write by another application.
    append_reading()
    assert_rows_equal(registry.sql(query), [(2, 2)])


def test_sql_lookback_prunes_partitions(spark, store, capsys):
    store.replace(
        READINGS, make_df(spark, READINGS, [reading(at(m)) for m in (-600, -1, 0, 30)])
    )
    health = SqlViewRegistry(spark, store.folder.location, at(58)).sql(
        "SELECT * FROM sensor_health('a')"
    )
    health.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[.*chunk#\d+L >= ", plan)
    assert "EqualTo(sensor_id,a)" in plan
    assert_rows_equal(health.select("reading_count"), [(3,)])


def test_store_reports_default_to_current_time(spark, store):
    alerts = [alert(minutes, wall_clock() - minutes * MINUTE) for minutes in (5, 90)]
    store.replace(ALERTS, make_df(spark, ALERTS, alerts))
    assert_rows_equal(
        dashboard.recent_alerts(spark, store.folder.location).select("alert_id"), [(5,)]
    )


@pytest.mark.parametrize(
    ("arguments", "column", "expected"),
    [
        ("readings {} a", "recency_rank", [1]),
        ("readings {} a --minutes 45", "recency_rank", [1, 2]),
        ("alerts {}", "alert_id", range(5, 25)),
        ("alerts {} --limit 2", "alert_id", [23, 24]),
        ("health {} a", "reading_count", [2]),
        ("health {} a --lookback-mins 120", "reading_count", [3]),
        ("report sensor_health {} --lookback-mins 10", "reading_count", [1, 1]),
        ("sql {} SELECT*FROM(sensor_health('b'))", "reading_count", [1]),
    ],
)
def test_cli_query_commands_apply_arguments(
    spark, tmp_path, arguments, column, expected
):
    readings = [reading(at(-m)) for m in (5, 30, 90)] + [reading(sensor_id="b")]
    export = write_export(
        tmp_path / "export", {READINGS: readings, ALERTS: map(alert, range(25))}
    )
    output = str(tmp_path / "answer")
    main(
        [
            "--now",
            at().isoformat(),
            *arguments.format(export).split(),
            "--output",
            output,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output).select(column), [(value,) for value in expected]
    )


def test_extract_overwrites_only_previous_extract(spark, tmp_path):
    target = str(tmp_path / "extract")
    for voltage in (229, 231):
        tables = {SENSORS: [sensor()], READINGS: [reading(voltage=voltage)]}
        export = write_export(tmp_path / "export", tables)
        dashboard.readings_with_zone(spark, export, target)
    assert_rows_equal(
        spark.read.parquet(target).select("voltage", "grid_zone"), [(231, "north")]
    )
    with pytest.raises(FileExistsError):
        dashboard.readings_with_zone(spark, export, export)

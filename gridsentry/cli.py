"""Run the monitoring jobs and reports from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.functions.times import DAY, SECOND, utc, wall_clock
from gridsentry.jobs import lifecycle, refresh
from gridsentry.jobs.alerting import import_alerts
from gridsentry.jobs.cycle import run_cycle
from gridsentry.jobs.history import sum_up_chunks
from gridsentry.jobs.ingest import ingest, replay_quarantine
from gridsentry.jobs.loading import bootstrap, load_history, register_sensors, restore
from gridsentry.operators.anomaly import DEFAULT_DETECTOR
from gridsentry.operators.health import DEFAULT_LOOKBACK_MINS
from gridsentry.operators.rollups import build_load_receipt
from gridsentry.plans import (
    audits,
    dashboard,
    detection,
    learning,
    loading,
    power,
    streams,
    triage,
    upkeep,
)
from gridsentry.schemas import (
    ALERT_IMPORTS,
    EXPORTED_TABLES,
    FEED,
    READINGS,
    REGISTRATIONS,
    SENSORS,
)
from gridsentry.session import build_session
from gridsentry.sources.exports import Export
from gridsentry.sources.landing import read_parquet_stream, read_json_lines
from gridsentry.sources.store import Store
from gridsentry.sql import SqlViewRegistry
from gridsentry.streaming.service import serve

REPORTS = {
    name: report_fn
    for module in (
        loading,
        detection,
        upkeep,
        dashboard,
        audits,
        triage,
        power,
        streams,
        learning,
    )
    for name, report_fn in inspect.getmembers(module, inspect.isfunction)
    if report_fn.__module__ == module.__name__ and not name.startswith("_")
}
_REPORT_NUMERIC_ARGS = ("minutes", "lookback_mins", "limit", "size")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridsentry").setLevel(logging.INFO)
    arguments.command(SparkSession.getActiveSession() or build_session(), arguments)


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Create a store from an export's sensor registry and readings, and log their alerts."""
    store = Store(spark, arguments.store)
    export = Export(spark, arguments.export)
    scored_at = arguments.now if arguments.alerts else None
    load_history(store, export.read(SENSORS), export.read(READINGS), scored_at)
    build_load_receipt(store.read(READINGS)).show(truncate=False)


def _bootstrap(spark: SparkSession, arguments: Namespace) -> None:
    """Load an export with its alerts, then build the rollups and KPIs."""
    bootstrap(spark, arguments.store, arguments.now, Export(spark, arguments.export))


def _restore(spark: SparkSession, arguments: Namespace) -> None:
    """Overwrite store tables from an export, without validation."""
    tables = [EXPORTED_TABLES[name] for name in arguments.tables]
    restore(_store(spark, arguments), Export(spark, arguments.export), tables)


def _register(spark: SparkSession, arguments: Namespace) -> None:
    """Add an export's registrations to the sensor registry."""
    registrations = Export(spark, arguments.export).read(REGISTRATIONS)
    register_sensors(_store(spark, arguments), registrations, arguments.now)


def _import_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Add an export's alert imports to the alert log."""
    imports = Export(spark, arguments.export).read(ALERT_IMPORTS)
    import_alerts(_store(spark, arguments), imports, arguments.now)


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Validate, store and score the unprocessed lines in a feed directory."""
    store = _store(spark, arguments)
    lines = _read_feed(spark, arguments, streaming=False)
    stored_count = ingest(
        store, lines, detector=DEFAULT_DETECTOR, all_or_nothing=arguments.all_or_nothing
    )
    print(f"{stored_count} readings stored")


def _replay(spark: SparkSession, arguments: Namespace) -> None:
    """Store and score quarantined lines that now pass validation."""
    store = _store(spark, arguments)
    all_or_nothing = arguments.all_or_nothing
    print(
        f"{replay_quarantine(store, detector=DEFAULT_DETECTOR, all_or_nothing=all_or_nothing)} readings stored"
    )


def _cycle(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest a feed, refresh aggregates, expire readings and list newly unreferenced directories."""
    lines = _read_feed(spark, arguments, streaming=False)
    print(*run_cycle(spark, arguments.store, arguments.now, lines), sep="\n")


def _serve(spark: SparkSession, arguments: Namespace) -> None:
    """Stream from a feed directory and run all maintenance jobs until stopped."""
    lines = _read_feed(spark, arguments, streaming=True)
    serve(_store(spark, arguments), lines, arguments.seconds * SECOND)


def _rebuild(spark: SparkSession, arguments: Namespace) -> None:
    """Recompute the rollups, KPIs and sketches for a time range, or for all readings."""
    store = _store(spark, arguments)
    time_range = (arguments.start, arguments.end)
    refresh.refresh_hourly(store, *time_range)
    refresh.refresh_zones(store, *time_range)
    refresh.refresh_sketches(store, *time_range)
    refresh.upsert_kpis(store, arguments.start, arguments.end or arguments.now)


def _tidy(spark: SparkSession, arguments: Namespace) -> None:
    """Expire old readings, compact small files and list unreferenced directories."""
    store = _store(spark, arguments)
    lifecycle.expire_readings(store, arguments.now, arguments.keep_days * DAY)
    for table in lifecycle.APPENDED_TABLES:
        lifecycle.compact(store, table, arguments.now - lifecycle.CHUNKS_CLOSE_AFTER)
    sum_up_chunks(store, arguments.now)
    print(*store.unused_folders(), sep="\n")


def _report(spark: SparkSession, arguments: Namespace) -> None:
    """Show a report on a store or an export, or write it to a new Parquet directory."""
    report_fn = REPORTS[arguments.name]
    report_params = inspect.signature(report_fn).parameters
    time_kwargs = {"now": arguments.now} if "now" in report_params else {}
    numeric_kwargs = {
        name: vars(arguments)[name]
        for name in _REPORT_NUMERIC_ARGS
        if name in arguments
    }
    if unsupported_args := sorted(numeric_kwargs.keys() - report_params):
        raise SystemExit(f"{arguments.name} takes no {' or '.join(unsupported_args)}")
    _write_or_show(
        report_fn(spark, arguments.folder, **time_kwargs, **numeric_kwargs).where(
            arguments.where
        ),
        arguments,
    )


def _readings(spark: SparkSession, arguments: Namespace) -> None:
    """Show a sensor's latest readings from the last N minutes."""
    recent_readings = dashboard.recent_readings(
        spark, arguments.folder, arguments.now, arguments.minutes
    )
    sensor_readings = recent_readings.where(F.col("sensor_id") == arguments.sensor)
    _write_or_show(sensor_readings.orderBy("recency_rank"), arguments)


def _alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Show the latest unresolved alerts."""
    arguments.rows = arguments.limit
    _write_or_show(
        dashboard.active_alerts(spark, arguments.folder, arguments.limit), arguments
    )


def _health(spark: SparkSession, arguments: Namespace) -> None:
    """Show a sensor's averages, readings and alerts over a lookback window."""
    fleet_health = dashboard.sensor_health(
        spark, arguments.folder, arguments.now, arguments.lookback_mins
    )
    _write_or_show(
        fleet_health.where(F.col("sensor_id") == arguments.sensor), arguments
    )


def _sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a SQL statement against the tables and health functions."""
    _write_or_show(
        SqlViewRegistry(spark, arguments.folder, arguments.now).sql(
            arguments.statement
        ),
        arguments,
    )


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _store(spark: SparkSession, arguments: Namespace) -> Store:
    return Store.existing(spark, arguments.store)


def _read_feed(spark: SparkSession, arguments: Namespace, streaming: bool) -> DataFrame:
    if arguments.format == "jsonl":
        return read_json_lines(spark, arguments.feed, streaming=streaming)
    if streaming:
        return read_parquet_stream(spark, FEED, arguments.feed)
    return spark.read.schema(FEED.ddl).parquet(arguments.feed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridsentry", description=__doc__)
    parser.add_argument(
        "--now", type=utc, default=wall_clock(), help="act as if at this instant"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(
                positional, choices=REPORTS if positional == "name" else None
            )
        if "feed" in positionals:
            subparser.add_argument(
                "--format", choices=("parquet", "jsonl"), default="parquet"
            )
        if "folder" in positionals:
            subparser.add_argument(
                "--rows", type=int, default=100, help="how many rows to show"
            )
            subparser.add_argument(
                "--output", help="a new folder to write all rows to instead"
            )
        return subparser

    load_parser = add_command("load", _load, "store", "export")
    load_parser.add_argument(
        "--alerts", action=argparse.BooleanOptionalAction, default=True
    )
    add_command("bootstrap", _bootstrap, "store", "export")
    restore_parser = add_command("restore", _restore, "store", "export")
    restore_parser.add_argument("tables", nargs="+", choices=EXPORTED_TABLES)
    add_command("register", _register, "store", "export")
    add_command("import-alerts", _import_alerts, "store", "export")
    add_command("ingest", _ingest, "store", "feed").add_argument(
        "--all-or-nothing", action="store_true"
    )
    add_command("replay", _replay, "store").add_argument(
        "--all-or-nothing", action="store_true"
    )
    add_command("cycle", _cycle, "store", "feed")
    add_command("serve", _serve, "store", "feed").add_argument(
        "--seconds", type=float, default=10
    )
    rebuild_parser = add_command("rebuild", _rebuild, "store")
    rebuild_parser.add_argument("--start", type=utc)
    rebuild_parser.add_argument("--end", type=utc)
    tidy_parser = add_command("tidy", _tidy, "store")
    tidy_parser.add_argument(
        "--keep-days", type=int, default=lifecycle.READINGS_RETENTION.days
    )
    report_parser = add_command("report", _report, "name", "folder")
    report_parser.add_argument(
        "--where", default="true", help="a SQL condition on the result"
    )
    for name in _REPORT_NUMERIC_ARGS:
        report_parser.add_argument(
            f"--{name.replace('_', '-')}", type=int, default=argparse.SUPPRESS
        )
    add_command("readings", _readings, "folder", "sensor").add_argument(
        "--minutes", type=int, default=10
    )
    add_command("alerts", _alerts, "folder").add_argument(
        "--limit", type=int, default=20
    )
    health_parser = add_command("health", _health, "folder", "sensor")
    health_parser.add_argument(
        "--lookback-mins", type=int, default=DEFAULT_LOOKBACK_MINS
    )
    add_command("sql", _sql, "folder", "statement")
    return parser

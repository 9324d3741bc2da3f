"""Temporary views and sensor health table functions for SQL users and dashboard tools."""

from __future__ import annotations

import threading
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridsentry.functions.exact import TOTAL_TYPE
from gridsentry.functions.times import MINUTE, SECOND, micros
from gridsentry.operators.health import DEFAULT_LOOKBACK_MINS
from gridsentry.schemas import ALERTS, CORE_TABLES, HEALTH_PRECISION, READINGS, Table
from gridsentry.sources.commits import MANIFESTS, Part
from gridsentry.sources.exports import Export
from gridsentry.sources.files import Folder
from gridsentry.sources.store import Store


class SqlViewRegistry:
    """Registers a store or export as temporary views, replacing any earlier registration.

    Each table becomes a view of the same name with an extra ``chunk`` column: the start of the
    row's partition in epoch seconds. Filtering on it enables partition pruning. Two table functions
    are also registered, in which a null or omitted lookback defaults to one hour::

        sensor_health(sensor, lookback_mins, as_of)
        fleet_health(lookback_mins, as_of)

    ``as_of`` defaults to ``now``, which in turn defaults to the time the statement runs.

    Statements run through :meth:`sql` see all earlier commits from any application. Statements run
    directly on the session are guaranteed to see only this application's commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        now: datetime | None = None,
        tables: Iterable[Table] = CORE_TABLES,
    ) -> None:
        self._store = Store(spark, location)
        self._tables = {READINGS, ALERTS, *tables}
        self._shown: dict[Table, set[Part]] = {}
        self._refreshing = threading.Lock()
        self._is_live = self._store.folder.exists(MANIFESTS)
        self.close()
        if self._is_live:
            self._refresh()
            Store.followers[spark] = self._follow
        for table in () if self._is_live else self._tables:
            if self._store.folder.exists(f"{table.name}.parquet"):
                _register_view(table, Export(spark, location).read_partitioned(table))
        _define_health_functions(spark, now)

    def sql(self, statement: str, **params: object) -> DataFrame:
        """Run a statement against the latest data, binding ``params`` to its ``:name`` markers."""
        if self._is_live:
            self._refresh()
        return self._store.spark.sql(statement, args=params)

    def close(self) -> None:
        """Unregister the commit listener that refreshes this session's views."""
        Store.followers.pop(self._store.spark, None)

    def _follow(self, changed_folder: Folder) -> None:
        if changed_folder.location == self._store.folder.location:
            self._refresh()

    def _refresh(self) -> None:
        with self._refreshing:
            snapshot = self._store.snapshot()
            for table in self._tables:
                parts = snapshot.parts_in(table, snapshot.chunks(table))
                if parts != self._shown.get(table):
                    _register_view(table, snapshot.read_partitioned(table))
                    self._shown[table] = parts


def build_since_predicate(table: Table, since_micros: str) -> str:
    """Build a partition-pruning SQL predicate for rows after a time in epoch microseconds."""
    first_chunk = f"({since_micros} - {micros(table.chunk)}) div {micros(SECOND)}"
    return f"{table.time_column} > timestamp_micros({since_micros}) AND chunk >= {first_chunk}"


def _register_view(table: Table, df: DataFrame) -> None:
    df.select(*table.columns, "chunk").createOrReplaceTempView(table.name)


def _define_health_functions(spark: SparkSession, now: datetime | None) -> None:
    now_expr = f"timestamp_micros({micros(now)})" if now else "current_timestamp()"
    lookback_micros = f"nvl(lookback_mins, {DEFAULT_LOOKBACK_MINS}) * {micros(MINUTE)}L"
    since_micros = f"unix_micros(nvl(as_of, {now_expr})) - {lookback_micros}"
    avg_exprs = ", ".join(
        f"CAST(CAST(sum({name}) AS {TOTAL_TYPE}) / count(time) AS {dtype}) AS avg_{name}"
        for name, dtype in HEALTH_PRECISION.items()
    )
    for name, sensor_param, sensor_filter in (
        ("fleet_health", "", "true"),
        ("sensor_health", "sensor STRING,", "sensor_id = sensor"),
    ):
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(
                {sensor_param} lookback_mins INT DEFAULT NULL, as_of TIMESTAMP DEFAULT NULL
            )
            RETURNS TABLE
            RETURN
                SELECT sensor_id, {avg_exprs}, count(time) AS reading_count,
                       count_if(time IS NULL) AS alert_count, max(time) AS last_reading_at
                FROM (
                    SELECT sensor_id, time, voltage, current, temperature
                    FROM {READINGS.name} WHERE {sensor_filter} AND {build_since_predicate(READINGS, since_micros)}
                    UNION ALL
                    SELECT sensor_id, NULL, NULL, NULL, NULL
                    FROM {ALERTS.name} WHERE {sensor_filter} AND {build_since_predicate(ALERTS, since_micros)}
                )
                GROUP BY sensor_id
                HAVING count(time) > 0
            """)

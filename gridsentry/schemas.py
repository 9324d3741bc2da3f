"""Table definitions. All schemas are declared explicitly; the library never infers one."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.exact import TOTAL_TYPE
from gridsentry.functions.moments import COUNT, moment_column_names
from gridsentry.functions.times import DAY, HOUR, time_bucket


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and partitioning.

    A table with a ``time_column`` is partitioned by time, each partition spanning one ``chunk``.
    ``key`` is the primary key used for upserts. ``bookkeeping`` holds internal metadata columns
    used by the jobs, such as row lineage; writers may omit them.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    time_column: str | None = None
    chunk: timedelta = DAY
    bookkeeping: dict[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {dtype}" for name, dtype in self._stored_columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly this table's columns from ``df``, in order and cast to their types."""
        missing_columns = self.bookkeeping.keys() - df.columns
        return df.selectExpr(
            *(
                f"CAST({'NULL' if name in missing_columns else f'`{name}`'} AS {dtype}) AS `{name}`"
                for name, dtype in self._stored_columns.items()
            )
        )

    def chunk_of_row(self) -> Column:
        """Return the ``chunk`` partition column: the start of the row's chunk in epoch seconds."""
        if self.time_column is None:
            return F.lit(0).alias("chunk")
        return F.unix_seconds(time_bucket(self.time_column, self.chunk)).alias("chunk")

    def chunks_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct chunks in ``df``, oldest first.

        The size of the result is bounded by the time span, not the row count.
        """
        return sorted(
            row.chunk for row in df.select(self.chunk_of_row()).distinct().collect()
        )

    @property
    def _stored_columns(self) -> dict[str, str]:
        return self.columns | self.bookkeeping


# Sensor measurements and their stored types. Units: volts, amperes, degrees Celsius, ratio, hertz.
MEASUREMENTS = {
    "voltage": "decimal(8,3)",
    "current": "decimal(8,3)",
    "temperature": "decimal(6,2)",
    "power_factor": "decimal(4,3)",
    "frequency": "decimal(5,2)",
}

# Measurements required in every reading and monitored by the anomaly detector.
METRICS = ("voltage", "current", "temperature")

# Measurements averaged in the summary tables.
AVERAGED_MEASUREMENTS = (*METRICS, "power_factor")

# Health metrics are reported to two decimal places.
HEALTH_PRECISION = {
    "voltage": "decimal(8,2)",
    "current": "decimal(8,2)",
    "temperature": "decimal(6,2)",
}

# Maximum string lengths, in code points, for registry columns and an alert's metric name.
REGISTRY_TEXT_LIMITS = {
    "sensor_id": 20,
    "location": 100,
    "grid_zone": 10,
    "sensor_type": 50,
}
METRIC_TEXT_LIMIT = 20

WARNING = "warning"
CRITICAL = "critical"
ALERT_DECIMAL_TYPE = "decimal(10,3)"
ALERT_DECIMAL_COLUMNS = ("value", "mean_1h", "stddev_1h")

_SENSOR_BUCKET_COLUMNS = {"bucket": "timestamp", "sensor_id": "string"}
_METRIC_MEANS = {f"avg_{name}": MEASUREMENTS[name] for name in METRICS}
_METRIC_TOTALS = {f"{name}_total": TOTAL_TYPE for name in METRICS}
_ALL_TOTALS = {
    **_METRIC_TOTALS,
    "power_factor_total": TOTAL_TYPE,
    "power_factor_count": "bigint",
}

# Core monitoring tables.

SENSORS = Table(
    "sensors",
    {
        "sensor_id": "string",
        "location": "string",
        "grid_zone": "string",
        "sensor_type": "string",
        "installed_at": "timestamp",
        "is_active": "boolean",
    },
    key=("sensor_id",),
)

READINGS = Table(
    "sensor_readings",
    {
        "time": "timestamp",
        "sensor_id": "string",
        **MEASUREMENTS,
        "batch_id": "bigint",
        "received_at": "timestamp",
    },
    time_column="time",
    chunk=HOUR,
    bookkeeping={"line_id": "bigint"},
)

ALERTS = Table(
    "alert_log",
    {
        "alert_id": "bigint",
        "detected_at": "timestamp",
        "sensor_id": "string",
        "metric": "string",
        **dict.fromkeys(ALERT_DECIMAL_COLUMNS, ALERT_DECIMAL_TYPE),
        "severity": "string",
        "resolved": "boolean",
    },
    key=("alert_id",),
    time_column="detected_at",
    bookkeeping={
        "time": "timestamp",
        "batch_id": "bigint",
        "line_id": "bigint",
        "import_id": "bigint",
    },
)

KPIS = Table(
    "kpi_summary",
    {
        **_SENSOR_BUCKET_COLUMNS,
        **_METRIC_MEANS,
        "avg_power_factor": "decimal(4,3)",
        "reading_count": "int",
        "alert_count": "int",
    },
    key=("bucket", "sensor_id"),
    time_column="bucket",
    chunk=HOUR,
)

HOURLY_SUMMARY = Table(
    "sensor_hourly_summary",
    {
        **_SENSOR_BUCKET_COLUMNS,
        "avg_voltage": "decimal(8,3)",
        "min_voltage": "decimal(8,3)",
        "max_voltage": "decimal(8,3)",
        "avg_current": "decimal(8,3)",
        "avg_temperature": "decimal(6,2)",
        "max_temperature": "decimal(6,2)",
        "avg_power_factor": "decimal(4,3)",
        "reading_count": "bigint",
    },
    key=("bucket", "sensor_id"),
    time_column="bucket",
    chunk=HOUR,
    bookkeeping=_ALL_TOTALS,
)

ZONE_SUMMARY = Table(
    "zone_daily_summary",
    {
        "bucket": "timestamp",
        "grid_zone": "string",
        **_METRIC_MEANS,
        "reading_count": "bigint",
        "active_sensors": "bigint",
    },
    key=("bucket", "grid_zone"),
    time_column="bucket",
)

CORE_TABLES = (SENSORS, READINGS, ALERTS, KPIS, HOURLY_SUMMARY, ZONE_SUMMARY)

# Raw, unvalidated input tables.

FEED = Table(
    "reading_feed",
    {
        "line_id": "bigint",
        "batch_id": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
)

REGISTRATIONS = Table(
    "sensor_registrations", {"registration_id": "bigint", **SENSORS.columns}
)

ALERT_IMPORTS = Table(
    "alert_imports",
    {
        "import_id": "bigint",
        **ALERTS.columns,
        **dict.fromkeys(ALERT_DECIMAL_COLUMNS, "decimal(14,4)"),
    },
)

HEALTH_REQUESTS = Table(
    "health_requests",
    {"request_id": "bigint", "sensor_id": "string", "lookback_mins": "int"},
)

INSPECTIONS = Table(
    "inspections",
    {
        "inspection_id": "bigint",
        "sensor_id": "string",
        "starts_at": "timestamp",
        "ends_at": "timestamp",
        "finding": "string",
    },
)

_UNVALIDATED_TABLES = (FEED, REGISTRATIONS, ALERT_IMPORTS, HEALTH_REQUESTS, INSPECTIONS)
EXPORTED_TABLES = {
    table.name: table
    for table in (SENSORS, READINGS, ALERTS, KPIS, *_UNVALIDATED_TABLES)
}

# Quarantine and audit tables written during ingestion.

REJECTED_LINES = Table(
    "rejected_lines", {**FEED.columns, "reason": "string"}, time_column="received_at"
)

REJECTED_READINGS = Table("rejected_readings", {**READINGS.columns, "reason": "string"})

REJECTED_ALERTS = Table(
    "rejected_alerts", {**ALERT_IMPORTS.columns, "reason": "string"}, key=("import_id",)
)

REJECTED_REGISTRATIONS = Table(
    "rejected_registrations",
    {**REGISTRATIONS.columns, "outcome": "string", "bad_column": "string"},
    key=("registration_id",),
)

# Sum a batch's rows to get its totals. ``taken`` is a bitmask with one bit per line in a ``block``.
BATCH_RECEIPTS = Table(
    "batch_receipts",
    {
        "batch_id": "bigint",
        "line_count": "bigint",
        "invalid_lines": "bigint",
        "inserted": "bigint",
    },
    bookkeeping={"block": "bigint", "taken": "bigint"},
)

# Precomputed tables that let the status panel and the detector avoid scanning old chunks.

NEWEST_READINGS = Table(
    "newest_readings",
    {
        name: READINGS.columns[name]
        for name in ("sensor_id", "time", "batch_id", *METRICS)
    },
    key=("sensor_id",),
)

READING_SUMS = Table(
    "reading_sums",
    {
        **_SENSOR_BUCKET_COLUMNS,
        COUNT: "bigint",
        **{
            name: "bigint" for metric in METRICS for name in moment_column_names(metric)
        },
    },
    time_column="bucket",
    chunk=HOUR,
)

# Extracts and summaries for dashboards.

ZONE_EXTRACT = Table(
    "readings_with_zone",
    {
        "time": "timestamp",
        "sensor_id": "string",
        **MEASUREMENTS,
        "grid_zone": "string",
        "location": "string",
        "sensor_type": "string",
    },
)

EXPECTED_SIGNAL = Table(
    "expected_signal",
    {
        "sensor_id": "string",
        "grid_time": "timestamp",
        **{name: MEASUREMENTS[name] for name in METRICS},
        "voltage_spike": "boolean",
        "temperature_spike": "boolean",
    },
)

REPORTING_SKETCHES = Table(
    "reporting_sketches",
    {"bucket": "timestamp", "reading_count": "bigint", "sensors": "binary"},
    key=("bucket",),
)

# Tables maintained by streaming jobs.

SENSOR_DAY_TOTALS = Table(
    "sensor_day_totals",
    {**_SENSOR_BUCKET_COLUMNS, "reading_count": "bigint", **_METRIC_TOTALS},
    key=("bucket", "sensor_id"),
    time_column="bucket",
)

KPI_TOTALS = Table(
    "kpi_totals",
    {
        **_SENSOR_BUCKET_COLUMNS,
        "reading_count": "bigint",
        "alert_count": "bigint",
        **_ALL_TOTALS,
    },
    key=("bucket", "sensor_id"),
    time_column="bucket",
    chunk=HOUR,
)

SLIDING_HEALTH = Table(
    "sliding_health",
    {
        "sensor_id": "string",
        "window_start": "timestamp",
        **{f"avg_{name}": dtype for name, dtype in HEALTH_PRECISION.items()},
        "reading_count": "bigint",
        "last_reading_at": "timestamp",
    },
    key=("sensor_id", "window_start"),
    time_column="window_start",
    chunk=HOUR,
    bookkeeping=_METRIC_TOTALS,
)

LATEST_READINGS = Table(
    "latest_readings",
    {
        "sensor_id": "string",
        "last_reading_at": "timestamp",
        **{name: MEASUREMENTS[name] for name in METRICS},
        "last_received_at": "timestamp",
        "reading_count": "bigint",
    },
    key=("sensor_id",),
)

OPEN_HOURS = Table(
    "open_hours",
    {**_SENSOR_BUCKET_COLUMNS, "reading_count": "bigint", **_METRIC_TOTALS},
    key=("bucket", "sensor_id"),
)

CLOSED_HOURS = Table(
    "closed_hours",
    {**_SENSOR_BUCKET_COLUMNS, **_METRIC_MEANS, "reading_count": "bigint"},
    key=("bucket", "sensor_id"),
    time_column="bucket",
)

TOO_LATE_READINGS = Table(
    "too_late_readings", READINGS.columns, time_column="received_at"
)

LAST_HEARD = Table(
    "last_heard",
    {"sensor_id": "string", "last_heard_at": "timestamp"},
    key=("sensor_id",),
)

SILENCE_NOTICES = Table(
    "silence_notices",
    {**LAST_HEARD.columns, "raised_at": "timestamp", "resumed_at": "timestamp"},
    key=("sensor_id", "last_heard_at"),
    time_column="last_heard_at",
)

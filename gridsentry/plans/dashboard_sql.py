"""DuckDB reference queries for :mod:`gridsentry.plans.dashboard`."""

from gridsentry.plans.loading_sql import AFTER_INGEST_CTES
from gridsentry.plans.shared_sql import (
    HEALTH_MEANS,
    HOUR,
    NOW,
    mean,
    to_thousandths,
    ratio,
)

_HOUR_AGO = f"{NOW} - INTERVAL 1 HOUR"
_ALERT_SUMMARY_COLUMNS = "alert_id, detected_at, sensor_id, metric, value, severity"
_NEWEST_FIRST = "ORDER BY detected_at DESC, alert_id DESC"


def _weighted_mean(avg_column: str, precision: int, scale: int) -> str:
    filter_clause = f"FILTER (k.{avg_column} IS NOT NULL AND k.reading_count > 0)"
    weighted_sum = (
        f"sum({to_thousandths(f'k.{avg_column}')} * k.reading_count) {filter_clause}"
    )
    return ratio(
        weighted_sum, f"sum(k.reading_count) {filter_clause}", precision, scale
    )


def _lookups_query(now: str, readings_table: str, alerts_table: str) -> str:
    return f"""
    SELECT {now} AS asked_at, sensor_id, coalesce(readings_10m, 0) AS readings_10m,
           coalesce(hours, 0) AS hours_24h, coalesce(alerts, 0) AS alerts_1h, hourly_voltage,
           avg_voltage, avg_current, avg_temperature, reading_count,
           if(reading_count > 0, alerts_1h, NULL) AS alert_count, last_reading_at
    FROM sensors
    LEFT JOIN (
        SELECT sensor_id, {HEALTH_MEANS}, count(*) AS reading_count, max(time) AS last_reading_at,
               count(*) FILTER (time > {now} - INTERVAL 10 MINUTE) AS readings_10m
        FROM {readings_table} WHERE time > {now} - INTERVAL 1 HOUR GROUP BY sensor_id
    ) USING (sensor_id)
    LEFT JOIN (
        SELECT sensor_id, count(*) AS hours, arg_max(volts, bucket) AS hourly_voltage
        FROM (SELECT sensor_id, {HOUR} AS bucket, {mean("voltage")} AS volts
              FROM {readings_table} GROUP BY ALL)
        WHERE bucket > {now} - INTERVAL 24 HOUR GROUP BY sensor_id
    ) USING (sensor_id)
    LEFT JOIN (
        SELECT sensor_id, count(*) AS alerts
        FROM {alerts_table} WHERE detected_at > {now} - INTERVAL 1 HOUR GROUP BY sensor_id
    ) USING (sensor_id)"""


LOOKUPS_BEFORE_AND_AFTER_FEED = f"""
WITH {AFTER_INGEST_CTES}
{_lookups_query(NOW, "sensor_readings", "alert_log")}
UNION ALL
{_lookups_query(f"({NOW} + INTERVAL 3 HOUR)", "all_readings", "all_alerts")}"""

SENSOR_HEALTH = f"""
SELECT sensor_id, {HEALTH_MEANS}, count(*) AS reading_count,
       (SELECT count(*) FROM alert_log a
        WHERE a.sensor_id = r.sensor_id AND detected_at > {_HOUR_AGO}) AS alert_count,
       max(time) AS last_reading_at
FROM sensor_readings r WHERE time > {_HOUR_AGO} GROUP BY sensor_id"""

REQUESTED_HEALTH_SNAPSHOTS = f"""
WITH asked AS (
    SELECT request_id, sensor_id, coalesce(lookback_mins, 60) AS minutes,
           epoch_us({NOW}) - minutes::BIGINT * 60000000 AS bound
    FROM health_requests
)
SELECT request_id, q.sensor_id, minutes AS lookback_mins, {HEALTH_MEANS}, count(*) AS reading_count,
       (SELECT count(*) FROM alert_log a
        WHERE a.sensor_id = q.sensor_id AND epoch_us(detected_at) > bound) AS alert_count,
       max(time) AS last_reading_at
FROM asked q JOIN sensor_readings r ON r.sensor_id = q.sensor_id AND epoch_us(time) > bound
GROUP BY request_id, q.sensor_id, minutes, bound"""

RECENT_READINGS = f"""
SELECT sensor_id,
       row_number() OVER (
           PARTITION BY sensor_id ORDER BY time DESC, voltage DESC, current DESC, temperature DESC
       )::INTEGER AS recency_rank,
       time, voltage, current, temperature
FROM sensor_readings WHERE time > {NOW} - INTERVAL 10 MINUTE QUALIFY recency_rank <= 100"""

RECENT_HOURLY_VOLTAGE = f"""
SELECT {HOUR} AS bucket, sensor_id, {mean("voltage")} AS avg_voltage
FROM sensor_readings WHERE {HOUR} > {NOW} - INTERVAL 24 HOUR
GROUP BY ALL ORDER BY bucket DESC, sensor_id"""

RECENT_ALERTS = f"SELECT {_ALERT_SUMMARY_COLUMNS} FROM alert_log WHERE detected_at > {_HOUR_AGO} {_NEWEST_FIRST}"

ACTIVE_ALERTS = f"SELECT {_ALERT_SUMMARY_COLUMNS} FROM alert_log WHERE NOT resolved {_NEWEST_FIRST} LIMIT 20"

LATEST_READINGS = """
SELECT sensor_id, time AS last_reading_at, voltage, current, temperature,
       max(received_at) OVER (PARTITION BY sensor_id) AS last_received_at,
       count(*) OVER (PARTITION BY sensor_id) AS reading_count
FROM sensor_readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_id
    ORDER BY time DESC, batch_id DESC, voltage DESC, current DESC, temperature DESC
)"""

SENSOR_STATUS = f"""
SELECT sensor_id, grid_zone, is_active, last_reading_at, voltage, current, temperature,
       coalesce(alerts, 0) AS alert_count,
       CASE WHEN criticals > 0 THEN 'critical' WHEN alerts > 0 THEN 'warning'
            WHEN last_reading_at IS NULL OR last_reading_at <= {_HOUR_AGO} THEN 'silent' ELSE 'ok'
       END AS status
FROM sensors
LEFT JOIN ({LATEST_READINGS}) USING (sensor_id)
LEFT JOIN (
    SELECT sensor_id, count(*) AS alerts, count(*) FILTER (severity = 'critical') AS criticals
    FROM alert_log WHERE detected_at > {_HOUR_AGO} GROUP BY ALL
) USING (sensor_id)"""

ANOMALY_TIMELINE = """
SELECT time_bucket(INTERVAL 1 HOUR, detected_at) AS bucket, metric, severity,
       count(*) AS alert_count, count(*) FILTER (NOT resolved) AS open_count,
       count(DISTINCT sensor_id) AS sensor_count
FROM alert_log GROUP BY ALL"""

HOURLY_ALERT_COUNTS = """
SELECT time_bucket(INTERVAL 1 HOUR, detected_at) AS bucket, sensor_id, count(*) AS alert_count
FROM alert_log GROUP BY ALL"""

KPI_TRENDS = f"""
SELECT own.bucket, own.sensor_id, own.avg_voltage,
       own.avg_voltage - prior.avg_voltage AS voltage_change,
       own.avg_current - prior.avg_current AS current_change,
       own.avg_temperature - prior.avg_temperature AS temperature_change,
       count(*) AS hours_24h, sum(coalesce(k.alert_count, 0))::BIGINT AS alerts_24h,
       {_weighted_mean("avg_voltage", 8, 3)} AS voltage_24h
FROM kpi_summary own
LEFT JOIN kpi_summary prior
       ON prior.sensor_id = own.sensor_id AND prior.bucket = own.bucket - INTERVAL 1 HOUR
JOIN kpi_summary k ON k.sensor_id = own.sensor_id
                  AND k.bucket > own.bucket - INTERVAL 24 HOUR AND k.bucket <= own.bucket
GROUP BY ALL"""

EXECUTIVE_REPORT = f"""
SELECT day_start,
       CASE grouping(grid_zone, sensor_type) WHEN 0 THEN 'type' WHEN 1 THEN 'zone' ELSE 'grid'
       END AS report_level,
       grid_zone, sensor_type, count(DISTINCT sensor_id) AS sensor_count,
       sum(coalesce(k.reading_count, 0))::BIGINT AS reading_count,
       sum(coalesce(k.alert_count, 0))::BIGINT AS alert_count,
       {_weighted_mean("avg_voltage", 8, 3)} AS avg_voltage,
       {_weighted_mean("avg_current", 8, 3)} AS avg_current,
       {_weighted_mean("avg_temperature", 6, 2)} AS avg_temperature,
       {_weighted_mean("avg_power_factor", 4, 3)} AS avg_power_factor
FROM (SELECT time_bucket(INTERVAL 24 HOUR, bucket) AS day_start, * FROM kpi_summary) k
JOIN sensors USING (sensor_id)
GROUP BY day_start, ROLLUP (grid_zone, sensor_type)"""

OPEN_ALERT_LOG = f"""
SELECT {_ALERT_SUMMARY_COLUMNS}, row_number() OVER ({_NEWEST_FIRST}) AS recency_rank, location, grid_zone,
       (value - mean_1h)::DOUBLE / nullif(stddev_1h, 0)::DOUBLE AS sigmas
FROM alert_log LEFT JOIN sensors USING (sensor_id) WHERE NOT resolved"""

CHART_POINTS = f"""
SELECT sensor_id, time, voltage,
       row_number() OVER (hour ORDER BY time, voltage) = 1 AS is_first,
       row_number() OVER (hour ORDER BY time DESC, voltage DESC) = 1 AS is_last,
       row_number() OVER (hour ORDER BY voltage, time) = 1 AS is_min,
       row_number() OVER (hour ORDER BY voltage DESC, time) = 1 AS is_max
FROM (SELECT DISTINCT sensor_id, time, voltage FROM sensor_readings)
WINDOW hour AS (PARTITION BY sensor_id, {HOUR})
QUALIFY is_first OR is_last OR is_min OR is_max"""

READINGS_WITH_ZONE = """
SELECT time, sensor_id, voltage, current, temperature, power_factor, frequency,
       grid_zone, location, sensor_type
FROM sensor_readings JOIN sensors USING (sensor_id)"""

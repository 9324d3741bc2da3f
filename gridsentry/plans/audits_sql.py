"""DuckDB reference queries for :mod:`gridsentry.plans.audits`."""

from gridsentry.plans.shared_sql import DAY, HOUR, NOW, mean

DUPLICATE_READINGS = """
SELECT time, sensor_id, voltage, current, temperature, power_factor, frequency,
       count(*) AS copies, count(DISTINCT batch_id) AS batch_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM sensor_readings GROUP BY ALL HAVING count(*) > 1"""

KEY_VIOLATIONS = f"""
WITH keys(table_name, key_text, is_stored) AS (
    SELECT 'sensors', sensor_id, true FROM sensors
    UNION ALL SELECT 'sensors', sensor_id, false FROM sensor_registrations
    UNION ALL SELECT 'alert_log', alert_id::VARCHAR, true FROM alert_log
    UNION ALL SELECT 'alert_log', alert_id::VARCHAR, false FROM alert_imports
    UNION ALL SELECT 'kpi_summary', (bucket AT TIME ZONE 'UTC') || '|' || sensor_id, true
              FROM kpi_summary
    UNION ALL SELECT DISTINCT 'kpi_summary', ({HOUR} AT TIME ZONE 'UTC') || '|' || sensor_id, false
              FROM sensor_readings
)
SELECT table_name, key_text,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS incoming_rows
FROM keys WHERE key_text IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

UNREGISTERED_SENSORS = """
WITH mentions(table_name, sensor_id, seen) AS (
    SELECT 'sensor_readings', sensor_id, time FROM sensor_readings
    UNION ALL SELECT 'alert_log', sensor_id, detected_at FROM alert_log
    UNION ALL SELECT 'kpi_summary', sensor_id, bucket FROM kpi_summary
)
SELECT table_name, sensor_id, count(*) AS row_count, min(seen) AS first_seen, max(seen) AS last_seen
FROM mentions ANTI JOIN sensors USING (sensor_id) GROUP BY ALL"""

LATE_READINGS = f"""
SELECT bucket, sensor_id, count(*) AS reading_count,
       count(*) FILTER (NOT is_timely) AS missed_hourly,
       count(*) FILTER (received_at > {DAY} + INTERVAL 72 HOUR) AS missed_daily,
       {mean("voltage")} AS avg_voltage,
       {mean("if(is_timely, voltage, NULL)")} AS timely_avg_voltage
FROM (
    SELECT *, {HOUR} AS bucket, received_at <= bucket + INTERVAL 3 HOUR AS is_timely
    FROM sensor_readings
)
GROUP BY bucket, sensor_id HAVING missed_hourly > 0"""

INGEST_THROUGHPUT = """
SELECT bucket, n AS reading_count, batch_count,
       (sum(n) OVER (ORDER BY bucket))::BIGINT AS total_readings, ahead_count,
       lags[ceil(n / 2)::BIGINT] AS median_lag_us, lags[ceil(99 * n / 100)::BIGINT] AS p99_lag_us,
       lags[n] AS max_lag_us
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS bucket, count(*) AS n,
           count(DISTINCT batch_id) AS batch_count,
           count(*) FILTER (time > received_at) AS ahead_count,
           list_sort(list(epoch_us(received_at) - epoch_us(time))) AS lags
    FROM sensor_readings GROUP BY ALL
)"""

NEWEST_CHUNKS = f"""
SELECT {HOUR} AS range_start, {HOUR} + INTERVAL 1 HOUR AS range_end, count(*) AS reading_count,
       count(DISTINCT sensor_id) AS sensor_count, min(time) AS earliest, max(time) AS latest
FROM sensor_readings GROUP BY ALL ORDER BY range_start DESC LIMIT 10"""

MINUTE_GRID = f"""
WITH grid AS (
    SELECT sensor_id, point, {NOW} - to_minutes(2880 - point) AS grid_time
    FROM sensors, range(2881) points(point) WHERE is_active
), observed AS (
    SELECT sensor_id, time_bucket(INTERVAL 1 MINUTE, time) AS grid_time,
           count(*) AS n, {mean("voltage")} AS avg_voltage
    FROM sensor_readings GROUP BY ALL
)
SELECT sensor_id, grid_time, coalesce(n, 0) AS reading_count, avg_voltage,
       last_value(avg_voltage IGNORE NULLS) OVER so_far AS filled_voltage,
       (point - max(if(n > 0, point, NULL)) OVER so_far)::INTEGER AS stale_minutes
FROM grid LEFT JOIN observed USING (sensor_id, grid_time)
WINDOW so_far AS (PARTITION BY sensor_id ORDER BY point)"""

READING_GAPS = f"""
SELECT sensor_id, min(grid_time) AS gap_start, max(grid_time) AS gap_end,
       count(*)::INTEGER AS missing_minutes
FROM (
    SELECT *, sum(reading_count) OVER (PARTITION BY sensor_id ORDER BY grid_time) AS readings_so_far
    FROM ({MINUTE_GRID})
)
WHERE reading_count = 0 GROUP BY sensor_id, readings_so_far HAVING count(*) >= 20"""

# The exact distinct counts that the sketches estimate.
EXACT_REPORTING_SENSORS = f"""
WITH heard AS (SELECT DISTINCT {HOUR} AS hour, sensor_id FROM sensor_readings)
SELECT bucket, reading_count,
       count(DISTINCT sensor_id) FILTER (hour = bucket) AS sensors_1h,
       count(DISTINCT sensor_id) FILTER (hour > bucket - INTERVAL 24 HOUR) AS sensors_24h,
       count(DISTINCT sensor_id) AS sensors_7d
FROM (SELECT {HOUR} AS bucket, count(*) AS reading_count FROM sensor_readings GROUP BY ALL)
JOIN heard ON hour <= bucket AND hour > bucket - INTERVAL 168 HOUR
GROUP BY bucket, reading_count"""

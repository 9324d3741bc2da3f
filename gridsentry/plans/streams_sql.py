"""DuckDB reference queries for :mod:`gridsentry.plans.streams` outputs with no batch equivalent."""

from gridsentry.plans.shared_sql import HEALTH_MEANS, HOUR, MEANS, NOW, kpi_query

ALL_KPIS = kpi_query("sensor_readings", "alert_log")

CLOSED_HOURS = f"""
SELECT {HOUR} AS bucket, sensor_id, {MEANS}, count(*) AS reading_count
FROM sensor_readings
WHERE {HOUR} + INTERVAL 3 HOUR BETWEEN received_at AND {NOW} GROUP BY ALL"""

SLIDING_HEALTH = f"""
SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(back) AS window_start,
       {HEALTH_MEANS}, count(*) AS reading_count, max(time) AS last_reading_at
FROM sensor_readings, range(0, 60, 15) steps(back) GROUP BY ALL"""

SILENCE_NOTICES = f"""
SELECT sensor_id, received_at AS last_heard_at, received_at + INTERVAL 1 HOUR AS raised_at,
       lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed_at
FROM (
    SELECT DISTINCT sensor_id, received_at FROM sensor_readings JOIN sensors USING (sensor_id)
    WHERE is_active AND received_at <= {NOW}
)
QUALIFY coalesce(resumed_at, {NOW}) > raised_at"""

"""DuckDB reference queries for :mod:`gridsentry.plans.triage`."""

from gridsentry.plans.shared_sql import ratio

ALERT_EPISODES = """
WITH marked AS (
    SELECT *, detected_at > lag(detected_at) OVER (
        PARTITION BY sensor_id, metric ORDER BY detected_at
    ) + INTERVAL 10 MINUTE AS is_start
    FROM alert_log
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (
        PARTITION BY sensor_id, metric ORDER BY detected_at
    ) AS episode
    FROM marked
)
SELECT sensor_id, metric, min(detected_at) AS started_at, max(detected_at) AS ended_at,
       count(*) AS alert_count, count(*) FILTER (severity = 'critical') AS critical_count,
       count(*) FILTER (NOT resolved) AS open_count,
       min(value) AS min_value, max(value) AS max_value
FROM numbered GROUP BY sensor_id, metric, episode"""

ZONE_ALERT_STORMS = """
SELECT grid_zone, time_bucket(INTERVAL 5 MINUTE, detected_at) - to_minutes(back) AS window_start,
       count(*) AS alert_count, count(DISTINCT sensor_id) AS alerting_sensors, zone_sensors,
       min(detected_at) AS first_alert_at
FROM alert_log
JOIN (SELECT *, count(*) OVER (PARTITION BY grid_zone) AS zone_sensors FROM sensors)
     USING (sensor_id),
     (VALUES (0), (5)) steps(back)
GROUP BY ALL HAVING alerting_sensors >= 3 AND 4 * alerting_sensors >= zone_sensors"""

ALERT_CONTEXT = """
SELECT alert_id, a.sensor_id, detected_at,
       count(*) FILTER (time <= detected_at) AS readings_before,
       count(*) FILTER (time > detected_at) AS readings_after,
       min(voltage) AS min_voltage, max(voltage) AS max_voltage,
       max(current) AS max_current, max(temperature) AS max_temperature,
       (SELECT max(e.time) FROM sensor_readings e
        WHERE e.sensor_id = a.sensor_id AND e.time <= detected_at) AS last_reading_at
FROM alert_log a
LEFT JOIN sensor_readings r ON r.sensor_id = a.sensor_id
      AND time > detected_at - INTERVAL 10 MINUTE AND time <= detected_at + INTERVAL 10 MINUTE
WHERE severity = 'critical' GROUP BY alert_id, a.sensor_id, detected_at"""

NOISIEST_SENSORS = f"""
WITH rated AS (
    SELECT *, {ratio("(alert_count::HUGEINT * 1000000)", "reading_count", 18, 3)} AS alerts_per_1000
    FROM (SELECT sensor_id, count(*) AS reading_count FROM sensor_readings GROUP BY ALL)
    JOIN (
        SELECT sensor_id, count(*) AS alert_count, count(*) FILTER (NOT resolved) AS open_count,
               min(detected_at) FILTER (NOT resolved) AS oldest_open_at
        FROM alert_log GROUP BY ALL
    ) USING (sensor_id)
)
SELECT grid_zone,
       row_number() OVER (
           PARTITION BY grid_zone ORDER BY alerts_per_1000 DESC, alert_count DESC, sensor_id
       )::INTEGER AS zone_rank,
       rated.*
FROM rated JOIN sensors USING (sensor_id) QUALIFY zone_rank <= 5"""

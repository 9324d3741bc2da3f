"""DuckDB reference queries for :mod:`gridsentry.plans.power`."""

from gridsentry.plans.shared_sql import DAY, HOUR, NOW, mean, union_per_metric

_NOMINAL_COLUMNS = """
    230 + 5 * sin(e / 3600) + 2 * sin(e / 900) AS nominal_voltage,
    15 + 8 * sin(pi() * e / 43200) AS nominal_current,
    40 + 8 * sin(pi() * e / 43200) AS nominal_temperature"""


def _runs_query(label_expr: str) -> str:
    """Build a gaps-and-islands query that assigns run IDs to each sensor's labelled timestamps."""
    return f"""
    WITH times AS (
        SELECT sensor_id, time, {label_expr} AS label, count(*) AS n, min(voltage) AS lowest,
               max(voltage) AS highest, max(temperature) AS hottest
        FROM sensor_readings GROUP BY sensor_id, time
    ), linked AS (
        SELECT *,
               lag(label) OVER w = label AND time < lag(time) OVER w + INTERVAL 1 HOUR AS goes_on,
               lead(time) OVER w AS next_time, lead(label) OVER w AS next_label
        FROM times WINDOW w AS (PARTITION BY sensor_id ORDER BY time)
    )
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY sensor_id ORDER BY time) AS run
    FROM linked QUALIFY label IS NOT NULL"""


STUCK_RUNS = f"""
SELECT sensor_id, min(time) AS started_at, max(time) AS ended_at, label AS voltage,
       sum(n)::BIGINT AS reading_count, max(hottest) AS max_temperature
FROM ({_runs_query("if(count(DISTINCT voltage) = 1, min(voltage), NULL)")})
GROUP BY sensor_id, run, label
HAVING count(*) >= 3 AND ended_at >= started_at + INTERVAL 30 MINUTE"""

VOLTAGE_EXCURSIONS = f"""
SELECT sensor_id, min(time) AS started_at, max(time) AS ended_at, label AS kind,
       sum(n)::BIGINT AS reading_count,
       if(label = 'sag', min(lowest), max(highest)) AS extreme_voltage,
       max(next_time) FILTER (next_label IS NULL AND next_time < time + INTERVAL 1 HOUR)
           AS recovered_at
FROM ({_runs_query("CASE WHEN min(voltage) < 207 THEN 'sag' WHEN max(voltage) > 253 THEN 'swell' END")})
GROUP BY sensor_id, run, label"""

_RESIDUALS = f"""
SELECT {DAY} AS bucket, sensor_id, '{{metric}}' AS metric, count(*) AS reading_count,
       avg(residual) AS bias, sqrt(avg(residual ** 2)) AS rmse,
       max(abs(residual)) AS max_abs_residual
FROM (SELECT *, {{metric}}::DOUBLE - nominal_{{metric}} AS residual FROM compared) GROUP BY ALL"""

NOMINAL_RESIDUALS = f"""
WITH compared AS (SELECT *, epoch_us(time) / 1e6 AS e, {_NOMINAL_COLUMNS} FROM sensor_readings)
{union_per_metric(_RESIDUALS)}"""

PEER_DEVIATIONS = f"""
SELECT *, (avg_voltage - zone_median)::DECIMAL(10, 4) AS deviation
FROM (
    SELECT *, count(*) OVER peers AS zone_sensors,
           (median(avg_voltage::DOUBLE) OVER peers)::DECIMAL(10, 4) AS zone_median
    FROM (
        SELECT {HOUR} AS bucket, sensor_id, grid_zone, {mean("voltage")} AS avg_voltage
        FROM sensor_readings JOIN sensors USING (sensor_id) GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY bucket, grid_zone)
)
WHERE zone_sensors >= 3 AND abs(avg_voltage - zone_median) > 5"""

POWER_QUALITY = f"""
WITH ranges(metric, place, low, high) AS (
    VALUES ('voltage', 1, 225, 235), ('current', 2, 10, 30), ('temperature', 3, 35, 55),
           ('power_factor', 4, 0.85, 0.98), ('frequency', 5, 49.8, 50.2)
), measured AS (
    SELECT *, [voltage, current, temperature, power_factor, frequency][place] AS x
    FROM sensor_readings JOIN sensors USING (sensor_id), ranges
)
SELECT {DAY} AS bucket, grid_zone, metric, count(*) FILTER (x < low) AS below_count,
       count(*) FILTER (x BETWEEN low AND high) AS within_count,
       count(*) FILTER (x > high) AS above_count, count(*) - count(x) AS missing_count,
       within_count / nullif(count(x), 0) AS within_share
FROM measured GROUP BY bucket, grid_zone, metric"""

ZONE_ENERGY = f"""
WITH powers AS (
    SELECT sensor_id, time, avg(voltage::DOUBLE * current * coalesce(power_factor, 1)) AS watts,
           epoch_us(lead(time, 1, time) OVER (PARTITION BY sensor_id ORDER BY time)) AS next_us
    FROM sensor_readings GROUP BY sensor_id, time
)
SELECT {DAY} AS bucket, grid_zone, sum(watts * held) / 1000 AS energy_kwh,
       sum(held) AS covered_hours, count(DISTINCT sensor_id) AS sensor_count
FROM (SELECT *, least((next_us - epoch_us(time)) / 3.6e9, 0.25) AS held FROM powers)
JOIN sensors USING (sensor_id) GROUP BY ALL"""

ZONE_PEAKS = f"""
WITH sensor_loads AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS quarter, grid_zone, sensor_id,
           {mean("current")} AS amperes
    FROM sensor_readings JOIN sensors USING (sensor_id) GROUP BY ALL
), zone_loads AS (
    SELECT quarter AS time, grid_zone, sum(amperes)::DECIMAL(18, 3) AS total, count(*) AS reporting,
           first(sensor_id ORDER BY amperes DESC, sensor_id) AS top
    FROM sensor_loads GROUP BY ALL
)
SELECT {DAY} AS bucket, grid_zone, first(time ORDER BY total DESC, time) AS peak_at,
       max(total) AS peak_load, first(reporting ORDER BY total DESC, time) AS reporting_sensors,
       first(top ORDER BY total DESC, time) AS top_sensor_id, {mean("total", 18, 3)} AS mean_load
FROM zone_loads GROUP BY ALL"""

EXPECTED_SIGNAL = f"""
WITH grid AS (
    SELECT sensor_id, {NOW} - to_minutes(back) AS grid_time, epoch(grid_time) AS e, {_NOMINAL_COLUMNS},
           sensor_id = 'HUB-0001' AND e % 28800 < 60 AS voltage_spike,
           sensor_id = 'HUB-0001' AND e % 43200 < 120 AS temperature_spike
    FROM sensors, range(2881) minutes(back) WHERE is_active
)
SELECT sensor_id, grid_time,
       (nominal_voltage + if(voltage_spike, 25, 0))::DECIMAL(8, 3) AS voltage,
       nominal_current::DECIMAL(8, 3) AS current,
       (nominal_temperature + if(temperature_spike, 18, 0))::DECIMAL(6, 2) AS temperature,
       voltage_spike, temperature_spike
FROM grid"""

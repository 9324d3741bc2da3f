"""DuckDB reference queries for :mod:`gridsentry.plans.upkeep`."""

from gridsentry.plans.shared_sql import DAY, HOUR, MEANS, NOW, kpi_query, mean


def _hourly_summary_query(condition: str) -> str:
    return f"""
    SELECT {HOUR} AS bucket, sensor_id, {mean("voltage")} AS avg_voltage,
           min(voltage) AS min_voltage, max(voltage) AS max_voltage,
           {mean("current")} AS avg_current, {mean("temperature", 6, 2)} AS avg_temperature,
           max(temperature) AS max_temperature, {mean("power_factor", 4, 3)} AS avg_power_factor,
           count(*) AS reading_count
    FROM sensor_readings WHERE {condition} GROUP BY ALL"""


def _zone_summary_query(condition: str) -> str:
    return f"""
    SELECT {DAY} AS bucket, grid_zone, {MEANS},
           count(*) AS reading_count, count(DISTINCT sensor_id) AS active_sensors
    FROM sensor_readings JOIN sensors USING (sensor_id) WHERE {condition} GROUP BY ALL"""


def _kpi_upsert_query(condition: str) -> str:
    return f"""
    WITH computed AS (FROM ({kpi_query("sensor_readings", "alert_log")}) WHERE {condition})
    SELECT * FROM computed
    UNION ALL
    SELECT * FROM kpi_summary ANTI JOIN computed USING (bucket, sensor_id)"""


HOURLY_SUMMARY = _hourly_summary_query("true")

ZONE_SUMMARY = _zone_summary_query("true")

HOURLY_SUMMARY_AFTER_POLICY = _hourly_summary_query(
    f"""received_at <= {NOW} - INTERVAL 2 HOUR
    OR time >= TIMESTAMPTZ '2025-04-15 12:00:00+00' AND time < TIMESTAMPTZ '2025-04-15 14:00:00+00'
    """
)

ZONE_SUMMARY_AFTER_POLICY = _zone_summary_query(
    f"""received_at <= {NOW} - INTERVAL 48 HOUR
    OR time >= TIMESTAMPTZ '2025-04-13 00:00:00+00' AND time < TIMESTAMPTZ '2025-04-15 00:00:00+00'
    """
)

REPAIRED_HOURS = f"""
SELECT rebuilt.*, coalesce(earlier.reading_count, 0) AS previous_count,
       if(earlier.reading_count IS NULL, 'insert', 'update') AS change_type
FROM ({HOURLY_SUMMARY}) rebuilt
LEFT JOIN ({_hourly_summary_query(f"received_at <= {NOW} - INTERVAL 24 HOUR")}) earlier USING (bucket, sensor_id)
WHERE rebuilt.reading_count > coalesce(earlier.reading_count, 0)"""

KPIS_AFTER_HOURLY_RUN = _kpi_upsert_query(
    "bucket = TIMESTAMPTZ '2025-04-15 13:00:00+00'"
)

KPIS_AFTER_BACKFILL = _kpi_upsert_query("bucket < TIMESTAMPTZ '2025-04-15 14:00:00+00'")

CHUNKS_AFTER_RETENTION = f"""
SELECT chunk_start, chunk_start + INTERVAL 1 HOUR <= {NOW} - INTERVAL 2160 HOUR AS dropped,
       n AS rows_before, if(dropped, 0, n) AS rows_after, n AS rollup_readings
FROM (SELECT {HOUR} AS chunk_start, count(*) AS n FROM sensor_readings GROUP BY ALL)"""

# File counts are omitted because they depend on how the readings were appended.
CHUNK_CONTENTS = f"""
SELECT chunk_start, chunk_start + INTERVAL 4 HOUR <= {NOW} AS is_closed, count(*) AS reading_count,
       count(DISTINCT sensor_id) AS sensor_count, sum(voltage)::DECIMAL(28, 3) AS voltage_sum
FROM (SELECT {HOUR} AS chunk_start, * FROM sensor_readings) GROUP BY ALL"""

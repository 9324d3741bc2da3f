"""DuckDB reference queries for :mod:`gridsentry.plans.loading`."""

from gridsentry.plans.detection_sql import BULK_LOAD_ALERTS
from gridsentry.plans.shared_sql import (
    HOUR,
    NOW,
    alerts_query,
    arrival_sums_query,
    kpi_query,
)

LOAD_RECEIPT = """
SELECT sensor_id, count(*) AS readings_inserted, min(time) AS earliest, max(time) AS latest
FROM sensor_readings SEMI JOIN sensors USING (sensor_id) GROUP BY ALL ORDER BY sensor_id"""

BOOTSTRAPPED_COUNTS = f"""
WITH stored AS (
    SELECT sensor_id, count(*) AS readings, count(DISTINCT {HOUR}) AS hours,
           count(DISTINCT {HOUR}) FILTER ({HOUR} <= {NOW}) AS begun_hours,
           bool_or({HOUR} = time_bucket(INTERVAL 1 HOUR, {NOW})) AS has_current_hour
    FROM sensor_readings GROUP BY ALL
), logged AS (
    SELECT sensor_id, count(*) AS alerts, count(*) FILTER (severity = 'warning') AS warnings
    FROM ({BULK_LOAD_ALERTS}) GROUP BY ALL
)
SELECT sensor_id, coalesce(readings, 0) AS stored_readings, coalesce(warnings, 0) AS warning_count,
       coalesce(alerts - warnings, 0) AS critical_count, coalesce(hours, 0) AS hourly_rows,
       coalesce(begun_hours, 0) AS kpi_rows,
       coalesce(sum(readings) OVER (PARTITION BY grid_zone), 0)::BIGINT AS zone_readings,
       if(has_current_hour, coalesce(alerts, 0), 0) AS kpi_alerts
FROM sensors LEFT JOIN stored USING (sensor_id) LEFT JOIN logged USING (sensor_id)"""

REGISTRATION_OUTCOMES = """
WITH checked AS (
    SELECT *,
           CASE WHEN sensor_id IS NULL THEN 'sensor_id' WHEN location IS NULL THEN 'location'
                WHEN grid_zone IS NULL THEN 'grid_zone' WHEN sensor_type IS NULL THEN 'sensor_type'
           END AS missing,
           CASE WHEN length(sensor_id) > 20 THEN 'sensor_id'
                WHEN length(location) > 100 THEN 'location'
                WHEN length(grid_zone) > 10 THEN 'grid_zone'
                WHEN length(sensor_type) > 50 THEN 'sensor_type'
           END AS too_long
    FROM sensor_registrations
)
SELECT registration_id, sensor_id,
       CASE WHEN missing IS NOT NULL THEN 'missing_value'
            WHEN too_long IS NOT NULL THEN 'too_long'
            WHEN sensor_id IN (SELECT sensor_id FROM sensors) THEN 'already_registered'
            WHEN EXISTS (
                FROM checked e
                WHERE e.sensor_id = c.sensor_id AND e.registration_id < c.registration_id
                  AND coalesce(e.missing, e.too_long) IS NULL
            ) THEN 'repeated'
            ELSE 'inserted'
       END AS outcome,
       coalesce(missing, too_long) AS bad_column
FROM checked c"""

REGISTRY_AFTER_LOAD = f"""
SELECT * FROM sensors
UNION ALL
SELECT r.sensor_id, location, grid_zone, sensor_type,
       coalesce(installed_at, {NOW}), coalesce(is_active, true)
FROM sensor_registrations r JOIN ({REGISTRATION_OUTCOMES}) USING (registration_id)
WHERE outcome = 'inserted'"""

_NUMERIC_TYPES = {
    "voltage": "DECIMAL(8, 3)",
    "current": "DECIMAL(8, 3)",
    "temperature": "DECIMAL(6, 2)",
    "power_factor": "DECIMAL(4, 3)",
    "frequency": "DECIMAL(5, 2)",
}
_REQUIRED_FIELDS = ("time", "sensor_id", "voltage", "current", "temperature")
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_NUMERIC_CASTS = ", ".join(
    f"TRY_CAST(j ->> '{name}' AS {sql_type}) AS {name}"
    for name, sql_type in _NUMERIC_TYPES.items()
)
_ANY_MISSING = " OR ".join(f"(j ->> '{name}') IS NULL" for name in _REQUIRED_FIELDS)
_ANY_NOT_A_NUMBER = " OR ".join(
    f"json_type(j, '{name}') IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')"
    for name in _NUMERIC_TYPES
)
_ANY_TOO_LARGE = " OR ".join(
    f"(j ->> '{name}') IS NOT NULL AND {name} IS NULL" for name in _NUMERIC_TYPES
)

_VALIDATED_LINES = rf"""
WITH parsed AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM reading_feed
), typed AS (
    SELECT *, {_NUMERIC_CASTS},
           CASE WHEN json_type(j, 'sensor_id') = 'VARCHAR' THEN j ->> 'sensor_id' END AS sensor_id,
           TRY_CAST(CASE
               WHEN regexp_full_match(j ->> 'time', '{_LOCAL_TIME_PATTERN}') THEN (j ->> 'time') || 'Z'
               WHEN regexp_full_match(j ->> 'time', '{_LOCAL_TIME_PATTERN}(Z|[+-]\d\d:\d\d)')
               THEN j ->> 'time'
           END AS TIMESTAMPTZ) AS time
    FROM parsed
)
SELECT * EXCLUDE (j),
       CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN {_ANY_MISSING} THEN 'missing_field'
            WHEN time IS NULL THEN 'bad_time'
            WHEN {_ANY_NOT_A_NUMBER} THEN 'bad_number'
            WHEN {_ANY_TOO_LARGE} THEN 'out_of_range'
            WHEN NOT EXISTS (FROM sensors s WHERE s.sensor_id = typed.sensor_id)
            THEN 'unknown_sensor'
       END AS reason
FROM typed"""

VALID_LINES = f"""
SELECT line_id, batch_id, time, sensor_id, {", ".join(_NUMERIC_TYPES)}
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"""

QUARANTINED_LINES = f"""
SELECT line_id, batch_id, reason, payload FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"""

ATOMIC_BATCH_RECEIPTS = f"""
SELECT *, (sum(inserted) OVER (ORDER BY batch_id))::BIGINT AS total_inserted
FROM (
    SELECT batch_id, count(*) AS line_count, count(reason) AS invalid_lines,
           if(count(reason) = 0, count(*), 0) AS inserted
    FROM ({_VALIDATED_LINES}) GROUP BY batch_id
)"""

AFTER_INGEST_CTES = f"""
fed AS MATERIALIZED (SELECT * FROM ({_VALIDATED_LINES}) WHERE reason IS NULL),
all_readings AS (
    SELECT -9223372036854775808 AS batch_id, time, sensor_id, {", ".join(_NUMERIC_TYPES)}
    FROM sensor_readings
    UNION ALL
    SELECT batch_id, time, sensor_id, {", ".join(_NUMERIC_TYPES)} FROM fed
),
raised AS (
    {alerts_query(arrival_sums_query("fed", "all_readings"), "line_id, received_at AS detected_at")}
),
all_alerts AS (
    SELECT sensor_id, detected_at FROM alert_log UNION ALL SELECT sensor_id, detected_at FROM raised
)"""

FEED_ALERTS = f"WITH {AFTER_INGEST_CTES} SELECT * FROM raised"

# The second pass reruns the full ingest as if the registrations had been applied first.
REPLAYED_LINES = f"""
WITH first_pass AS MATERIALIZED ({QUARANTINED_LINES}),
registry AS MATERIALIZED ({REGISTRY_AFTER_LOAD})
SELECT line_id, batch_id, first_pass.reason AS first_reason, second_pass.reason AS final_reason,
       sensor_id, time, alert_count
FROM first_pass JOIN (
    WITH sensors AS (FROM registry), {AFTER_INGEST_CTES}
    SELECT line_id, reason, NULL AS sensor_id, NULL AS time, NULL AS alert_count
    FROM ({QUARANTINED_LINES})
    UNION ALL
    SELECT line_id, NULL, fed.sensor_id, time, count(metric)
    FROM fed LEFT JOIN raised USING (line_id) GROUP BY ALL
) second_pass USING (line_id)"""

CYCLE_KPIS = f"""
WITH {AFTER_INGEST_CTES}
SELECT * FROM ({kpi_query("all_readings", "all_alerts")})
WHERE bucket = TIMESTAMPTZ '2025-04-15 16:00:00+00'"""

# IDs generated by the alert log are arbitrary, so they are left null here.
ACCEPTED_ALERT_IMPORTS = f"""
SELECT import_id, alert_id, coalesce(detected_at, {NOW}) AS detected_at, sensor_id, metric,
       TRY_CAST(value AS DECIMAL(10, 3)) AS value, TRY_CAST(mean_1h AS DECIMAL(10, 3)) AS mean_1h,
       TRY_CAST(stddev_1h AS DECIMAL(10, 3)) AS stddev_1h, severity,
       coalesce(resolved, false) AS resolved
FROM alert_imports i SEMI JOIN sensors USING (sensor_id) ANTI JOIN alert_log USING (alert_id)
WHERE length(metric) <= 20 AND severity IN ('warning', 'critical') AND i.value IS NOT NULL
  AND round(greatest(abs(i.value), abs(i.mean_1h), abs(i.stddev_1h)), 3) < 10000000
QUALIFY alert_id IS NULL OR import_id = min(import_id) OVER (PARTITION BY alert_id)"""

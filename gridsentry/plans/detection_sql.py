"""DuckDB reference queries for :mod:`gridsentry.plans.detection`."""

from gridsentry.plans.shared_sql import (
    METRICS,
    alerts_query,
    arrival_sums_query,
    exceeds_threshold,
    union_per_metric,
    windowed_sums_query,
)

_OPEN_ENDED = windowed_sums_query(60, "UNBOUNDED FOLLOWING")

REPLAYED_ALERTS = alerts_query(windowed_sums_query(60), "time AS detected_at")

SIX_HOUR_ALERTS = f"""
SELECT * RENAME (mean_1h AS mean_6h, stddev_1h AS stddev_6h)
FROM ({alerts_query(windowed_sums_query(360), "time AS detected_at")})"""

BULK_LOAD_ALERTS = alerts_query(_OPEN_ENDED, "time")

ARRIVAL_ALERTS = alerts_query(
    arrival_sums_query("sensor_readings", "sensor_readings"),
    "batch_id, received_at AS detected_at, time",
)

_STATISTICS = "DISTINCT sensor_id, time, n AS window_count, " + ", ".join(
    f"""s_{m} / n / 1000 AS mean_{m},
    sqrt((n * q_{m} - s_{m} * s_{m}) / nullif(n * (n - 1), 0)) / 1000 AS stddev_{m}"""
    for m in METRICS
)

TRAILING_STATISTICS = f"SELECT {_STATISTICS} FROM ({windowed_sums_query(60)})"

OPEN_ENDED_STATISTICS = f"SELECT {_STATISTICS} FROM ({_OPEN_ENDED})"

_FLAGGED = f"""
SELECT lookback_mins, sigmas, '{{metric}}' AS metric, sensor_id
FROM summed, limits WHERE {exceeds_threshold("{metric}", "sigmas")}"""

THRESHOLD_SWEEP = f"""
WITH limits(sigmas) AS (VALUES (2), (3), (4)),
lookbacks(lookback_mins) AS (VALUES (15), (60), (360)),
metrics(metric) AS (VALUES ('voltage'), ('current'), ('temperature')),
summed AS MATERIALIZED (
    SELECT 15 AS lookback_mins, * FROM ({windowed_sums_query(15)})
    UNION ALL SELECT 60, * FROM ({windowed_sums_query(60)})
    UNION ALL SELECT 360, * FROM ({windowed_sums_query(360)})
)
SELECT lookback_mins, sigmas, metric,
       count(sensor_id) AS flagged_readings, count(DISTINCT sensor_id) AS flagged_sensors
FROM (FROM lookbacks, limits, metrics)
LEFT JOIN ({union_per_metric(_FLAGGED)}) USING (lookback_mins, sigmas, metric)
GROUP BY ALL"""

DETECTOR_SCORECARD = f"""
WITH judged AS MATERIALIZED (
    SELECT sensor_id, time,
           {" OR ".join(exceeds_threshold(metric, 2) for metric in METRICS)} AS is_alert,
           {" OR ".join(exceeds_threshold(metric, 3) for metric in METRICS)} AS is_critical
    FROM ({windowed_sums_query(60)})
), periods AS (
    SELECT inspection_id, finding, count(time) > 0 AS has_readings,
           bool_or(is_alert) AS has_alert, bool_or(is_critical) AS has_critical
    FROM inspections i
    LEFT JOIN judged j ON j.sensor_id = i.sensor_id AND time >= starts_at AND time < ends_at
    WHERE finding IS NOT NULL GROUP BY ALL
)
SELECT finding, count(*) AS inspection_count, count(*) FILTER (has_readings) AS with_readings,
       count(*) FILTER (has_alert) AS with_alert, count(*) FILTER (has_critical) AS with_critical,
       with_alert / nullif(with_readings, 0) AS alert_rate
FROM periods GROUP BY finding"""

"""DuckDB reference queries for the parts of :mod:`gridsentry.plans.learning` expressible in SQL."""

from gridsentry.plans.shared_sql import HOUR

THERMAL_FITS = """
WITH points AS (
    SELECT sensor_id, current::DOUBLE AS x, temperature::DOUBLE AS y FROM sensor_readings
), lines AS (
    SELECT sensor_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
    FROM points GROUP BY ALL HAVING min(x) < max(x)
)
SELECT sensor_id, count(*) AS reading_count, slope, intercept,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse, r_squared
FROM points LEFT JOIN lines USING (sensor_id) GROUP BY ALL"""

CORRELATED_PAIRS = f"""
WITH levels AS (
    SELECT grid_zone, sensor_id, {HOUR} AS bucket, round(median(voltage::DOUBLE), 4) AS level
    FROM sensor_readings JOIN sensors USING (sensor_id) GROUP BY ALL
)
SELECT a.grid_zone, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
       count(*) AS shared_hours, corr(a.level, b.level) AS correlation
FROM levels a JOIN levels b USING (grid_zone, bucket)
WHERE a.sensor_id < b.sensor_id
GROUP BY ALL
HAVING shared_hours >= 12 AND min(a.level) < max(a.level) AND min(b.level) < max(b.level)
   AND correlation >= 0.8"""

"""DuckDB SQL fragments shared by the reference queries in this package.

The queries are written to be easy to verify rather than fast: they use self-joins, full-partition
windows and 128-bit integers, and share no code with the Spark jobs they validate.
"""

NOW = "TIMESTAMPTZ '2025-04-15 14:20:00+00'"
HOUR = "time_bucket(INTERVAL 1 HOUR, time)"
DAY = "time_bucket(INTERVAL 24 HOUR, time)"
METRICS = ("voltage", "current", "temperature")


def to_thousandths(value: str) -> str:
    """Return SQL that scales a decimal to an integer number of thousandths."""
    return f"CAST(({value}) * 1000 AS HUGEINT)"


def ratio(thousandths: str, count: str, precision: int, scale: int) -> str:
    """Return SQL for ``thousandths / 1000 / count``, rounded half away from zero; null if count is 0."""
    divisor = f"nullif({count}, 0)::HUGEINT * {10 ** (3 - scale)}"
    unscaled = f"sign({thousandths}) * ((2 * abs({thousandths}) + {divisor}) // (2 * {divisor}))"
    return f"CAST(({unscaled})::DECIMAL(30, 0) * {10**-scale} AS DECIMAL({precision}, {scale}))"


def mean(value: str, precision: int = 8, scale: int = 3) -> str:
    """Return SQL for the exact mean of a decimal expression, with no intermediate rounding."""
    return ratio(f"sum({to_thousandths(value)})", f"count({value})", precision, scale)


def union_per_metric(template: str) -> str:
    """Substitute each metric for ``{metric}`` in the query template and union the results."""
    return "\nUNION ALL\n".join(
        template.replace("{metric}", metric) for metric in METRICS
    )


MEANS = f"""
    {mean("voltage")} AS avg_voltage,
    {mean("current")} AS avg_current,
    {mean("temperature", 6, 2)} AS avg_temperature"""

HEALTH_MEANS = f"""
    {mean("voltage", 8, 2)} AS avg_voltage,
    {mean("current", 8, 2)} AS avg_current,
    {mean("temperature", 6, 2)} AS avg_temperature"""


def kpi_query(readings_table: str, alerts_table: str) -> str:
    """Build a query for hourly per-sensor KPIs from the given readings and alerts tables."""
    return f"""
    SELECT r.*, coalesce(a.alerts, 0)::INTEGER AS alert_count
    FROM (
        SELECT {HOUR} AS bucket, sensor_id, {MEANS},
               {mean("power_factor", 4, 3)} AS avg_power_factor, count(*)::INTEGER AS reading_count
        FROM {readings_table} GROUP BY ALL
    ) r
    LEFT JOIN (
        SELECT time_bucket(INTERVAL 1 HOUR, detected_at) AS bucket, sensor_id, count(*) AS alerts
        FROM {alerts_table} GROUP BY ALL
    ) a USING (bucket, sensor_id)"""


def _baseline_sums(of: str = "", over: str = "") -> str:
    agg_exprs = [f"count(*) {over} AS n"]
    for metric in METRICS:
        value = f"CAST({of}{metric} * 1000 AS BIGINT)"
        agg_exprs.append(f"sum({value}) {over} AS s_{metric}")
        agg_exprs.append(f"sum({value} * {value}) {over} AS q_{metric}")
    return ", ".join(agg_exprs)


def windowed_sums_query(lookback_minutes: int, frame_end: str = "CURRENT ROW") -> str:
    """Build a query that adds the count, sums and sums of squares over each reading's lookback."""
    return f"""
    SELECT *, {_baseline_sums(over="OVER w")} FROM sensor_readings
    WINDOW w AS (
        PARTITION BY sensor_id ORDER BY epoch_us(time)
        RANGE BETWEEN {lookback_minutes * 60_000_000 - 1} PRECEDING AND {frame_end}
    )"""


def arrival_sums_query(scored_table: str, baseline_table: str) -> str:
    """Build a query that adds ``baseline_table`` sums to each scored row, as of its batch."""
    return f"""
    SELECT * FROM {scored_table} JOIN (
        SELECT a.sensor_id, a.batch_id, a.time, {_baseline_sums(of="b.")}
        FROM (SELECT DISTINCT sensor_id, batch_id, time FROM {scored_table}) a
        JOIN {baseline_table} b ON b.sensor_id = a.sensor_id AND b.batch_id <= a.batch_id
                     AND epoch_us(b.time) > epoch_us(a.time) - 3600000000
        GROUP BY ALL
    ) USING (sensor_id, batch_id, time)"""


def exceeds_threshold(metric: str, sigmas: int | str) -> str:
    """Return a SQL predicate that flags ``metric`` as anomalous given a row's baseline sums."""
    scaled_deviation = f"(n * {to_thousandths(metric)} - s_{metric})"
    scaled_variance = f"(n * q_{metric} - s_{metric} * s_{metric})"
    return f"""(n * q_voltage > s_voltage * s_voltage
        AND (n - 1) * {scaled_deviation} * {scaled_deviation} > {sigmas} * {sigmas} * n * {scaled_variance})"""


def alerts_query(sums_query: str, leading_columns: str) -> str:
    """Build a query that derives alerts from readings and their baseline sums."""
    variance = "(n * q_{metric} - s_{metric} * s_{metric}) / (n * (n - 1))"
    metric_template = f"""
    SELECT {leading_columns}, sensor_id, '{{metric}}' AS metric,
           {{metric}}::DECIMAL(10, 3) AS value, {ratio("s_{metric}", "n", 10, 3)} AS mean_1h,
           (round(sqrt({variance}))::BIGINT * 0.001)::DECIMAL(10, 3) AS stddev_1h,
           if({exceeds_threshold("{metric}", 3)}, 'critical', 'warning') AS severity
    FROM summed WHERE {exceeds_threshold("{metric}", 2)}"""
    return f"WITH summed AS MATERIALIZED ({sums_query}) {union_per_metric(metric_template)}"

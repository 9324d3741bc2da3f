"""Impute missing power factors from sensor load.

Each sensor gets a linear regression of power factor on relative load: its current relative to its
mean absolute current. The fit is shrunk towards the fleet-wide fit, more strongly for sensors with
fewer observations. A sensor that never reported a power factor uses the fleet-wide fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.nominal import NOMINAL_RANGES
from gridsentry.sources.files import materialize_to_scratch

# Prior weight of the fleet-wide intercept, as an equivalent number of sensor readings.
PRIOR_READINGS = 2
# Prior weight of the fleet-wide slope, as a sum of squared deviations in relative load.
PRIOR_SPREAD = 1.0


def impute_power_factor(training: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``estimated_power_factor`` and a non-null ``filled_power_factor`` to ``readings``."""
    sensor_stats = materialize_to_scratch(
        training.selectExpr(
            "sensor_id", "double(current) AS x", "double(power_factor) AS y"
        )
        .groupBy("sensor_id")
        .agg(
            F.expr("nullif(avg(abs(x)), 0) AS usual_current"),
            F.expr("count(y) AS reports"),
            F.expr("regr_avgx(y, x) AS mean_x"),
            F.expr("avg(y) AS mean_y"),
            F.expr("regr_sxx(y, x) AS xx"),
            F.expr("regr_sxy(y, x) AS xy"),
        )
        .withColumns(
            {
                "xx": F.expr("nvl(xx / pow(usual_current, 2), 0)"),
                "xy": F.expr("nvl(xy / usual_current, 0)"),
            }
        )
    )
    fleet_intercept, fleet_slope = _fit_fleet_regression(sensor_stats)
    slope = (F.col("xy") + PRIOR_SPREAD * fleet_slope) / (F.col("xx") + PRIOR_SPREAD)
    sensor_intercept = F.col("mean_y") - slope * _relative_load("mean_x")
    sensor_weight = F.col("reports") / (F.col("reports") + PRIOR_READINGS)
    intercept = fleet_intercept + sensor_weight * (sensor_intercept - fleet_intercept)
    coefficients = sensor_stats.select(
        "sensor_id", "usual_current", intercept.alias("level"), slope.alias("slope")
    )

    raw_estimate = F.col("level") + F.col("slope") * _relative_load("current")
    rounded_estimate = F.rint(raw_estimate * 1000) / 1000
    estimate = F.least(F.greatest(rounded_estimate, F.lit(0.0)), F.lit(1.0))
    return (
        readings.join(coefficients, "sensor_id", "left")
        .fillna({"level": fleet_intercept, "slope": fleet_slope})
        .select(
            *readings.columns,
            estimate.alias("estimated_power_factor"),
            F.coalesce(F.col("power_factor").cast("double"), estimate).alias(
                "filled_power_factor"
            ),
        )
    )


def _fit_fleet_regression(sensor_stats: DataFrame) -> tuple[float, float]:
    """Return the fleet-wide intercept and slope.

    Each sensor's weight is at most one, so no high-volume or erratic sensor dominates the fit.
    """
    nominal = float(sum(NOMINAL_RANGES["power_factor"]) / 2)
    return sensor_stats.selectExpr(
        f"nvl(avg(mean_y), {nominal}D)",
        f"nvl(try_divide(sum(xy / (xx + {PRIOR_SPREAD})), sum(xx / (xx + {PRIOR_SPREAD}))), 0)",
    ).first()


def _relative_load(current_col: str) -> Column:
    return F.expr(f"nvl({current_col} / usual_current - 1, 0)")
